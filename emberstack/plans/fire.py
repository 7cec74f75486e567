"""Open-fire release from yearly gridded fire files, and the queries built on it.

Inputs (array-row tables): ``fire_raster`` (one row per file, dataset and
grid row), ``grid_template`` (target axes), ``country_mask`` (one weight
layer per country on the target grid), plus ``factor_lines`` (emission
factor text) and ``voc_species`` (VOC species sheet).

The job computes, per country, fire type and year, the dry matter burned:
monthly dry matter x fire-type share per source cell, summed by year,
interpolated bilinearly to the target grid, multiplied by target cell area
(WGS84) and mask weight, and summed per country. Emission factors turn dry
matter into gases; the release converts to Mt, rolls fire types up into
sectors, names IAMC-style variables and adds World.

Interpolation, area and mask are linear, so by default they are folded
into one source-cell -> country weight table (``source_weights``): country
totals are then one join and one grouped sum over the sparse annual cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberstack import presets
from emberstack.functions.labels import is_beta_file, string_array_sql, string_map_sql, year_from_file_name
from emberstack.operators import factors as fx
from emberstack.operators import grid
from emberstack.operators.aggregate import complete, summed
from emberstack.operators.audit import describe_dims
from emberstack.operators.ranking import approx_quantiles, top_k
from emberstack.runtime import new_run_dir
from emberstack.sources import raster
from emberstack.sources.factor_text import factor_table_long as parse_factor_lines
from emberstack.sources.tables import (
    COUNTRY_MASK,
    FACTOR_LINES,
    FIRE_RASTER,
    GRID_TEMPLATE,
    VOC_SPECIES,
    read_table,
)

KG_TO_KT = 1e-6
KT_TO_MT = 1e-3
CELL_KEYS = ["row_idx", "col_idx"]
KT_COLUMNS = ["sector", "country", "em", "unit", "year", "value"]
RELEASE_COLUMNS = ["country", "unit", "variable", "model", "scenario", "year", "value"]


@dataclass
class FireInputs:
    fire: DataFrame
    template: DataFrame
    mask: DataFrame
    lines: DataFrame
    species: DataFrame

    @staticmethod
    def read(spark: SparkSession, folder: str) -> "FireInputs":
        return _StoredFireInputs(spark, folder)

    def with_fire(self, fire: DataFrame, catalog: raster.FireCatalog | None = None) -> "FireInputs":
        """The same inputs over other fire rows (whose file listing may be given)."""
        out = FireInputs(fire, self.template, self.mask, self.lines, self.species)
        out._catalog = catalog
        return out

    @property
    def catalog(self) -> raster.FireCatalog:
        """File listing of ``fire`` (listed once per inputs object); repeated years fail."""
        if getattr(self, "_catalog", None) is None:
            self._catalog = checked_catalog(self.fire)
        return self._catalog


class _StoredFireInputs(FireInputs):
    """Inputs from the tables of a folder, each opened when it is first used."""

    TABLES = {"fire": FIRE_RASTER, "template": GRID_TEMPLATE, "mask": COUNTRY_MASK, "lines": FACTOR_LINES, "species": VOC_SPECIES}

    def __init__(self, spark: SparkSession, folder: str):
        self._source = spark, folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.TABLES:
            raise AttributeError(name)
        table = read_table(*self._source, self.TABLES[name])
        setattr(self, name, table)
        return table


# ---------------------------------------------------------------------------
# Source grid: dry matter per fire type


def checked_catalog(fire: DataFrame) -> raster.FireCatalog:
    """File listing of the fire table; two files giving one year fail the job."""
    return raster.fire_catalog(fire).require_unique_years()


def dry_matter(fire: DataFrame) -> DataFrame:
    """Monthly dm per fire type and source cell (kg/m2): ``year, month, fire_type, row_idx, col_idx, dm``."""
    checked_catalog(fire)
    return raster.dry_matter_cells(fire)


def annual_cells(fire: DataFrame) -> DataFrame:
    """Annual dm per fire type and source cell (kg/m2 per year), summed inside each file and grid row."""
    checked_catalog(fire)
    return raster.annual_dry_matter_cells(fire)


def annual_rows(fire: DataFrame) -> DataFrame:
    """As ``annual_cells`` with one array per grid row: ``year, row_idx, fire_type, dm``."""
    checked_catalog(fire)
    return raster.annual_dry_matter_rows(fire)


def annual_dry_matter(monthly: DataFrame) -> DataFrame:
    """Sum monthly dm by calendar year; rows whose sum is 0 drop."""
    annual = monthly.groupBy("year", "fire_type", *CELL_KEYS).agg(F.sum("dm").alias("dm"))
    return annual.where(F.col("dm") != 0)


# ---------------------------------------------------------------------------
# Target grid: weights, areas, masks


@dataclass
class GridWeights:
    lat: DataFrame
    lon: DataFrame
    areas: DataFrame


def grid_weights(fire: DataFrame, template: DataFrame,
                 resolution: float = presets.TARGET_RESOLUTION) -> GridWeights:
    """Interpolation weights per axis and target cell areas."""
    src = raster.source_axes(fire)
    dst = raster.target_axes(template)
    lat_w = grid.axis_weights(raster.axis(src, "lat"), raster.axis(dst, "lat"))
    lon_w = grid.axis_weights(raster.axis(src, "lon"), raster.axis(dst, "lon"))
    areas = grid.cell_areas(raster.axis(dst, "lat"), resolution, resolution)
    return GridWeights(lat_w, lon_w, areas)


def source_weights(fire: DataFrame, template: DataFrame, mask: DataFrame) -> DataFrame:
    """Weight from each source cell to each country, in m2: ``country, row_idx, col_idx, weight``."""
    gw = grid_weights(fire, template)
    return grid.source_country_weights(raster.mask_weights(mask), gw.lat, gw.lon, gw.areas)


def regridded(rows: DataFrame, gw: GridWeights) -> DataFrame:
    """``annual_rows`` interpolated to target cell centres (non-zero): ``year, fire_type, lat_idx, lon_idx, dm``."""
    return grid.regrid_rows(rows, gw.lat, gw.lon, ["year", "fire_type"], "dm")


def area_weighted(rows: DataFrame, gw: GridWeights) -> DataFrame:
    """Regridded dm times WGS84 target cell area, in kg: ``year, fire_type, lat_idx, lon_idx, dm_kg``."""
    out = grid.area_weight(regridded(rows, gw), gw.areas, "dm", "area_wgs84", "dm_kg")
    return out.select("year", "fire_type", "lat_idx", "lon_idx", "dm_kg").where(F.col("dm_kg") != 0)


def country_domain(mask: DataFrame, catalog: raster.FireCatalog, monthly: bool = False) -> DataFrame:
    """Every mask country x fire type x file year (x month present), by exploding literals."""
    countries = raster.mask_countries(mask).selectExpr(
        "country", f"explode({string_array_sql(presets.FIRE_TYPES)}) AS fire_type")
    if monthly:
        pairs = ", ".join(f"named_struct('year', {y}, 'month', {m})" for y, m in catalog.year_months())
        return countries.selectExpr("country", "fire_type", f"inline(array({pairs}))")
    years = ", ".join(str(y) for y in catalog.years)
    return countries.selectExpr("country", "fire_type", f"explode(array({years})) AS year")


def country_totals(cells: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of dm x source weight per country and ``keys``."""
    return grid.zonal_sum(cells, weights, keys, "dm", on=CELL_KEYS)


def completed_country_totals(cells: DataFrame, weights: DataFrame, domain: DataFrame, keys: list[str]) -> DataFrame:
    """Country totals of dm x weight for every key of ``domain`` (0 where nothing burned).

    The weighted contributions and the zero rows of the domain go through
    one union and one grouped sum, so completion costs no extra shuffle.
    """
    w = weights.selectExpr("country", "row_idx", "col_idx", "weight AS _w")
    parts = cells.join(w, CELL_KEYS).selectExpr(*keys, "dm * _w AS dm_kg")
    zeros = domain.selectExpr(*keys, "0.0D AS dm_kg")
    return parts.unionByName(zeros).groupBy(*keys).agg(F.sum("dm_kg").alias("dm_kg"))


def country_dm(inputs: FireInputs) -> DataFrame:
    """Annual dry matter in kg per mask country, fire type and file year; 0 where none."""
    return country_dm_with(inputs, source_weights(inputs.fire, inputs.template, inputs.mask))


def country_dm_stepwise(inputs: FireInputs) -> DataFrame:
    """As ``country_dm`` but regrid, area and mask applied one after another."""
    catalog = inputs.catalog
    gw = grid_weights(inputs.fire, inputs.template)
    kg = area_weighted(raster.annual_dry_matter_rows(inputs.fire), gw)
    totals = grid.zonal_sum(kg, raster.mask_weights(inputs.mask), ["fire_type", "year"], "dm_kg")
    keys = ["country", "fire_type", "year"]
    return complete(totals, country_domain(inputs.mask, catalog), keys, "dm_kg").select(*keys, "dm_kg")


def country_monthly_dm(inputs: FireInputs) -> DataFrame:
    """Monthly dry matter in kg per mask country, fire type, year and month present."""
    catalog = inputs.catalog
    monthly = raster.dry_matter_cells(inputs.fire)
    w = source_weights(inputs.fire, inputs.template, inputs.mask)
    return completed_country_totals(monthly, w, country_domain(inputs.mask, catalog, monthly=True),
                                    ["country", "fire_type", "year", "month"])


def carbon_balance(inputs: FireInputs) -> DataFrame:
    """Carbon stored in the fire files against carbon derived from dry matter, in grams per mask country and file year.

    Both are aligned by source cell and brought to countries with one set of weights.
    Returns ``country, year, stored_g, derived_g, ratio``; 0 where nothing burned.
    """
    catalog = inputs.catalog
    # One factor per fire type.
    factors = {r.sector: r.factor for r in factor_table(inputs.lines).where(f"em = '{presets.CARBON}'").collect()}
    if not factors:
        raise ValueError(f"the factor table has no species {presets.CARBON}")
    cells = raster.annual_carbon_cells(inputs.fire, factors)
    weights = source_weights(inputs.fire, inputs.template, inputs.mask)
    parts = cells.join(weights, CELL_KEYS).selectExpr("country", "year", "stored * weight AS stored_g", "derived * weight AS derived_g")
    years = ", ".join(str(y) for y in catalog.years)
    zeros = raster.mask_countries(inputs.mask).selectExpr("country", f"explode(array({years})) AS year", "0D AS stored_g", "0D AS derived_g")
    sums = parts.unionByName(zeros).groupBy("country", "year").agg(F.sum("stored_g").alias("stored_g"), F.sum("derived_g").alias("derived_g"))
    return sums.selectExpr("*", "try_divide(stored_g, derived_g) AS ratio")


# ---------------------------------------------------------------------------
# Gridded outputs


def fire_sector_sql(fire_type: str = "fire_type") -> str:
    return f"try_element_at({string_map_sql(presets.FIRE_SECTORS)}, {fire_type})"


def gridded_emissions(inputs: FireInputs) -> DataFrame:
    """Monthly emissions on the target grid, in kg per m2, by fire sector and with one column per gas.

    Interpolation, factors and the sum over fire types are linear, so they share one
    grouped sum. Returns ``year, month, sector, lat_idx, lon_idx, BC, ..., SO2``.
    """
    monthly = dry_matter(inputs.fire)
    gw = grid_weights(inputs.fire, inputs.template)
    gases = presets.GASES
    # One row per fire type.
    factors = F.broadcast(emission_factors(inputs.lines, inputs.species).groupBy(F.col("sector").alias("fire_type")).agg(
        *[F.expr(f"coalesce(max(IF(em = '{g}', factor, NULL)), 0D) AS `_{g}`") for g in gases]))
    spread = grid.spread_to_targets(monthly, gw.lat, gw.lon).join(factors, "fire_type")
    sums = (spread.selectExpr("*", f"{fire_sector_sql()} AS sector", "dm * _wy * _wx AS _dm")
            .groupBy("year", "month", "sector", "lat_idx", "lon_idx").agg(*[F.expr(f"sum(_dm * `_{g}`) AS `{g}`") for g in gases]))
    return sums.where(" OR ".join(f"`{g}` != 0" for g in gases))


def gridding_patterns(inputs: FireInputs) -> DataFrame:
    """Where and when the fires of each country and sector burn: ``country, sector, month, lat_idx, lon_idx, share``.

    Years are added up before regridding. The shares of a country and sector add up to 1.
    """
    gw = grid_weights(inputs.fire, inputs.template)
    monthly = dry_matter(inputs.fire).groupBy(F.expr(f"{fire_sector_sql()} AS sector"), "month", *CELL_KEYS).agg(F.sum("dm").alias("dm"))
    kg = grid.area_weight(grid.regrid_bilinear(monthly, gw.lat, gw.lon, ["sector", "month"], "dm"), gw.areas, "dm")
    burned = (kg.join(raster.mask_weights(inputs.mask), ["lat_idx", "lon_idx"])
              .selectExpr("country", "sector", "month", "lat_idx", "lon_idx", "dm * weight AS burned").where("burned != 0"))
    totals = country_totals(monthly, grid.source_country_weights(raster.mask_weights(inputs.mask), gw.lat, gw.lon, gw.areas), ["sector"])
    return (burned.join(totals.withColumnRenamed("dm", "_total"), ["country", "sector"])
            .selectExpr("country", "sector", "month", "lat_idx", "lon_idx", "burned / _total AS share"))


# ---------------------------------------------------------------------------
# Emission factors


def factor_table(lines: DataFrame) -> DataFrame:
    return parse_factor_lines(lines)


def composite(lines: DataFrame, species: DataFrame) -> DataFrame:
    return fx.composite_factor(factor_table(lines), fx.voc_species_clean(species))


def emission_factors(lines: DataFrame, species: DataFrame, voc_basis: str = presets.VOC_BASIS_VOC) -> DataFrame:
    """kg of each output gas per kg of dry matter, per fire type: ``em, sector, factor``."""
    fx.check_voc_basis(voc_basis)
    table = factor_table(lines)
    comp = fx.composite_factor(table, fx.voc_species_clean(species))
    column = "factor_voc" if voc_basis == presets.VOC_BASIS_VOC else "factor_c"
    return fx.per_dry_matter(fx.replace_species(table, comp, "NMVOC", column))


# ---------------------------------------------------------------------------
# Emissions and release


def emissions_kt(inputs: FireInputs, voc_basis: str = presets.VOC_BASIS_VOC) -> DataFrame:
    """Staging table in kt: ``sector, country, em, unit, year, value`` (sector = fire type code)."""
    weights = source_weights(inputs.fire, inputs.template, inputs.mask)
    factors = emission_factors(inputs.lines, inputs.species, voc_basis)
    return emissions_kt_with(inputs, weights, factors, voc_basis)


def country_dm_with(inputs: FireInputs, weights: DataFrame) -> DataFrame:
    """``country_dm`` with precomputed source -> country weights."""
    catalog = inputs.catalog
    annual = raster.annual_dry_matter_cells(inputs.fire)
    return completed_country_totals(annual, weights, country_domain(inputs.mask, catalog),
                                    ["country", "fire_type", "year"])


def emissions_kt_with(inputs: FireInputs, weights: DataFrame, factors: DataFrame,
                      voc_basis: str = presets.VOC_BASIS_VOC) -> DataFrame:
    """Staging table in kt from precomputed weights and per-DM factors."""
    dm = country_dm_with(inputs, weights)
    out = fx.apply_factors(dm.withColumnRenamed("dm_kg", "value"), factors, "value", KG_TO_KT)
    units = string_map_sql(presets.fire_units_kt(voc_basis))
    return out.selectExpr("fire_type AS sector", "country", "em", f"try_element_at({units}, em) AS unit",
                          "year", "value")


def release_from_kt(kt: DataFrame, catalog: raster.FireCatalog) -> DataFrame:
    """Fire release in Mt with sectors, variables and World from the kt staging table."""
    gas = f"coalesce(try_element_at({string_map_sql(presets.FIRE_GAS_NAMES)}, em), em)"
    sector = f"try_element_at({string_map_sql(presets.FIRE_SECTORS)}, sector)"
    rows = kt.selectExpr(f"{gas} AS gas", f"{sector} AS sector", "country", "replace(unit, 'kt', 'Mt') AS unit",
                         "year", f"value * {KT_TO_MT!r} AS value")
    keys = ["gas", "sector", "unit", "year", "country"]
    sums = rows.groupingSets([keys, keys[:-1]], *keys).agg(summed("value"), F.grouping("country").alias("_w"))
    releases = string_map_sql({str(y): r for y, r in catalog.release_by_year().items()})
    return sums.selectExpr(
        f"IF(_w = 1, '{presets.WORLD}', country) AS country", "unit",
        f"concat('{presets.VARIABLE_PREFIX}', gas, '|', sector) AS variable", f"'{presets.MODEL}' AS model",
        f"try_element_at({releases}, CAST(year AS STRING)) AS scenario", "year", "value")


def release(inputs: FireInputs, voc_basis: str = presets.VOC_BASIS_VOC) -> DataFrame:
    return release_from_kt(emissions_kt(inputs, voc_basis), inputs.catalog)


# ---------------------------------------------------------------------------
# Queries


def dry_matter_by_fire_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly dry matter per source cell split by fire type."""
    return dry_matter(read_table(spark, folder, FIRE_RASTER))


def monthly_to_annual_dm(spark: SparkSession, folder: str) -> DataFrame:
    """Annual dry matter per source cell and fire type."""
    return annual_cells(read_table(spark, folder, FIRE_RASTER))


def share_sum_check(spark: SparkSession, folder: str, tolerance: float = 1e-3) -> DataFrame:
    """Burning cells whose fire-type shares do not add up to one, and shares where nothing burned.

    The total and the shares of a file, month and grid row are gathered and added up
    element by element; only the cells at fault leave the arrays.
    """
    keys = ["year", "month", "row_idx"]
    rows = (raster.total_and_share_rows(read_table(spark, folder, FIRE_RASTER)).groupBy(*keys)
            .agg(F.expr("collect_list(IF(fire_type IS NULL, values, NULL)) AS dms"),
                 F.expr("collect_list(IF(fire_type IS NULL, NULL, values)) AS shares")))
    added = ("aggregate({}, CAST(array() AS ARRAY<DOUBLE>),"
             " (sum, v) -> zip_with(sum, v, (x, y) -> coalesce(x, 0D) + coalesce(CAST(y AS DOUBLE), 0D)))")
    cells = (rows.selectExpr(*keys, f"{added.format('dms')} AS dm", f"{added.format('shares')} AS share_sum")
             .selectExpr(*keys, "posexplode(arrays_zip(dm, share_sum)) AS (_pos, _c)")
             .selectExpr(*keys, "CAST(_pos AS INT) AS col_idx", "coalesce(_c.dm, 0D) AS dm", "coalesce(_c.share_sum, 0D) AS share_sum"))
    bad = f"(dm != 0 AND abs(share_sum - 1) > {tolerance!r}) OR (dm = 0 AND share_sum != 0)"
    return cells.where(bad).select("year", "month", "row_idx", "col_idx", "dm", "share_sum")


def fire_year_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fire file: year, beta flag, months, datasets, grid rows, completeness, and whether another file gives its year."""
    fire = read_table(spark, folder, FIRE_RASTER)
    trip = fire.select("file_name", "dataset", "row_idx").distinct()
    month = F.when(F.col("dataset").rlike(r"^emissions/\d{2}/DM$"),
                   F.regexp_extract("dataset", presets.TOTAL_PATTERN, 1))
    per_file = trip.groupBy("file_name").agg(
        F.count_distinct("dataset").alias("n_datasets"),
        F.count_distinct("row_idx").alias("n_grid_rows"),
        F.count_distinct(month).alias("n_months"),
        F.count(F.lit(1)).alias("_pairs"))
    year = year_from_file_name(F.col("file_name"))
    return per_file.select(
        "file_name", year.alias("year"),
        is_beta_file(F.col("file_name")).alias("beta"),
        F.col("n_months").cast("int"), F.col("n_datasets").cast("int"), F.col("n_grid_rows").cast("int"),
        (F.col("_pairs") == F.col("n_datasets") * F.col("n_grid_rows")).alias("complete"),
        (F.count(F.lit(1)).over(Window.partitionBy(year)) > 1).alias("repeated_year"))


def fire_raster_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Fire files as long cell rows with date, variable, kind, fire type and position."""
    fire = read_table(spark, folder, FIRE_RASTER)
    checked_catalog(fire)
    return raster.raster_cells(fire)


def source_grid_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Source grid latitude per row and longitude per column; files must agree."""
    return raster.source_axes(read_table(spark, folder, FIRE_RASTER))


def target_grid_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Target grid latitude and longitude from the template."""
    return raster.target_axes(read_table(spark, folder, GRID_TEMPLATE))


def source_cell_area(spark: SparkSession, folder: str) -> DataFrame:
    """Stored source cell areas (m2) of the first file by name."""
    fire = read_table(spark, folder, FIRE_RASTER)
    return raster.source_cell_area(fire, raster.fire_catalog(fire).first_file_name())


def country_mask_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero country mask entries as sparse weights."""
    return raster.mask_weights(read_table(spark, folder, COUNTRY_MASK))


def mask_weight_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per target cell: how many countries claim it and their total weight."""
    w = raster.mask_weights(read_table(spark, folder, COUNTRY_MASK))
    return w.groupBy("lat_idx", "lon_idx").agg(
        F.count(F.lit(1)).cast("int").alias("n_countries"), F.sum("weight").alias("weight_sum"))


def mask_grid_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: rows, longest layer row, and whether the layer lies on the target grid."""
    mask = read_table(spark, folder, COUNTRY_MASK)
    template = read_table(spark, folder, GRID_TEMPLATE)
    lon_len = template.where(F.col("dataset") == presets.DATASET_LON).agg(F.max(F.size("values"))).first()[0]
    lats = (template.where(F.col("dataset") == presets.DATASET_LAT).select("row_idx").distinct()
            .withColumn("_on_grid", F.lit(True)))
    rows = mask.select(F.col("dataset").alias("country"), "row_idx", F.size("values").alias("_len"))
    joined = rows.join(lats, "row_idx", "left")
    per_country = joined.groupBy("country").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.max("_len").cast("int").alias("max_len"),
        F.bool_and(F.col("_on_grid").isNotNull()).alias("_all_on_grid"),
        F.count_distinct("row_idx").alias("_distinct_rows"))
    ok = (F.col("_all_on_grid") & (F.col("max_len") <= F.lit(lon_len or 0))
          & (F.col("_distinct_rows") == F.col("n_rows")))
    return per_country.select("country", "n_rows", "max_len", ok.alias("ok"))


def target_cell_area(spark: SparkSession, folder: str) -> DataFrame:
    """Area of one target cell per target latitude, WGS84 and sphere."""
    dst = raster.target_axes(read_table(spark, folder, GRID_TEMPLATE))
    return grid.cell_areas(raster.axis(dst, "lat"))


def regrid_annual_dm(spark: SparkSession, folder: str) -> DataFrame:
    """Annual dm by fire type interpolated bilinearly to target cell centres."""
    inputs = FireInputs.read(spark, folder)
    return regridded(annual_rows(inputs.fire), grid_weights(inputs.fire, inputs.template))


def area_weighted_dm(spark: SparkSession, folder: str) -> DataFrame:
    """Annual dm in kg per target cell and fire type."""
    inputs = FireInputs.read(spark, folder)
    return area_weighted(annual_rows(inputs.fire), grid_weights(inputs.fire, inputs.template))


def source_cell_country_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Reusable source cell -> country weights (m2) folding interpolation, area and mask."""
    inputs = FireInputs.read(spark, folder)
    return source_weights(inputs.fire, inputs.template, inputs.mask)


def country_dry_matter(spark: SparkSession, folder: str) -> DataFrame:
    """Annual dry matter (kg) per mask country, fire type and file year."""
    return country_dm(FireInputs.read(spark, folder))


def country_monthly_dry_matter(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly dry matter (kg) per mask country, fire type, year and month."""
    return country_monthly_dm(FireInputs.read(spark, folder))


def unmasked_fire_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: regridded dry matter, the part the mask assigns to countries, and the rest."""
    inputs = FireInputs.read(spark, folder)
    catalog = checked_catalog(inputs.fire)
    annual = raster.annual_dry_matter_cells(inputs.fire)
    gw = grid_weights(inputs.fire, inputs.template)
    total = area_weighted(raster.annual_dry_matter_rows(inputs.fire), gw).groupBy("year").agg(F.sum("dm_kg").alias("total_kg"))
    w = grid.source_country_weights(raster.mask_weights(inputs.mask), gw.lat, gw.lon, gw.areas)
    assigned = country_totals(annual, w, ["year"]).groupBy("year").agg(F.sum("dm").alias("assigned_kg"))
    years = spark.createDataFrame([(y,) for y in catalog.years], "year int")
    out = years.join(total, "year", "left").join(assigned, "year", "left").fillna(0.0, ["total_kg", "assigned_kg"])
    return out.select("year", "total_kg", "assigned_kg",
                      (F.col("total_kg") - F.col("assigned_kg")).alias("unassigned_kg"))


def regrid_mass_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Dry matter mass on the source grid against mass after regridding, per year and fire type.

    The source mass of a grid row is the product of two arrays, dry matter and cell areas.
    """
    inputs = FireInputs.read(spark, folder)
    annual = annual_rows(inputs.fire)
    mass = "aggregate(zip_with(dm, areas, (d, a) -> coalesce(d * CAST(a AS DOUBLE), 0D)), 0D, (sum, v) -> sum + v)"
    source = (annual.where("exists(dm, d -> d != 0)")
              .join(raster.cell_area_rows(inputs.fire), ["year", "row_idx"], "left")
              .groupBy("year", "fire_type").agg(F.expr(f"coalesce(sum({mass}), 0D) AS source_kg")))
    target = (area_weighted(annual, grid_weights(inputs.fire, inputs.template))
              .groupBy("year", "fire_type").agg(F.sum("dm_kg").alias("target_kg")))
    out = source.join(target, ["year", "fire_type"], "left").fillna(0.0, ["target_kg"])
    return out.select("year", "fire_type", "source_kg", "target_kg",
                      F.try_divide(F.col("target_kg"), F.col("source_kg")).alias("ratio"))


def fire_carbon_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Carbon stored in the fire files against carbon derived from dry matter, per country and year."""
    return carbon_balance(FireInputs.read(spark, folder))


def gridded_fire_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly emissions of every gas on the target grid, by fire sector, written as a table and read back."""
    path = f"{new_run_dir(spark, 'gridded-fires')}/emissions"
    grid_table = gridded_emissions(FireInputs.read(spark, folder))
    grid_table.write.partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(grid_table.columns)


def fire_gridding_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Shares that spread a national fire total over target cells and calendar months."""
    return gridding_patterns(FireInputs.read(spark, folder))


def factor_table_long(spark: SparkSession, folder: str) -> DataFrame:
    """Emission factors (g per kg dry matter) per species and fire type."""
    return factor_table(read_table(spark, folder, FACTOR_LINES))


def voc_species_clean(spark: SparkSession, folder: str) -> DataFrame:
    """VOC species with cleaned names and weights on both VOC bases."""
    return fx.voc_species_clean(read_table(spark, folder, VOC_SPECIES))


def voc_composite_factor(spark: SparkSession, folder: str) -> DataFrame:
    """NMVOC factor per fire type from VOC species, on both bases."""
    return composite(read_table(spark, folder, FACTOR_LINES), read_table(spark, folder, VOC_SPECIES))


def gas_factor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every output gas has factors, and in how many fire types they are 0."""
    lines, species = read_table(spark, folder, FACTOR_LINES), read_table(spark, folder, VOC_SPECIES)
    table = factor_table(lines)
    comp = composite(lines, species).select(F.lit("NMVOC").alias("em"), "sector", F.col("factor_voc").alias("factor"))
    found = table.where(F.col("em") != "NMVOC").unionByName(comp)
    per_gas = found.groupBy("em").agg(F.expr("CAST(count(DISTINCT IF(factor = 0, sector, NULL)) AS INT)").alias("n_zero"))
    gases = spark.createDataFrame([(g,) for g in presets.GASES], "em string")
    out = gases.join(per_gas.withColumn("present", F.lit(True)), "em", "left")
    return out.select("em", F.coalesce("present", F.lit(False)).alias("present"), "n_zero")


def fire_emission_factors(spark: SparkSession, folder: str, voc_basis: str = presets.VOC_BASIS_VOC) -> DataFrame:
    """kg of each output gas per kg dry matter, per fire type."""
    return emission_factors(read_table(spark, folder, FACTOR_LINES), read_table(spark, folder, VOC_SPECIES),
                            voc_basis)


def national_fire_emissions_kt(spark: SparkSession, folder: str) -> DataFrame:
    """Open-fire emissions in kt per country, fire type, gas and year."""
    return emissions_kt(FireInputs.read(spark, folder))


def fire_history_release(spark: SparkSession, folder: str) -> DataFrame:
    """Open-fire history release in Mt by country and IAMC variable, with World."""
    return release(FireInputs.read(spark, folder))


def fire_history_release_carbon_basis(spark: SparkSession, folder: str) -> DataFrame:
    """The fire release with VOC counted as mass of carbon."""
    return release(FireInputs.read(spark, folder), presets.VOC_BASIS_CARBON)


def fire_global_gas_totals(spark: SparkSession, folder: str) -> DataFrame:
    """World open-fire emissions per gas and year over all fire sectors, in Mt."""
    rel = fire_history_release(spark, folder).where(F.col("country") == presets.WORLD)
    gas = F.split_part(F.col("variable"), F.lit("|"), F.lit(3))
    return (rel.groupBy(gas.alias("gas"), "unit", "year").agg(summed("value"))
            .select("gas", "unit", "year", "value"))


def fire_dimension_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each fire release dimension with its sorted labels and their count."""
    return describe_dims(fire_history_release(spark, folder), ["country", "unit", "variable", "model", "scenario"])


def fire_country_ranking(spark: SparkSession, folder: str, gas: str = "CO2", k: int = 10) -> DataFrame:
    """The ``k`` countries with the largest open-fire emissions of ``gas`` per year."""
    rel = fire_history_release(spark, folder)
    rows = rel.where(F.col("variable").startswith(f"{presets.VARIABLE_PREFIX}{gas}|")
                     & (F.col("country") != presets.WORLD))
    totals = rows.groupBy("year", "country").agg(summed("value"))
    return top_k(totals, ["year"], "value", ["country"], k).select("year", "rank", "country", "value")


def peak_fire_month_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and year, the month with the most dry matter burned (earliest on ties)."""
    monthly = country_monthly_dm(FireInputs.read(spark, folder))
    per_month = monthly.groupBy("country", "year", "month").agg(F.sum("dm_kg").alias("v"))
    best = per_month.groupBy("country", "year").agg(
        F.max(F.struct(F.col("v"), (-F.col("month")).alias("neg_month"))).alias("_best"),
        F.sum("v").alias("_total"))
    return best.where(F.col("_total") > 0).select(
        "country", "year", (-F.col("_best.neg_month")).cast("int").alias("peak_month"),
        F.col("_best.v").alias("peak_kg"), (F.col("_best.v") / F.col("_total")).alias("share"))


def fire_type_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's share of dry matter per fire type over all years."""
    dm = country_dm(FireInputs.read(spark, folder))
    per_type = dm.groupBy("country", "fire_type").agg(F.sum("dm_kg").alias("dm_kg"))
    total = F.sum("dm_kg").over(Window.partitionBy("country"))
    out = per_type.withColumn("_total", total).where(F.col("_total") > 0)
    return out.select("country", "fire_type", "dm_kg", (F.col("dm_kg") / F.col("_total")).alias("share"))


def fire_dm_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly dry matter in burning cells per year."""
    fire = read_table(spark, folder, FIRE_RASTER)
    cells = raster.explode_values(raster.total_rows(fire), "dm", keys=["year", "row_idx"])
    return approx_quantiles(cells.where(F.col("dm") > 0), ["year"], "dm")


def approx_burning_cells(spark: SparkSession, folder: str, rsd: float | None = None) -> DataFrame:
    """Number of distinct source cells that burned at least once per file year.

    The distinct (cell, year) keys are bounded by the grid size times the
    number of years, so by default they are counted exactly with a two-phase
    distinct aggregate (well inside any error bound and cheaper here than a
    high-precision sketch). ``rsd`` switches to a HyperLogLog++ sketch with
    that relative standard deviation.
    """
    fire = read_table(spark, folder, FIRE_RASTER)
    catalog = raster.fire_catalog(fire)
    cells = raster.explode_values(raster.total_rows(fire), "dm", keys=["year", "row_idx"])
    if rsd is None:
        counts = cells.select("year", "row_idx", "col_idx").distinct().groupBy("year").agg(
            F.count(F.lit(1)).alias("n_cells"))
    else:
        counts = cells.groupBy("year").agg(
            F.approx_count_distinct(F.expr("CAST(row_idx AS BIGINT) * 4294967296 + col_idx"), rsd).alias("n_cells"))
    years = spark.createDataFrame([(y,) for y in catalog.years], "year int")
    return years.join(counts, "year", "left").select("year", F.coalesce("n_cells", F.lit(0)).alias("n_cells"))

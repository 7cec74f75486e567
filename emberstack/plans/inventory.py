"""National inventory release and the queries built on it.

Input: ``inventory_raw`` (one row per inventory file line: ``em, country,
sector, units, X1900..X2022`` in kilotonnes) and ``sector_mapping`` (the
sector sheet). The release maps source sectors to harmonized sectors,
converts kt to Mt, merges a few country pairs and adds World totals.

Every ``*_query(spark, folder)`` function reads the tables from ``folder``
and returns a lazy DataFrame; the DataFrame-level functions can be reused
on other inputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberstack import presets
from emberstack.functions.labels import invert_groups, lookup, per_year_unit, relabel
from emberstack.operators.aggregate import no_world, summed
from emberstack.operators.audit import describe_dims, label_diff
from emberstack.operators.ranking import approx_quantiles, top_k
from emberstack.sources.inventory import (
    KEY_COLUMNS,
    explode_year_array,
    selected_years,
    unpivot_years,
    year_array_sql,
    year_columns,
)
from emberstack.sources.lookups import sector_pairs
from emberstack.sources.tables import INVENTORY_RAW, SECTOR_MAPPING, read_table

KT_TO_MT = 0.001
RELEASE_COLUMNS = ["gas", "country", "sector", "unit", "year", "value"]


def load_inventory(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, INVENTORY_RAW), read_table(spark, folder, SECTOR_MAPPING)


# ---------------------------------------------------------------------------
# Row-level steps


def long_series(raw: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Every inventory row and year column as one long row; NaN -> NULL."""
    return unpivot_years(raw, KEY_COLUMNS, years)


def mapped_rows(raw: DataFrame, mapping: DataFrame, years: Iterable[int] | None = None,
                scale: float = KT_TO_MT) -> DataFrame:
    """Rows placed on harmonized sectors, in Mt per year, before any summing.

    Rows with NULL units drop; rows whose sector matches no mapping pair
    drop; a sector with two targets gives one row per target.
    Returns ``em, country, sector_59, sector, unit, year, value``.
    """
    rows = raw.where(F.col("units").isNotNull()).withColumnRenamed("sector", "sector_59")
    joined = rows.join(sector_pairs(mapping), "sector_59")
    joined = joined.withColumn("unit", per_year_unit(F.col("units"))).drop("units")
    dims = ("em", "country", "sector_59", "sector", "unit")
    long = unpivot_years(joined, dims, years)
    return long.withColumn("value", F.col("value") * F.lit(scale))


def sector_totals(raw: DataFrame, mapping: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Mt per year by gas, country (unmerged), unit and harmonized sector.

    Rows are summed wide (one sum per year column in a single aggregate) and
    only the sums are unpivoted, so the shuffle carries one row per group.
    """
    rows = raw.where(F.col("units").isNotNull()).withColumnRenamed("sector", "sector_59")
    joined = rows.join(sector_pairs(mapping), "sector_59")
    joined = joined.withColumn("unit", per_year_unit(F.col("units")))
    keys = ["em", "country", "unit", "sector"]
    cols, wanted = selected_years(raw, KEY_COLUMNS, years)
    sums = joined.groupBy(*keys).agg(
        F.expr(year_array_sql(cols, wanted, f"sum({{c}} * {KT_TO_MT})")).alias("_sums"))
    return explode_year_array(sums, keys, wanted, "_sums", "coalesce(_v, 0.0)")


def release_series(raw: DataFrame, mapping: DataFrame, years: Iterable[int] | None = None,
                   merges: dict[str, Sequence[str]] = presets.COUNTRY_MERGES,
                   units: dict[str, str] = presets.INVENTORY_UNITS, with_world: bool = True) -> tuple[DataFrame, list[int]]:
    """The national release with one row per series, and the years its arrays stand for.

    Returns ``gas, country, sector, unit, values``. Plan: drop NULL units -> broadcast
    join to the mapping pairs -> relabel merged countries -> one aggregate with one sum
    per year column (with World as a second grouping set) -> kt to Mt. Values of all rows
    of a key add up; a year with no value gives 0. ``years`` limits the scan to some year
    columns; ``with_world=False`` leaves out the World rows (and their grouping set).
    """
    rows = raw.where(F.col("units").isNotNull()).withColumnRenamed("sector", "sector_59")
    joined = rows.join(sector_pairs(mapping), "sector_59")
    joined = joined.withColumn("country", no_world(relabel(F.col("country"), invert_groups(merges))))
    cols, wanted = selected_years(raw, KEY_COLUMNS, years)
    keys = ["em", "sector", "country"]
    sums_sql = year_array_sql(cols, wanted, "sum({c})")
    if with_world:
        return series_with_world(joined, sums_sql, units), wanted
    return _series_in_mt(joined.groupBy(*keys).agg(F.expr(sums_sql).alias("_sums")), units), wanted


def series_with_world(rows: DataFrame, sums_sql: str, units: dict[str, str] = presets.INVENTORY_UNITS) -> DataFrame:
    """Rows with ``em, sector, country`` added up by ``sums_sql`` (an array of kt sums), World included, as in ``release_series``."""
    keys = ["em", "sector", "country"]
    sums = rows.groupingSets([keys, ["em", "sector"]], *keys).agg(
        F.expr(sums_sql).alias("_sums"), F.grouping("country").alias("_world"))
    return _series_in_mt(sums.withColumn("country", F.when(F.col("_world") == 1, F.lit(presets.WORLD))
                                         .otherwise(F.col("country"))), units)


def _series_in_mt(sums: DataFrame, units: dict[str, str]) -> DataFrame:
    return sums.select(
        F.col("em").alias("gas"), "country", "sector", lookup(F.col("em"), units).alias("unit"),
        F.expr(f"transform(_sums, v -> coalesce(v, 0.0) * {KT_TO_MT})").alias("values"))


def release(raw: DataFrame, mapping: DataFrame, years: Iterable[int] | None = None,
            merges: dict[str, Sequence[str]] = presets.COUNTRY_MERGES,
            units: dict[str, str] = presets.INVENTORY_UNITS, with_world: bool = True) -> DataFrame:
    """``release_series`` in long form: ``gas, country, sector, unit, year, value``."""
    series, wanted = release_series(raw, mapping, years, merges, units, with_world)
    return explode_year_array(series, ["gas", "country", "sector", "unit"], wanted, "values")


def world_totals(raw: DataFrame, mapping: DataFrame, years: Iterable[int] | None = None,
                 units: dict[str, str] = presets.INVENTORY_UNITS) -> DataFrame:
    """World rows of the release: ``gas, sector, unit, year, value``.

    Country merges do not change a World sum, so the country level is
    skipped and the rows are summed per gas and sector directly.
    """
    rows = raw.where(F.col("units").isNotNull()).withColumnRenamed("sector", "sector_59")
    joined = rows.join(sector_pairs(mapping), "sector_59")
    cols, wanted = selected_years(raw, KEY_COLUMNS, years)
    sums = joined.groupBy("em", "sector").agg(F.expr(year_array_sql(cols, wanted, "sum({c})")).alias("_sums"))
    long = explode_year_array(sums, ["em", "sector"], wanted, "_sums", f"coalesce(_v, 0.0) * {KT_TO_MT}")
    return long.select(F.col("em").alias("gas"), "sector", lookup(F.col("em"), units).alias("unit"),
                       "year", "value")


def country_totals(raw: DataFrame, mapping: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Release country rows (World excluded) summed over sectors: ``gas, country, year, value``."""
    rel = release(raw, mapping, years, with_world=False)
    return rel.groupBy("gas", "country", "year").agg(summed("value"))


def cells_array(raw: DataFrame) -> str:
    """SQL for an array of a row's year cells in year order."""
    cols = year_columns(raw)
    return "array(" + ", ".join(f"`{cols[y]}`" for y in sorted(cols)) + ")"


def _one_year(raw: DataFrame) -> list[int]:
    return [min(year_columns(raw))]


# ---------------------------------------------------------------------------
# Queries


def national_inventory_release(spark: SparkSession, folder: str) -> DataFrame:
    """Annual national emissions in Mt/yr by gas, country and harmonized sector, with World."""
    raw, mapping = load_inventory(spark, folder)
    return release(raw, mapping)


def inventory_long_series(spark: SparkSession, folder: str) -> DataFrame:
    """Wide inventory rows as long rows, 123 per input row, nothing summed or dropped."""
    raw = read_table(spark, folder, INVENTORY_RAW)
    return long_series(raw).select("em", "country", "sector", "units", "year", "value")


def inventory_mapped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows on harmonized sectors in Mt/yr, before summing."""
    raw, mapping = load_inventory(spark, folder)
    return mapped_rows(raw, mapping)


def inventory_sector_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Mt/yr by gas, country, unit and harmonized sector, before merges and World."""
    raw, mapping = load_inventory(spark, folder)
    return sector_totals(raw, mapping)


def inventory_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """National totals in Mt/yr by gas and country over all harmonized sectors."""
    raw, mapping = load_inventory(spark, folder)
    return country_totals(raw, mapping)


def inventory_world_totals(spark: SparkSession, folder: str) -> DataFrame:
    """World emissions in Mt/yr by gas and harmonized sector."""
    raw, mapping = load_inventory(spark, folder)
    return world_totals(raw, mapping)


def inventory_global_gas_totals(spark: SparkSession, folder: str) -> DataFrame:
    """World total per gas and year over all harmonized sectors."""
    raw, mapping = load_inventory(spark, folder)
    return world_totals(raw, mapping).groupBy("gas", "year").agg(summed("value"))


def inventory_top_emitters(spark: SparkSession, folder: str, year: int = presets.INVENTORY_LAST_YEAR,
                           k: int = 10) -> DataFrame:
    """The ``k`` largest emitting countries per gas in ``year`` (World excluded)."""
    raw, mapping = load_inventory(spark, folder)
    totals = country_totals(raw, mapping, [year]).where(F.col("year") == year)
    return top_k(totals, ["gas"], "value", ["country"], k).select("gas", "rank", "country", "value")


def inventory_total_quantiles(spark: SparkSession, folder: str,
                              year: int = presets.INVENTORY_LAST_YEAR) -> DataFrame:
    """Approximate median, 90th and 99th percentile of national totals per gas."""
    raw, mapping = load_inventory(spark, folder)
    totals = country_totals(raw, mapping, [year]).where(F.col("year") == year)
    return approx_quantiles(totals, ["gas"], "value")


def inventory_country_sector_shares(spark: SparkSession, folder: str,
                                    year: int = presets.INVENTORY_LAST_YEAR) -> DataFrame:
    """Share of each harmonized sector in a country's total per gas in ``year``."""
    raw, mapping = load_inventory(spark, folder)
    rel = release(raw, mapping, [year], with_world=False).where(F.col("year") == year)
    total = F.sum("value").over(Window.partitionBy("gas", "country"))
    return rel.select("gas", "country", "sector", F.try_divide(F.col("value"), total).alias("share"))


def inventory_sector_trends(spark: SparkSession, folder: str, start: int = 2000,
                            end: int = presets.INVENTORY_LAST_YEAR) -> DataFrame:
    """World change per gas and harmonized sector between ``start`` and ``end``."""
    raw, mapping = load_inventory(spark, folder)
    world = world_totals(raw, mapping, [start, end])
    out = world.groupBy("gas", "sector").agg(
        F.max(F.when(F.col("year") == start, F.col("value"))).alias(f"v{start}"),
        F.max(F.when(F.col("year") == end, F.col("value"))).alias(f"v{end}"))
    return out.withColumn("ratio", F.try_divide(F.col(f"v{end}"), F.col(f"v{start}")))


def inventory_dimension_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each release dimension with its sorted labels and their count.

    Labels do not depend on the year (every key has every year), so one
    year column is enough to find them.
    """
    raw, mapping = load_inventory(spark, folder)
    rel = release(raw, mapping, _one_year(raw))
    return describe_dims(rel, ["gas", "country", "sector", "unit"])


def inventory_missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and zero year cells per gas and year over all inventory rows."""
    raw = read_table(spark, folder, INVENTORY_RAW)
    cols, wanted = selected_years(raw, KEY_COLUMNS)
    per_gas = raw.groupBy("em").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.expr(year_array_sql(cols, wanted, "count_if({c} IS NULL)")).alias("_missing"),
        F.expr(year_array_sql(cols, wanted, "count_if({c} = 0)")).alias("_zero"))
    labels = ", ".join(str(y) for y in wanted)
    cells = per_gas.selectExpr(
        "em", "n_rows", f"inline(arrays_zip(array({labels}), _missing, _zero)) AS (year, n_missing, n_zero)")
    return cells.select("em", "year", "n_rows", "n_missing", "n_zero")


def inventory_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered on several rows, and how many of those rows are exact copies.

    Rows are compared on every column (NULL equals NULL, NaN equals NaN, as
    Spark's grouping does). Two aggregations: per distinct row, then per key.
    """
    raw = read_table(spark, folder, INVENTORY_RAW)
    per_row = raw.groupBy("em", "country", "sector", "units", F.expr(cells_array(raw)).alias("_cells")).count()
    per_key = per_row.groupBy("em", "country", "sector").agg(
        F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"))
    return (per_key.where(F.col("n_rows") >= 2)
            .select("em", "country", "sector", "n_rows", (F.col("n_rows") - F.col("_distinct")).alias("n_copies")))


def inventory_reporting_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last year with a non-zero value per gas and country (as written).

    One aggregate per (gas, country) flags, for each year column, whether
    any row reports a non-zero value; the flagged years give the span.
    """
    raw = read_table(spark, folder, INVENTORY_RAW)
    cols, wanted = selected_years(raw, KEY_COLUMNS)
    flags = raw.groupBy("em", "country").agg(
        F.expr(year_array_sql(cols, wanted, "coalesce(bool_or({c} != 0), false)")).alias("_flags"))
    labels = ", ".join(str(y) for y in wanted)
    years = flags.selectExpr(
        "em", "country",
        f"filter(zip_with(array({labels}), _flags, (y, f) -> IF(f, y, NULL)), y -> y IS NOT NULL) AS _years")
    return years.where(F.size("_years") > 0).selectExpr(
        "em", "country", "array_min(_years) AS first_year", "array_max(_years) AS last_year",
        "CAST(size(_years) AS INT) AS n_years")


def inventory_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows the release cannot place, with the reason; repeats kept."""
    raw, mapping = load_inventory(spark, folder)
    return bad_rows(raw, mapping)


def bad_rows(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    n_values = F.expr(f"CAST(size(filter({cells_array(raw)}, x -> x IS NOT NULL AND NOT isnan(x))) AS INT)")
    sources = sector_pairs(mapping).select(F.col("sector_59").alias("sector")).distinct()
    null_units = raw.where(F.col("units").isNull()).withColumn("reason", F.lit("null_units"))
    unmapped = (raw.where(F.col("units").isNotNull()).join(sources, "sector", "left_anti")
                .withColumn("reason", F.lit("unmapped_sector")))
    return null_units.unionByName(unmapped).select(
        "em", "country", "sector", "units", "reason", n_values.alias("n_values"))


def sector_map_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The sector sheet as distinct (source sector, harmonized sector) pairs."""
    return sector_pairs(read_table(spark, folder, SECTOR_MAPPING))


def sector_map_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Source sectors mapped to two or more harmonized sectors (counted twice)."""
    pairs = sector_pairs(read_table(spark, folder, SECTOR_MAPPING))
    grouped = pairs.groupBy("sector_59").agg(F.array_sort(F.collect_set("sector")).alias("targets"))
    return (grouped.select("sector_59", F.size("targets").cast("int").alias("n_targets"), "targets")
            .where(F.col("n_targets") >= 2))


def sector_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Data sectors with no mapping, and mapping pairs no data uses.

    Equal to a full outer join of all inventory rows with the pairs, keeping
    joined rows with any NULL key. The inventory side is first reduced to
    one row per sector (whether any of its rows lacks em, country or units),
    so the outer join runs on two small tables.
    """
    return mapping_audit(*load_inventory(spark, folder))


def mapping_audit(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    data = raw.groupBy("sector").agg(
        F.bool_or(F.col("em").isNull() | F.col("country").isNull() | F.col("units").isNull()).alias("has_null"))
    pairs = sector_pairs(mapping)
    joined = data.join(pairs, data["sector"] == pairs["sector_59"], "full")
    keep = pairs["sector_59"].isNull() | data["sector"].isNull() | F.col("has_null")
    return joined.where(keep).select(
        F.coalesce(data["sector"], pairs["sector_59"]).alias("sector_59"),
        pairs["sector"].alias("sector")).distinct()


def inventory_unit_audit(spark: SparkSession, folder: str,
                         wanted: dict[str, str] = presets.INVENTORY_UNITS) -> DataFrame:
    """(gas, unit) pairs of the converted inventory against the wanted units.

    The data pairs do not depend on the year, so they come from the mapped
    rows without unpivoting.
    """
    return unit_audit(*load_inventory(spark, folder), wanted)


def unit_audit(raw: DataFrame, mapping: DataFrame, wanted: dict[str, str] = presets.INVENTORY_UNITS) -> DataFrame:
    sources = sector_pairs(mapping).select(F.col("sector_59").alias("sector")).distinct()
    data = (raw.where(F.col("units").isNotNull()).join(sources, "sector", "left_semi")
            .select("em", per_year_unit(F.col("units")).alias("unit")))
    want = raw.sparkSession.createDataFrame(sorted(wanted.items()), "em string, unit string")
    return label_diff(data, want, ["em", "unit"], ("data", "wanted"))

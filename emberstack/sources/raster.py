"""Gridded fire files, grid template and country mask stored as array rows.

A raster is stored one row per dataset and grid row: ``values`` holds one
element per grid column. These readers turn array rows into long cell rows
(``row_idx``, ``col_idx``, ``value``) and keep everything else lazy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack import presets
from emberstack.runtime import fail_if_sql, hadoop_fs


# ---------------------------------------------------------------------------
# File catalogue


def _stem(name: str) -> str:
    return re.sub(r"\.[^.]*$", "", name)


@dataclass(frozen=True)
class FireFile:
    file_name: str
    year: int
    beta: bool
    release: str
    months: tuple[int, ...]


@dataclass
class FireCatalog:
    """The file names and dataset names of a fire table (no raster values).

    Only this listing reaches the driver: one entry per file and dataset.
    """

    files: list[FireFile] = field(default_factory=list)

    @property
    def years(self) -> list[int]:
        return sorted({f.year for f in self.files})

    def repeated_years(self) -> dict[int, list[str]]:
        by_year: dict[int, list[str]] = {}
        for f in self.files:
            by_year.setdefault(f.year, []).append(f.file_name)
        return {y: sorted(n) for y, n in by_year.items() if len(n) > 1}

    def require_unique_years(self) -> "FireCatalog":
        repeated = self.repeated_years()
        if repeated:
            raise ValueError(f"several fire files give the same year: {repeated}")
        return self

    def release_by_year(self) -> dict[int, str]:
        return {f.year: f.release for f in self.files}

    def year_months(self) -> list[tuple[int, int]]:
        return sorted({(f.year, m) for f in self.files for m in f.months})

    def first_file_name(self) -> str:
        return min(f.file_name for f in self.files)


def fire_catalog(fire: DataFrame, var: str = presets.DRY_MATTER) -> FireCatalog:
    """List the files of a fire table with their year, beta flag and months of ``var``."""
    listing = fire.select("file_name", "dataset").distinct().collect()
    months: dict[str, set[int]] = {}
    total = re.compile(presets.TOTAL_PATTERN)
    for row in listing:
        months.setdefault(row.file_name, set())
        m = total.match(row.dataset)
        if m and m.group(2) == var:
            months[row.file_name].add(int(m.group(1)))
    files = []
    for name, ms in sorted(months.items()):
        stem = _stem(name)
        parts = stem.split("_")
        if len(parts) < 2 or not parts[1].isdigit():
            raise ValueError(f"fire file name {name!r} carries no year")
        files.append(FireFile(name, int(parts[1]), stem.endswith("_beta"), name.split("_")[0],
                              tuple(sorted(ms))))
    return FireCatalog(files)


# ---------------------------------------------------------------------------
# Datasets

YEAR_SQL = "CAST(split_part(regexp_replace(file_name, '\\\\.[^.]*$', ''), '_', 2) AS INT)"


def _rx(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def scan_fire_files(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly fire files in ``folder``, exported to Parquet as array rows: ``file_name, dataset, row_idx, values``.

    A yearly file is one Parquet file or a folder of part files. Its name, from which the
    year is taken, is that of the entry in ``folder`` that a row was read from; an ending
    ``.parquet`` counts as the extension unless the name has another one before it.
    """
    fs, path = hadoop_fs(spark, folder)
    depth = len(fs.makeQualified(path).toUri().getPath().rstrip("/").split("/"))
    inside = "regexp_replace(_metadata.file_path, '^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?', '')"
    entry = f"url_decode(replace(split({inside}, '/')[{depth}], '+', '%2B'))"
    bare = f"regexp_replace({entry}, '[.]parquet$', '')"
    name = f"IF({bare} RLIKE '[.][A-Za-z][A-Za-z0-9]*$', {bare}, concat({bare}, '.parquet'))"
    rows = spark.read.option("recursiveFileLookup", True).parquet(folder)
    return rows.selectExpr(f"{name} AS file_name", "dataset", "row_idx", "values")


def total_rows(fire: DataFrame, var: str | None = presets.DRY_MATTER) -> DataFrame:
    """Rows of ``emissions/MM/<var>``: ``year, month, var, row_idx, values``."""
    pat = _rx(presets.TOTAL_PATTERN)
    rows = fire.where(f"dataset RLIKE {pat}")
    if var is not None:
        rows = rows.where(f"regexp_extract(dataset, {pat}, 2) = '{var}'")
    return rows.selectExpr(
        f"{YEAR_SQL} AS year", f"CAST(regexp_extract(dataset, {pat}, 1) AS INT) AS month",
        f"regexp_extract(dataset, {pat}, 2) AS var", "row_idx", "values")


def share_rows(fire: DataFrame, var: str | None = presets.DRY_MATTER) -> DataFrame:
    """Rows of ``emissions/MM/partitioning/<var>_<T>``: ``year, month, var, fire_type, row_idx, values``."""
    pat = _rx(presets.SHARE_PATTERN)
    rows = fire.where(f"dataset RLIKE {pat}")
    if var is not None:
        rows = rows.where(f"regexp_extract(dataset, {pat}, 2) = '{var}'")
    return rows.selectExpr(
        f"{YEAR_SQL} AS year", f"CAST(regexp_extract(dataset, {pat}, 1) AS INT) AS month",
        f"regexp_extract(dataset, {pat}, 2) AS var", f"regexp_extract(dataset, {pat}, 3) AS fire_type",
        "row_idx", "values")


def total_and_share_rows(fire: DataFrame, var: str = presets.DRY_MATTER) -> DataFrame:
    """Totals and shares of ``var`` from one scan: ``year, month, fire_type, row_idx, values``; a total has no fire type."""
    total, share = _rx(presets.TOTAL_PATTERN), _rx(presets.SHARE_PATTERN)
    return (fire.where("dataset LIKE 'emissions/%'")
            .where(f"regexp_extract(dataset, {total}, 2) = '{var}' OR regexp_extract(dataset, {share}, 2) = '{var}'")
            .selectExpr(f"{YEAR_SQL} AS year", "CAST(split_part(dataset, '/', 2) AS INT) AS month",
                        f"nullif(regexp_extract(dataset, {share}, 3), '') AS fire_type", "row_idx", "values"))


def explode_values(df: DataFrame, value_name: str = "value", keep_zero: bool = False,
                   index_name: str = "col_idx", keys: list[str] | None = None) -> DataFrame:
    """One row per element of ``values``: its 0-based position and value as double.

    Zero elements are dropped unless ``keep_zero``; NaN elements are kept.
    ``keys`` names the other columns to keep (all of them by default).
    """
    others = [f"`{c}`" for c in (keys if keys is not None else df.columns) if c != "values"]
    cells = df.selectExpr(*others, "posexplode(values) AS (_pos, _val)")
    if not keep_zero:
        cells = cells.where("_val != 0")
    return cells.selectExpr(*others, f"CAST(_pos AS INT) AS {index_name}", f"CAST(_val AS DOUBLE) AS {value_name}")


def raster_cells(fire: DataFrame) -> DataFrame:
    """Long cell rows of every total and share dataset, non-zero elements only.

    ``kind`` is ``total`` (fire type NULL) or ``share``; NaN becomes NULL.
    """
    totals = total_rows(fire, var=None).selectExpr(
        "year", "month", "var", "'total' AS kind", "CAST(NULL AS STRING) AS fire_type", "row_idx", "values")
    shares = share_rows(fire, var=None).selectExpr(
        "year", "month", "var", "'share' AS kind", "fire_type", "row_idx", "values")
    cells = explode_values(totals.unionByName(shares),
                           keys=["year", "month", "var", "kind", "fire_type", "row_idx"])
    return cells.selectExpr(
        "year", "month", "make_date(year, month, 1) AS time", "var", "kind", "fire_type", "row_idx", "col_idx",
        "nanvl(value, CAST(NULL AS DOUBLE)) AS value")


# Dry matter of one grid row and fire type from the arrays ``total`` and ``share``; missing cells count 0.
PRODUCT_SQL = "zip_with(total, share, (t, s) -> nanvl(CAST(t AS DOUBLE) * CAST(s AS DOUBLE), 0D))"


def dry_matter_cells(fire: DataFrame, var: str = presets.DRY_MATTER) -> DataFrame:
    """Monthly dry matter per fire type and source cell: total x fire-type share.

    The total row and the share rows of one file, month and grid row are read
    in one scan, gathered as arrays and multiplied element by element before
    exploding, so one row per grid row is moved rather than one per cell. Shares are
    used as given. A total row without any share rows fails the job. Returns ``year, month, fire_type, row_idx, col_idx, dm`` where dm != 0.
    """
    keys = ["year", "month", "row_idx"]
    grouped = total_and_share_rows(fire, var).groupBy(*keys).agg(
        F.expr("first(IF(fire_type IS NULL, values, NULL), true) AS total"),
        F.expr("collect_list(IF(fire_type IS NULL, NULL, named_struct('fire_type', fire_type, 'share', values))) AS shares"))
    checked = fail_if_sql("total IS NOT NULL AND size(shares) = 0", f"a month has {var} totals but no fire-type shares", "shares")
    paired = grouped.selectExpr(*keys, "total", f"inline({checked})").where("total IS NOT NULL")
    rows = paired.selectExpr(*keys, "fire_type", f"{PRODUCT_SQL} AS values")
    return explode_values(rows, "dm", keys=[*keys, "fire_type"]).select(
        "year", "month", "fire_type", "row_idx", "col_idx", "dm")


def annual_dry_matter_rows(fire: DataFrame, var: str = presets.DRY_MATTER) -> DataFrame:
    """Annual dry matter per fire type and grid row, summed over the months of each file year.

    The total and share rows of one file and grid row (at most 12 months x
    7 datasets, whatever the data volume) are gathered by one shuffle on
    ``(year, row_idx)``; each month's total is multiplied by its shares and
    the months are added element by element inside that group, so the
    monthly cells are never shuffled. A month with a total but no shares
    fails the job. Returns ``year, row_idx, fire_type, dm`` with one value per grid column.
    """
    grouped = (total_and_share_rows(fire, var).groupBy("year", "row_idx")
               .agg(F.expr("collect_list(named_struct('month', month, 'key', fire_type, 'v', values)) AS items")))
    parts = grouped.selectExpr(
        "year", "row_idx",
        "filter(items, i -> i.key IS NULL) AS dms", "filter(items, i -> i.key IS NOT NULL) AS shs")
    unpaired = "exists(dms, d -> NOT exists(shs, s -> s.month = d.month))"
    check = fail_if_sql(unpaired, f"a month has {var} totals but no fire-type shares", "shs")
    products = (
        "transform(shs, s -> named_struct('t', s.key, 'p', zip_with("
        "try_element_at(map_from_entries(transform(dms, d -> struct(d.month, d.v))), s.month), s.v,"
        " (a, b) -> nanvl(CAST(a AS DOUBLE) * CAST(b AS DOUBLE), 0D))))")
    add = "IF(p.p IS NULL, acc, IF(acc IS NULL, p.p, zip_with(acc, p.p, (x, y) -> x + y)))"
    annual = (
        f"transform(array_distinct(transform(shs, s -> s.key)), t -> named_struct('fire_type', t, 'dm',"
        f" aggregate(filter(products, p -> p.t = t), CAST(NULL AS ARRAY<DOUBLE>), (acc, p) -> {add})))")
    return (parts.selectExpr("year", "row_idx", "dms", f"{check} AS shs")
            .selectExpr("year", "row_idx", f"{products} AS products", "shs")
            .selectExpr("year", "row_idx", f"inline({annual})"))


def annual_dry_matter_cells(fire: DataFrame, var: str = presets.DRY_MATTER) -> DataFrame:
    """``annual_dry_matter_rows`` by source cell: ``year, fire_type, row_idx, col_idx, dm`` where dm != 0."""
    cells = annual_dry_matter_rows(fire, var).selectExpr("year", "fire_type", "row_idx", "posexplode(dm) AS (_pos, _val)").where("_val != 0")
    return cells.selectExpr("year", "fire_type", "row_idx", "CAST(_pos AS INT) AS col_idx", "_val AS dm")


def annual_carbon_cells(fire: DataFrame, carbon_per_kg: dict[str, float], carbon: str = presets.CARBON,
                        var: str = presets.DRY_MATTER) -> DataFrame:
    """Annual carbon per source cell in g per m2: as stored, and as dry matter times the carbon factor of its fire type.

    All rows of one file and grid row are gathered by one shuffle, as in
    ``annual_dry_matter_cells``, and both variables are added up over the months there.
    Missing cells add nothing. Returns ``year, row_idx, col_idx, stored, derived`` where either is not 0.
    """
    total, share = _rx(presets.TOTAL_PATTERN), _rx(presets.SHARE_PATTERN)
    rows = (fire.where("dataset LIKE 'emissions/%'")
            .selectExpr(f"{YEAR_SQL} AS year", "CAST(split_part(dataset, '/', 2) AS INT) AS month",
                        f"regexp_extract(dataset, {total}, 2) AS total", f"regexp_extract(dataset, {share}, 2) AS share",
                        f"regexp_extract(dataset, {share}, 3) AS fire_type", "row_idx", "values")
            .where(f"total IN ('{carbon}', '{var}') OR share = '{var}'"))
    grouped = rows.groupBy("year", "row_idx").agg(
        F.expr("collect_list(named_struct('month', month, 'total', total, 'key', fire_type, 'v', values)) AS items"))
    parts = grouped.selectExpr(
        "year", "row_idx", f"filter(items, i -> i.total = '{carbon}') AS carbons",
        f"map_from_entries(transform(filter(items, i -> i.total = '{var}'), i -> struct(i.month, i.v))) AS dms",
        "filter(items, i -> i.total = '') AS shs")
    unpaired = "exists(map_keys(dms), m -> NOT exists(shs, s -> s.month = m))"
    checked = fail_if_sql(unpaired, f"a month has {var} totals but no fire-type shares", "shs")
    factors = "map(" + ", ".join(f"'{t}', {float(f)!r}D" for t, f in carbon_per_kg.items()) + ")"
    stored = "transform(carbons, c -> transform(c.v, x -> nanvl(CAST(x AS DOUBLE), 0D)))"
    derived = (f"transform({checked}, s -> zip_with(try_element_at(dms, s.month), s.v,"
               f" (a, b) -> nanvl(CAST(a AS DOUBLE) * CAST(b AS DOUBLE), 0D) * element_at({factors}, s.key)))")
    added = "aggregate({}, CAST(array() AS ARRAY<DOUBLE>), (sum, v) -> zip_with(sum, v, (x, y) -> coalesce(x, 0D) + coalesce(y, 0D)))"
    sums = (parts.selectExpr("year", "row_idx", f"{stored} AS stored", f"{derived} AS derived")
            .selectExpr("year", "row_idx", f"{added.format('stored')} AS stored", f"{added.format('derived')} AS derived"))
    cells = sums.selectExpr("year", "row_idx", "posexplode(arrays_zip(stored, derived)) AS (_pos, _c)").selectExpr(
        "year", "row_idx", "CAST(_pos AS INT) AS col_idx", "coalesce(_c.stored, 0D) AS stored", "coalesce(_c.derived, 0D) AS derived")
    return cells.where("stored != 0 OR derived != 0")


# ---------------------------------------------------------------------------
# Axes, areas and masks


def _agreed(value: str, what: str) -> str:
    return fail_if_sql(f"min({value}) != max({value})", f"{what} differ between files or rows", f"min({value})")


def source_axes(fire: DataFrame) -> DataFrame:
    """Source grid axes: latitude per grid row, longitude per grid column.

    Latitude is element 0 of each ``lat`` row; longitude is each element of
    the ``lon`` rows. All files and rows must agree. ``axis, idx, coord``.
    """
    lat = (fire.where(f"dataset = '{presets.DATASET_LAT}'")
           .selectExpr("row_idx AS idx", "CAST(values[0] AS DOUBLE) AS coord")
           .groupBy("idx").agg(F.expr(_agreed("coord", "latitudes")).alias("coord"))
           .selectExpr("'lat' AS axis", "idx", "coord"))
    lon = (fire.where(f"dataset = '{presets.DATASET_LON}'")
           .selectExpr("posexplode(values) AS (idx, coord)")
           .groupBy("idx").agg(F.expr(_agreed("CAST(coord AS DOUBLE)", "longitudes")).alias("coord"))
           .selectExpr("'lon' AS axis", "CAST(idx AS INT) AS idx", "coord"))
    return lat.unionByName(lon)


def target_axes(template: DataFrame) -> DataFrame:
    """Target grid axes from the template: ``lat`` rows and the ``lon`` row."""
    lat = (template.where(f"dataset = '{presets.DATASET_LAT}'")
           .selectExpr("'lat' AS axis", "row_idx AS idx", "CAST(values[0] AS DOUBLE) AS coord"))
    lon = (template.where(f"dataset = '{presets.DATASET_LON}'")
           .selectExpr("posexplode(values) AS (idx, coord)")
           .selectExpr("'lon' AS axis", "CAST(idx AS INT) AS idx", "CAST(coord AS DOUBLE) AS coord"))
    return lat.unionByName(lon)


def axis(axes: DataFrame, name: str) -> DataFrame:
    return axes.where(f"axis = '{name}'").select("idx", "coord")


def cell_area_rows(fire: DataFrame) -> DataFrame:
    """Stored source cell areas of every file, one array per grid row: ``year, row_idx, areas``."""
    return fire.where(f"dataset = '{presets.DATASET_CELL_AREA}'").selectExpr(f"{YEAR_SQL} AS year", "row_idx", "values AS areas")


def source_cell_area(fire: DataFrame, first_file_name: str) -> DataFrame:
    """Stored source cell areas of one file: ``row_idx, col_idx, area_m2``."""
    rows = (fire.where(f"dataset = '{presets.DATASET_CELL_AREA}'")
            .where(F.col("file_name") == first_file_name).select("row_idx", "values"))
    return explode_values(rows, "area_m2", keep_zero=True, keys=["row_idx"])


def mask_weights(mask: DataFrame) -> DataFrame:
    """Sparse country weights on the target grid: ``country, lat_idx, lon_idx, weight``."""
    cells = mask.selectExpr("dataset AS country", "row_idx AS lat_idx", "posexplode(values) AS (lon_idx, weight)")
    return cells.where("weight != 0").selectExpr(
        "country", "lat_idx", "CAST(lon_idx AS INT) AS lon_idx", "CAST(weight AS DOUBLE) AS weight")


def mask_countries(mask: DataFrame) -> DataFrame:
    """Every country that has a mask layer, with or without weight."""
    return mask.selectExpr("dataset AS country").distinct()

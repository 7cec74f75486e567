"""Inventory inputs: per-gas files wide by year, turned into long rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberstack import presets
from emberstack.functions.labels import year_of_label
from emberstack.operators.dims import union_aligned

KEY_COLUMNS = ("em", "country", "sector", "units")


def year_columns(df: DataFrame, dims: Sequence[str] = KEY_COLUMNS,
                 prefix: str = presets.INVENTORY_YEAR_PREFIX) -> dict[int, str]:
    """Map year -> column name for every non-key column; a bad name is an error."""
    out: dict[int, str] = {}
    for name in df.columns:
        if name in dims:
            continue
        year = year_of_label(name, prefix)
        if year in out:
            raise ValueError(f"year {year} is given by two columns")
        out[year] = name
    return out


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_years(df: DataFrame, dims: Sequence[str] = KEY_COLUMNS,
                  years: Iterable[int] | None = None,
                  prefix: str = presets.INVENTORY_YEAR_PREFIX) -> DataFrame:
    """Wide rows -> one row per input row and year column: ``dims, year, value``.

    Columns are matched by name, never by position. NaN cells become NULL.
    ``years`` restricts the output to some year columns, so that the scan
    reads only those. The cells are gathered into one array per row and
    exploded with their position, which keeps the whole step in one
    generated projection however many year columns there are.
    """
    cols = year_columns(df, dims, prefix)
    wanted = sorted(cols) if years is None else [y for y in sorted(set(years)) if y in cols]
    cells = ", ".join(f"CAST({_quote(cols[y])} AS DOUBLE)" for y in wanted)
    labels = ", ".join(str(y) for y in wanted)
    keys = [_quote(d) for d in dims]
    exploded = df.selectExpr(*keys, f"posexplode(array({cells})) AS (_i, _v)")
    return exploded.selectExpr(
        *keys, f"element_at(array({labels}), _i + 1) AS year",
        "nanvl(_v, CAST(NULL AS DOUBLE)) AS value")


def read_wide_csv(spark: SparkSession, path: str, num_index: int = 4, prefix_len: int = 1) -> DataFrame:
    """One wide CSV file: the first ``num_index`` columns are text keys, the rest year columns named ``X<year>``.

    In the file they are labelled ``<prefix><year>``; ``prefix_len`` characters are dropped (0 for plain years).
    """
    header = spark.read.option("header", True).csv(path).columns
    keys, labels = header[:num_index], header[num_index:]
    schema = ", ".join([f"`{k}` string" for k in keys] + [f"`{c}` double" for c in labels])
    wide = (spark.read.option("header", True).option("enforceSchema", False)
            .schema(schema).csv(path))
    years = {}
    for label in labels:
        text = label[prefix_len:]
        if not text.isdigit():
            raise ValueError(f"year column {label!r} of {path} is not a year")
        years[int(text)] = label
    return wide.toDF(*keys, *[f"{presets.INVENTORY_YEAR_PREFIX}{y}" for y in years])


def scan_wide_csv(spark: SparkSession, path: str, num_index: int = 4, prefix_len: int = 1,
                  rename: dict[str, str] | None = None) -> DataFrame:
    """``read_wide_csv`` as long rows ``keys..., year, value``."""
    wide = read_wide_csv(spark, path, num_index, prefix_len)
    long = unpivot_years(wide, wide.columns[:num_index])
    return long.withColumnsRenamed(rename) if rename else long


# File name of one gas of a published inventory release: gas, then release label.
RELEASE_FILE_TEMPLATE = "{gas}_CEDS_emissions_by_country_sector_v{release}.csv"


def release_file_name(gas: str, release: str, template: str = RELEASE_FILE_TEMPLATE) -> str:
    return template.format(gas=gas, release=release)


def release_paths(folder: str, gases: Sequence[str], release: str, template: str = RELEASE_FILE_TEMPLATE) -> list[str]:
    return [f"{folder.rstrip('/')}/{release_file_name(g, release, template)}" for g in gases]


def read_release(spark: SparkSession, folder: str, gases: Sequence[str], release: str,
                 template: str = RELEASE_FILE_TEMPLATE) -> DataFrame:
    """Stack the per-gas inventory CSV files of one release, wide by year.

    Each file is read with its own header, so that a year missing from one file
    never shifts the values of another; it is NULL there. A missing file is an error.
    """
    return union_aligned([read_wide_csv(spark, path) for path in release_paths(folder, gases, release, template)])


def scan_release(spark: SparkSession, folder: str, gases: Sequence[str], release: str,
                 template: str = RELEASE_FILE_TEMPLATE) -> DataFrame:
    """The files of ``read_release`` as long rows, each with its own years only."""
    return union_aligned([scan_wide_csv(spark, path) for path in release_paths(folder, gases, release, template)])


def selected_years(df: DataFrame, dims: Sequence[str], years: Iterable[int] | None = None,
                   prefix: str = presets.INVENTORY_YEAR_PREFIX) -> tuple[dict[int, str], list[int]]:
    cols = year_columns(df, dims, prefix)
    wanted = sorted(cols) if years is None else [y for y in sorted(set(years)) if y in cols]
    return cols, wanted


def cell_sql(col: str) -> str:
    """SQL for one year cell as a double with NaN turned into NULL."""
    return f"nanvl(CAST({_quote(col)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def year_array_sql(cols: dict[int, str], wanted: Sequence[int], template: str) -> str:
    """SQL for ``array(template(cell) per wanted year)``; ``{c}`` in the template is the cell."""
    return "array(" + ", ".join(template.format(c=cell_sql(cols[y])) for y in wanted) + ")"


def explode_year_array(df: DataFrame, keys: Sequence[str], wanted: Sequence[int], array_col: str,
                       value_sql: str = "_v") -> DataFrame:
    """One row per key and year from an array column holding a value per wanted year."""
    labels = ", ".join(str(y) for y in wanted)
    qkeys = [_quote(k) for k in keys]
    exploded = df.selectExpr(*qkeys, f"posexplode({_quote(array_col)}) AS (_i, _v)")
    return exploded.selectExpr(*qkeys, f"element_at(array({labels}), _i + 1) AS year", f"{value_sql} AS value")

"""Wide outputs: one row per key, one column per year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstack.runtime import fail_if_sql


def pivot_years(long: DataFrame, dims: Sequence[str], years: Sequence[int], fill: float | None = None) -> DataFrame:
    """Long ``dims, year, value`` rows -> one row per key with a column for each of ``years``.

    A key with two values for one year fails the job. The check sits in the aggregate
    that gathers a key's years, so the input runs once.
    """
    cells = long.groupBy(*dims).agg(F.collect_list(F.struct("year", "value")).alias("_cells"))
    checked = fail_if_sql("size(_cells) != size(array_distinct(_cells.year))", "a key is given twice for one year", "_cells")
    by_year = cells.selectExpr(*[f"`{d}`" for d in dims], f"map_from_entries({checked}) AS _cells")
    default = "NULL" if fill is None else repr(float(fill))
    return by_year.selectExpr(*[f"`{d}`" for d in dims], *[f"coalesce(try_element_at(_cells, {y}), {default}) AS `{y}`" for y in years])


def spread_series(series: DataFrame, dims: Sequence[str], years: Sequence[int], values: str = "values") -> DataFrame:
    """Rows with an array of one value per year -> one row per key with a column for each year."""
    return series.selectExpr(*[f"`{d}`" for d in dims], *[f"`{values}`[{k}] AS `{y}`" for k, y in enumerate(years)])


def order_output(df: DataFrame, dims: Sequence[str], world_col: str | None = "country",
                 world: str = "World") -> DataFrame:
    """Sort by the key columns with World rows last (only at the sink)."""
    keys = list(dims)
    if world_col and world_col in df.columns:
        return df.orderBy((F.col(world_col) == world), *keys)
    return df.orderBy(*keys)


def write_wide_csv(wide: DataFrame, path: str, dims: Sequence[str], single_file: bool = False) -> None:
    """Write key columns and year columns in the order of the keys; missing values are empty. ``path`` must be new."""
    ordered = order_output(wide, dims)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)

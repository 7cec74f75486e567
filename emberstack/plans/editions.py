"""Comparison of two editions of the national inventory, before the newer one is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberstack.plans.inventory import load_inventory, release_series
from emberstack.sources import delivery
from emberstack.sources.inventory import KEY_COLUMNS, year_columns
from emberstack.sources.tables import DELIVERY_LINES, read_table

SERIES = ["gas", "country", "sector"]


def edition_changes(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame], tolerance: float = 1e-6) -> DataFrame:
    """Every release series of either edition, with what happened to it; editions are (inventory rows, sector mapping).

    Only years of both editions count, and only their columns are read. A year is
    revised if its values differ by more than ``tolerance`` times the larger one.
    Series are compared whole, as arrays of years, so one row per series is joined.
    Returns ``gas, country, sector, status`` (added, dropped, revised or same),
    ``old_total, new_total`` (Mt over the common years; NULL without the series) and
    ``first_year, last_year, max_change`` over the revised years.
    """
    common = sorted(set(year_columns(old[0], KEY_COLUMNS)) & set(year_columns(new[0], KEY_COLUMNS)))
    before, after = (release_series(raw, mapping, common)[0].selectExpr(*SERIES, f"values AS {name}")
                     for (raw, mapping), name in ((old, "old"), (new, "new")))
    years = "CAST(array(" + ", ".join(str(y) for y in common) + ") AS ARRAY<INT>)"
    change = "named_struct('year', y, 'change', abs(new[i] - old[i]), 'larger', greatest(abs(new[i]), abs(old[i])))"
    revised = f"filter(transform({years}, (y, i) -> {change}), c -> c.change > {tolerance!r} * c.larger)"
    total = "aggregate({0}, 0D, (sum, v) -> sum + v)"
    return (before.join(after, SERIES, "full")
            .selectExpr(*SERIES, "old IS NULL AS added", "new IS NULL AS dropped", f"{total.format('old')} AS old_total",
                        f"{total.format('new')} AS new_total", f"IF(old IS NULL OR new IS NULL, NULL, {revised}) AS revised")
            .selectExpr(*SERIES, "CASE WHEN added THEN 'added' WHEN dropped THEN 'dropped' WHEN size(revised) > 0 THEN 'revised' ELSE 'same' END AS status",
                        "old_total", "new_total", "array_min(revised.year) AS first_year", "array_max(revised.year) AS last_year",
                        "array_max(revised.change) AS max_change"))


def inventory_edition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which release series a new delivery adds, drops or revises against the edition in use."""
    lines = read_table(spark, folder, DELIVERY_LINES)
    files = delivery.delivered_files(lines)
    new = delivery.inventory_rows(lines, delivery.inventory_files(files)), delivery.sheet_rows(lines, files)
    return edition_changes(load_inventory(spark, folder), new)

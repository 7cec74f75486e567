"""Physical plans: no Python evaluation, lookups broadcast, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from emberstack.plans import fire, inventory


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    inventory.national_inventory_release, inventory.inventory_missing_cells, fire.dry_matter_by_fire_type,
    fire.regrid_annual_dm, fire.country_dry_matter, fire.fire_history_release,
])
def test_no_python_evaluation(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_release_broadcasts_the_sector_sheet(spark, sf_small):
    plan = _plan(inventory.national_inventory_release(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_year_subset_reads_only_that_column(spark, sf_small):
    raw, mapping = inventory.load_inventory(spark, sf_small)
    df = inventory.release(raw, mapping, [2022])
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "inventory_raw" in line and "FileScan" in line]
    assert scan and "X2022" in scan[0] and "X2021" not in scan[0]


def test_axis_filters_reach_the_scan(spark, sf_small):
    df = fire.source_grid_axes(spark, sf_small)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,lat)]" in plan

"""Fire queries against the brute-force NumPy computation on the small tables."""

from __future__ import annotations

import pandas as pd
import pytest

from emberstack.plans import fire
from tests import brute_fire
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def raw(sf_small):
    return {n: pd.read_parquet(f"{sf_small}/{n}.parquet")
            for n in ["fire_raster", "grid_template", "country_mask"]}


def test_dry_matter_by_fire_type(spark, sf_small, raw):
    monthly, _ = brute_fire.monthly_dm(raw["fire_raster"])
    rows = [(y, m, t, r, c, float(arr[r, c])) for (y, m, t), arr in monthly.items()
            for r in range(arr.shape[0]) for c in range(arr.shape[1]) if arr[r, c] != 0]
    expected = pd.DataFrame(rows, columns=["year", "month", "fire_type", "row_idx", "col_idx", "dm"])
    actual = fire.dry_matter_by_fire_type(spark, sf_small).toPandas()
    assert_same_rows(actual, expected)


def test_regrid_annual_dm(spark, sf_small, raw):
    monthly, _ = brute_fire.monthly_dm(raw["fire_raster"])
    expected = brute_fire.regrid(brute_fire.annual_dm(monthly), raw["fire_raster"], raw["grid_template"])
    actual = fire.regrid_annual_dm(spark, sf_small).toPandas()
    assert len(expected) > 0
    assert_same_rows(actual, expected)


def test_area_weighted_dm(spark, sf_small, raw):
    monthly, _ = brute_fire.monthly_dm(raw["fire_raster"])
    reg = brute_fire.regrid(brute_fire.annual_dm(monthly), raw["fire_raster"], raw["grid_template"])
    expected = brute_fire.area_weighted(reg, raw["grid_template"])
    actual = fire.area_weighted_dm(spark, sf_small).toPandas()
    assert_same_rows(actual, expected, rel=1e-9)


def test_country_dry_matter_fused_and_stepwise(spark, sf_small, raw):
    expected = brute_fire.country_dm(raw["fire_raster"], raw["grid_template"], raw["country_mask"])
    inputs = fire.FireInputs.read(spark, sf_small)
    assert_same_rows(fire.country_dm(inputs).toPandas(), expected, rel=1e-9, abs_tol=1e-6)
    assert_same_rows(fire.country_dm_stepwise(inputs).toPandas(), expected, rel=1e-9, abs_tol=1e-6)


def test_monthly_sums_to_annual(spark, sf_small):
    inputs = fire.FireInputs.read(spark, sf_small)
    monthly = fire.country_monthly_dm(inputs).groupBy("country", "fire_type", "year").sum("dm_kg").toPandas()
    annual = fire.country_dm(inputs).toPandas()
    merged = annual.merge(monthly, on=["country", "fire_type", "year"], how="left").fillna(0.0)
    assert ((merged.dm_kg - merged["sum(dm_kg)"]).abs() <= 1e-6 * merged.dm_kg.abs().max() + 1e-9).all()


def test_source_weights_law(spark, sf_small):
    """sum over source cells of weight x annual dm equals the country total."""
    inputs = fire.FireInputs.read(spark, sf_small)
    w = fire.source_weights(inputs.fire, inputs.template, inputs.mask)
    annual = fire.annual_dry_matter(fire.dry_matter(inputs.fire))
    via = (annual.join(w, ["row_idx", "col_idx"]).selectExpr("country", "fire_type", "year", "dm * weight AS v")
           .groupBy("country", "fire_type", "year").sum("v").toPandas())
    direct = fire.country_dm_stepwise(inputs).toPandas()
    merged = direct.merge(via, on=["country", "fire_type", "year"], how="left").fillna(0.0)
    assert ((merged.dm_kg - merged["sum(v)"]).abs() <= 1e-9 * merged.dm_kg.abs().max() + 1e-9).all()

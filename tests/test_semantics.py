"""Release rules on small inputs built here: missing values, mappings, merges, checks."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from emberstack.operators import aggregate, dims
from emberstack.plans import fire, inventory
from emberstack.sources.inventory import scan_release
from tests.helpers import assert_same_rows

MAP_SCHEMA = "sectors_59_2024 string, harmonization_sectors string, sectors_16_2021 string, sector_description string"
RAW_SCHEMA = "em string, country string, sector string, units string, X2000 double, X2001 double"


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def example(spark, scratch):
    nan = float("nan")
    raw = [
        ("CO2", "isr", "power", "ktCO2", 1000.0, 1100.0),
        ("CO2", "isr", "heat", "ktCO2", 500.0, None),
        ("CO2", "pse", "power", "kt CO2", 100.0, 200.0),
        ("CO2", "usa", "road", "ktCO2", 4000.0, 4200.0),
        ("CO2", "usa", "mystery", "ktCO2", 7.0, 7.0),
        ("CO2", "usa", "road ", "ktCO2", 9.0, 9.0),
        ("N2O", "usa", "road", "ktN2O", None, 30.0),
        ("BC", "usa", "road", "ktC", 2.0, nan),
        ("BC", "usa", "road", "ktC", 0.0, 4.0),
        ("BC", "usa", "road", None, 5.0, 5.0),
    ]
    mapping = [
        ("power", "Energy", "S01", "x"), ("power", "Energy", "S01", "x"), ("heat", "Energy", None, None),
        ("road", "Transport", None, None), ("landfill", "Waste", None, None), ("mystery", None, None, None),
        (None, None, None, None),
    ]
    _write(spark, scratch, "inventory_raw", raw, RAW_SCHEMA)
    _write(spark, scratch, "sector_mapping", mapping, MAP_SCHEMA)
    return scratch


def test_worked_release_example(spark, example):
    got = inventory.national_inventory_release(spark, example).toPandas()
    expected = pd.DataFrame([
        ("BC", "usa", "Transport", "Mt BC/yr", 2000, 0.002), ("BC", "usa", "Transport", "Mt BC/yr", 2001, 0.004),
        ("CO2", "isr_pse", "Energy", "Mt CO2/yr", 2000, 1.6), ("CO2", "isr_pse", "Energy", "Mt CO2/yr", 2001, 1.3),
        ("CO2", "usa", "Transport", "Mt CO2/yr", 2000, 4.0), ("CO2", "usa", "Transport", "Mt CO2/yr", 2001, 4.2),
        ("N2O", "usa", "Transport", None, 2000, 0.0), ("N2O", "usa", "Transport", None, 2001, 0.03),
        ("BC", "World", "Transport", "Mt BC/yr", 2000, 0.002), ("BC", "World", "Transport", "Mt BC/yr", 2001, 0.004),
        ("CO2", "World", "Energy", "Mt CO2/yr", 2000, 1.6), ("CO2", "World", "Energy", "Mt CO2/yr", 2001, 1.3),
        ("CO2", "World", "Transport", "Mt CO2/yr", 2000, 4.0), ("CO2", "World", "Transport", "Mt CO2/yr", 2001, 4.2),
        ("N2O", "World", "Transport", None, 2000, 0.0), ("N2O", "World", "Transport", None, 2001, 0.03),
    ], columns=["gas", "country", "sector", "unit", "year", "value"])
    assert_same_rows(got, expected, rel=1e-12, abs_tol=1e-15)


def test_unplaced_rows_are_quarantined_with_reason(spark, example):
    got = inventory.inventory_bad_rows(spark, example).toPandas()
    reasons = sorted(zip(got.sector, got.reason, got.n_values))
    assert reasons == [("mystery", "unmapped_sector", 2), ("road", "null_units", 2), ("road ", "unmapped_sector", 2)]


def test_two_targets_count_twice(spark, scratch):
    _write(spark, scratch, "inventory_raw", [("CO2", "usa", "a", "ktCO2", 10.0, 10.0)], RAW_SCHEMA)
    _write(spark, scratch, "sector_mapping", [("a", "One", None, None), ("a", "Two", None, None)], MAP_SCHEMA)
    totals = inventory.inventory_country_totals(spark, scratch).where("year = 2000").collect()
    assert [(r.country, r.value) for r in totals] == [("usa", pytest.approx(0.02))]
    conflicts = inventory.sector_map_conflicts(spark, scratch).collect()
    assert [(r.sector_59, r.n_targets, r.targets) for r in conflicts] == [("a", 2, ["One", "Two"])]


def test_world_already_present_fails(spark):
    df = spark.createDataFrame([("CO2", "World", "s", 2000, 1.0)], "em string, country string, sector string, year int, value double")
    with pytest.raises(PySparkException, match="World"):
        aggregate.sum_with_world(df, ["em", "sector", "year"]).collect()


def test_files_are_aligned_by_column_name(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    with open(f"{folder}/CO2_CEDS_emissions_by_country_sector_v1.csv", "w") as out:
        out.write("em,country,sector,units,X2000,X2001\nCO2,usa,road,ktCO2,1,2\n")
    with open(f"{folder}/N2O_CEDS_emissions_by_country_sector_v1.csv", "w") as out:
        out.write("em,country,sector,units,X2001\nN2O,usa,road,ktN2O,30\n")
    got = {(r.em, r.year): r.value for r in scan_release(spark, folder, ["CO2", "N2O"], "1").collect()}
    assert got == {("CO2", 2000): 1.0, ("CO2", 2001): 2.0, ("N2O", 2001): 30.0}


def test_bad_year_column_fails(spark, scratch):
    _write(spark, scratch, "inventory_raw", [("CO2", "usa", "a", "ktCO2", 1.0)],
           "em string, country string, sector string, units string, Y2000 double")
    _write(spark, scratch, "sector_mapping", [("a", "One", None, None)], MAP_SCHEMA)
    with pytest.raises(ValueError, match="digits"):
        inventory.inventory_long_series(spark, scratch)


def test_two_files_for_one_year_fail(spark, sf_small, scratch):
    rows = spark.read.parquet(f"{sf_small}/fire_raster.parquet")
    extra = rows.where("file_name = 'firedm4.1_2017_beta.hdf5'").selectExpr(
        "'firedm4.1_2017.hdf5' AS file_name", "dataset", "row_idx", "values")
    rows.unionByName(extra).write.parquet(f"{scratch}/fire_raster.parquet")
    with pytest.raises(ValueError, match="same year"):
        fire.dry_matter_by_fire_type(spark, scratch)


@pytest.mark.parametrize("query", [fire.dry_matter_by_fire_type, fire.monthly_to_annual_dm])
def test_month_without_shares_fails(spark, sf_small, scratch, query):
    rows = spark.read.parquet(f"{sf_small}/fire_raster.parquet")
    rows.where("NOT (file_name = 'firedm4.1_2001.hdf5' AND dataset LIKE 'emissions/03/partitioning/%')").write.parquet(
        f"{scratch}/fire_raster.parquet")
    with pytest.raises(PySparkException, match="no fire-type shares"):
        query(spark, scratch).collect()


def test_format_union_and_stack(spark):
    df = spark.createDataFrame([("CO2", "Forest"), ("BC", None)], "gas string, sector string")
    got = dims.format_dim(df, "variable", "E|{gas}|{sector}", drop=True).collect()
    assert [r.variable for r in got] == ["E|CO2|Forest", None] and got[0].asDict().keys() == {"variable"}
    a = spark.createDataFrame([(1, 2.0)], "k int, x double")
    b = spark.createDataFrame([(2,)], "k int")
    stacked = dims.stack_dim({"a": a, "b": b}, "part").orderBy("k").collect()
    assert [(r.k, r.x, r.part) for r in stacked] == [(1, 2.0, "a"), (2, None, "b")]

"""Operator laws on small frames: World sums, merges, pivots, units, labels, completion."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from emberstack.operators import aggregate, audit, dims, units
from emberstack.plans import combined, inventory
from emberstack.sources import sinks
from emberstack.sources.inventory import unpivot_years

SCHEMA = "em string, country string, sector string, year int, value double"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["s", "t"]),
                          st.integers(-1000, 1000)), min_size=1, max_size=12))
def test_world_is_sum_of_countries_and_merges_conserve_mass(spark, rows):
    df = spark.createDataFrame([("CO2", c, s, 2000, float(v)) for c, s, v in rows], SCHEMA)
    out = aggregate.sum_with_world(df, ["em", "sector", "year"]).toPandas()
    world = out[out.country == "World"].set_index("sector").value
    countries = out[out.country != "World"].groupby("sector").value.sum()
    assert world.sort_index().tolist() == pytest.approx(countries.sort_index().tolist())
    merged = aggregate.merge_labels(df, "country", {"ab": ["a", "b"]}, ["em", "country", "sector", "year"])
    assert merged.toPandas().value.sum() == pytest.approx(sum(v for _, _, v in rows))
    assert set(merged.toPandas().country) <= {"ab", "c"}


def test_add_world_and_sum_by_skip_missing(spark):
    df = spark.createDataFrame([("CO2", "a", "s", 2000, None), ("CO2", "b", "s", 2000, None),
                                ("CO2", None, "s", 2000, 5.0)], SCHEMA)
    summed = aggregate.sum_by(df, ["em", "country", "sector", "year"]).collect()
    assert sorted((r.country, r.value) for r in summed) == [("a", 0.0), ("b", 0.0)]
    with_world = aggregate.add_world(df.na.drop(subset=["country"]), ["em", "sector", "year"]).collect()
    assert [r.value for r in with_world if r.country == "World"] == [0.0]


def test_pivot_undoes_unpivot(spark):
    wide = spark.createDataFrame([("CO2", "a", "s", "ktCO2", 1.0, None), ("BC", "b", "t", None, float("nan"), 2.0)],
                                 "em string, country string, sector string, units string, X1990 double, X1991 double")
    long = unpivot_years(wide)
    back = sinks.pivot_years(long, ["em", "country", "sector", "units"], [1990, 1991]).orderBy("em").collect()
    assert [(r.em, r["1990"], r["1991"]) for r in back] == [("BC", None, 2.0), ("CO2", 1.0, None)]
    dup = long.unionByName(long)
    with pytest.raises(PySparkException, match="twice"):
        sinks.pivot_years(dup, ["em", "country", "sector", "units"], [1990, 1991]).collect()


def test_unit_conversion_round_trips_and_rejects_unknown(spark):
    df = spark.createDataFrame([("CO2", "kt CO2", 1500.0), ("N2O", None, 3.0)], "em string, unit string, value double")
    to_mt = units.convert_unit(df, lambda u: F.regexp_replace(u, "^kt", "Mt"))
    back = units.convert_unit(to_mt, lambda u: F.regexp_replace(u, "^Mt", "kt")).orderBy("em").collect()
    assert [(r.unit, r.value) for r in back] == [("kt CO2", pytest.approx(1500.0)), (None, 3.0)]
    assert to_mt.orderBy("em").first().value == pytest.approx(1.5)
    bad = spark.createDataFrame([("X", "ppm X", 1.0)], "em string, unit string, value double")
    with pytest.raises(PySparkException, match="incompatible"):
        units.convert_unit(bad, lambda u: F.lit("Mt X")).collect()
    relabeled = units.override_units(df, {"CO2": "Mt CO2/yr"}).orderBy("em").collect()
    assert [(r.unit, r.value) for r in relabeled] == [("Mt CO2/yr", 1500.0), (None, 3.0)]


def test_labels_split_require_describe_diff(spark):
    df = spark.createDataFrame([("DM_SAVA", 1.0), ("DM_AGRI", 2.0)], "var string, value double")
    split = dims.split_dim(df, "var", "_", ["var_name", "fire_type"]).orderBy("fire_type").collect()
    assert [(r.var_name, r.fire_type) for r in split] == [("DM", "AGRI"), ("DM", "SAVA")]
    with pytest.raises(PySparkException, match="missing"):
        dims.require_labels(df, "var", ["DM_SAVA", "DM_PEAT"]).collect()
    assert dims.require_labels(df, "var", ["DM_SAVA"]).count() == 1
    summary = {r.dim: (r.n_labels, r.labels) for r in audit.describe_dims(df, ["var"]).collect()}
    assert summary == {"var": (2, ["DM_AGRI", "DM_SAVA"])}
    other = spark.createDataFrame([("DM_SAVA", 0.0), ("DM_PEAT", 0.0)], "var string, value double")
    diff = sorted((r.var, r.side) for r in audit.label_diff(df, other, ["var"], ("mine", "theirs")).collect())
    assert diff == [("DM_AGRI", "mine"), ("DM_PEAT", "theirs")]


def test_complete_fills_missing_keys(spark):
    df = spark.createDataFrame([("a", 2000, 1.0)], "country string, year int, value double")
    domain = spark.createDataFrame([("a", 2000), ("a", 2001), ("b", 2000)], "country string, year int")
    got = sorted(tuple(r) for r in aggregate.complete(df, domain, ["country", "year"]).collect())
    assert got == [("a", 2000, 1.0), ("a", 2001, 0.0), ("b", 2000, 0.0)]


def test_combined_release_keeps_sources_apart(spark, sf_small):
    out = combined.combined_history_release(spark, sf_small)
    rows = out.toPandas()
    assert set(rows.source) == {"inventory", "open_fire"}
    inv = inventory.national_inventory_release(spark, sf_small).count()
    assert (rows.source == "inventory").sum() == inv
    fire_gases = set(rows[rows.source == "open_fire"].gas)
    assert "SO2" in fire_gases and "Sulfur" not in fire_gases and "NMVOC" in fire_gases
    assert rows.unit.str.endswith("/yr").all()

"""Emission-factor parsing, VOC weights and per-dry-matter factors."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from emberstack import presets
from emberstack.operators import factors as fx
from emberstack.plans import fire
from emberstack.sources.factor_text import factor_table_long

HEADER = "# SPECIE   SAVA BORF TEMF DEFO PEAT AGRI"


def _lines(spark, body, header=HEADER, header_line=3):
    lines = ["# factors for a test", "#"]
    lines.insert(header_line - 1, header)
    rows = [(i + 1, t) for i, t in enumerate(lines + body)]
    return spark.createDataFrame(rows, "line_no long, line string")


def test_parse_lines_in_header_order(spark):
    df = _lines(spark, ["DM 1000 1000 1000 1000 1000 1000", "  CO2 1 2 3 4 5 6  ", "", "# trailer"])
    got = {(r.em, r.sector): r.factor for r in factor_table_long(df, header_line=3).collect()}
    assert got[("CO2", "SAVA")] == 1.0 and got[("CO2", "AGRI")] == 6.0
    assert len(got) == 12


def test_missing_marker_fails(spark):
    df = _lines(spark, ["DM 1 1 1 1 1 1"], header="# SPECIES SAVA BORF TEMF DEFO PEAT AGRI")
    with pytest.raises(ValueError, match="marker"):
        factor_table_long(df, header_line=3)


def test_wrong_token_count_fails(spark):
    df = _lines(spark, ["DM 1000 1000 1000 1000 1000 1000", "CO2 1 2 3"])
    with pytest.raises(PySparkException):
        factor_table_long(df, header_line=3).collect()


def test_voc_species_clean_rules(spark):
    rows = [("C2H6 (ethane)", "y", 30.0, 24.0), ("Higher Alkynes (lumped)", "y", 54.0, 48.0),
            ("X_1", "y", None, 12.0), ("Z", "y", 0.0, 1.0), ("N", "Y", 1.0, 1.0), ("M", None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "species string, nmvoc string, molecular_weight double, carbon_weight double")
    got = {r.species: r for r in fx.voc_species_clean(df).collect()}
    assert set(got) == {"C2H6 (ethane)", "Higher Alkynes (lumped)", "X_1", "Z"}
    assert got["C2H6 (ethane)"].em == "C2H6"
    assert got["Higher Alkynes (lumped)"].em == "Higher Alkynes (lumped)"
    assert got["C2H6 (ethane)"].weight_c == pytest.approx(24.0 / 30.0)
    assert got["X_1"].weight_c is None and got["Z"].weight_c is None
    assert all(r.weight_voc == 1.0 for r in got.values())


def test_unknown_voc_basis_fails(spark, sf_small):
    with pytest.raises(ValueError, match="VOC basis"):
        fire.fire_emission_factors(spark, sf_small, voc_basis="kg N")


def test_missing_gas_fails(spark):
    body = ["DM 1000 1000 1000 1000 1000 1000"] + [f"{g} 1 1 1 1 1 1" for g in presets.GASES if g != "SO2"]
    table = factor_table_long(_lines(spark, body), header_line=3)
    with pytest.raises(PySparkException, match="no emission factor"):
        fx.per_dry_matter(table).collect()


def test_factors_divide_by_dry_matter(spark, sf_small):
    got = {(r.em, r.sector): r.factor for r in fire.fire_emission_factors(spark, sf_small).collect()}
    assert len(got) == len(presets.GASES) * 6
    assert got[("CO2", "SAVA")] == pytest.approx(672.3 / 1000)
    comp = {r.sector: r for r in fire.voc_composite_factor(spark, sf_small).collect()}
    assert got[("NMVOC", "BORF")] == pytest.approx(comp["BORF"].factor_voc / 1000)
    carbon = {(r.em, r.sector): r.factor for r in
              fire.fire_emission_factors(spark, sf_small, presets.VOC_BASIS_CARBON).collect()}
    assert carbon[("NMVOC", "BORF")] == pytest.approx(comp["BORF"].factor_c / 1000)
    assert carbon[("CO2", "SAVA")] == got[("CO2", "SAVA")]

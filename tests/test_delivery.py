"""Editions delivered as text lines: reading, publishing, checking and comparing them."""

from __future__ import annotations

import csv
import glob

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from emberstack import presets
from emberstack.plans import editions, inventory, publish
from emberstack.sources import delivery
from tests.helpers import assert_same_rows

LINES = "line_no long, file_name string, line string"
SHEET = ["note,59_Sectors_2024,other,Harmonization Sectors", '"a, ""b""",road,x,Transport', ",farm,,Agriculture", ",farm,,Industry", ",unused,,Waste", ",NA,,Waste"]


def made_up_lines(gases=presets.GASES) -> list[tuple]:
    """Made-up delivery: CO2 in two files with other columns in another order, quoted text, NA cells, rows without a place."""
    files = {f"{g}_inv_00.csv": ["em,country,sector,units,X2000,X2001", f"{g},usa,road,kt{g},1,2"] for g in gases if g not in ("CO2", "CO")}
    files["CO2_inv_00.csv"] = ['"X2001","units","em","country","sector"', '10,"ktCO2","CO2","isr","road"', 'NA,"ktCO2","CO2","isr","farm"',
                               '7,NA,"CO2","isr","road"', '5,"ktCO2","CO2","pse","road "']
    files["CO2_inv_01.csv"] = ["em,country,sector,units,X1999,X2001", "CO2,pse,road,kt CO2,4,5", '"CO2","isr, west",farm,ktCO2,,3']
    if "CO" in gases:
        files["CO_inv_00.csv"] = ["em,country,sector,units,X2002"]
    files["sector_sheet_1.csv"] = SHEET
    rows = [(name, text) for name, lines in files.items() for text in lines]
    return [(k + 1, name, text) for k, (name, text) in enumerate(rows)]


def table(spark, rows):
    return spark.createDataFrame(rows[::-1], LINES).repartition(3)


def written(path: str) -> pd.DataFrame:
    return pd.concat([pd.read_csv(p, keep_default_na=False) for p in sorted(glob.glob(f"{path}/part-*.csv"))])


def plain_release(lines: pd.DataFrame) -> pd.DataFrame:
    """The release in plain Python, from lines parsed by the csv module."""
    clean = lambda x: None if x in ("", "NA") else x
    rows, pairs, years = [], set(), set()
    for name, own in lines.sort_values("line_no").groupby("file_name"):
        header, *body = csv.reader(own.line)
        body = [{k: clean(v) for k, v in zip(header, r, strict=True)} for r in body]
        if name.startswith("sector_sheet"):
            pairs |= {(r["59_Sectors_2024"], r["Harmonization Sectors"]) for r in body}
        else:
            rows += body
            years |= {c for c in header if c[1:].isdigit()}
    merged = {old: new for new, olds in presets.COUNTRY_MERGES.items() for old in olds}
    sums = {}
    for r in rows:
        for source, target in pairs:
            if r["units"] and source and target and source == r["sector"]:
                for country in (merged.get(r["country"], r["country"]), "World"):
                    for y in years:
                        key = r["em"], country, target, presets.INVENTORY_UNITS.get(r["em"]), int(y[1:])
                        sums[key] = sums.get(key, 0.0) + float(r.get(y) or 0) / 1000
    return pd.DataFrame([(*k, v) for k, v in sums.items()], columns=inventory.RELEASE_COLUMNS)


def test_published_delivery_and_its_reports(spark, scratch):
    rows = made_up_lines()
    out = publish.publish_delivery(table(spark, rows), scratch)
    wide = written(out.release)
    assert list(wide.columns) == ["gas", "country", "sector", "unit", "1999", "2000", "2001", "2002"]
    got = {(r.gas, r.country, r.sector): (r._5, r._6, r._7, r._8) for r in wide.itertuples()}
    assert got["CO2", "isr_pse", "Transport"] == pytest.approx((0.004, 0, 0.015, 0))
    assert got["CO2", "isr, west", "Industry"] == got["CO2", "World", "Agriculture"] == pytest.approx((0, 0, 0.003, 0))
    order = [(r.country == "World", r.gas, r.country, r.sector) for r in wide.itertuples()]
    assert order == sorted(order)
    unplaced = spark.read.parquet(out.quarantine).collect()
    assert sorted((r.country, r.sector, r.reason, r.n_values) for r in unplaced) == [
        ("isr", "road", "null_units", 1), ("pse", "road ", "unmapped_sector", 1)]
    # A data sector without mapping, rows without units under a mapped sector, and a mapping without data.
    assert set(written(out.unmapped).itertuples(index=False, name=None)) == {("road ", ""), ("road", "Transport"), ("unused", "Waste")}
    assert set(written(out.units).itertuples(index=False, name=None)) == {("N2O", "Mt N2O/yr", "data"), ("CO", "Mt CO/yr", "wanted")}


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_release_from_files_equals_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = plain_release(pd.read_parquet(f"{folder}/delivery_lines.parquet"))
    assert_same_rows(publish.national_release_from_files(spark, folder).toPandas(), expected, rel=1e-9, abs_tol=1e-12)


def test_incomplete_or_damaged_delivery_fails(spark, scratch):
    rows = made_up_lines()
    with pytest.raises(ValueError, match="no file for NOx"):
        publish.publish_delivery(table(spark, [r for r in rows if not r[1].startswith("NOx")]), scratch)
    with pytest.raises(ValueError, match="no sector sheet"):
        publish.publish_delivery(table(spark, [r for r in rows if not r[1].startswith("sector")]), f"{scratch}/a")
    with pytest.raises(PySparkException, match="number of fields"):
        publish.publish_delivery(table(spark, [*rows, (999, "CO2_inv_01.csv", "CO2,usa,road")]), f"{scratch}/b")
    with pytest.raises(ValueError, match="digits"):
        publish.publish_delivery(table(spark, [(0, "CO_inv_01.csv", "em,country,sector,units,total"), *rows]), f"{scratch}/c")


def test_fields_of_a_line(spark):
    lines = ['a,,"b,""c""",', '"', '', '"open,x', '"a"b,c', "é, ü ,\t", "," * 3, '"' + "x" * 50_000 + '""' * 20_000 + '"']
    expected = [["a", "", 'b,"c"', ""], ['"'], [""], ['"open', "x"], ['"a"b', "c"], ["é", " ü ", "\t"], [""] * 4, ["x" * 50_000 + '"' * 20_000]]
    got = spark.createDataFrame(list(enumerate(lines)), "k int, line string").selectExpr("k", f"{delivery.fields_sql()} AS f").orderBy("k").collect()
    assert [r.f for r in got] == expected


def test_delivery_check_counts_and_keeps_damaged_lines(spark, scratch):
    rows = [*made_up_lines(), (900, "CO2_inv_01.csv", "CO2,usa,road,ktCO2,1"), (901, "CO2_inv_01.csv", "CO2,usa,road,ktCO2,1,two"),
            (902, "CO2_inv_01.csv", '"CO2","usa, south",road,ktCO2,NA,')]
    report = {r.file_name: r[1:] for r in delivery.check_delivery(table(spark, rows), f"{scratch}/damaged").select(
        "file_name", "first_year", "last_year", "n_rows", "n_damaged", "n_missing").collect()}
    assert len(report) == 11
    assert report["CO2_inv_01.csv"] == (1999, 2001, 5, 2, 3)
    assert report["CO2_inv_00.csv"] == (2001, 2001, 4, 0, 1)
    assert report["CO_inv_00.csv"] == (2002, 2002, 0, 0, 0)
    damaged = spark.read.parquet(f"{scratch}/damaged").orderBy("line_no").collect()
    assert [tuple(r) for r in damaged] == [("CO2_inv_01.csv", 900, "CO2,usa,road,ktCO2,1"), ("CO2_inv_01.csv", 901, "CO2,usa,road,ktCO2,1,two")]


def test_edition_changes(spark):
    # Made-up editions: one series kept, one revised in 2001, one dropped, one added; 1999 and 2002 are not common years.
    old = spark.createDataFrame([("CO2", "a", "s", "kt", 9.0, 1.0, 2.0), ("CO2", "b", "s", "kt", 9.0, 1000.0, 3000.0), ("CO2", "c", "s", "kt", 9.0, None, 1.0)],
                                "em string, country string, sector string, units string, X1999 double, X2000 double, X2001 double")
    new = spark.createDataFrame([("CO2", "a", "s", "kt", 2.0, 1.0, 8.0), ("CO2", "b", "s", "kt", 3500.0, 1000.0000001, 8.0), ("CO2", "d", "s", "kt", 4.0, None, 8.0)],
                                "em string, country string, sector string, units string, X2001 double, X2000 double, X2002 double")
    mapping = spark.createDataFrame([("s", "S")], "sectors_59_2024 string, harmonization_sectors string")
    got = {r.country: r[3:] for r in editions.edition_changes((old, mapping), (new, mapping)).collect()}
    assert got["a"] == ("same", pytest.approx(0.003), pytest.approx(0.003), None, None, None)
    assert got["b"] == ("revised", pytest.approx(4.0), pytest.approx(4.5), 2001, 2001, pytest.approx(0.5))
    assert got["c"] == ("dropped", pytest.approx(0.001), None, None, None, None)
    assert got["d"] == ("added", None, pytest.approx(0.004), None, None, None)
    assert got["World"][0] == "revised"


def test_edition_changes_equal_a_comparison_of_both_releases(spark, sf_mid):
    both = [f(spark, sf_mid).toPandas() for f in (inventory.national_inventory_release, publish.national_release_from_files)]
    keys = ["gas", "country", "sector"]
    tables = [b[b.year <= 2022].pivot_table(index=keys, columns="year", values="value") for b in both]
    a, b = tables[0].align(tables[1], join="outer", axis=0)
    got = editions.inventory_edition_changes(spark, sf_mid).toPandas().set_index(keys).loc[a.index]
    revised = (a - b).abs() > 1e-6 * a.combine(b, lambda x, y: x.where(x > y, y))
    status = ["added" if x else "dropped" if y else "revised" if z else "same"
              for x, y, z in zip(a[2000].isna(), b[2000].isna(), revised.any(axis=1), strict=True)]
    assert got.status.tolist() == status and set(status) >= {"added", "dropped", "revised"}
    changed = revised.any(axis=1)
    pd.testing.assert_series_equal(got.first_year[changed].astype(int), revised[changed].idxmax(axis=1).astype(int), check_names=False)
    pd.testing.assert_series_equal(got.max_change[changed], (a - b).abs()[revised].max(axis=1)[changed], check_names=False)

"""Histories of both sources, the carbon balance, gridded outputs and yearly fire files against plain pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from emberstack import presets
from emberstack.plans import combined, fire, inventory, publish
from emberstack.sources import raster
from tests import brute_fire
from tests.helpers import assert_same_rows

MERGED = {old: new for new, olds in presets.COUNTRY_MERGES.items() for old in olds}
RATIO = 46 / 30


@pytest.fixture(scope="module")
def fires(spark, sf_mid):
    kt = fire.national_fire_emissions_kt(spark, sf_mid).toPandas()
    kt["mt"] = kt.value / 1000 * np.where(kt.em == "NOx", RATIO, 1)
    return kt.assign(country=kt.country.replace(MERGED), gas=kt.em)


@pytest.fixture(scope="module")
def burnt_free(spark, sf_mid):
    raw, mapping = inventory.load_inventory(spark, sf_mid)
    return inventory.release(raw.where("sector NOT LIKE '3F%'"), mapping).toPandas()


def labelled(frame: pd.DataFrame, sector: bool) -> pd.DataFrame:
    names = frame.gas.replace({"SO2": "Sulfur", "NMVOC": "VOC"})
    return frame.assign(variable="CMIP7 History|Emissions|" + names + ("|" + frame.sector if sector else ""),
                        unit="Mt " + frame.gas.replace({"NMVOC": "VOC"}) + "/yr")


def test_world_history(spark, sf_mid, fires, burnt_free):
    world = burnt_free[burnt_free.country == "World"]
    both = pd.concat([world[["gas", "year", "value"]], fires[["gas", "year", "mt"]].rename(columns={"mt": "value"})])
    sums = both[both.year.between(1997, 2022)].groupby(["gas", "year"], as_index=False).value.sum()
    expected = labelled(sums, False).assign(country="World")
    assert_same_rows(combined.world_history_for_climate_models(spark, sf_mid).toPandas(), expected,
                     ["country", "variable", "unit", "year", "value"])


def test_regional_history(spark, sf_mid, fires, burnt_free):
    raw, mapping = inventory.load_inventory(spark, sf_mid)
    own = burnt_free[burnt_free.country != "World"][["country", "gas", "sector", "year", "value"]]
    burnt = fires.assign(sector=fires.sector.replace(presets.FIRE_SECTORS), value=fires.mt)[own.columns]
    both = pd.concat([own, burnt])
    regions = {c: "R1" if c < "m" else "R2" for c in both.country.unique() if c != "glb"}
    both["region"] = both.country.map(regions)
    sums = pd.concat([both, both.assign(region="World")]).groupby(["region", "gas", "sector", "year"], as_index=False).value.sum()
    history, years = combined.regional_history(raw, mapping, fire.FireInputs.read(spark, sf_mid),
                                               spark.createDataFrame(list(regions.items()), "country string, region string"))
    assert years == list(range(1900, 2024))
    assert_same_rows(history.toPandas(), labelled(sums, True), ["region", "variable", "unit", "year", "value"])


def test_nox_basis(spark, sf_mid, fires):
    totals = inventory.inventory_country_totals(spark, sf_mid).toPandas()
    own = totals[totals.gas == "NOx"].set_index(["country", "year"]).value.rename("inventory_mt")
    burnt = fires[fires.gas == "NOx"].groupby(["country", "year"]).mt.sum().rename("fire_no2_mt")
    expected = pd.concat([own, burnt], axis=1).reset_index()
    expected["fire_no_mt"] = expected.fire_no2_mt / RATIO
    assert_same_rows(combined.inventory_fire_nox_basis(spark, sf_mid).toPandas(), expected,
                     ["country", "year", "inventory_mt", "fire_no_mt", "fire_no2_mt"])


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_overlap_of_field_burning(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{folder}/inventory_raw.parquet")
    years = list(range(1997, 2023))
    rows = raw[raw.sector.str.split("_").str[0] == "3F"].rename(columns={f"X{y}": y for y in years})
    targets = pd.read_parquet(f"{folder}/sector_mapping.parquet")[["sectors_59_2024", "harmonization_sectors"]].dropna().drop_duplicates()
    times = rows.sector.map(targets.sectors_59_2024.value_counts()).fillna(0) * rows.units.notna()
    keys = [rows.country.replace(MERGED), rows.em]
    whole, released = (t.fillna(0).groupby(keys).sum().stack() / 1000 for t in (rows[years], rows[years].mul(times, axis=0)))
    kt = fire.national_fire_emissions_kt(spark, folder).toPandas()
    kt = kt[kt.sector == "AGRI"]
    burnt = (kt.value / 1000 * np.where(kt.em == "NOx", RATIO, 1)).groupby([kt.country.replace(MERGED), kt.em, kt.year]).sum()
    countries = set(raw.country.replace(MERGED)) & set(kt.country.replace(MERGED))
    index = pd.MultiIndex.from_product([sorted(countries), presets.GASES, years], names=["country", "gas", "year"])
    expected = pd.DataFrame({name: part.reindex(index).fillna(0) for name, part in
                             (("inventory_mt", whole), ("released_mt", released), ("fire_mt", burnt))}).reset_index()
    expected["double_counted"] = (expected.released_mt > 0) & (expected.fire_mt > 0)
    assert_same_rows(combined.fire_inventory_overlap(spark, folder).toPandas(), expected, rel=1e-9, abs_tol=1e-15)


def test_carbon_balance(spark, sf_small):
    tables = {n: pd.read_parquet(f"{sf_small}/{n}.parquet") for n in ("fire_raster", "grid_template", "country_mask")}
    rows = tables["fire_raster"]
    size = int(rows.row_idx.max()) + 1, int(rows["values"].map(len).max())
    stored = {}
    for name in rows.file_name.unique():
        own = [brute_fire.dense(rows, f"emissions/{m:02d}/C", name, *size) for m in range(1, 13)]
        stored[brute_fire.file_year(name), "C"] = np.nansum(own, axis=0)
    kg = brute_fire.area_weighted(brute_fire.regrid(stored, rows, tables["grid_template"]), tables["grid_template"])
    joined = kg.merge(brute_fire.mask_table(tables["country_mask"]), on=["lat_idx", "lon_idx"])
    grams = (joined.dm_kg * joined.weight).groupby([joined.country, joined.year]).sum()
    factors = fire.factor_table_long(spark, sf_small).where("em = 'C'").toPandas().set_index("sector").factor
    dm = fire.country_dry_matter(spark, sf_small).toPandas()
    derived = (dm.dm_kg * dm.fire_type.map(factors)).groupby([dm.country, dm.year]).sum()
    expected = pd.DataFrame({"derived_g": derived, "stored_g": grams.reindex(derived.index).fillna(0)}).reset_index()
    expected["ratio"] = np.where(expected.derived_g == 0, np.nan, expected.stored_g / expected.derived_g.replace(0, np.nan))
    assert (expected.stored_g > 0).any()
    assert_same_rows(fire.fire_carbon_balance(spark, sf_small).toPandas(), expected, ["country", "year", "stored_g", "derived_g", "ratio"])


def test_carbon_balance_needs_the_carbon_factor(spark, sf_small):
    inputs = fire.FireInputs.read(spark, sf_small)
    inputs.lines = inputs.lines.where("NOT line RLIKE '^C\\\\s'")
    with pytest.raises(ValueError, match="no species C"):
        fire.carbon_balance(inputs)


def test_gridded_emissions_add_up_to_the_release(spark, sf_mid):
    cells = fire.gridded_fire_emissions(spark, sf_mid).toPandas()
    assert not cells.duplicated(["year", "month", "sector", "lat_idx", "lon_idx"]).any() and not cells.isna().any().any()
    tables = {n: pd.read_parquet(f"{sf_mid}/{n}.parquet") for n in ("grid_template", "country_mask")}
    weights = brute_fire.mask_table(tables["country_mask"])
    release = fire.fire_history_release(spark, sf_mid).toPandas().set_index(["country", "variable", "year"]).value
    for gas, name in (("CO2", "CO2"), ("NMVOC", "VOC"), ("NOx", "NOx")):
        kg = brute_fire.area_weighted(cells.rename(columns={gas: "dm"}), tables["grid_template"]).merge(weights, on=["lat_idx", "lon_idx"])
        sums = (kg.dm_kg * kg.weight / 1e9).groupby([kg.country, "CMIP7 History|Emissions|" + name + "|" + kg.sector, kg.year]).sum()
        own = release[release.index.get_level_values(1).str.startswith(f"CMIP7 History|Emissions|{name}|")].drop("World")
        np.testing.assert_allclose(sums.reindex(own.index).fillna(0), own, rtol=1e-9, atol=1e-18)


def test_gridding_patterns(spark, sf_small):
    tables = {n: pd.read_parquet(f"{sf_small}/{n}.parquet") for n in ("fire_raster", "grid_template", "country_mask")}
    by_month = {}
    for (_, month, t), cells in brute_fire.monthly_dm(tables["fire_raster"])[0].items():
        key = month, presets.FIRE_SECTORS[t]
        by_month[key] = by_month.get(key, 0) + np.nan_to_num(cells)
    kg = brute_fire.area_weighted(brute_fire.regrid(by_month, tables["fire_raster"], tables["grid_template"]), tables["grid_template"])
    cells = kg.merge(brute_fire.mask_table(tables["country_mask"]), on=["lat_idx", "lon_idx"]).rename(columns={"year": "month", "fire_type": "sector"})
    cells["burned"] = cells.dm_kg * cells.weight
    cells["share"] = cells.burned / cells.groupby(["country", "sector"]).burned.transform("sum")
    got = fire.fire_gridding_patterns(spark, sf_small).toPandas()
    assert len(got) > 0
    assert_same_rows(got, cells, ["country", "sector", "month", "lat_idx", "lon_idx", "share"])


def test_fire_release_from_files_and_folders(spark, sf_small, scratch):
    table = pq.read_table(f"{sf_small}/fire_raster.parquet").to_pandas()
    os.makedirs(f"{scratch}/a b+c%")
    for k, (name, rows) in enumerate(table.groupby("file_name")):
        rows, stem = rows.drop(columns="file_name"), name.rpartition(".")[0]
        if k % 3 == 0:
            os.makedirs(f"{scratch}/a b+c%/{stem}")
            rows.iloc[:200].to_parquet(f"{scratch}/a b+c%/{stem}/part-0.parquet")
            rows.iloc[200:].to_parquet(f"{scratch}/a b+c%/{stem}/part-1.parquet")
        else:
            rows.to_parquet(f"{scratch}/a b+c%/{[stem, name][k % 2]}.parquet")
    expected = fire.fire_history_release(spark, sf_small).toPandas()
    got = publish.fire_release_from_files(fire.FireInputs.read(spark, sf_small), f"{scratch}/a b+c%").toPandas()
    assert_same_rows(got, expected, rel=1e-12, abs_tol=1e-18)
    names = {r.file_name for r in raster.scan_fire_files(spark, f"{scratch}/a b+c%").select("file_name").distinct().collect()}
    assert {n.split(".")[0] for n in names} == {"firedm4"} and len(names) == 27
    os.link(f"{scratch}/a b+c%/firedm4.1_1998.hdf5.parquet", f"{scratch}/a b+c%/firedm4.1_1998_beta.parquet")
    with pytest.raises(ValueError, match="same year"):
        publish.fire_release_from_files(fire.FireInputs.read(spark, sf_small), f"{scratch}/a b+c%")


def test_repeated_years_are_listed(spark, scratch):
    rows = [(name, d, 0, [1.0]) for name in ("f_2017.hdf5", "f_2017_beta.hdf5", "f_2018.hdf5") for d in ("lat", "emissions/01/DM")]
    spark.createDataFrame(rows, "file_name string, dataset string, row_idx int, values array<float>").write.parquet(f"{scratch}/fire_raster.parquet")
    got = {r.file_name: (r.year, r.beta, r.n_months, r.complete, r.repeated_year) for r in fire.fire_year_files(spark, scratch).collect()}
    assert got == {"f_2017.hdf5": (2017, False, 1, True, True), "f_2017_beta.hdf5": (2017, True, 1, True, True), "f_2018.hdf5": (2018, False, 1, True, False)}

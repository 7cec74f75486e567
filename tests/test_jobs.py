"""Jobs that write outputs, restart, merge re-deliveries or run as streams."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
import pyarrow.parquet as pq

from emberstack.plans import fire, incremental, inventory, publish
from emberstack.streaming import fire_stream, inventory_stream
from tests.helpers import assert_same_rows


def _wide_to_long(path: str, dims: list[str]) -> pd.DataFrame:
    frames = [pd.read_csv(p, keep_default_na=False, na_values=[""]) for p in sorted(glob.glob(f"{path}/part-*.csv"))]
    wide = pd.concat(frames)
    long = wide.melt(id_vars=dims, var_name="year", value_name="value")
    long["year"] = long.year.astype(int)
    for d in dims:
        long[d] = long[d].where(long[d].notna(), None)
    return long


def test_publish_national_release_round_trip(spark, sf_small, scratch):
    out = publish.publish_national_release(spark, sf_small, scratch)
    dims = ["gas", "country", "sector", "unit"]
    written = _wide_to_long(out.release, dims)
    expected = inventory.national_inventory_release(spark, sf_small).toPandas()
    assert_same_rows(written[dims + ["year", "value"]], expected[dims + ["year", "value"]], rel=1e-12, abs_tol=1e-15)
    quarantined = pd.read_parquet(out.quarantine)
    assert len(quarantined) == inventory.inventory_bad_rows(spark, sf_small).count()


def test_publish_fire_release_reads_staging_back(spark, sf_small, scratch):
    out = publish.publish_fire_release(spark, sf_small, scratch)
    dims = ["country", "unit", "variable", "model", "scenario"]
    written = _wide_to_long(out.release, dims)
    expected = fire.fire_history_release(spark, sf_small).toPandas()
    assert_same_rows(written[dims + ["year", "value"]], expected[dims + ["year", "value"]], rel=1e-9, abs_tol=1e-15)


def test_gas_restart_resumes_without_loss_or_repeat(spark, sf_small, scratch):
    raw, mapping = inventory.load_inventory(spark, sf_small)
    first = incremental.inventory_release_by_gas(spark, raw, mapping, scratch, stop_after=3)
    assert len(first) == 3
    second = incremental.inventory_release_by_gas(spark, raw, mapping, scratch)
    assert not set(first) & set(second)
    got = incremental.read_finished(spark, scratch, incremental.RELEASE_SCHEMA).toPandas()
    expected = inventory.national_inventory_release(spark, sf_small).toPandas()
    assert_same_rows(got, expected)
    assert incremental.inventory_release_by_gas(spark, raw, mapping, scratch) == []


def test_year_restart_resumes_and_hides_unfinished_years(spark, sf_small, scratch):
    inputs = fire.FireInputs.read(spark, sf_small)
    first = incremental.fire_kt_by_year(spark, inputs, scratch, stop_after=2)
    partial = incremental.read_finished(spark, scratch, incremental.KT_SCHEMA)
    assert sorted(str(r.year) for r in partial.select("year").distinct().collect()) == sorted(first)
    incremental.fire_kt_by_year(spark, inputs, scratch)
    got = incremental.read_finished(spark, scratch, incremental.KT_SCHEMA).toPandas()
    assert_same_rows(got, fire.emissions_kt(inputs).toPandas())


def test_gas_upsert_replaces_only_that_gas(spark, sf_small, scratch):
    raw, mapping = inventory.load_inventory(spark, sf_small)
    table = f"{scratch}/release"
    incremental.write_partitioned(inventory.release(raw, mapping), table, "gas")
    tripled = raw.where("em = 'CH4'").selectExpr("em", "country", "sector", "units",
                                                  *[f"X{y} * 3 AS X{y}" for y in range(1900, 2023)])
    got = incremental.upsert_gas_files(spark, table, tripled, mapping).toPandas()
    base = inventory.release(raw, mapping).toPandas()
    merged = base.merge(got, on=["gas", "country", "sector", "year"], how="outer", indicator=True)
    assert (merged._merge == "both").all()
    ch4 = merged.gas == "CH4"
    assert ((merged.value_y[ch4] - 3 * merged.value_x[ch4]).abs() <= 1e-9 * merged.value_x[ch4].abs() + 1e-12).all()
    assert (merged.value_y[~ch4] == merged.value_x[~ch4]).all()


def _split_table(src: str, dst_dir: str, name: str, parts: int) -> None:
    os.makedirs(dst_dir, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    # rows in reverse order, so that the stream sees them out of their file order
    order = list(range(table.num_rows))[::-1]
    table = table.take(order)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/{name}-{i:03d}.parquet")


def test_inventory_stream_restart_matches_batch(spark, sf_small, scratch):
    landing = f"{scratch}/landing"
    _split_table(f"{sf_small}/inventory_raw.parquet", f"{scratch}/all", "inventory_raw", 4)
    os.makedirs(landing)
    files = sorted(os.listdir(f"{scratch}/all"))
    static = spark.read.parquet(f"{sf_small}/inventory_raw.parquet")
    mapping = spark.read.parquet(f"{sf_small}/sector_mapping.parquet")

    def run():
        rows = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        inventory_stream.start_release_stream(rows, mapping, f"{scratch}/out", f"{scratch}/ck").awaitTermination()

    for f in files[:2]:
        os.link(f"{scratch}/all/{f}", f"{landing}/{f}")
    run()
    for f in files[2:]:
        os.link(f"{scratch}/all/{f}", f"{landing}/{f}")
    run()
    path = inventory_stream.latest_snapshot(spark, f"{scratch}/out")
    got = inventory_stream.release_from_snapshot(spark, path, list(range(1900, 2023))).toPandas()
    expected = inventory.national_inventory_release(spark, sf_small).toPandas()
    assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-12)


def test_fire_stream_restart_matches_batch_with_split_months(spark, sf_small, scratch):
    landing = f"{scratch}/landing"
    _split_table(f"{sf_small}/fire_raster.parquet", f"{scratch}/all", "fire_raster", 5)
    os.makedirs(landing)
    files = sorted(os.listdir(f"{scratch}/all"))
    inputs = fire.FireInputs.read(spark, sf_small)

    def run():
        rows = spark.readStream.schema(inputs.fire.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        fire_stream.start_fire_stream(rows, f"{scratch}/out", f"{scratch}/ck").awaitTermination()

    for f in files[:2]:
        os.link(f"{scratch}/all/{f}", f"{landing}/{f}")
    run()
    for f in files[2:]:
        os.link(f"{scratch}/all/{f}", f"{landing}/{f}")
    run()
    got = fire_stream.read_result(spark, f"{scratch}/out", inputs.template, inputs.mask).toPandas()
    expected = fire.country_dm(inputs).toPandas()
    assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-6)


def test_release_from_per_gas_csv_files(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    # invented inventory lines for the test: the N2O file has no 2000 column
    with open(f"{folder}/CO2_CEDS_emissions_by_country_sector_v1.csv", "w") as out:
        out.write("em,country,sector,units,X2000,X2001\nCO2,isr,power,ktCO2,1000,1100\nCO2,pse,power,ktCO2,100,200\n")
    with open(f"{folder}/N2O_CEDS_emissions_by_country_sector_v1.csv", "w") as out:
        out.write("em,country,sector,units,X2001\nN2O,usa,road,ktN2O,30\n")
    spark.createDataFrame([("power", "Energy"), ("road", "Transport")],
                          "sectors_59_2024 string, harmonization_sectors string").write.parquet(f"{scratch}/map")
    out = publish.publish_national_release_from_csv(spark, folder, ["CO2", "N2O"], "1", f"{scratch}/map", scratch)
    written = _wide_to_long(out.release, ["gas", "country", "sector", "unit"])
    got = {(r.gas, r.country, r.year): r.value for r in written.itertuples()}
    assert got[("CO2", "isr_pse", 2000)] == pytest.approx(1.1)
    assert got[("CO2", "World", 2001)] == pytest.approx(1.3)
    assert got[("N2O", "usa", 2001)] == pytest.approx(0.03)
    assert got[("N2O", "usa", 2000)] == 0.0

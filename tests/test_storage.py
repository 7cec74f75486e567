"""Tables stored as folders, stopped runs, gaps in grids and missing cells."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from emberstack.operators import dims, grid
from emberstack.plans import combined, fire, incremental, inventory
from emberstack.sources import raster
from emberstack.streaming import fire_stream, inventory_stream
from tests.helpers import assert_same_rows


def _as_folders(src: str, dst: str, split: str) -> str:
    """The tables of ``src`` in ``dst``, with ``split`` as a folder of two part files."""
    for name in os.listdir(src):
        if name != f"{split}.parquet":
            shutil.copy(f"{src}/{name}", f"{dst}/{name}")
    table = pq.read_table(f"{src}/{split}.parquet")
    os.makedirs(f"{dst}/{split}.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{dst}/{split}.parquet/part-0.parquet")
    pq.write_table(table.slice(half), f"{dst}/{split}.parquet/part-1.parquet")
    return dst


def test_inventory_stream_reads_a_folder_table(spark, sf_small, scratch):
    folder = _as_folders(sf_small, scratch, "inventory_raw")
    expected = inventory.national_inventory_release(spark, sf_small).toPandas()
    assert_same_rows(inventory_stream.inventory_stream_release(spark, folder).toPandas(), expected)


def test_fire_stream_reads_a_folder_table(spark, sf_small, scratch):
    folder = _as_folders(sf_small, scratch, "fire_raster")
    expected = fire.country_dry_matter(spark, sf_small).toPandas()
    assert len(expected) > 0
    assert_same_rows(fire_stream.fire_raster_stream_annual(spark, folder).toPandas(), expected, rel=1e-9, abs_tol=1e-6)


def test_year_restart_survives_a_stop_between_shared_parts(spark, sf_small, scratch):
    inputs = fire.FireInputs.read(spark, sf_small)
    fire.source_weights(inputs.fire, inputs.template, inputs.mask).write.parquet(f"{scratch}/_shared/weights")
    incremental.fire_kt_by_year(spark, inputs, scratch, stop_after=1)
    got = incremental.read_finished(spark, scratch, incremental.KT_SCHEMA).toPandas()
    expected = fire.emissions_kt(inputs).where(f"year = {got.year.iloc[0]}").toPandas()
    assert_same_rows(got, expected)


def test_neighbours_are_found_by_coordinate(spark):
    axis = spark.createDataFrame([(0, 4.0), (1, 3.0), (3, 1.0)], "idx int, coord double")
    target = spark.createDataFrame([(0, 2.0), (1, 1.0), (2, 0.5)], "idx int, coord double")
    got = {(r.dst_idx, r.src_idx): r.w for r in grid.axis_weights(axis, target).collect()}
    assert got == {(0, 1): 0.5, (0, 3): 0.5, (1, 3): 1.0}


def test_axis_with_one_node(spark):
    axis = spark.createDataFrame([(5, 1.0)], "idx int, coord double")
    target = spark.createDataFrame([(0, 1.0), (1, 1.5)], "idx int, coord double")
    assert [(r.dst_idx, r.src_idx, r.w) for r in grid.axis_weights(axis, target).collect()] == [(0, 5, 1.0)]


def test_split_takes_the_separator_literally(spark):
    df = spark.createDataFrame([("a|b",)], "label string")
    assert dims.split_dim(df, "label", "|", ["x", "y"]).first().asDict() == {"x": "a", "y": "b"}


def test_missing_cell_adds_nothing_to_the_year(spark):
    nan = float("nan")
    rows = [("firedm4.1_2000.hdf5", f"emissions/{m}/{d}", 0, v) for m, d, v in [
        ("01", "DM", [1.0, nan]), ("01", "partitioning/DM_SAVA", [1.0, 1.0]),
        ("02", "DM", [2.0, 3.0]), ("02", "partitioning/DM_SAVA", [1.0, 1.0])]]
    table = spark.createDataFrame(rows, "file_name string, dataset string, row_idx int, values array<float>")
    assert sorted((r.col_idx, r.dm) for r in raster.annual_dry_matter_cells(table).collect()) == [(0, 3.0), (1, 3.0)]


def test_one_scan_of_the_raster_for_dry_matter(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/fire_raster.parquet")
    plan = raster.annual_dry_matter_cells(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "StringStartsWith(dataset,emissions/)" in plan


def test_combined_release_has_common_countries(spark, sf_small):
    rows = combined.combined_history_release(spark, sf_small).select("source", "country").distinct().collect()
    countries = {s: {r.country for r in rows if r.source == s} for s in ("inventory", "open_fire")}
    assert not countries["open_fire"] & {"isr", "pse", "sdn", "ssd"}
    assert {"isr_pse", "sdn_ssd"} & countries["open_fire"] & countries["inventory"]

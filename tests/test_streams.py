"""What one micro-batch of a stream costs, and rows that belong together but arrive apart."""

from __future__ import annotations

import pytest

from emberstack.sources.tables import FIRE_RASTER, INVENTORY_RAW, SECTOR_MAPPING, read_table, stream_table
from emberstack.streaming import fire_stream, inventory_stream


def _state_operators(query) -> int:
    query.awaitTermination()
    assert query.recentProgress
    return sum(len(p["stateOperators"]) for p in query.recentProgress)


def test_fire_batches_open_no_state_stores(spark, sf_small, scratch):
    rows = stream_table(spark, sf_small, FIRE_RASTER)
    assert _state_operators(fire_stream.start_fire_stream(rows, f"{scratch}/out", f"{scratch}/ck")) == 0


def test_fire_shares_find_totals_of_other_batches(spark):
    # Made-up values: a total of 2 and 4, and shares before it, with it and after it.
    rows = {"emissions/01/partitioning/DM_SAVA": [0.5, 0.25], "emissions/01/DM": [2.0, 4.0],
            "emissions/01/partitioning/DM_PEAT": [0.25, float("nan")], "emissions/01/partitioning/DM_AGRI": [0.25, 0.5]}
    names = list(rows)
    parts = None
    for batch in (names[:1], names[1:3], names[3:]):
        part = fire_stream.batch_part(spark.createDataFrame(
            [("firedm4.1_1997.hdf5", d, 3, rows[d]) for d in batch], "file_name string, dataset string, row_idx int, values array<double>"))
        parts = part if parts is None else parts.unionByName(part)
    got = {(r.year, r.fire_type, r.row_idx, r.col_idx): r.dm for r in fire_stream.source_cells(parts).collect()}
    assert got == {(1997, "SAVA", 3, 0): 1.0, (1997, "SAVA", 3, 1): 1.0, (1997, "PEAT", 3, 0): 0.5,
                   (1997, "AGRI", 3, 0): 0.5, (1997, "AGRI", 3, 1): 2.0}


def test_inventory_batches_open_no_state_stores(spark, sf_small, scratch):
    rows = stream_table(spark, sf_small, INVENTORY_RAW)
    query = inventory_stream.start_release_stream(rows, read_table(spark, sf_small, SECTOR_MAPPING), f"{scratch}/out", f"{scratch}/ck")
    assert _state_operators(query) == 0


def test_unfinished_inventory_batch_is_not_counted(spark, scratch):
    # Made-up sums: two finished batches, and one that was stopped while it was written.
    for i, value in enumerate([1000.0, 2000.0, 4000.0]):
        part = f"{scratch}/batch={i:012d}"
        spark.createDataFrame([("CH4", "Energy", "fra", [value])], inventory_stream.SUMS).coalesce(1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", i < 2).parquet(part)
    path = inventory_stream.latest_snapshot(spark, scratch)
    got = {r.country: r.value for r in inventory_stream.release_from_snapshot(spark, path, [2000]).collect()}
    assert got == {"fra": pytest.approx(3.0), "World": pytest.approx(3.0)}

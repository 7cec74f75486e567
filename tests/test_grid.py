"""Interpolation weights, regridding laws and cell areas."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberstack.operators import grid
from emberstack.functions.geodesy import sphere_cell_area_sql, wgs84_cell_area_sql


def _axis(spark, coords):
    return spark.createDataFrame([(i, float(c)) for i, c in enumerate(coords)], "idx int, coord double")


def _weights(spark, src, dst):
    rows = grid.axis_weights(_axis(spark, src), _axis(spark, dst)).collect()
    out = {}
    for r in rows:
        out.setdefault(r.dst_idx, {})[r.src_idx] = r.w
    return out


def test_weights_on_nodes_between_and_outside(spark):
    w = _weights(spark, [0.0, 1.0, 3.0], [-1.0, 0.0, 0.25, 1.0, 2.0, 3.0, 3.5])
    assert 0 not in w and 6 not in w
    assert w[1] == {0: 1.0}
    assert w[2] == pytest.approx({0: 0.75, 1: 0.25})
    assert w[3] == {1: 1.0}
    assert w[4] == pytest.approx({1: 0.5, 2: 0.5})
    assert w[5] == {2: 1.0}


def test_descending_axis_matches_ascending(spark):
    asc = _weights(spark, [0.0, 0.5, 1.0], [0.2, 0.7])
    desc = _weights(spark, [1.0, 0.5, 0.0], [0.2, 0.7])
    flip = {d: {2 - s: w for s, w in m.items()} for d, m in desc.items()}
    assert flip.keys() == asc.keys()
    for d in asc:
        assert flip[d] == pytest.approx(asc[d])


def test_non_monotonic_axis_fails(spark):
    from pyspark.errors import PySparkException
    with pytest.raises(PySparkException, match="monotonic"):
        grid.axis_weights(_axis(spark, [0.0, 2.0, 1.0]), _axis(spark, [0.5])).collect()


@settings(max_examples=5, deadline=None)
@given(a=st.floats(-3, 3), b=st.floats(-3, 3), c=st.floats(-3, 3))
def test_linear_field_reproduced(spark, a, b, c):
    src_lat = [10.0, 9.5, 9.0, 8.5]
    src_lon = [-1.0, -0.25, 0.5, 1.0]
    dst_lat, dst_lon = [8.75, 9.0, 9.9], [-0.5, 0.0, 0.75, 2.0]
    cells = [(r, col, a + b * la + c * lo) for r, la in enumerate(src_lat) for col, lo in enumerate(src_lon)]
    df = spark.createDataFrame([(0, r, col, v) for r, col, v in cells], "k int, row_idx int, col_idx int, value double")
    lat_w = grid.axis_weights(_axis(spark, src_lat), _axis(spark, dst_lat))
    lon_w = grid.axis_weights(_axis(spark, src_lon), _axis(spark, dst_lon))
    got = {(r.lat_idx, r.lon_idx): r.value for r in grid.regrid_bilinear(df, lat_w, lon_w, ["k"]).collect()}
    for i, la in enumerate(dst_lat):
        for j, lo in enumerate(dst_lon):
            if lo > 1.0:
                assert (i, j) not in got
            else:
                assert got[(i, j)] == pytest.approx(a + b * la + c * lo, abs=1e-9)


def test_whole_rows_regrid_like_their_cells(spark):
    # Rows of unequal length, one without fire and one source row missing.
    values = {(1, 0): [1.0, 0.0, 3.0, 5.0], (1, 1): [2.0, 7.0], (1, 3): [0.0, 0.0, 4.0, 1.0], (2, 0): [0.0] * 4, (2, 2): [0.0, 6.0, 0.0, 0.0]}
    rows = spark.createDataFrame([(*k, v) for k, v in values.items()], "k int, row_idx int, value array<double>")
    cells = rows.selectExpr("k", "row_idx", "posexplode(value) AS (col_idx, value)")
    lat_w = grid.axis_weights(_axis(spark, [10.0, 9.5, 9.0, 8.5]), _axis(spark, [8.6, 9.0, 9.9, 11.0]))
    lon_w = grid.axis_weights(_axis(spark, [-1.0, -0.25, 0.5, 1.0]), _axis(spark, [-2.0, -0.5, 0.0, 0.5, 1.0]))

    def by_cell(df):
        return {(r.k, r.lat_idx, r.lon_idx): r.value for r in df.collect() if r.value}
    got = by_cell(grid.regrid_rows(rows, lat_w, lon_w, ["k"]))
    assert got and got == pytest.approx(by_cell(grid.regrid_bilinear(cells, lat_w, lon_w, ["k"])))


def test_cell_areas_match_known_values_and_sum_to_earth(spark):
    lats = spark.createDataFrame([(i, -89.75 + 0.5 * i) for i in range(360)], "idx int, coord double")
    areas = grid.cell_areas(lats).toPandas().set_index("lat")
    assert areas.loc[0.25, "area_sphere"] == pytest.approx(3_091_045_663, rel=1e-6)
    assert areas.loc[0.25, "area_wgs84"] == pytest.approx(3_077_230_008, rel=1e-6)
    assert areas.loc[60.25, "area_sphere"] == pytest.approx(1_533_842_473, rel=1e-6)
    assert areas.loc[60.25, "area_wgs84"] == pytest.approx(1_542_513_898, rel=1e-6)
    assert areas.area_wgs84.sum() * 720 == pytest.approx(5.100656e14, rel=1e-5)
    assert areas.area_sphere.sum() * 720 == pytest.approx(5.100656e14, rel=1e-5)
    assert "sin" in wgs84_cell_area_sql("lat") and "sin" in sphere_cell_area_sql("lat")
    assert np.all(areas.area_wgs84 > 0)

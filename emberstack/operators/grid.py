"""Raster operators on long cell rows: regridding, areas, masks, time sums.

Cells are rows ``(..., row_idx, col_idx, value)`` on the source grid or
``(..., lat_idx, lon_idx, value)`` on the target grid. Interpolation,
cell area and the country mask are all linear, so they are expressed as
sparse weight tables joined to the cells and followed by one grouped sum.
Expressions are written as SQL text so that each plan step is one call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstack.functions.geodesy import sphere_cell_area_sql, wgs84_cell_area_sql
from emberstack.runtime import fail_if_sql

# Coordinates are bucketed at this width to find bracketing intervals by an
# equi-join; an interval spans (width / bucket) + 1 buckets at most.
DEFAULT_BUCKET = 1.0


def axis_intervals(src: DataFrame) -> DataFrame:
    """Source nodes with the next node by coordinate: ``lo_idx, lo, hi_idx, hi``.

    Indices may have gaps but must rise or fall along the axis; a change of
    direction or a repeated coordinate fails the job. The last node, and the
    only one of a single-node axis, has no next node (NULL). An axis holds at
    most a few thousand nodes.
    """
    steps = src.selectExpr("idx AS lo_idx", "coord AS lo", "lead(idx) OVER (ORDER BY coord, idx) AS hi_idx",
                           "lead(coord) OVER (ORDER BY coord, idx) AS hi")
    turns = steps.selectExpr("*", "lag(signum(hi_idx - lo_idx)) OVER (ORDER BY lo, lo_idx) AS before")
    bad = "hi = lo OR signum(hi_idx - lo_idx) != before"
    return turns.selectExpr("lo_idx", fail_if_sql(bad, "axis coordinates are not strictly monotonic", "lo") + " AS lo",
                            "hi_idx", "hi")


def axis_weights(src: DataFrame, dst: DataFrame, bucket: float = DEFAULT_BUCKET) -> DataFrame:
    """Linear interpolation weights ``dst_idx, src_idx, w`` along one axis.

    A target coordinate x with source neighbours x0 <= x < x1 weights x0 by
    (x1 - x) / (x1 - x0) and x1 by (x - x0) / (x1 - x0); x on a node weights
    it 1; x outside the source range gets no weight (no extrapolation, no
    wrap-around). Intervals and targets meet by an equi-join on coordinate
    buckets, so no pair of rows is compared that cannot match.
    """
    b = repr(float(bucket))
    iv = axis_intervals(src).selectExpr(
        "*", f"explode(sequence(CAST(floor(lo / {b}) AS BIGINT), CAST(floor(coalesce(hi, lo) / {b}) AS BIGINT))) AS bucket")
    t = dst.selectExpr("idx AS dst_idx", "coord AS x", f"CAST(floor(coord / {b}) AS BIGINT) AS bucket")
    hit = t.join(iv, "bucket").where("x >= lo AND (x < hi OR x = lo)")
    pairs = hit.selectExpr(
        "dst_idx",
        "inline(array(named_struct('src_idx', lo_idx, 'w', coalesce((hi - x) / (hi - lo), 1D)),"
        " named_struct('src_idx', hi_idx, 'w', coalesce((x - lo) / (hi - lo), 0D))))")
    return pairs.where("w != 0")


def spread_to_targets(cells: DataFrame, lat_w: DataFrame, lon_w: DataFrame) -> DataFrame:
    """Each source cell once per target cell that it is a neighbour of, with the weights ``_wy`` and ``_wx``.

    ``lat_w`` and ``lon_w`` come from ``axis_weights``; both hold at most two
    rows per target coordinate, so they are broadcast.
    """
    lat = F.broadcast(lat_w.selectExpr("src_idx AS row_idx", "dst_idx AS lat_idx", "w AS _wy"))
    lon = F.broadcast(lon_w.selectExpr("src_idx AS col_idx", "dst_idx AS lon_idx", "w AS _wx"))
    return cells.join(lat, "row_idx").join(lon, "col_idx")


def regrid_bilinear(cells: DataFrame, lat_w: DataFrame, lon_w: DataFrame, keys: Sequence[str],
                    value: str = "value") -> DataFrame:
    """Bilinear interpolation of source cells to target cell centres.

    The target value is the weighted sum of its neighbours (a cell without a
    row counts 0). Weights are never renormalized.
    Returns ``keys..., lat_idx, lon_idx, value``.
    """
    spread = spread_to_targets(cells, lat_w, lon_w)
    return spread.groupBy(*keys, "lat_idx", "lon_idx").agg(F.expr(f"sum({value} * _wy * _wx)").alias(value))


def regrid_rows(rows: DataFrame, lat_w: DataFrame, lon_w: DataFrame, keys: Sequence[str],
                value: str = "value") -> DataFrame:
    """As ``regrid_bilinear`` for whole grid rows: ``value`` holds one number per source column.

    Each row is interpolated along its longitudes, then the neighbouring rows of
    a target latitude are added up, so no cell is shuffled by itself. The longitude
    weights (at most two per target column) enter the plan as one array.
    Returns ``keys..., lat_idx, lon_idx, value`` where the value is not 0.
    """
    columns = (lon_w.groupBy("dst_idx").agg(F.expr("sort_array(collect_list(struct(src_idx, w))) AS near"))
               .agg(F.expr("sort_array(collect_list(struct(dst_idx AS lon_idx, near[0] AS a, coalesce(get(near, 1), near[0]) AS b, size(near) AS n)))")))
    lat = F.broadcast(lat_w.selectExpr("src_idx AS row_idx", "dst_idx AS lat_idx", "w AS _wy"))
    part = f"coalesce(get({value}, {{0}}.src_idx) * {{0}}.w, 0D)"
    across = rows.where(f"exists({value}, v -> v != 0)").withColumn("_columns", columns.scalar()).selectExpr(
        *keys, "row_idx", f"transform(_columns, c -> {part.format('c.a')} + IF(c.n = 1, 0D, {part.format('c.b')})) AS _row")
    down = across.join(lat, "row_idx").selectExpr(*keys, "lat_idx", "transform(_row, v -> v * _wy) AS _row")
    added = "aggregate(slice(_rows, 2, size(_rows)), _rows[0], (sum, r) -> zip_with(sum, r, (x, y) -> x + y))"
    sums = down.groupBy(*keys, "lat_idx").agg(F.expr("collect_list(_row) AS _rows")).selectExpr(*keys, "lat_idx", f"{added} AS _sum")
    cells = f"zip_with(_columns, _sum, (c, v) -> named_struct('lon_idx', c.lon_idx, '{value}', v))"
    return sums.withColumn("_columns", columns.scalar()).selectExpr(*keys, "lat_idx", f"inline(filter({cells}, c -> c.{value} != 0))")


def cell_areas(lat_axis: DataFrame, dlat: float = 0.5, dlon: float = 0.5) -> DataFrame:
    """Area of one target cell per latitude, WGS84 and sphere: ``lat_idx, lat, area_wgs84, area_sphere``."""
    return lat_axis.selectExpr(
        "idx AS lat_idx", "coord AS lat",
        f"{wgs84_cell_area_sql('coord', dlat, dlon)} AS area_wgs84",
        f"{sphere_cell_area_sql('coord', dlat, dlon)} AS area_sphere")


def area_weight(cells: DataFrame, areas: DataFrame, value: str = "value", area: str = "area_wgs84",
                out: str | None = None) -> DataFrame:
    """Flux per m2 -> mass per cell, joining the area of each target latitude (one row per latitude)."""
    a = F.broadcast(areas.selectExpr("lat_idx", f"{area} AS _area"))
    target = out or value
    others = [f"`{c}`" for c in cells.columns if c not in (value, target)]
    return cells.join(a, "lat_idx").selectExpr(*others, f"{value} * _area AS {target}")


def zonal_sum(cells: DataFrame, weights: DataFrame, keys: Sequence[str], value: str = "value",
              on: Sequence[str] = ("lat_idx", "lon_idx")) -> DataFrame:
    """Weighted total per country: sum of value x weight over the cells it covers.

    A cell may feed several countries or none. ``weights`` holds
    ``country, <on...>, weight``; the planner broadcasts it when its size
    estimate allows (and adaptive execution re-checks at run time),
    otherwise both sides are shuffled on the cell keys.
    """
    w = weights.selectExpr("country", *on, "weight AS _w")
    joined = cells.join(w, list(on))
    return joined.groupBy("country", *keys).agg(F.expr(f"sum({value} * _w)").alias(value))


def source_country_weights(mask: DataFrame, lat_w: DataFrame, lon_w: DataFrame, areas: DataFrame,
                           area: str = "area_wgs84") -> DataFrame:
    """Fold interpolation, target cell area and mask into one weight per source cell.

    W[c, p] = sum over target cells q of mask[c, q] x area[q] x wy[q, p] x wx[q, p],
    so that country totals become one join of source cells with W and one
    grouped sum. Returns ``country, row_idx, col_idx, weight`` (non-zero).
    """
    lat = F.broadcast(lat_w.selectExpr("dst_idx AS lat_idx", "src_idx AS row_idx", "w AS _wy"))
    lon = F.broadcast(lon_w.selectExpr("dst_idx AS lon_idx", "src_idx AS col_idx", "w AS _wx"))
    a = F.broadcast(areas.selectExpr("lat_idx", f"{area} AS _area"))
    spread = mask.join(a, "lat_idx").join(lat, "lat_idx").join(lon, "lon_idx")
    w = spread.groupBy("country", "row_idx", "col_idx").agg(F.expr("sum(weight * _area * _wy * _wx)").alias("weight"))
    return w.where("weight != 0")

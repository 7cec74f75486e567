"""Brute-force NumPy version of the fire computation, used as an independent check.

It works on whole arrays in one process, so it is only for the small test
tables.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

FIRE_TYPES = ["AGRI", "BORF", "DEFO", "PEAT", "SAVA", "TEMF"]


def file_year(name: str) -> int:
    return int(re.sub(r"\.[^.]*$", "", name).split("_")[1])


def dense(fire: pd.DataFrame, dataset: str, file_name: str, n_rows: int, n_cols: int) -> np.ndarray:
    out = np.zeros((n_rows, n_cols))
    rows = fire[(fire.dataset == dataset) & (fire.file_name == file_name)]
    for r, vals in zip(rows.row_idx, rows["values"]):
        out[r, : len(vals)] = np.asarray(vals, dtype=np.float64)
    return out


def monthly_dm(fire: pd.DataFrame):
    """{(year, month, type): dense dm array} and the source grid shape."""
    n_rows = int(fire.row_idx.max()) + 1
    n_cols = int(fire["values"].map(len).max())
    out = {}
    for name in sorted(fire.file_name.unique()):
        year = file_year(name)
        for ds in fire[fire.file_name == name].dataset.unique():
            m = re.match(r"^emissions/(\d{2})/DM$", ds)
            if not m:
                continue
            month = int(m.group(1))
            total = dense(fire, ds, name, n_rows, n_cols)
            for t in FIRE_TYPES:
                share = dense(fire, f"emissions/{m.group(1)}/partitioning/DM_{t}", name, n_rows, n_cols)
                out[(year, month, t)] = total * share
    return out, (n_rows, n_cols)


def annual_dm(monthly) -> dict:
    out = {}
    for (year, _month, t), arr in monthly.items():
        out[(year, t)] = out.get((year, t), 0) + arr
    return out


def weights_1d(src: np.ndarray, dst: np.ndarray) -> list[list[tuple[int, float]]]:
    """For each target coordinate, [(source index, weight)] of linear interpolation."""
    order = np.argsort(src)
    s = src[order]
    out = []
    for x in dst:
        if x < s[0] or x > s[-1]:
            out.append([])
            continue
        j = int(np.searchsorted(s, x, side="right")) - 1
        if j >= len(s) - 1:
            out.append([(int(order[-1]), 1.0)])
            continue
        x0, x1 = s[j], s[j + 1]
        w0 = (x1 - x) / (x1 - x0)
        pairs = [(int(order[j]), w0), (int(order[j + 1]), 1.0 - w0)]
        out.append([(i, w) for i, w in pairs if w != 0])
    return out


def wgs84_area(lat: float, dlat: float = 0.5, dlon: float = 0.5) -> float:
    e2 = 0.00669437999014
    e = math.sqrt(e2)
    b = 6356752.314245

    def f(x):
        return x / (1 - e2 * x * x) + math.atanh(e * x) / e

    n = math.sin(math.radians(lat + dlat / 2))
    s = math.sin(math.radians(lat - dlat / 2))
    return b * b * math.radians(dlon) / 2 * (f(n) - f(s))


def axes(fire: pd.DataFrame, template: pd.DataFrame):
    lat_rows = fire[fire.dataset == "lat"].drop_duplicates("row_idx").sort_values("row_idx")
    src_lat = np.array([float(v[0]) for v in lat_rows["values"]])
    src_lon = np.asarray(fire[fire.dataset == "lon"]["values"].iloc[0], dtype=np.float64)
    t_lat = template[template.dataset == "lat"].sort_values("row_idx")
    dst_lat_idx = t_lat.row_idx.to_numpy()
    dst_lat = np.array([float(v[0]) for v in t_lat["values"]])
    dst_lon = np.asarray(template[template.dataset == "lon"]["values"].iloc[0], dtype=np.float64)
    return src_lat, src_lon, dst_lat_idx, dst_lat, dst_lon


def regrid(annual: dict, fire: pd.DataFrame, template: pd.DataFrame) -> pd.DataFrame:
    """Rows year, fire_type, lat_idx, lon_idx, dm for non-zero targets."""
    src_lat, src_lon, dst_lat_idx, dst_lat, dst_lon = axes(fire, template)
    wy = weights_1d(src_lat, dst_lat)
    wx = weights_1d(src_lon, dst_lon)
    rows = []
    for (year, t), arr in annual.items():
        for qi, lat_idx in enumerate(dst_lat_idx):
            if not wy[qi]:
                continue
            for lon_idx in range(len(dst_lon)):
                v = 0.0
                for r, a in wy[qi]:
                    for c, b in wx[lon_idx]:
                        if r < arr.shape[0] and c < arr.shape[1]:
                            v += a * b * arr[r, c]
                if v != 0:
                    rows.append((year, t, int(lat_idx), lon_idx, v))
    return pd.DataFrame(rows, columns=["year", "fire_type", "lat_idx", "lon_idx", "dm"])


def area_weighted(reg: pd.DataFrame, template: pd.DataFrame) -> pd.DataFrame:
    t_lat = template[template.dataset == "lat"]
    area = {int(r): wgs84_area(float(v[0])) for r, v in zip(t_lat.row_idx, t_lat["values"])}
    out = reg.copy()
    out["dm_kg"] = [d * area[i] for d, i in zip(out.dm, out.lat_idx)]
    return out.drop(columns=["dm"])


def mask_table(mask: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for c, r, vals in zip(mask.dataset, mask.row_idx, mask["values"]):
        for i, w in enumerate(vals):
            if w != 0:
                rows.append((c, int(r), i, float(w)))
    return pd.DataFrame(rows, columns=["country", "lat_idx", "lon_idx", "weight"])


def country_dm(fire: pd.DataFrame, template: pd.DataFrame, mask: pd.DataFrame) -> pd.DataFrame:
    monthly, _ = monthly_dm(fire)
    kg = area_weighted(regrid(annual_dm(monthly), fire, template), template)
    w = mask_table(mask)
    joined = kg.merge(w, on=["lat_idx", "lon_idx"])
    joined["v"] = joined.dm_kg * joined.weight
    sums = joined.groupby(["country", "fire_type", "year"], as_index=False).v.sum()
    years = sorted({file_year(n) for n in fire.file_name.unique()})
    full = pd.MultiIndex.from_product([sorted(mask.dataset.unique()), FIRE_TYPES, years],
                                      names=["country", "fire_type", "year"]).to_frame(index=False)
    out = full.merge(sums, how="left", on=["country", "fire_type", "year"]).fillna({"v": 0.0})
    return out.rename(columns={"v": "dm_kg"})

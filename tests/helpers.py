"""Comparison helpers for Spark results against DuckDB or brute-force pandas frames."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("inventory_raw", "sector_mapping", "fire_raster", "grid_template", "country_mask",
          "factor_lines", "voc_species")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]
    return out


def _close(a, b, rel, abs_tol) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return bool(np.isclose(a, b, rtol=rel, atol=abs_tol))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) or v is None else v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Bag equality of rows, doubles compared with a tolerance after sorting on the other columns."""
    columns = list(columns or expected.columns)
    assert list(actual.columns) == columns or set(actual.columns) >= set(columns), (actual.columns, columns)
    a = rows_of(actual, columns)
    b = rows_of(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} expected"
    exact = [i for i, v in enumerate(a[0] if a else []) if not isinstance(v, float)]

    def key(row):
        return _sort_key(tuple(row[i] for i in exact)) + _sort_key(tuple(x for x in row))

    a.sort(key=key)
    b.sort(key=key)
    for x, y in zip(a, b):
        assert _close(x, y, rel, abs_tol), f"{x} != {y}"

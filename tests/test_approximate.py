"""Approximate queries against exact brute-force answers and their allowed error."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from emberstack.plans import fire, inventory
from tests import brute_fire


def _rank_ok(values: np.ndarray, q: float, got: float) -> bool:
    values = np.sort(values)
    n = len(values)
    want = math.ceil(q * n)
    ranks = np.nonzero(values == got)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - want)) <= 0.01 * n


def test_inventory_total_quantiles_within_rank_band(spark, sf_mid):
    totals = inventory.inventory_country_totals(spark, sf_mid).where("year = 2022").toPandas()
    got = inventory.inventory_total_quantiles(spark, sf_mid).toPandas()
    assert len(got) == 3 * totals.gas.nunique()
    for row in got.itertuples():
        assert _rank_ok(totals[totals.gas == row.gas].value.to_numpy(), row.q, row.value), row


def _dm_elements(folder: str) -> pd.DataFrame:
    raw = pd.read_parquet(f"{folder}/fire_raster.parquet")
    dm = raw[raw.dataset.str.match(r"^emissions/\d{2}/DM$")]
    rows = []
    for name, r, vals in zip(dm.file_name, dm.row_idx, dm["values"]):
        for c, v in enumerate(vals):
            rows.append((brute_fire.file_year(name), int(r), c, float(v)))
    return pd.DataFrame(rows, columns=["year", "row_idx", "col_idx", "v"])


def test_fire_dm_quantiles_within_rank_band(spark, sf_mid):
    cells = _dm_elements(sf_mid)
    got = fire.fire_dm_quantiles(spark, sf_mid).toPandas()
    for row in got.itertuples():
        values = cells[(cells.year == row.year) & (cells.v > 0)].v.to_numpy()
        assert _rank_ok(values, row.q, row.value), row


@pytest.mark.parametrize("rsd", [None, 0.005])
def test_burning_cells_within_two_percent(spark, sf_mid, rsd):
    cells = _dm_elements(sf_mid)
    exact = cells[cells.v != 0].groupby("year")[["row_idx", "col_idx"]].apply(
        lambda g: len(g.drop_duplicates())).to_dict()
    result = fire.approx_burning_cells(spark, sf_mid, rsd=rsd)
    assert result.schema.simpleString() == "struct<year:int,n_cells:bigint>"
    got = {r.year: r.n_cells for r in result.collect()}
    assert set(got) == set(cells.year.unique())
    for year, n in got.items():
        assert abs(n - exact.get(year, 0)) <= 0.02 * exact.get(year, 0), (year, n, exact.get(year))

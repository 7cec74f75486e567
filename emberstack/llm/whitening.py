"""Whitening of embeddings: uncorrelated components of unit variance.

Equal vectors are grouped first. The covariance is fitted on the distinct vectors,
each counted once or as often as it occurs, and each distinct vector is whitened
once; the values are then joined back to all rows.

Vectors hold whole numbers, so sums over them are exact and do not depend on how
rows are dealt to tasks. Only the sums, one per pair of dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.tables import read, saved
from emberstack.runtime import fail_if_sql

COMPONENTS = 16
#: Whole steps per unit of an embedding entry, and the number added to each rounded entry.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this many steps would no longer be exact.
LARGEST = 2 ** 50
#: Components with a smaller share of the largest variance than this count as constant.
CONSTANT = 1e-12


class Whitener(NamedTuple):
    """``n`` fitted vectors with sums ``total``; ``axes`` holds one component per column."""

    n: int
    total: np.ndarray
    variance: np.ndarray
    axes: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole-number distance to the number nearest the mean, and what is left of the mean."""
        near = _nearest(self.total, self.n)
        return x - near, self.total - self.n * near

    def whiten(self, x: np.ndarray) -> np.ndarray:
        y, rest = self.centred(x)
        return (y - rest / self.n) @ (self.axes / np.sqrt(self.variance))

    def deviation(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Sum over dimensions of ``(n * x - total) ** 2``; masked where it exceeds 64 bits."""
        y, rest = self.centred(x)
        far = self.n * y - rest
        return np.ma.array((far * far).sum(1), mask=(far.astype(float) ** 2).sum(1) > 9.2e18)


def _nearest(total: np.ndarray, n: int) -> np.ndarray:
    return (2 * total + n) // (2 * n)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, figures: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str, size: int) -> np.ndarray:
    """``figures(x, copies)`` added up over all rows of ``vectors``; each task adds up its own rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = figures(_matrix(batch.column("x")), batch.column("copies").to_numpy()).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "figure"])

    cells = vectors.select("x", "copies").mapInArrow(run, f"cell long, figure {kind}").groupBy("cell").agg(F.sum("figure").alias("figure"))
    out = np.zeros(size, np.int64 if kind == "long" else float)
    for row in cells.collect():
        out[row.cell] = row.figure
    return out


def fit(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitener:
    """Learn the components of ``vectors``: distinct ``x`` of ``width`` whole numbers, each counted ``copies`` times.

    Vectors are centred before they are multiplied. There are fewer components
    where the vectors have fewer dimensions or do not vary in as many directions.
    """
    sums = _summed(vectors, lambda x, copies: np.append(copies.sum(), copies @ x), "long", width + 1)
    n, total = int(sums[0]), sums[1:]
    if not n:
        return Whitener(0, total, np.zeros(0), np.zeros((width, 0)), 0.0)
    near = _nearest(total, n)

    def products(x: np.ndarray, copies: np.ndarray) -> np.ndarray:
        y = (x - near).astype(float)
        return (y * copies[:, None]).T @ y

    rest = (total - n * near) / n
    covariance = _summed(vectors, products, "double", width * width).reshape(width, width) / n - np.outer(rest, rest)
    variance, axes = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variance, kind="stable")[:components] if variance[k] > CONSTANT * variance.max()]
    return Whitener(n, total, variance[order], axes[:, order], float(np.trace(covariance)))


def _whitened(vectors: DataFrame, model: Whitener) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                far = model.deviation(x)
                values = model.whiten(x)
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("x"), batch.column("copies"), pa.array(far.data, mask=np.ma.getmaskarray(far)),
                     pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], names=["x", "copies", "deviation", "whitened"])

    return vectors.select("x", "copies").mapInArrow(run, "x array<long>, copies long, deviation long, whitened array<double>")


def _identity_error(whitened: DataFrame, model: Whitener) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = len(model.variance)

    def moments(values: np.ndarray, copies: np.ndarray) -> np.ndarray:
        weighted = values * copies[:, None]
        return np.concatenate([weighted.sum(0), (weighted.T @ values).ravel()])

    sums = _summed(whitened.selectExpr("whitened AS x", "copies"), moments, "double", k + k * k) / max(1, model.n)
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max(initial=0.0))


def whiten(rows: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """Whitened components of the whole-number vectors ``x`` (array<long>) of ``rows``, by ``vec_id``.

    Each distinct vector counts once in the fit, or with ``weigh_copies`` as often as
    it occurs. Only vectors of the most frequent length take part (of equally frequent
    ones the longest). Rows that share an id or a vector each get their own result.

    Returns one row per row of ``rows`` and component: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (vectors in the fit), ``deviation`` (squared distance to
    the mean times ``n`` squared; null beyond 64 bits), ``whitened``, ``explained`` (share
    of the variance) and ``identity_error``. Directions in which all vectors agree give no
    component, so equal vectors alone give no rows.
    """
    groups = saved(rows.where("x IS NOT NULL").groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    lengths = groups.groupBy(F.size("x").alias("width")).agg(F.sum("copies").alias("rows"))
    width = (lengths.orderBy(F.desc("rows"), F.desc("width")).first() or [0])[0]
    fitted = groups.where(F.size("x") == width)
    fitted = fitted if weigh_copies else fitted.withColumn("copies", F.lit(1).cast("long"))
    model = fit(fitted, width, components)
    whitened = saved(_whitened(fitted, model), "whitened-vectors")
    shares = (model.variance / model.trace if model.trace else model.variance).tolist()
    explained = ", ".join(f"{s!r}D" for s in shares) or "CAST(NULL AS DOUBLE)"
    # One vector may belong to very many rows: adaptive execution splits such a partition of this join.
    return (rows.select("vec_id", "x").join(whitened.drop("copies"), "x")
            .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (k, whitened)")
            .selectExpr("vec_id", "k + 1 AS component", f"{model.n}L AS n", "deviation", "whitened",
                        f"array({explained})[k] AS explained", f"{_identity_error(whitened, model)!r}D AS identity_error"))


def whole_steps(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the embedding rounded down to whole steps; rows without a complete, finite embedding drop."""
    entry = "CAST(c AS DOUBLE)"
    complete = f"embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs({entry}) < double('inf'))"
    step = fail_if_sql(f"abs({entry}) * {STEPS} > {LARGEST}", "an embedding entry is too large", f"floor({entry} * {STEPS}) + {SHIFT}L")
    return embeddings.where(complete).selectExpr("vec_id", f"transform(embedding, c -> {step}) AS x")


def whitening_query(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of all complete embeddings, fitted on the distinct ones."""
    return whiten(whole_steps(read(spark, folder, "embeddings")))

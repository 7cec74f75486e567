"""Document quality by a generalised additive model with pairwise interactions.

Each text becomes a few figures, such as the share of capitals or of repeated words,
and each figure a bin. Boosted trees of at most four leaves learn the model, one
figure after the other in cycles and then the pairs that explain most of what is
left. All trees of a figure or pair add up to one lookup table, so a score is a sum
of table entries that can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.labelled import fold, sample
from emberstack.llm.tables import read
from emberstack.llm.words import WordScanner, grams, text_bytes

SAMPLE_PER_CLASS = 8000
BINS = 32
CYCLES, PAIR_CYCLES = 120, 40
PAIRS = 10
RATE = 0.15

#: Bytes whose share of a text is a figure.
BYTE_SHARES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "full_stops": b".", "commas": b",", "exclamations": b"!",
    "bars": b"|", "symbols": b"#$%&*+<=>@^_~", "brackets": b"()[]{}\\/", "line_ends": b"\n", "outside_ascii": bytes(range(128, 256)),
}
FIGURES = [*BYTE_SHARES, "log_words", "word_length", "distinct_words", "doubled_words", "repeated_runs"]


def figures(scanner: WordScanner, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Rows of ``FIGURES`` for each text; all zero for a text without words."""
    data, offsets = text_bytes(texts)
    shares = np.zeros((len(BYTE_SHARES), 256), bool)
    for k, chars in enumerate(BYTE_SHARES.values()):
        shares[k, list(chars)] = True
    for words in scanner.scan(texts):
        cuts = offsets[words.rows.start:words.rows.stop + 1] - offsets[words.rows.start]
        part = data[offsets[words.rows.start]:offsets[words.rows.stop]]
        n, size = np.diff(words.first), np.diff(cuts)
        out = np.zeros((len(n), len(FIGURES)))
        for k in range(len(shares)):
            total = np.concatenate([[0], np.cumsum(shares[k][part], dtype=np.int64)])
            out[:, k] = (total[cuts[1:]] - total[cuts[:-1]]) / np.maximum(1, size)
        out[:, len(shares)] = np.log1p(n)
        out[:, len(shares) + 1] = size / np.maximum(1, n)
        runs = grams(words.hashes, 3)
        for i, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            own = words.hashes[low:high]
            if high > low:
                out[i, -3] = len(np.unique(own)) / (high - low)
                out[i, -2] = np.count_nonzero(own[1:] == own[:-1]) / (high - low)
                out[i, -1] = 1 - len(np.unique(runs[low:high - 2])) / (high - low - 2) if high - low > 2 else 0
        out[n == 0] = 0
        yield words.rows, out


class AdditiveModel(NamedTuple):
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    base: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def odds(self, x: np.ndarray) -> np.ndarray:
        at = self.bins(x)
        out = self.base + sum(self.tables[k][at[:, k]] for k in range(len(self.edges)))
        return out + sum(self.pair_tables[k][at[:, a], at[:, b]] for k, (a, b) in enumerate(self.pairs))

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(x), -30, 30)))


def _gain(pull: np.ndarray, bend: np.ndarray) -> np.ndarray:
    return pull * pull / (bend + 1.0)


def _tree(pull: np.ndarray, bend: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin in the best tree of ``depth`` levels over sums of slopes and curvatures."""
    if depth and len(pull) > 1:
        left, left_bend = np.cumsum(pull)[:-1], np.cumsum(bend)[:-1]
        gain = _gain(left, left_bend) + _gain(pull.sum() - left, bend.sum() - left_bend)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(pull.sum(), bend.sum()) + 1e-9:
            return np.concatenate([_tree(pull[:cut], bend[:cut], depth - 1), _tree(pull[cut:], bend[cut:], depth - 1)])
    return np.full(len(pull), pull.sum() / (bend.sum() + 1.0))


def _quadrants(pull: np.ndarray, bend: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both figures of a pair once."""
    low, low_bend = pull.cumsum(0).cumsum(1), bend.cumsum(0).cumsum(1)
    # Both low, first low, second low, none low: in this order below, too.
    parts = [(low, low_bend), (low[:, -1:] - low, low_bend[:, -1:] - low_bend), (low[-1:] - low, low_bend[-1:] - low_bend),
             (low[-1, -1] - low[:, -1:] - low[-1:] + low, low_bend[-1, -1] - low_bend[:, -1:] - low_bend[-1:] + low_bend)]
    gain = sum(_gain(a, b) for a, b in parts)[:-1, :-1]
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    values = [float(a[i, j] / (b[i, j] + 1.0)) for a, b in parts]
    out = np.empty(pull.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


def fit_additive(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> AdditiveModel:
    """Learn the tables from figures ``x``, classes ``y`` (0 or 1) and row weights."""
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(x.shape[1])]
    rate = np.clip((weight * y).sum() / weight.sum(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, np.zeros((x.shape[1], BINS)), [], np.zeros((0, BINS, BINS)), float(np.log(rate / (1 - rate))))
    at = model.bins(x)
    odds = np.full(len(x), model.base)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(cell, weight * (y - p), size), np.bincount(cell, weight * p * (1 - p), size)

    for _ in range(CYCLES):
        for k in range(x.shape[1]):
            step = RATE * np.clip(_tree(*sums(at[:, k], BINS)), -4, 4)
            model.tables[k] += step
            odds += step[at[:, k]]
    ranked = []
    for a, b in combinations(range(x.shape[1]), 2):
        pull, bend = sums(at[:, a] * BINS + at[:, b], BINS * BINS)
        ranked.append((-_quadrants(pull.reshape(BINS, BINS), bend.reshape(BINS, BINS))[0], a, b))
    pairs = [(a, b) for _, a, b in sorted(ranked)[:PAIRS]]
    tables = np.zeros((len(pairs), BINS, BINS))
    for _ in range(PAIR_CYCLES):
        for k, (a, b) in enumerate(pairs):
            pull, bend = sums(at[:, a] * BINS + at[:, b], BINS * BINS)
            step = RATE * np.clip(_quadrants(pull.reshape(BINS, BINS), bend.reshape(BINS, BINS))[1], -4, 4)
            tables[k] += step
            odds += step[at[:, a], at[:, b]]
    return model._replace(pairs=pairs, pair_tables=tables)


def _sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = WordScanner(lower=True)
    for batch in batches:
        for rows, x in figures(scanner, batch.column("text")):
            part = batch.slice(rows.start, len(x))
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("weight"), pa.array(x.tolist(), pa.list_(pa.float64()))],
                                             names=["label", "weight", "figures"])


def fit(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int = SAMPLE_PER_CLASS) -> AdditiveModel:
    """Learn from at most ``per_class`` of the ``usable`` labelled rows of each class.

    Without rows of both classes every text gets the same score: the share of
    class 1 among the rows, or one half without rows.
    """
    # At most twice per_class rows of three numbers.
    chosen = F.broadcast(sample(labels, label, usable, per_class))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("text", "label", "weight")
            .mapInArrow(_sample_batches, "label int, weight double, figures array<double>").toPandas())
    if rows.label.nunique() < 2:
        share = float(rows.label.mean()) if len(rows) else 0.5
        odds = np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1 - 1e-3))
        return AdditiveModel([np.zeros(0)] * len(FIGURES), np.zeros((len(FIGURES), BINS)), [], np.zeros((0, BINS, BINS)), float(odds))
    rows = rows.sort_values(["label", "weight", "figures"], ignore_index=True, key=lambda c: c.map(tuple) if c.name == "figures" else c)
    return fit_additive(np.stack(rows.figures), rows.label.to_numpy(float), rows.weight.to_numpy())


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is of good quality; null is scored as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(lower=True)
        for batch in batches:
            for rows, x in figures(scanner, batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(rows.start, len(x)), pa.array(model.score(x))], names=["doc_id", "score"])
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside fold 1 of 3."""
    docs = read(spark, folder, "documents")
    model = fit(docs, read(spark, folder, "labels"), "quality", fold(3) != 1)
    return (score(docs, model).withColumn("held_out", fold(3) == 1)
            .selectExpr("doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"))

"""Toxicity scores by weak supervision.

Many weak voters look at a sample of documents: lists of words and word
beginnings that are more common in toxic texts, a short list of known insults, and
patterns such as shouting. A generative label model estimates how often each
voter fires in either class and how voters depend on each other, and turns votes
and given labels into the posterior probability that a document is toxic. A linear
classifier learns these posteriors from term densities, and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.labelled import fold, sample
from emberstack.llm.tables import read
from emberstack.llm.words import WordScanner, text_bytes, text_slices

#: Insults that count as terms even where the sample doesn't show them.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown")
#: Word beginnings that are terms, in bytes; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6, 7, 8)
TERMS = 512
TOXIC_WEIGHT = 3
#: Terms in one word list of the voters.
LIST_TERMS = 32
#: How often a given label is right.
LABEL_ACCURACY = 0.98
SAMPLE_PER_CLASS = 4000
#: Letters and every byte outside ASCII; punctuation, digits and space part the words.
LETTERS = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


class Terms(NamedTuple):
    rows: slice
    owner: np.ndarray
    hashes: np.ndarray
    patterns: np.ndarray
    n_words: np.ndarray


def scan_terms(scanner: WordScanner, texts: pa.Array) -> Iterator[Terms]:
    """Every word and word beginning of each text, and the texts' pattern figures."""
    data, offsets = text_bytes(texts)
    for rows in text_slices(offsets):
        starts, ends, first = scanner.spans(data, offsets, rows)
        part = data[offsets[rows.start]:offsets[rows.stop]]
        total, words = scanner.running_hash(part), np.repeat(np.arange(len(first) - 1), np.diff(first))
        owner, hashes = [], []
        for k, size in enumerate(BEGINNINGS):
            long = ends - starts > size
            low = starts[long]
            hashes.append(scanner.span_hashes(total, low, low + size if size else ends[long]) ^ np.uint64(k))
            owner.append(words[long])
        yield Terms(rows, np.concatenate(owner), np.concatenate(hashes), _patterns(part, offsets[rows.start:rows.stop + 1] - offsets[rows.start]), np.diff(first))


def _patterns(part: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Per text: share of capitals, exclamation marks and question marks in its bytes."""
    out = np.zeros((len(cuts) - 1, 3), np.float32)
    for k, hit in enumerate(((part >= 65) & (part <= 90), part == 33, part == 63)):
        total = np.concatenate([[0], np.cumsum(hit)])
        out[:, k] = (total[cuts[1:]] - total[cuts[:-1]]) / np.maximum(1, np.diff(cuts))
    return out


def term_hashes(words: tuple[str, ...]) -> np.ndarray:
    scanner = WordScanner(lower=True, word_byte=LETTERS)
    return np.concatenate([t.hashes[:1] for w in words for t in scan_terms(scanner, pa.array([w]))])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either class that hold a term, added up within each batch."""
    scanner = WordScanner(lower=True, word_byte=LETTERS)
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for terms in scan_terms(scanner, batch.column("text")):
            order = np.lexsort((terms.owner, terms.hashes))
            hashes, owner = terms.hashes[order], terms.owner[order]
            once = np.ones(len(hashes), bool)
            once[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            toxic = labels[terms.rows][owner[once]]
            hashes, at = np.unique(hashes[once], return_inverse=True)
            found = np.bincount(at, toxic, len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(found), pa.array(np.bincount(at, minlength=len(hashes)) - found)],
                names=["term", "toxic", "clean"])


class TermTable:
    """Finds the places of hashes in a small sorted list of terms."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.terms >> np.uint64(44)).astype(np.int64)] = True

    def density(self, found: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term place and how dense the term is there, for the terms that occur."""
        near = self.maybe[(found.hashes >> np.uint64(44)).astype(np.int64)]
        hashes, owner = found.hashes[near], found.owner[near]
        place = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
        hit = self.terms[place] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        cells, counts = np.unique(owner[hit] * len(self.terms) + place[hit], return_counts=True)
        doc, place = cells // max(1, len(self.terms)), cells % max(1, len(self.terms))
        return doc, place, np.log1p(1000 * counts / (found.n_words[doc] + 100))


def _sample_features(table: TermTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(lower=True, word_byte=LETTERS)
        for batch in batches:
            for terms in scan_terms(scanner, batch.column("text")):
                row = np.zeros((len(terms.patterns), len(table.terms) + 3), np.float32)
                doc, place, dense = table.density(terms)
                row[doc, place] = dense
                row[:, len(table.terms):] = terms.patterns
                part = batch.slice(terms.rows.start, len(row))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), part.column("weight"), pa.array([r.tobytes() for r in row], pa.binary())],
                    names=["label", "weight", "features"])
    return run


def fit_linear(x: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 0.1, steps: int = 12) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    beta, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - target)) + ridge * beta
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None].astype(x.dtype)).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        beta -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return beta


def label_model(votes: np.ndarray, known: np.ndarray, weight: np.ndarray, passes: int = 10) -> np.ndarray:
    """Posterior probability of class 1 of every row, from its weak votes and its given label.

    Each class has a mean for every voter (its accuracy) and both share one
    covariance (the voters' dependence), so that voters who repeat each other
    don't count twice. A given label (``known`` is 0 or 1, else -1) is one more
    voter, right in ``LABEL_ACCURACY`` of all cases: clear votes outweigh a wrong
    one. Means and posteriors are estimated in turns, and the votes' odds are set
    to agree with the given labels on average.
    """
    seen = known >= 0
    given = np.where(seen, np.where(known == 1, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)), 0)
    posterior = np.where(seen, known, 0.5).astype(float)
    for step in range(passes):
        use = weight * (seen if step == 0 else 1)
        high, low = use * posterior, use * (1 - posterior)
        if not high.sum() or not low.sum():
            return posterior
        mean_1, mean_0 = high @ votes / high.sum(), low @ votes / low.sum()
        a, b = votes - mean_1, votes - mean_0
        spread = ((a * high[:, None]).T @ a + (b * low[:, None]).T @ b) / use.sum()
        spread += np.eye(votes.shape[1]) * (0.01 + 0.05 * np.trace(spread) / votes.shape[1])
        evidence = (votes - (mean_1 + mean_0) / 2) @ np.linalg.solve(spread, mean_1 - mean_0)
        slope, base = fit_linear(evidence[seen, None], known[seen].astype(float), weight[seen], 1e-3, 30)
        posterior = 1 / (1 + np.exp(-np.clip(slope * evidence + base + given, -30, 30)))
    return posterior


def term_voters(found: np.ndarray, known: np.ndarray) -> list[np.ndarray]:
    """Votes of word lists: terms of like strength form a list, which votes if a text holds one of them, and again if two.

    ``found`` says which row holds which term. A term is strong if far more of the
    known toxic rows hold it than of the known clean ones.
    """
    strength = found[known == 1].mean(0) / (found[known == 0].mean(0) + 1e-3)
    order = np.argsort(-strength, kind="stable")
    counts = [found[:, order[k:k + LIST_TERMS]].sum(1) for k in range(0, len(order), LIST_TERMS)]
    return [count >= least for count in counts for least in (1, 2)]


class ToxicityModel(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled rows of each class, and as many unlabelled texts.

    ``usable`` says which rows may be learnt from. Without rows of both classes
    the model knows only the listed insults.
    """
    chosen = sample(labels, label, usable, per_class)
    chosen = chosen.union(docs.join(labels.where(F.col(label).isNotNull()), "doc_id", "left_anti").where("doc_id IS NOT NULL").select("doc_id")
                          .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                          .selectExpr("doc_id", "-1 AS label", "1D AS weight"))
    # Three classes of at most per_class rows of three numbers: small enough for every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "weight").persist()
    try:
        counted = (texts.where("label >= 0").select("text", "label")
                   .mapInArrow(_count_terms, "term long, toxic long, clean long").groupBy("term")
                   .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
        totals = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
        n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
        lift = F.log((F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1)))
        mined = (counted.where("toxic >= 3").withColumn("score", F.col("toxic") * lift).where("score > 0")
                 .orderBy(F.desc("score"), "term").limit(TERMS).collect())
        ranked = np.array([r.term for r in mined], np.int64).view(np.uint64)
        known = term_hashes(INSULTS)
        table = TermTable(np.concatenate([ranked, known]))
        rows = texts.mapInArrow(_sample_features(table), "label int, weight double, features binary").toPandas()
    finally:
        texts.unpersist()
    if not n_toxic or not n_clean:
        weights = np.append(np.where(np.isin(table.terms, known), 3.0, 0.0), [0, 0, 0, -2.0])
        return ToxicityModel(table.terms, weights)
    x = np.frombuffer(b"".join(rows.features), np.float32).reshape(len(rows), -1)
    voters = [*term_voters(x[:, :-3] > 0, rows.label.to_numpy()), x[:, np.searchsorted(table.terms, known)].max(axis=1) > 0,
              x[:, -3] > 0.3, x[:, -2] > 0.01, x[:, -1] > 0.01]
    weight = rows.weight.to_numpy()
    posterior = label_model(np.column_stack(voters).astype(float), rows.label.to_numpy(), weight)
    # A missed toxic text costs as much as TOXIC_WEIGHT flagged clean ones.
    return ToxicityModel(table.terms, fit_linear(x, posterior, weight * (1 + (TOXIC_WEIGHT - 1) * posterior)))


def _score_batches(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, table = WordScanner(lower=True, word_byte=LETTERS), TermTable(model.terms)
        n = len(model.terms)
        for batch in batches:
            for terms in scan_terms(scanner, batch.column("text_to_score")):
                doc, place, dense = table.density(terms)
                odds = np.bincount(doc, model.weights[place] * dense, len(terms.patterns)).astype(float)
                odds += terms.patterns @ model.weights[n:-1] + model.weights[-1]
                part = batch.slice(terms.rows.start, len(odds))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], names=["row", "score"])
    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``row``, all columns of ``docs``, and ``score``, the probability that the whole text is toxic.

    Null and empty texts get the score of a text without any term.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text_to_score"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, score double"
    return rows.mapInArrow(_score_batches(model), schema)


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 0 of 5."""
    docs = read(spark, folder, "documents")
    model = fit(docs, read(spark, folder, "labels"), "toxic", fold(5) != 0)
    ids = docs.select("doc_id", "text")
    return (score(ids, model).select("row.doc_id", "score").withColumn("held_out", fold(5) == 0)
            .selectExpr("doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"))

"""Ranked lexical search: the documents that best match each item, over all documents.

Items are cut into tiles with a vocabulary of their own, and documents into tiles of
a few hundred. A score sheet of an item tile and a document tile is one matrix
product: term counts of the items times the impact of each term in each document.
All factors are whole numbers and every partial sum stays below 2**53, so products
in float64 are exact. Each task keeps the best documents of its own rows, and only
those meet in the final ranking.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberstack.llm.tables import read
from emberstack.llm.words import WordScanner

TOP = 10
#: Characters of items that are searched for in one pass over the documents.
PASS_CHARS = 1 << 24
#: Entries of a matrix: item counts of a tile, and term impacts of a document tile.
TILE_ENTRIES = 1 << 20
#: Letters and digits; every character outside ASCII counts as a letter.
TERM_BYTE = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: Largest value of ``impact`` and of a term weight (for up to 2**62 documents).
IMPACT, WEIGHT = 1_000_000, 44_000


class Collection(NamedTuple):
    """Documents with terms, terms of all documents, and documents that hold each vocabulary term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding.tolist()], np.int64)

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Eight times the length factor of each document, relative to the mean length."""
        return np.array([8 * (100 - 75 + 75 * n * self.documents // max(1, self.terms)) for n in lengths.tolist()], np.int64)


class ItemTile(NamedTuple):
    """Term occurrences of item parts: row and position in the tile's own ``vocabulary``; ``owner`` is the item of each row."""

    vocabulary: np.ndarray
    row: np.ndarray
    column: np.ndarray
    owner: np.ndarray

    def counts(self) -> np.ndarray:
        size = len(self.owner), len(self.vocabulary)
        return np.bincount(self.row * size[1] + self.column, minlength=size[0] * size[1]).reshape(size).astype(float)


def item_tiles(terms: list[np.ndarray], part: int = 2 ** 53 // (IMPACT * WEIGHT)) -> list[ItemTile]:
    """Tiles over items given by the vocabulary positions of their terms, repeats included.

    An item of more than ``part`` terms is cut into parts, so that no score sum leaves the exact range.
    """
    parts = [(i, own[k:k + part]) for i, own in enumerate(terms) for k in range(0, len(own), part)]
    tiles, start = [], 0
    while start < len(parts):
        seen, end = set(parts[start][1].tolist()), start + 1
        while end < len(parts):
            new = set(parts[end][1].tolist()) - seen
            if (end - start + 1) * (len(seen) + len(new)) > TILE_ENTRIES:
                break
            seen |= new
            end += 1
        vocabulary = np.array(sorted(seen))
        own = [terms for _, terms in parts[start:end]]
        tiles.append(ItemTile(vocabulary, np.repeat(np.arange(len(own)), [len(x) for x in own]),
                              np.searchsorted(vocabulary, np.concatenate(own)), np.array([i for i, _ in parts[start:end]])))
        start = end
    return tiles


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores above 0; of equal scores the smallest ids."""
    found = np.flatnonzero(scores > 0)
    if len(found) > k:
        least = np.partition(scores[found], -k)[-k]
        found = found[scores[found] >= least]
    return found[np.lexsort((ids[found], -scores[found]))][:k]


class Found(NamedTuple):
    """Documents by number of terms, and how often they hold which vocabulary term, by document."""

    lengths: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray


def find_terms(scanner: WordScanner, texts: pa.Array, vocabulary: np.ndarray) -> Found:
    """The terms of ``vocabulary`` (ascending hashes) in each text."""
    size, parts = max(1, len(vocabulary)), [Found(*[np.zeros(0, np.int64)] * 4)]
    for words in scanner.scan(texts):
        lengths = np.diff(words.first)
        doc = np.repeat(np.arange(words.rows.start, words.rows.start + len(lengths)), lengths)
        at = np.searchsorted(vocabulary, words.hashes)
        known = np.append(vocabulary, np.uint64(0))[at] == words.hashes
        known &= at < len(vocabulary)
        cell, times = np.unique(doc[known] * size + at[known], return_counts=True)
        parts.append(Found(lengths, cell // size, cell % size, times))
    return Found(*map(np.concatenate, zip(*parts, strict=True)))


def collection(docs: DataFrame, vocabulary: np.ndarray) -> Collection:
    """Counts over all documents; one number per vocabulary term reaches the driver."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, total = WordScanner(lower=True, word_byte=TERM_BYTE), np.zeros(size + 2, np.int64)
        for batch in batches:
            found = find_terms(scanner, batch.column("text"), vocabulary)
            total[:size] += np.bincount(found.term, minlength=size)
            total[size:] += np.count_nonzero(found.lengths), found.lengths.sum()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "figure"])

    out = np.zeros(size + 2, np.int64)
    cells = docs.select("text").mapInArrow(run, "cell long, figure long").groupBy("cell").agg(F.sum("figure").alias("figure"))
    for row in cells.collect():
        out[row.cell] = row.figure
    return Collection(int(out[size]), int(out[size + 1]), out[:size])


def tile_scores(tile: ItemTile, found: Found, impact: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scores of the tile's items for one tile of documents after the other: first document, items, and a row per item."""
    at = np.minimum(np.searchsorted(tile.vocabulary, found.term), len(tile.vocabulary) - 1)
    known = tile.vocabulary[at] == found.term
    doc, at, impact, counts = found.doc[known], at[known], impact[known], tile.counts()
    firsts = np.flatnonzero(np.diff(tile.owner, prepend=-1))
    step = max(1, TILE_ENTRIES // len(tile.vocabulary))
    for low in range(0, len(found.lengths), step):
        a, b = np.searchsorted(doc, [low, low + step])
        impacts = np.zeros((len(tile.vocabulary), min(step, len(found.lengths) - low)))
        impacts[at[a:b], doc[a:b] - low] = impact[a:b]
        yield low, tile.owner[firsts], np.add.reduceat((counts @ impacts).astype(np.int64), firsts)


def _search(docs: DataFrame, items: list[tuple[int, str | None]], top: int) -> DataFrame:
    """The best documents of each task for ``items``: ``item`` (position in ``items``), ``doc_id``, ``score``."""
    scanner = WordScanner(lower=True, word_byte=TERM_BYTE)
    terms: list[np.ndarray] = []
    for words in scanner.scan(pa.array([text for _, text in items], pa.string())):
        terms += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    whole = collection(docs, vocabulary)
    weights = whole.weights()
    tiles = item_tiles([np.searchsorted(vocabulary, own) for own in terms])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(lower=True, word_byte=TERM_BYTE)
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), find_terms(scanner, batch.column("text"), vocabulary)
            impact = weights[found.term] * (1_000_000_000 * found.times // (1000 * found.times + whole.norms(found.lengths)[found.doc]))
            for tile in tiles:
                for low, scored, scores in tile_scores(tile, found, impact):
                    own = ids[low:low + scores.shape[1]]
                    least = np.array([kept[i][1][-1] if len(kept[i][1]) == top else 1 for i in scored.tolist()])
                    for row in np.flatnonzero(scores.max(1) >= least).tolist():
                        new = best(scores[row], own, top)
                        old = kept[scored[row]]
                        all_ids, all_scores = np.append(old[0], own[new]), np.append(old[1], scores[row][new])
                        new = best(all_scores, all_ids, top)
                        kept[scored[row]] = all_ids[new], all_scores[new]
        for item, (own, scores) in enumerate(kept):
            if len(own):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), item)), pa.array(own), pa.array(scores)], names=["item", "doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each row of ``items``: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters and digits, only A-Z lower-cased. A rare term weighs more,
    further occurrences add less and less, and long documents count for less. Only scores
    above 0 count; of equal ones the smaller ``doc_id`` ranks first. Null and blank texts
    match nothing. Items with the same id and text are one item; with the same id and
    other texts they are ranked apart. Repeated documents are ranked one by one.

    Items of very much text are searched in several passes over the documents.
    """
    session = docs.sparkSession
    wanted = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = math.ceil(chars / PASS_CHARS) or 1
    out = None
    for k in range(passes):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        keys = session.createDataFrame([(i, row.item_id) for i, row in enumerate(own)], f"item long, item_id {dict(items.dtypes)['item_id']}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = (_search(docs, [(row.item_id, row.text) for row in own], top)
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        # One short row per item of this pass.
        part = ranked.join(F.broadcast(keys), "item").select("item_id", "rank", "doc_id", "score")
        out = part if out is None else out.union(part)
    return out


def search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

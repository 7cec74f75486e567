"""Removes passages that occur earlier in the corpus, down to ``WINDOW`` words.

Hashing every window of every text would cost a shuffled row per word. Instead,
short runs of ``ANCHOR`` words are hashed only at positions whose remainder modulo
``PERIOD`` is in ``COVER``. These remainders are a difference cover: every shift
between two positions is the difference of two of them, so two equal windows always
share an anchor at the same place inside, wherever they stand. Around anchors that
occur twice, the windows themselves are then compared.

Documents are worked on in chunks of a few megabytes. A chunk asks about each
distinct hash once and gets the answer back, so a passage in a third of all texts
costs one row per chunk, and texts are shuffled only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.tables import read
from emberstack.llm.words import WordScanner, grams, text_bytes, text_slices

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
CHUNK_BYTES = 8 << 20
#: Text that one task works through, chunk by chunk.
TASK_BYTES = 256 << 20
_LAST = np.iinfo(np.int64).max


class Chunk:
    """Documents of one chunk, by ascending id, as one run of word hashes."""

    def __init__(self, docs: pa.Table):
        ids = docs.column("doc_id").combine_chunks().fill_null(_LAST)
        docs = docs.set_column(docs.schema.get_field_index("doc_id"), "key", ids).append_column("doc_id", docs.column("doc_id"))
        self.docs = docs.sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks()
        self.number = self.docs.column("chunk")[0].as_py()
        self.scanner = WordScanner(lower=False)
        parts = list(self.scanner.scan(self.docs.column("text")))
        self.hashes = np.concatenate([p.hashes for p in parts])
        self.first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first) for p in parts]))])
        self.owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        self.place = np.arange(len(self.hashes)) - self.first[self.owner]
        self.left = self.first[self.owner + 1] - np.arange(len(self.hashes))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors in texts that are long enough for a window."""
        runs = grams(self.hashes, ANCHOR)
        n = len(runs)
        at = np.flatnonzero(np.isin(self.place[:n] % PERIOD, COVER) & (self.left[:n] >= ANCHOR) & (self.left[:n] + self.place[:n] >= WINDOW))
        return at, runs[at]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window."""
        runs = grams(self.hashes, WINDOW)
        at = np.flatnonzero(self.left[:len(runs)] >= WINDOW)
        return at, runs[at]


def _spread(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """True from ``before`` places ahead of each start up to ``after`` places behind it, exclusive."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, np.maximum(starts - before, 0), 1)
    np.add.at(edge, np.minimum(starts + after, size), -1)
    return np.cumsum(edge[:-1]) > 0


def _member(values: np.ndarray, found: pa.Table) -> np.ndarray:
    known = np.sort(found.column("hash").to_numpy().view(np.uint64))
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _ask_anchors(docs: pa.Table) -> pa.Table:
    chunk = Chunk(docs)
    hashes, times = np.unique(chunk.anchors()[1], return_counts=True)
    return pa.table({"hash": hashes.view(np.int64), "chunk": np.full(len(hashes), chunk.number), "times": times})


def _ask_windows(docs: pa.Table, repeated: pa.Table) -> pa.Table:
    if not docs.num_rows or not repeated.num_rows:
        return pa.table({k: np.zeros(0, np.int64) for k in ("hash", "chunk", "doc", "start")})
    chunk = Chunk(docs)
    at, runs = chunk.anchors()
    near = _spread(at[_member(runs, repeated)], WINDOW - ANCHOR, 1, len(chunk.hashes))
    at, runs = chunk.windows()
    at, runs = at[near[at]], runs[near[at]]
    runs, earliest = np.unique(runs, return_index=True)
    at = at[earliest]
    return pa.table({"hash": runs.view(np.int64), "chunk": np.full(len(runs), chunk.number),
                     "doc": chunk.docs.column("key").to_numpy()[chunk.owner[at]], "start": chunk.place[at]})


def _remove(docs: pa.Table, seen_elsewhere: pa.Table) -> pa.Table:
    if not docs.num_rows:
        return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    chunk = Chunk(docs)
    at, runs = chunk.windows()
    again = np.ones(len(runs), bool)
    again[np.unique(runs, return_index=True)[1]] = False
    gone = _spread(at[again | _member(runs, seen_elsewhere)], 0, WINDOW, len(chunk.hashes))
    return pa.table({"doc_id": chunk.docs.column("doc_id"), "n_words": np.diff(chunk.first),
                     "n_removed": np.bincount(chunk.owner[gone], minlength=len(docs)), "text": _kept_texts(chunk, ~gone)})


def _kept_texts(chunk: Chunk, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    data, offsets = text_bytes(chunk.docs.column("text"))
    out, low = [], 0
    for rows in text_slices(offsets):
        starts, ends, first = chunk.scanner.spans(data, offsets, rows)
        part = data[offsets[rows.start]:offsets[rows.stop]]
        kept = keep[low:low + len(starts)]
        low += len(starts)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
        starts, ends = starts[kept], ends[kept]
        # A space behind every word but a text's last one, on the byte that follows the word.
        spaced = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.zeros(0, bool)
        part = np.append(part, np.uint8(32))
        part[ends[spaced]] = 32
        edge = np.zeros(len(part) + 1, np.int32)
        np.add.at(edge, starts, 1)
        np.add.at(edge, ends + spaced, -1)
        text = part[np.cumsum(edge[:-1]) > 0].tobytes()
        cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, ends - starts + spaced, len(first) - 1))]).astype(np.int64)
        out.append(pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(text)]).cast(pa.string()))
    return pa.chunked_array(out, pa.string())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words that lie in a window seen before.

    Words are runs of non-space characters, unchanged. A window is removed if
    the same words start earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one. ``docs`` needs ``doc_id`` (a whole number) and
    ``text``. Columns: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the kept
    words, joined by spaces). Null texts have no words. Documents without an id
    come after all others; rows that share an id are in the order of their texts.
    """
    docs = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "coalesce(CAST(text AS string), '') AS text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = docs.withColumn("chunk", F.expr(f"pmod(CASE WHEN doc_id IS NULL THEN xxhash64(text) ELSE xxhash64(doc_id) END, {size // CHUNK_BYTES + 1})"))
    # More text makes more tasks, not larger ones, whatever number of partitions the session sets.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES + 1)
    chunks = chunks.repartition(tasks, "chunk")

    anchors = chunks.groupBy("chunk").applyInArrow(_ask_anchors, "hash long, chunk long, times long").repartition(tasks, "hash")
    repeated = (anchors.selectExpr("hash", "chunk", "sum(times) OVER (PARTITION BY hash) AS times")
                .where("times > 1").select("chunk", "hash"))
    windows = (chunks.groupBy("chunk").cogroup(repeated.groupBy("chunk"))
               .applyInArrow(_ask_windows, "hash long, chunk long, doc long, start long")
               .repartition(tasks, "hash"))
    later = (windows.selectExpr("hash", "chunk", "row_number() OVER (PARTITION BY hash ORDER BY doc, start, chunk) AS place")
             .where("place > 1").select("chunk", "hash"))
    return (chunks.groupBy("chunk").cogroup(later.groupBy("chunk"))
            .applyInArrow(_remove, "doc_id long, n_words long, n_removed long, text string"))


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, with a checksum of what is kept."""
    return (remove_repeats(read(spark, folder, "documents"))
            .selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"))

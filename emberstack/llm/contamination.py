"""Finds benchmark passages in training documents.

Every run of ``WINDOW`` normalised words of a benchmark item is a window; a
shorter item is one window. Documents are cut into blocks of half a window, so
wherever a window occurs, it covers a whole block. The blocks' hashes are looked
up in a broadcast set of all such runs inside the windows, and each hit is then
verified word by word. Everything is a DataFrame plan without Python functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.tables import read, saved

WINDOW = 13
#: Benchmark windows are sent to all tasks up to so many bytes; a larger table is joined by a shuffle.
BROADCAST_BYTES = 32 << 20
#: What parts words: all of ASCII but letters and digits.
_GAP = r"[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
#: Words with A-Z in lower case. split() passes over a text once; regexp_extract_all() copies it for every match.
_WORDS = (f"array_remove(split(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
          f"'abcdefghijklmnopqrstuvwxyz'), '{_GAP}'), '')")


def _block(length: int) -> int:
    """The longest block that every run of ``length`` words is sure to cover whole."""
    return (length + 1) // 2


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows: their words, length and the items that hold them."""
    return (benchmark.selectExpr("CAST(item_id AS string) AS item_id", "CAST(text AS string) AS text")
            .where("item_id IS NOT NULL").selectExpr("item_id", f"{_WORDS} AS words").where("size(words) > 0")
            .selectExpr("item_id", "words", f"least({window}, size(words)) AS length")
            .select("item_id", "length", "words", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("start"))
            .selectExpr("item_id", "length", "slice(words, start, length) AS phrase")
            .groupBy("length", "phrase").agg(F.collect_set("item_id").alias("items")))


def _phrase_bytes(phrase: str, items: str) -> str:
    """SQL for the memory that a window takes: its words and items, each with its length and place."""
    return f"64 + aggregate(concat({phrase}, {items}), 0L, (sum, w) -> sum + octet_length(w) + 16)"


def _sent_if_small(table: DataFrame, bytes_of_row: str) -> DataFrame:
    """``table`` marked for broadcast if all its rows together are small enough; every row is measured."""
    size = table.agg(F.sum(F.expr(bytes_of_row))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document lie inside a benchmark window.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Result, one row per document: ``doc_id``, ``row`` (all input columns),
    ``n_words``,
    ``hit_words`` (positions from 0, null without hits), ``items`` (ids as text,
    sorted). Null texts have no words; items without words or id match nothing.
    Documents that share an id, or have none, are each judged on their own text.
    """
    docs = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))
    windows = saved(_windows(benchmark, window), "benchmark-windows")
    sizes = {r.length: r["count"] for r in windows.groupBy("length").count().collect()}
    words = docs.selectExpr("doc_id", f"{_WORDS} AS words")
    hits = None
    for blocks in sorted({_block(n) for n in sizes}):
        # The outer explode keeps Spark from testing each array's size first, which would hash everything twice.
        scanned = words.select("doc_id", F.posexplode_outer(F.expr(
            f"CASE WHEN size(words) >= {blocks} THEN transform(sequence(0, size(words) div {blocks} - 1), "
            f"i -> xxhash64(slice(words, {blocks} * i + 1, {blocks}))) END")).alias("block", "hash"))
        lookup = (windows.where(f"(length + 1) div 2 = {blocks}")
                  .select("*", F.explode(F.expr(f"sequence(0, length - {blocks})")).alias("offset"))
                  .selectExpr(f"xxhash64(slice(phrase, offset + 1, {blocks})) AS hash", "offset", "length", "phrase", "items"))
        lookup = _sent_if_small(lookup, _phrase_bytes("phrase", "items"))
        found = scanned.join(lookup, "hash").selectExpr("doc_id", f"{blocks} * block - offset AS pos", "length", "phrase", "items").where("pos >= 0")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return docs.selectExpr("doc_id", "row", f"size({_WORDS}) AS n_words", "CAST(NULL AS array<int>) AS hit_words", "CAST(array() AS array<string>) AS items")
    hits = saved(hits.groupBy("doc_id").agg(F.collect_set(F.struct("pos", "length", "phrase", "items")).alias("hits")), "hits")
    # Hits grow with the corpus, so Spark chooses how to join them by the size of their table.
    return (docs.alias("d").join(hits.alias("h"), F.expr("d.doc_id <=> h.doc_id"), "left")
            .selectExpr("d.doc_id", "row", f"{_WORDS} AS words", "hits")
            .selectExpr("doc_id", "row", "size(words) AS n_words", "filter(hits, h -> slice(words, h.pos + 1, h.length) = h.phrase) AS hits")
            .selectExpr(
                "doc_id", "row", "n_words",
                "CASE WHEN size(hits) > 0 THEN array_sort(array_distinct(flatten(transform(hits, h -> sequence(h.pos, h.pos + h.length - 1))))) END AS hit_words",
                "CASE WHEN size(hits) > 0 THEN array_sort(array_distinct(flatten(hits.items))) ELSE CAST(array() AS array<string>) END AS items"))


#: A document is contaminated when at least a twentieth of its words are hit.
CONTAMINATED = "hit_words IS NOT NULL AND 20 * size(hit_words) >= n_words"


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document, with the hit items as one checksum."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark")).selectExpr(
        "doc_id", "CAST(n_words AS long) AS n_words", "CAST(coalesce(size(hit_words), 0) AS long) AS n_hit",
        "CAST(size(items) AS long) AS n_items", "sha2(array_join(items, ','), 256) AS items_sha256", f"{CONTAMINATED} AS contaminated")

"""Mixes sources to target weights.

The mix is dealt out in blocks of ``BLOCK`` words. Blocks go to sources one by one
to the highest quotient of target and odd number of blocks already held
(Sainte-Lague), and in the same way from each source to its shards, so that every
shard has an integer quota. A shard's documents lie in seeded order on a ring,
and its blocks are the words that follow a seeded start, round after round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.tables import read, saved

BLOCK = 32
#: Words of one shard, about: its documents are ordered together in one task.
SHARD_WORDS = 2_000_000
#: Rows of a source that one shard holds at most on average, however short they are.
SHARD_ROWS = 100_000
MAX_REPEATS = 3
SEED = 20240607

#: Number of words: runs of characters other than space and the controls 9 to 13.
WORD_COUNT = r"size(array_remove(split(coalesce(CAST(text AS string), ''), '[\\x20\\x09-\\x0D]+'), ''))"


def highest_quotients(weights: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats for each weight, dealt one by one to the highest weight / (2 * held + 1).

    No entry gets more than its ``most``; equal quotients go to the first entry.
    """
    weights, most = np.asarray(weights, float), np.asarray(most, np.int64)
    seats = min(int(seats), int(most[weights > 0].sum()))
    if seats <= 0:
        return np.zeros(len(weights), np.int64)

    def held(rate: float) -> np.ndarray:
        """Seats whose quotient is at least 1 / (2 * rate)."""
        return np.minimum(most, np.floor(np.minimum(weights * rate + 0.5, 2.0**62)).astype(np.int64))

    low, high = 0.0, 1.0 / weights.max()
    while held(high).sum() < seats:
        low, high = high, 2 * high
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if held(middle).sum() < seats else (low, middle)
    out = held(low)
    # Only equal quotients are left between the two rates.
    next_ones = np.flatnonzero(held(high) > out)[:seats - out.sum()]
    out[next_ones] += 1
    return out


def capped_targets(weights: np.ndarray, total: float, most: np.ndarray) -> np.ndarray:
    """Shares of ``total`` by weight; what exceeds an entry's ``most`` goes to the others by weight."""
    weights, most = np.asarray(weights, float), np.asarray(most, float)
    out, free = np.zeros(len(weights)), np.ones(len(weights), bool)
    while free.any():
        share = (total - out[~free].sum()) * weights / weights[free].sum()
        over = free & (share > most)
        if not over.any():
            out[free] = share[free]
            break
        out[over] = most[over]
        free &= ~over
    return out


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    shards = shards.sort_values("shard", ignore_index=True)
    most = -(-MAX_REPEATS * shards["words"] // BLOCK)
    shards["quota"] = highest_quotients(shards["words"], shards["blocks"].iloc[0], most) * BLOCK
    return shards[["source", "shard", "words", "quota"]]


def mix(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. The mix is as large as the
    corpus; sources share it by weight: 1, 2, 3 and again, in the order of their
    names by code point, null last. A source gets at most ``MAX_REPEATS`` times
    its own size; the excess goes to the others. Columns: ``doc_id``, ``size``,
    ``source``, ``source_size``, ``target``, ``taken``. Texts without words, null
    ones too, take part with size 0. The table of sources, one row each, is the
    only thing that the driver sees; rows that repeat an id count each.
    """
    sizes = saved(docs.selectExpr("doc_id", "CAST(source AS string) AS source", f"CAST({WORD_COUNT} AS long) AS size")
                  .withColumn("place", F.xxhash64("doc_id", "size", F.lit(SEED))), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")).toPandas()
    sources = sources.sort_values("source", key=lambda s: s.map(lambda v: (v is None, (v or "").encode())), ignore_index=True)
    size = sources["source_size"].to_numpy(np.int64)
    sources["target"] = capped_targets(np.arange(len(size)) % 3 + 1, float(size.sum()), MAX_REPEATS * size)
    sources["blocks"] = highest_quotients(sources["target"], round(size.sum() / BLOCK), -(-MAX_REPEATS * size // BLOCK))
    sources["shards"] = np.maximum(-(-size // SHARD_WORDS), -(-sources.pop("rows") // SHARD_ROWS)).clip(1)
    # One row per source, as the grouping above shows.
    catalogue = F.broadcast(sizes.sparkSession.createDataFrame(
        sources.astype(object).where(sources.notna(), None), "source string, source_size long, target double, blocks long, shards long"))

    placed = (sizes.alias("s").join(catalogue.alias("c"), F.expr("s.source <=> c.source"), "left")
              .selectExpr("doc_id", "s.source", "size", "place", "source_size", "target", "blocks", "pmod(place, shards) AS shard"))
    quotas = (placed.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
              .groupBy("source").applyInPandas(_shard_quotas, "source string, shard long, words long, quota long"))
    ring = placed.selectExpr("*", "coalesce(sum(size) OVER (PARTITION BY source, shard ORDER BY place, doc_id "
                             "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    start = f"pmod(xxhash64(q.source, q.shard, {SEED}), greatest(1, words))"
    return (ring.alias("r").join(quotas.alias("q"), F.expr("r.source <=> q.source AND r.shard = q.shard"))
            .selectExpr("doc_id", "size", "r.source", "source_size", "target", f"least(quota, {MAX_REPEATS} * words) AS quota",
                        "greatest(1, words) AS words", f"pmod(before - {start}, greatest(1, words)) AS at")
            # The document covers [at, at + size) of the ring, seen from the start; what passes the end is at its front.
            .selectExpr("doc_id", "size", "source", "source_size", "target",
                        "CAST(size * (quota div words) + greatest(0, least(quota % words, at + size) - at)"
                        " + greatest(0, least(quota % words, at + size - words)) AS long) AS taken"))


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")

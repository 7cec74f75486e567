"""Places documents in shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. Shards take turns, each claiming its next free slot, until the table is
full. A document's key picks a slot, and the slot names the shard: placement takes
one lookup, shards are even, and a changed list of shards moves few documents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.tables import read

SLOTS = 65537
SHARDS = 64


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the place in ``shards`` of the shard that owns it; ``slots`` is a prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shard names must be distinct, and there must be between one and as many as slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while True:
        for k in range(len(shards)):
            while owner[place[k]] >= 0:
                place[k] = (place[k] + skip[k]) % slots
            owner[place[k]] = k
            free -= 1
            if not free:
                return owner


def shard(docs: DataFrame, shards: list[str] | None = None, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` (replaced where they exist).

    The key is ``doc_id``; documents without one are placed by their text, so
    that they don't all meet in one shard. Rows with the same key share a shard.
    """
    shards = shards or [f"shard-{k:05d}" for k in range(SHARDS)]
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, slots))], "slot long, shard string")
    keyed = docs.drop("slot", "shard").withColumn("slot", F.expr(
        f"pmod(xxhash64(coalesce(CAST(doc_id AS string), CAST(text AS string), '')), {slots})"))
    # The table has as many rows as slots, whatever the size of the corpus.
    return keyed.join(F.broadcast(table), "slot").select(*[c for c in keyed.columns if c != "slot"], "slot", "shard")


def sharding_query(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    return shard(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "slot", "shard")

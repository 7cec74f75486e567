"""Turns a raw corpus into sharded training data.

Stages, in order: drop toxic documents, keep one document of each near-duplicate
group, drop documents with benchmark passages, mix sources to their target
weights, and place documents in shards. Each stage takes ``(spark, docs, folder)``,
where ``folder`` holds the ``labels`` and ``benchmark`` tables, works on all
documents that the stage before kept, and returns them with the same columns; the
last adds ``slot`` and ``shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm import contamination, mixing, near_duplicates, sharding, toxicity
from emberstack.llm.labelled import fold
from emberstack.llm.tables import read, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit(docs, read(spark, folder, "labels"), "toxic", fold(5) != 0)
    return toxicity.score(docs, model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and all without duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return (contamination.contamination(docs, read(spark, folder, "benchmark"))
            .where(f"NOT ({contamination.CONTAMINATED})").select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix takes its words, to the nearest whole number."""
    copies = (mixing.mix(docs).groupBy(F.col("doc_id").alias("mixed_id"))
              .agg(F.expr("CAST(round(sum(taken) / greatest(1, sum(size))) AS int) AS copies")).where("copies > 0"))
    return (docs.join(copies, F.expr("doc_id <=> mixed_id"))
            .select(*[docs[c] for c in docs.columns], F.explode(F.expr("sequence(1, copies)")).alias("copy"))
            .select(docs.columns))


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard."""
    return sharding.shard(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("place_in_shards", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared work folder and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs

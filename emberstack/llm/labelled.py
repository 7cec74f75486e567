"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Fold of a document: the checksum of its id as text, modulo ``folds``; null ids are in fold -1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def sample(labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """At most ``per_class`` usable rows of each class, the same on every run.

    Rows without an id or a label are left out, and of an id with several rows
    only the highest label counts. Columns: ``doc_id``, ``label``, ``weight`` (how
    many rows of the class each sampled one stands for).
    """
    rows = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg((F.max(label) > 0).cast("int").alias("label")))
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    parts = [(rows.where(f"label = {k}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              .withColumn("weight", F.lit(sizes.get(k, 0) / max(1, min(per_class, sizes.get(k, 0))))))
             for k in (0, 1)]
    return parts[0].union(parts[1])

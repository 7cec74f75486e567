"""Audits: distinct labels, unmapped keys, dimension summaries, label differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_dims(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Each dimension with its distinct non-null labels (code point order) and their count.

    Labels are made distinct per dimension before they are gathered, so
    only one row per label reaches the final list. ``dim, n_labels, labels``.
    """
    labels = df.select(*[F.col(d).cast("string") for d in dims]).unpivot(
        [], list(dims), "dim", "label").where(F.col("label").isNotNull()).distinct()
    out = labels.groupBy("dim").agg(F.array_sort(F.collect_list("label")).alias("labels"))
    present = out.select("dim", F.size("labels").cast("int").alias("n_labels"), "labels")
    names = df.sparkSession.createDataFrame([(d,) for d in dims], "dim string")
    return names.join(present, "dim", "left").select(
        "dim", F.coalesce("n_labels", F.lit(0)).alias("n_labels"),
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"))


def label_diff(left: DataFrame, right: DataFrame, dims: Sequence[str],
               sides: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Label combinations found on one side only, with the side they are on."""
    a = left.select(*dims).distinct()
    b = right.select(*dims).distinct()
    return (a.exceptAll(b).withColumn("side", F.lit(sides[0]))
            .unionByName(b.exceptAll(a).withColumn("side", F.lit(sides[1]))))

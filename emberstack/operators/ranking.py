"""Top-k per group and approximate distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], value: str, tie: Sequence[str], k: int,
          rank: str = "rank") -> DataFrame:
    """The ``k`` largest rows per group, ranked 1..k without gaps.

    Ties on ``value`` break by ``tie`` ascending. The rank filter sits
    directly on the window, so Spark limits each group within every task
    before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), *[F.col(t).asc() for t in tie])
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str,
                     qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group: ``group..., q, value``.

    Each value is an input value whose rank is within ``1 / accuracy`` of the
    wanted rank (a mergeable sketch per group, so large groups stay spread
    over tasks).
    """
    agg = df.groupBy(*group).agg(
        F.percentile_approx(F.col(value), [float(q) for q in qs], accuracy).alias("_v"))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(*group, F.inline(F.arrays_zip(qcol.alias("q"), F.col("_v").alias("value"))))

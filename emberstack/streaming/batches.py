"""Grouping the rows of one micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


def gathered(batch: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``batch`` with equal ``keys`` in one partition.

    The number of partitions follows the batch and the cores, not the session's setting for
    shuffles: that one suits whole tables and would give each small batch as many tasks.
    """
    tasks = max(batch.rdd.getNumPartitions(), batch.sparkSession.sparkContext.defaultParallelism)
    return batch.repartition(tasks, *keys)

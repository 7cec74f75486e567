"""Grouped sums, label merges, World totals and key completion.

Missing is not zero in Spark: a sum over nothing or over NULLs is NULL.
Every grouped sum here goes through ``summed`` so that, as in the release
rules, a group with no value gives 0 and rows with a missing key are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstack import presets
from emberstack.functions.labels import invert_groups, relabel
from emberstack.runtime import fail_if


def summed(value: str = "value") -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0)).alias(value)


def sum_by(df: DataFrame, dims: Sequence[str], value: str = "value") -> DataFrame:
    """Sum ``value`` per ``dims``; rows with a missing key drop, all-missing gives 0."""
    return df.na.drop(subset=list(dims)).groupBy(*dims).agg(summed(value))


def merge_labels(df: DataFrame, dim: str, groups: dict[str, Sequence[str]],
                 dims: Sequence[str], value: str = "value") -> DataFrame:
    """Replace member labels by their group label and sum; other labels stay."""
    mapping = invert_groups(groups)
    return sum_by(df.withColumn(dim, relabel(F.col(dim), mapping)), dims, value)


def no_world(country: Column, world: str = presets.WORLD) -> Column:
    return fail_if(country == world, f"input already holds {world} rows", country)


def sum_with_world(df: DataFrame, keys: Sequence[str], country: str = "country",
                   values: Sequence[str] = ("value",), world: str = presets.WORLD) -> DataFrame:
    """Per-country sums and a World sum over all countries, in one aggregation.

    Uses grouping sets ``(keys, country)`` and ``(keys)``: one scan, one
    shuffle, with map-side partial sums. ``country`` must never be NULL
    and must not already hold World.
    """
    keyed = df.withColumn(country, no_world(F.col(country), world))
    cols = [*keys, country]
    grouped = keyed.groupingSets([cols, list(keys)], *cols).agg(
        *[summed(v) for v in values], F.grouping(country).alias("_world"))
    return grouped.select(
        *keys,
        F.when(F.col("_world") == 1, F.lit(world)).otherwise(F.col(country)).alias(country),
        *values)


def add_world(df: DataFrame, groups: Sequence[str], country: str = "country",
              value: str = "value", world: str = presets.WORLD) -> DataFrame:
    """Append a World row per group, the sum of the rows present."""
    checked = df.withColumn(country, no_world(F.col(country), world))
    total = sum_by(checked, groups, value).withColumn(country, F.lit(world))
    return checked.unionByName(total.select(*df.columns))


def complete(df: DataFrame, domain: DataFrame, keys: Sequence[str], value: str = "value",
             fill: float = 0.0) -> DataFrame:
    """Give every key of ``domain`` a row, ``fill`` where ``df`` has none.

    Implemented as a union with the domain at ``fill`` followed by one
    grouped sum, so it costs one shuffle and no join. ``df`` must already
    be unique on ``keys``.
    """
    zeros = domain.select(*keys).withColumn(value, F.lit(fill).cast("double"))
    return df.select(*keys, value).unionByName(zeros).groupBy(*keys).agg(summed(value))

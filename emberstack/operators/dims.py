"""Dimension handling: rename, assign, drop, relabel, select, split, reshape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstack.functions.labels import relabel as relabel_col
from emberstack.runtime import fail_if


def relabel(df: DataFrame, dim: str, mapping: dict[str, str]) -> DataFrame:
    """Replace labels of ``dim`` by ``mapping``; unmapped labels pass through."""
    return df.withColumn(dim, relabel_col(F.col(dim), mapping))


def filter_labels(df: DataFrame, dim: str, labels: Sequence[str]) -> DataFrame:
    """Keep rows whose ``dim`` is one of ``labels``."""
    return df.where(F.col(dim).isin(list(labels)))


def require_labels(df: DataFrame, dim: str, labels: Sequence[str]) -> DataFrame:
    """As ``filter_labels``, but an absent label fails the job.

    The wanted labels are exploded from a literal and left-joined to the
    distinct labels found; the check is part of the result's plan.
    """
    found = df.select(F.col(dim).alias("_label")).distinct().withColumn("_found", F.lit(True))
    wanted = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(x) for x in labels])).alias("_label"))
    check = wanted.join(found, "_label", "left").select(
        fail_if(F.col("_found").isNull(), f"labels of {dim} missing: one of {list(labels)}",
                F.col("_label")).alias(dim))
    return df.join(F.broadcast(check), dim, "left_semi")


def split_dim(df: DataFrame, dim: str, sep: str, into: Sequence[str]) -> DataFrame:
    """Split labels such as ``DM_SAVA`` into the dimensions ``into``.

    A label with another number of parts fails the job.
    """
    parts = F.split(F.col(dim), "\\Q" + sep + "\\E")
    checked = fail_if(F.size(parts) != len(into), f"{dim} does not split into {len(into)} parts", parts)
    out = df.withColumn("_parts", checked)
    out = out.withColumns({name: F.col("_parts")[i] for i, name in enumerate(into)})
    return out.drop("_parts", dim)


def union_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligning columns by name; a column missing from a frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stack_dim(frames: dict[str, DataFrame], dim: str) -> DataFrame:
    """Stack frames along a new dimension ``dim`` labelled by their keys."""
    return union_aligned([df.withColumn(dim, F.lit(label)) for label, df in frames.items()])


def format_dim(df: DataFrame, name: str, template: str, drop: bool = False) -> DataFrame:
    """Build dimension ``name`` from a template such as ``"CMIP7|{gas}|{sector}"``.

    Fields are column names in braces; the result is NULL when a used field
    is NULL (never the text ``null``). ``drop`` removes the used columns.
    """
    import string

    parts, used = [], []
    for text, field, _spec, _conv in string.Formatter().parse(template):
        if text:
            parts.append(F.lit(text))
        if field:
            parts.append(F.col(field).cast("string"))
            used.append(field)
    out = df.withColumn(name, F.concat(*parts) if parts else F.lit(""))
    return out.drop(*[u for u in used if u != name]) if drop else out

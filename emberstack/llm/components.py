"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstack.llm.tables import saved


def _rewire_to_larger(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _rewire_to_smaller(links: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Node and smallest reachable node, for every node that has a link.

    ``links`` has two columns, ``a`` and ``b``. Loops and null ends are ignored;
    repeated links change nothing. Each pass turns neighbourhoods into stars
    around their smallest node; passes double the distance covered, so their
    number grows with the logarithm of the longest chain. Columns: ``id``,
    ``component_id``.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = saved(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
        links = saved(_rewire_to_smaller(_rewire_to_larger(links)), "links")
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .union(links.select("b", "b").distinct()))

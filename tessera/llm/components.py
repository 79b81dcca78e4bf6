"""Connected components of a link table, by alternating star contractions.

Every step rewires links towards the smallest neighbour; all of it runs as joins
and partial aggregates, so no component is ever gathered in one place. The
number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node per linked node.

    ``links`` has long columns ``a`` and ``b``. Returns ``node, root``; a node
    without a link to another node has no row. Loops and repeated or reversed
    links change nothing; links with a null end are ignored.
    """
    edges = stored(
        links.where("a is not null and b is not null")
        .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .where("v <> u")
        .distinct(),
        "links",
    )
    before = _fingerprint(edges)
    while before[0]:
        edges = stored(_small_star(stored(_large_star(edges), "links")), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.union(edges.select("u", "u").distinct()).toDF("node", "root")


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node now point to the smallest node around it."""
    both = edges.select(F.col("v").alias("x"), F.col("u").alias("y")).union(
        edges.select(F.col("u").alias("x"), F.col("v").alias("y"))
    )
    least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return (
        both.where("y > x").join(least, "x").select(F.col("y").alias("v"), F.col("m").alias("u")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Smaller neighbours of each node, and the node, now point to the smallest of them."""
    least = edges.groupBy("v").agg(F.min("u").alias("m"))
    moved = edges.join(least, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
    return moved.union(least.select("v", F.col("m").alias("u"))).distinct()

"""The most similar rows of each row of a sparse matrix, by cosine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import algebra

TIE = 1e-9


def unit_rows(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every row divided by its length; rows that are zero throughout are left out."""
    lengths = m.groupBy(*by, "i").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length")).where("length > 0")
    return m.join(lengths, [*by, "i"]).select(*by, "i", "j", (F.col("v") / F.col("length")).alias("v"))


def top_similar(m: DataFrame, k: int = 10, by: Sequence[str] = (), tie: float = TIE) -> DataFrame:
    """``i, rank, j, similarity``: the ``k`` rows most similar to each row of ``m``.

    Only rows that share a column count as partners. Similarities closer than
    ``tie`` are equal, and the smaller ``j`` goes first, also at the cut.

    Rows are brought to length 1 first, so the Gram matrix holds the cosines and no
    pair has to look up the lengths of its rows. A row can have very many partners,
    most of them equally similar. So similarities are first sorted into steps of
    width ``tie``: of each step the ``k`` smallest ids stay, and of each row the ``2 k``
    highest steps. Both limits already apply before the shuffle. Ties, which may lie on
    both sides of a step's edge, are then settled among the few pairs left.
    """
    pairs = algebra.gram_rows(unit_rows(m, by), by).where(F.col("i") != F.col("j"))
    steps = pairs.withColumn("step", F.floor(F.col("v") / tie))
    in_step = Window.partitionBy(*by, "i", "step").orderBy("j")
    few = steps.withColumn("nth", F.row_number().over(in_step)).where(F.col("nth") <= k)
    row = Window.partitionBy(*by, "i")
    few = few.withColumn("nth", F.dense_rank().over(row.orderBy(F.desc("step")))).where(F.col("nth") <= 2 * k)
    falling = row.orderBy(F.desc("v"), "j")
    apart = (F.lag("v").over(falling) - F.col("v") >= tie).cast("int")
    few = few.withColumn("apart", F.coalesce(apart, F.lit(0)))
    few = few.withColumn("level", F.sum("apart").over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = few.withColumn("rank", F.row_number().over(row.orderBy("level", "j")))
    similarity = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("v")))
    return ranked.where(F.col("rank") <= k).select(*by, "i", "rank", "j", similarity.alias("similarity"))

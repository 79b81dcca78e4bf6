"""Reproducible sampling and splitting.

Every draw is a filter on the keyed uniform hash ``u(seed, step, keys...)``
(:mod:`tessera.functions.hashing`), so samples do not depend on partitioning
or cluster size, can be recomputed anywhere, and cost one narrow pass. Group
keys such as the matrix name or dataset do not enter the hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import key_text, keyed_uniform, text_below


def _u(seed: int, step, keys: Sequence[str]):
    return keyed_uniform(seed, step, *[F.col(k) for k in keys])


def sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str], step: int = 0) -> DataFrame:
    """Keep each record with probability ``fraction``; no rescaling."""
    return df.where(_u(seed, step, keys) < F.lit(float(fraction)))


def split(df: DataFrame, weights: Sequence[float], seed: int, keys: Sequence[str], name: str = "split") -> DataFrame:
    """Label each record with the part whose normalised cumulative weight covers u."""
    total = float(sum(weights))
    u = _u(seed, 0, keys)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for part in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[part]), F.lit(part)).otherwise(expr)
    return df.withColumn(name, expr.cast("int"))


def take(df: DataFrame, n: int, seed: int, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Exactly ``min(n, count)`` records per group, without replacement.

    Records with the smallest ``(u(seed, 0, key), key)`` win. Spark plans the
    ranking as a per-partition top-n before the shuffle, so a large group
    sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(F.col("_u"), F.col(key))
    return (
        df.withColumn("_u", _u(seed, 0, [key]))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_u", "_rank")
    )


def take_with_replacement(
    df: DataFrame, n: int, seed: int, key: str, by: Sequence[str] = (), bucket_width: int = 1 << 16
) -> DataFrame:
    """Exactly ``n`` draws per non-empty group, with replacement.

    Draw ``d`` picks the record at position ``floor(u(seed, 0, d) * count)``
    in ``key`` order. Adds ``draw``; a record can be drawn more than once.

    Counts of key ranges of ``bucket_width`` tell which range holds a drawn
    position; only records of these ranges are ranked.
    """
    df = df.withColumn("_b", F.floor(F.col(key) / F.lit(bucket_width)).cast("bigint"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = df.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n")).select(
        *by, "_b", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    draws = ranges.groupBy(*by).agg(F.sum("_n").alias("_c")).select(
        *by, "_c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))).alias("draw")
    )
    position = F.floor(keyed_uniform(seed, 0, F.col("draw")) * F.col("_c")).cast("bigint")
    # ranges and draws in order of position: the last range before a draw holds it
    marks = ranges.select(*by, F.col("_first").alias("_pos"), F.struct("_b", "_first").alias("_range"), F.lit(None).cast("bigint").alias("draw"))
    marks = marks.unionByName(draws.select(*by, position.alias("_pos"), "draw"), allowMissingColumns=True)
    upto = Window.partitionBy(*by).orderBy("_pos", F.col("draw").asc_nulls_first())
    drawn = (
        marks.withColumn("_range", F.last("_range", ignorenulls=True).over(upto))
        .where("draw is not null")
        .select(*by, "draw", "_range._b", (F.col("_pos") - F.col("_range._first") + 1).alias("_nth"))
    )
    near = df.join(drawn.select(*by, "_b").distinct(), [*by, "_b"], "left_semi")
    ranked = near.withColumn("_nth", F.row_number().over(Window.partitionBy(*by, "_b").orderBy(key)))
    return ranked.join(drawn, [*by, "_b", "_nth"]).drop("_b", "_nth")


def draw(df: DataFrame, steps: range, fraction: float, seed: int, keys: Sequence[str], reseed: bool = True) -> DataFrame:
    """One independent sample per step of ``steps``, named in a new column ``step``.

    The text of a record's keys is made once for all steps. With ``reseed`` off
    every step repeats the step-0 sample.
    """
    draws = F.lit([f"{int(seed)}:{k if reseed else 0}:" for k in steps])
    tried = df.withColumn("_keys", key_text(*[F.col(k) for k in keys])).select("*", F.posexplode(draws).alias("_nth", "_draw"))
    return tried.where(text_below(F.concat("_draw", "_keys"), fraction)).select(
        *df.columns, (F.col("_nth") + F.lit(steps[0])).alias("step")
    )


def schedule(
    df: DataFrame,
    steps: int,
    round_size: int,
    fraction: float,
    seed: int,
    keys: Sequence[str],
    reseed: bool = True,
) -> DataFrame:
    """One independent sample per step ``1..steps``, steps grouped into rounds.

    Adds ``round = (step - 1) div round_size`` and ``step``. With ``reseed``
    off every step repeats the step-0 sample.
    """
    out = draw(df, range(1, int(steps) + 1), fraction, seed, keys, reseed)
    return out.withColumn("round", ((F.col("step") - 1) / F.lit(int(round_size))).cast("int"))

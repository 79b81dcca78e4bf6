"""Binary logistic regression with a penalised bias, scoring and exact ROC AUC.

Objective ``L(w) = mean log(1 + exp(−(2c − 1)·w·x)) + (λ/2)‖w‖²`` where the
bias is an ordinary last feature with value 1 and is penalised like the rest.
Training takes accelerated gradient steps on the objective as it stands, for all
problems of a table at once: each step is one pass over the rows. The penalty makes
the objective strongly convex, so the gradient's norm bounds the distance to the
minimum, and that bound, not a number of steps, ends the training.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.models.kernels import INTERCEPT, logistic_pass, margins
from tessera.models.spectral import top_eigenvalues
from tessera.session import checkpoint_root, spread

RANGES = 256  # of distinct scores, each ranked by one task


def fit(rows: DataFrame, widths: dict[int, int], reg: float = 0.1, gap: float = 1e-4) -> dict[int, tuple[np.ndarray, list[float]]]:
    """Fit one problem per ``key`` of ``rows`` (``key, label, indices, vals``).

    ``widths`` holds each key's number of features d. Returns per key the d + 1
    weights, bias last, whose objective is within the share ``gap`` of the minimum,
    and the objective at each step.
    """
    bias = F.create_map(*[F.lit(int(x)) for pair in widths.items() for x in pair])
    bias = bias[F.col("key")].cast(rows.schema["indices"].dataType.elementType)
    rows = rows.select(
        "key", "label", F.concat("indices", F.array(bias)).alias("indices"),
        F.concat("vals", F.array(F.lit(1.0))).alias("vals"),
    )
    rows = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["key"]: r["n"] for r in rows.groupBy("key").agg(F.count("*").alias("n")).collect()}
        sizes = {key: d + 1 for key, d in widths.items() if counts.get(key)}
        top = top_eigenvalues(rows, sizes, counts, rel_tol=1e-3)
        # the eigenvalue is approached from below
        steep = {key: 1.01 * top[key] / 4 + reg for key in sizes}
        last = {key: np.zeros(size) for key, size in sizes.items()}
        point, done, history = dict(last), {}, {key: [] for key in sizes}
        while point:
            for key, (g, n, loss) in logistic_pass(rows, point).items():
                z = point[key]
                grad = g / n + reg * z
                value = penalised_objective(loss, n, z, reg)
                history[key].append(value)
                if grad @ grad / (2 * reg) <= gap * value:
                    done[key] = point.pop(key), history[key]
                    continue
                w = z - grad / steep[key]
                pace = np.sqrt(steep[key] / reg)
                point[key] = w + (pace - 1) / (pace + 1) * (w - last[key])
                last[key] = w
    finally:
        rows.unpersist()
    return done


def objective_parts(rows: DataFrame, weights: DataFrame, intercept: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: summed log-loss and row count for weights ``(by, j, w)`` and bias ``(by, w)``."""
    scored = scores(rows, weights, by, intercept, margin_only=True)
    loss = log_loss(F.col("margin"), F.col("label"))
    return scored.groupBy(*by).agg(F.sum(loss).alias("loss_sum"), F.count(F.lit(1)).alias("n"))


def scores(
    rows: DataFrame, weights: DataFrame, by: Sequence[str], intercept: DataFrame | None = None, margin_only: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``σ(w·x + b)`` for rows ``(by, i, label, indices, vals)`` and weights ``(by, j, w)``.

    The weights travel to the rows, which are neither taken apart nor shuffled.
    Features without a weight count 0, and so does a missing ``b``. ``label``
    becomes 1.0 when > 0. Columns named in ``keep`` are passed on.
    """
    coefficients = weights.select(*by, F.col("j").cast("bigint").alias("j"), "w")
    if intercept is not None:
        coefficients = coefficients.unionByName(intercept.select(*by, F.lit(INTERCEPT).cast("bigint").alias("j"), "w"))
    out = margins(rows.select(*by, "i", (F.col("label") > 0).cast("double").alias("label"), *keep, "indices", "vals"), coefficients, by)
    if margin_only:
        return out
    return out.select(*by, "i", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("score"), "label", *keep)


def _range_of(score: Column, edges: Column) -> Column:
    """Number of edges at or below a score, by binary search in an ascending array."""
    steps = F.array(*[F.lit(RANGES >> k) for k in range(1, RANGES.bit_length())])

    def step(at: Column, width: Column) -> Column:
        return F.when(F.coalesce(F.get(edges, at + width - 1) <= score, F.lit(False)), at + width).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact ROC area per group with ties counting one half; no binning.

    Scores are first collapsed to distinct values with positive and negative
    counts. Quantiles cut them into ranges of about equal size, wherever the scores
    of a group lie. The negatives below each score come from prefix sums: a small
    table of counts per range, summed in order, plus a window inside each range only.
    """
    spark = scored.sparkSession
    checkpoint_root(spark)
    pos = (F.col("label") > 0).cast("bigint")
    distinct = scored.groupBy(*by, "score").agg(F.sum(pos).alias("p"), F.sum(1 - pos).alias("q")).checkpoint()
    quantiles = [k / RANGES for k in range(1, RANGES)]
    edges = distinct.groupBy(*by).agg(F.percentile_approx("score", quantiles, 10 * RANGES).alias("_edges"))
    edges = F.broadcast(spark.createDataFrame(edges.collect(), edges.schema))  # fixed, so that both uses see the same ranges
    distinct = distinct.join(edges, list(by)).withColumn("_b", _range_of(F.col("score"), F.col("_edges"))).drop("_edges")
    per_range = distinct.groupBy(*by, "_b").agg(F.sum("q").alias("_qb"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*by, "_b", F.coalesce(F.sum("_qb").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = distinct.withColumn("_in", F.coalesce(F.sum("q").over(inside), F.lit(0))).join(offsets, [*by, "_b"])
    wins = F.col("p") * (F.col("_off") + F.col("_in") + 0.5 * F.col("q"))
    agg = below.groupBy(*by).agg(
        F.sum("p").cast("bigint").alias("n_pos"), F.sum("q").cast("bigint").alias("n_neg"), F.sum(wins).alias("_w")
    )
    return agg.select(
        *by, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def log_loss(margin: Column, label: Column) -> Column:
    """``log(1 + exp(−m))`` for positive labels and ``log(1 + exp(m))`` for others, finite for any finite margin."""
    against = F.when(label > 0, -margin).otherwise(margin)
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))


def penalised_objective(loss_sum: float, n: int, w: np.ndarray, reg: float) -> float:
    return loss_sum / n + 0.5 * reg * float(np.dot(w, w))

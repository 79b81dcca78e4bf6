"""Lasso models that stay at their optimum while LibSVM files arrive and are rewritten.

After each micro-batch the models of the datasets it brought lines for are fitted
again over the current content, starting from their last weights. A replaced file
version is no longer part of that content, so nothing of it remains in the weights.
Weights that are still good enough cost a single pass.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models import working_set
from tessera.session import spread
from tessera.sinks.versioned import read_latest, write_version
from tessera.streaming.libsvm_stream import LibsvmStreamState, good_rows, run_stream


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return read_latest(spark, root, "run_id")
    except FileNotFoundError:
        return None


def refit(state: LibsvmStreamState, batch: DataFrame, runs: DataFrame, root: str) -> None:
    """Fit the runs (``run_id, dataset, lam``) whose datasets occur in the batch, and store their weights under ``root``."""
    spark = state.spark
    wanted = runs.join(batch.select("dataset").distinct(), "dataset", "left_semi").orderBy("run_id").collect()
    if not wanted:
        return
    names = sorted({r["dataset"] for r in wanted})
    number = F.create_map(*[F.lit(x) for k, name in enumerate(names) for x in (name, k)])
    lines = state.lines().where(F.col("dataset").isin(names))
    rows = good_rows(lines, state.catalog).select(number[F.col("dataset")].cast("long").alias("key"), "label", "indices", "vals")
    rows = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = {r["run_id"]: working_set.Model(r["run_id"], names.index(r["dataset"]), r["lam"]) for r in wanted}
        before = _stored(spark, root)
        if before is not None:
            for r in before.where(F.col("run_id").isin(list(models))).toArrow().to_pylist():
                model = models[r["run_id"]]
                model.features, model.weights = np.array(r["features"], np.int64), np.array(r["weights"], np.float64)
        working_set.fit(rows, list(models.values()))
        observed = {r["key"]: r["d"] for r in rows.groupBy("key").agg((F.max(F.array_max("indices")) + 1).alias("d")).collect()}
        write_version(working_set.weights_table(spark, list(models.values()), observed), root, "run_id")
    finally:
        rows.unpersist()


def run_refits(
    spark: SparkSession, source_path: str, catalog: DataFrame, runs: DataFrame, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest every file available under ``source_path``, keep the runs fitted, and return their weights.

    One row ``run_id, j, w, objective`` per feature of a run's dataset: as many as the
    catalog declares, else up to the largest that occurs. Runs without a finite
    ``lam >= 0`` are left out; a dataset without good rows gives weights of 0.
    """
    fit = runs.where((F.col("lam") >= 0) & (F.col("lam") < float("inf"))).select(F.col("run_id").cast("long"), "dataset", "lam")
    root = f"{state_root.rstrip('/')}/weights"
    run_stream(
        spark, source_path, catalog, state_root, max_files_per_trigger=max_files_per_trigger, derive=False,
        after_batch=lambda state, batch: refit(state, batch, fit, root),
    )
    stored = _stored(spark, root)
    if stored is None:
        stored = working_set.weights_table(spark, [], {})
    width = F.coalesce(F.col("n_features").cast("long"), F.col("d"), F.lit(0).cast("long"))
    known = (
        fit.join(catalog.select("dataset", "n_features"), "dataset", "left").join(stored.withColumn("run_id", F.col("run_id").cast("long")), "run_id", "left")
        .withColumn("d", width).withColumn("objective", F.coalesce("objective", F.lit(0.0)))
    )
    places = known.where("d > 0").select("run_id", "objective", F.explode(F.sequence(F.lit(0).cast("long"), F.col("d") - 1)).alias("j"))
    weights = known.select("run_id", F.inline(F.arrays_zip(F.col("features").alias("j"), F.col("weights").alias("w"))))
    return places.join(weights, ["run_id", "j"], "left").select("run_id", "j", F.coalesce("w", F.lit(0.0)).alias("w"), "objective")

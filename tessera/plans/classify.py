"""Logistic-regression jobs: training per binary dataset, stored-model scoring,
exact ROC area, the whole train-and-evaluate job, and the embedding model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models import drift, logistic
from tessera.operators import sampling
from tessera.plans.datasets import LIBSVM_CTES
from tessera.plans.datasets import rows as good_rows
from tessera.session import collect_pandas, frame_from_pandas, output_dir
from tessera.sources.libsvm import ingested
from tessera.sources.matrices import embedding_rows
from tessera.sources.tables import read_table, tables_version

REG = 0.1
BY = ["dataset"]


def _binary_training(spark: SparkSession, data_dir: str):
    """Rows of binary datasets with their split and width, and the datasets to fit."""
    ing = ingested(spark, data_dir)
    binary = ing.catalog.where(F.col("label_kind") == "binary").select("dataset")
    rows = sampling.split(good_rows(ing), [0.6, 0.4], 11, ["i"]).join(binary, "dataset").join(ing.widths(), "dataset")
    fits = collect_pandas(rows.where(F.col("split") == 0).groupBy("dataset", "d").agg(F.count(F.lit(1)).alias("n")))
    return rows, fits.sort_values("dataset")


_FITS: dict[tuple[str, str], dict] = {}


def _fitted(spark: SparkSession, data_dir: str):
    """Training rows and the fitted model of every binary dataset, fitted once per
    application and state of the tables' files."""
    rows, fits = _binary_training(spark, data_dir)
    key = (spark.sparkContext.applicationId, tables_version(spark, data_dir, "svm_lines", "datasets"))
    if key not in _FITS:
        _FITS[key] = _fit_all(rows, fits)
    return rows, _FITS[key]


def _fit_all(rows: DataFrame, fits: pd.DataFrame):
    """Fit all datasets together; every step is one pass over their training rows."""
    names = dict(enumerate(fits["dataset"].tolist()))
    if not names:
        return {}
    number = F.create_map(*[F.lit(x) for key, name in names.items() for x in (name, key)])
    train = rows.where(F.col("split") == 0).withColumn("key", number[F.col("dataset")].cast("long"))
    widths = dict(zip(names, fits["d"].astype(int).tolist(), strict=True))
    found = logistic.fit(train, widths, REG)
    return {names[key]: (widths[key], *found[key]) for key in names if key in found}


def _weights_frame(spark: SparkSession, results) -> DataFrame:
    frames = [
        pd.DataFrame({"dataset": ds, "j": np.arange(d + 1, dtype=np.int64), "w": w, "is_intercept": np.arange(d + 1) == d})
        for ds, (d, w, _) in results.items()
    ]
    cols = {"dataset": "object", "j": "int64", "w": "float64", "is_intercept": "bool"}
    pdf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame({c: pd.Series(dtype=t) for c, t in cols.items()})
    return frame_from_pandas(spark, pdf.astype(cols), "dataset string, j bigint, w double, is_intercept boolean")


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights (bias last, penalised) per binary dataset, trained on its 60% split."""
    _, results = _fitted(spark, data_dir)
    return _weights_frame(spark, results)


def logreg_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training objective after each optimiser iteration, per binary dataset."""
    _, results = _fitted(spark, data_dir)
    recs = [(ds, it, float(loss)) for ds, (_, _, hist) in results.items() for it, loss in enumerate(hist)]
    return spark.createDataFrame(recs, "dataset string, iter int, loss double")


def _models(spark: SparkSession, data_dir: str):
    coefs = read_table(spark, data_dir, "model_coefs").dropDuplicates(["model_id", "j"])
    weights = coefs.where(~F.col("is_intercept")).select("model_id", "dataset", "j", "w")
    intercept = coefs.where(F.col("is_intercept")).select("model_id", "w")
    return coefs.select("model_id", "dataset").distinct(), weights, intercept


def logreg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model scores every good row of its dataset."""
    models, weights, intercept = _models(spark, data_dir)
    rows = good_rows(ingested(spark, data_dir)).join(models, "dataset")
    scored = logistic.scores(rows, weights, ["model_id", "dataset"], intercept.join(models, "model_id"))
    return scored.select("model_id", "dataset", "i", "score", "label")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic.roc_auc(logreg_score(spark, data_dir), ["model_id"])


def model_drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loss and ROC area of every stored model on data from before and after its training.

    Models whose shape does not fit their dataset are left out; they are listed with
    the reason in the table ``refused`` under ``out_dir``.
    """
    ing = ingested(spark, data_dir)
    coefs = read_table(spark, data_dir, "model_coefs").distinct()
    checked = drift.checked_models(coefs, ing.widths()).checkpoint()
    refused = checked.where(F.col("reason").isNotNull())
    refused.write.mode("errorifexists").parquet(f"{out_dir or output_dir(spark, 'model-drift')}/refused")
    return drift.drift_report(ing.good_rows(), checked.where(F.col("reason").isNull()).drop("reason"), coefs)


def logreg_train_eval(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split 60/40, train, score the test rows, report test ROC area and the objective.

    Writes the trained weights and the test scores under ``out_dir``.
    """
    rows, results = _fitted(spark, data_dir)
    weights = _weights_frame(spark, results)
    root = out_dir or output_dir(spark, "logreg")
    weights.write.mode("errorifexists").partitionBy("dataset").parquet(f"{root}/weights")
    weights = spark.read.parquet(f"{root}/weights")
    plain = weights.where(~F.col("is_intercept")).select("dataset", "j", "w")
    bias = weights.where(F.col("is_intercept")).select("dataset", "w")
    fitted = rows.join(bias.select("dataset"), "dataset", "left_semi")
    test_scores = logistic.scores(fitted.where(F.col("split") == 1), plain, BY, bias)
    test_scores.write.mode("errorifexists").partitionBy("dataset").parquet(f"{root}/test_scores")
    test_scores = spark.read.parquet(f"{root}/test_scores")
    auc = logistic.roc_auc(test_scores, BY).select("dataset", "auc")
    obj = logistic.objective_parts(fitted.where(F.col("split") == 0), plain, bias, BY)
    counts = fitted.groupBy("dataset").agg(
        F.sum((F.col("split") == 0).cast("bigint")).alias("n_train"),
        F.sum((F.col("split") == 1).cast("bigint")).alias("n_test"),
    )
    reg = obj.join(
        weights.groupBy("dataset").agg(F.sum(F.col("w") * F.col("w")).alias("ww")), "dataset"
    ).select("dataset", (F.col("loss_sum") / F.col("n") + 0.5 * REG * F.col("ww")).alias("objective"))
    return counts.join(auc, "dataset", "left").join(reg, "dataset").select(
        "dataset", "n_train", "n_test", "auc", "objective"
    )


def embedding_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of ``label >= 5`` on the embeddings, bias penalised, to convergence."""
    rows = embedding_rows(spark, data_dir, require_label=True).withColumn(
        "label", (F.col("label") >= 5).cast("double")
    )
    w, _ = logistic.fit(rows.withColumn("key", F.lit(0).cast("long")), {0: 64}, REG, gap=1e-15)[0]
    weights = spark.createDataFrame(
        pd.DataFrame({"k": 0, "j": np.arange(64, dtype=np.int64), "w": w[:64]})
    )
    bias = frame_from_pandas(spark, pd.DataFrame({"k": [0], "w": [float(w[64])]}))
    parts = collect_pandas(logistic.objective_parts(rows.withColumn("k", F.lit(0)), weights, bias, ["k"]))
    objective = logistic.penalised_objective(float(parts.loss_sum[0]), int(parts.n[0]), w, REG)
    pdf = pd.DataFrame(
        {"j": np.arange(65, dtype=np.int64), "w": w, "is_intercept": np.arange(65) == 64, "objective": objective}
    )
    return frame_from_pandas(spark, pdf, "j bigint, w double, is_intercept boolean, objective double")


# --- the same results in SQL ---------------------------------------------------

LOGREG_SCORE_SQL = LIBSVM_CTES + """,
coefs AS (SELECT DISTINCT model_id, dataset, j, w, is_intercept FROM model_coefs),
models AS (SELECT DISTINCT model_id, dataset FROM coefs),
dots AS (
  SELECT c.model_id, x.i, sum(c.w * x.v) AS dot
  FROM coefs c JOIN cells x ON x.dataset = c.dataset AND x.j = c.j
  WHERE NOT c.is_intercept GROUP BY 1, 2
)
SELECT m.model_id, m.dataset, l.i,
       1.0 / (1.0 + exp(-(coalesce(d.dot, 0.0) + coalesce(b.w, 0.0)))) AS score,
       CASE WHEN l.label > 0 THEN 1.0 ELSE 0.0 END AS label
FROM models m
JOIN labels l ON l.dataset = m.dataset
LEFT JOIN dots d ON d.model_id = m.model_id AND d.i = l.i
LEFT JOIN coefs b ON b.model_id = m.model_id AND b.is_intercept
"""
MODEL_DRIFT_REPORT_SQL = LIBSVM_CTES + """,
coefs AS (SELECT DISTINCT * FROM model_coefs),
widths AS (SELECT k.dataset, coalesce(k.n_features, max(c.j) + 1, 0) AS d FROM datasets k LEFT JOIN cells c USING (dataset) GROUP BY k.dataset, k.n_features),
fit AS (
  SELECT c.model_id, min(c.dataset) AS dataset, min(c.trained_at) AS trained_at
  FROM coefs c LEFT JOIN widths w USING (dataset) GROUP BY 1
  HAVING count(DISTINCT c.dataset) = 1 AND count(DISTINCT c.trained_at) = 1 AND count(*) FILTER (WHERE c.is_intercept) = 1
     AND bool_and(coalesce(CASE WHEN c.is_intercept THEN c.j = w.d ELSE c.j BETWEEN 0 AND w.d - 1 END, false))
),
dots AS (
  SELECT c.model_id, x.i, sum(c.w * x.v) AS dot FROM fit f JOIN coefs c USING (model_id)
  JOIN cells x ON x.dataset = f.dataset AND x.j = c.j WHERE NOT c.is_intercept GROUP BY 1, 2
),
m AS (
  SELECT f.model_id, f.dataset, g.file_mtime > f.trained_at AS after_training, CAST(g.toks[1] AS DOUBLE) > 0 AS pos,
         coalesce(d.dot, 0) + b.w AS m
  FROM fit f JOIN good g ON g.dataset = f.dataset JOIN coefs b ON b.model_id = f.model_id AND b.is_intercept
  LEFT JOIN dots d ON d.model_id = f.model_id AND d.i = g.i
),
s AS (SELECT *, 1 / (1 + exp(-m)) AS score FROM m),
r AS (
  SELECT *, rank() OVER (PARTITION BY model_id, after_training ORDER BY score) + (count(*) OVER (PARTITION BY model_id, after_training, score) - 1) / 2 AS mid
  FROM s
)
SELECT model_id, dataset, after_training, count(*) AS n, count(*) FILTER (WHERE pos) AS n_pos,
       avg(greatest(CASE WHEN pos THEN -m ELSE m END, 0) + ln(1 + exp(-abs(m)))) AS log_loss,
       CASE WHEN count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE NOT pos) > 0 THEN
         (sum(mid) FILTER (WHERE pos) - count(*) FILTER (WHERE pos) * (count(*) FILTER (WHERE pos) + 1) / 2)
         / (count(*) FILTER (WHERE pos) * count(*) FILTER (WHERE NOT pos)) END AS auc
FROM r GROUP BY 1, 2, 3
"""

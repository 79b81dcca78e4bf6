"""Do stored classifiers still hold on data that came after their training?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models import logistic


def checked_models(coefs: DataFrame, widths: DataFrame) -> DataFrame:
    """``model_id, dataset, trained_at, reason`` per stored model; ``reason`` is null for one that fits.

    ``coefs`` are ``model_id, dataset, j, w, is_intercept, trained_at`` and ``widths``
    the number of features ``d`` per registered ``dataset``. A model fits when it names
    one dataset and one training time, has one intercept, at position ``d``, and all
    other weights lie before that.
    """
    feature = F.when(~F.col("is_intercept"), F.col("j"))
    models = coefs.groupBy("model_id").agg(
        F.min("dataset").alias("dataset"), F.max("dataset").alias("last_dataset"),
        F.min("trained_at").alias("trained_at"), F.max("trained_at").alias("last_trained_at"),
        F.count_if("is_intercept").alias("intercepts"), F.max(F.when(F.col("is_intercept"), F.col("j"))).alias("intercept"),
        F.min(feature).alias("first"), F.max(feature).alias("last"),
    )
    reason = (
        F.when(F.col("dataset") != F.col("last_dataset"), "names several datasets")
        .when(F.col("trained_at") != F.col("last_trained_at"), "has several training times")
        .when(F.col("d").isNull(), "dataset is not registered")
        .when(F.col("intercepts") != 1, "has no single intercept")
        .when(F.col("intercept") != F.col("d"), "intercept is not behind the last feature")
        .when((F.col("first") < 0) | (F.col("last") >= F.col("d")), "has weights outside the features")
    )
    return models.join(widths, "dataset", "left").select("model_id", "dataset", "trained_at", reason.alias("reason"))


def drift_report(rows: DataFrame, models: DataFrame, coefs: DataFrame) -> DataFrame:
    """Loss and ROC area of each model on the rows delivered before and after its training.

    ``rows`` are ``dataset, i, label, indices, vals, file_mtime``; ``models`` the
    ``model_id, dataset, trained_at`` to report on. Models without rows give nothing.
    """
    by = ["model_id", "after_training"]
    known = rows.join(models, "dataset").withColumn("after_training", F.col("file_mtime") > F.col("trained_at"))
    kept = coefs.join(models.select("model_id"), "model_id", "left_semi")
    scored = logistic.scores(
        known, kept.where(~F.col("is_intercept")), ["model_id"], kept.where("is_intercept"), margin_only=True,
        keep=["dataset", "after_training"],
    )
    scored = scored.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
    losses = scored.groupBy(*by, "dataset").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") > 0).alias("n_pos"),
        F.avg(logistic.log_loss(F.col("margin"), F.col("label"))).alias("log_loss"),
    )
    areas = logistic.roc_auc(scored.select(*by, "score", "label"), by).select(*by, "auc")
    return losses.join(areas, by).select("model_id", "dataset", "after_training", "n", "n_pos", "log_loss", "auc")

"""Scoring with stored models: plans, shapes, drift and exact ROC areas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.models import drift, kernels, logistic
from tessera.plans import classify
from tests.helpers import assert_frames_match


def test_drift_report_matches_sql(spark, sf001, duck):
    got = classify.model_drift_report(spark, sf001).toPandas()
    want = duck.execute(classify.MODEL_DRIFT_REPORT_SQL).df()
    assert len(got) and set(got.after_training) == {True, False}
    assert_frames_match(got, want, ["model_id", "after_training"])


def test_refused_models_and_their_reasons(spark, tmp_path, sf001):
    def model(number, rows, dataset="a", day=1):
        return [(number, dataset, j, 1.0, last, day) for j, last in rows]

    plain = [(0, False), (4, False), (5, True)]
    coefs = [
        *model(1, plain), *model(2, plain) , *model(2, [(1, False)], "b"), *model(3, plain), *model(3, [(1, False)], day=2),
        *model(4, plain, "gone"), *model(5, plain[:2]), *model(6, [*plain, (4, True)]), *model(7, [(0, False), (4, True)]),
        *model(8, [(-1, False), (5, True)]), *model(9, [(5, False), (5, True)]), *model(10, [(5, True)]),
    ]
    table = spark.createDataFrame(coefs, "model_id long, dataset string, j long, w double, is_intercept boolean, trained_at long")
    widths = spark.createDataFrame([("a", 5), ("b", 5)], "dataset string, d long")
    found = {r.model_id: r.reason for r in drift.checked_models(table, widths).collect()}
    assert {k for k, reason in found.items() if reason is None} == {1, 10}
    assert len({reason for reason in found.values() if reason}) == 6 and found[8] == found[9]
    classify.model_drift_report(spark, sf001, str(tmp_path / "out"))
    assert {"model_id", "reason"} <= set(spark.read.parquet(str(tmp_path / "out" / "refused")).columns)


@pytest.mark.parametrize("budget", [1 << 27, 3])
def test_models_in_groups_score_alike(spark, monkeypatch, budget):
    monkeypatch.setattr(kernels, "MAX_BROADCAST_ELEMENTS", budget)
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(40, 12)) * (rng.random((40, 12)) < 0.4)
    rows = [(k, i, float(i % 2), np.flatnonzero(x).tolist(), x[x != 0].tolist(), "kept") for k in range(6) for i, x in enumerate(dense)]
    table = spark.createDataFrame(rows, "k long, i long, label double, indices array<long>, vals array<double>, note string")
    weights = rng.normal(size=(5, 12))  # the sixth model has no coefficient at all, the fifth no weights
    cells = [(k, j, float(weights[k, j])) for k in range(4) for j in range(0, 12, k + 1)]
    scored = logistic.scores(
        table, spark.createDataFrame(cells, "k long, j long, w double"), ["k"],
        spark.createDataFrame([(k, 0.5) for k in range(1, 5)], "k long, w double"), margin_only=True, keep=["note"],
    ).collect()
    assert len(scored) == len(rows) and {r.note for r in scored} == {"kept"}
    for r in scored:
        own = [j for k, j, _ in cells if k == r.k]
        want = (dense[r.i, own] @ weights[r.k, own] if own else 0.0) + (0.5 if 1 <= r.k <= 4 else 0.0)
        assert abs(r.margin - want) < 1e-12


def test_scoring_joins_no_features(spark, sf0001):
    plan = classify.logreg_score(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Generate" not in plan and "SortMergeJoin" not in plan


def test_roc_area_of_crowded_scores_uses_many_ranges(spark):
    rng = np.random.default_rng(2)
    scores = np.concatenate([1e-9 * rng.random(3000).round(3), 1 - 1e-9 * rng.random(50), [0.0, 1.0]])
    labels = (rng.random(len(scores)) < 0.3 + 0.4 * (scores > 4e-10)).astype(float)
    rows = [("a", float(s), float(c)) for s, c in zip(scores, labels, strict=True)] + [("b", 0.5, 1.0), ("b", 0.5, 1.0)]
    table = spark.createDataFrame(rows, "k string, score double, label double")
    found = {r.k: r for r in logistic.roc_auc(table, ["k"]).collect()}
    pos, neg = scores[labels > 0], scores[labels == 0]
    want = ((pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()) / (len(pos) * len(neg))
    assert abs(found["a"].auc - want) < 1e-12 and found["b"].auc is None and found["b"].n_pos == 2
    edges = np.quantile(np.unique(scores), [k / logistic.RANGES for k in range(1, logistic.RANGES)]).tolist()
    placed = table.where("k = 'a'").withColumn("range", logistic._range_of(F.col("score"), F.array(*map(F.lit, edges))))
    got = {r.score: r.range for r in placed.collect()}
    assert all(got[s] == np.searchsorted(edges, s, side="right") for s in got) and len(set(got.values())) > 200

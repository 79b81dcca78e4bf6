"""Solvers against direct NumPy iterations and optimality conditions."""

import os

import numpy as np
import pandas as pd
import pytest

from tessera.functions.hashing import keyed_uniform_py as u
from tessera.plans import classify
from tests import libsvm_brute


@pytest.fixture(scope="module")
def ref(sf001):
    lines = pd.read_parquet(os.path.join(sf001, "svm_lines.parquet"))
    catalog = pd.read_parquet(os.path.join(sf001, "datasets.parquet"))
    cells, labels, _, _ = libsvm_brute.read(lines, catalog)
    return {"cells": cells, "labels": labels, "catalog": catalog, "runs": pd.read_parquet(os.path.join(sf001, "solver_runs.parquet"))}


def _dense(ref, ds):
    cat = ref["catalog"].set_index("dataset")
    lab = ref["labels"][ref["labels"].dataset == ds].sort_values("i")
    c = ref["cells"][ref["cells"].dataset == ds]
    nf = cat.n_features[ds]
    d = int(nf) if pd.notna(nf) else (int(c.j.max()) + 1 if len(c) else 0)
    pos = {i: k for k, i in enumerate(lab.i)}
    X = np.zeros((len(lab), d))
    for r in c.itertuples():
        X[pos[r.i], r.j] += r.v
    return X, lab.label.to_numpy(), lab.i.to_numpy()


def _sfista(X, y, ids, lam, eta, steps, fraction, seed, history=False):
    n, d = X.shape
    if eta is None or not np.isfinite(eta):
        sq = (X ** 2).sum(axis=1)
        eta = 1 / sq.max() if n and sq.max() > 0 else 0.0
    w = np.zeros(d)
    w_prev = np.zeros(d)
    hist = [w.copy()]
    for k in range(1, steps + 1):
        mask = np.array([u(seed, k, i) < fraction for i in ids], dtype=bool) if n else np.zeros(0, bool)
        m = mask.sum()
        if m == 0 or eta == 0:
            w_prev, w = w, w.copy()
        else:
            z = w + max(k - 2, 0) / (k + 1) * (w - w_prev)
            Xs, ys = X[mask], y[mask]
            g = Xs.T @ (Xs @ z - ys) / m
            x = z - eta * g
            w_prev, w = w, np.sign(x) * np.maximum(np.abs(x) - eta * lam, 0)
        hist.append(w.copy())
    return (w, hist) if history else w


@pytest.fixture(scope="module")
def expected_weights(ref):
    out = {}
    for r in ref["runs"].itertuples():
        X, y, ids = _dense(ref, r.dataset)
        eta = None if pd.isna(r.eta) else r.eta
        out[r.run_id] = (_sfista(X, y, ids, r.lam, eta, r.steps, r.fraction, r.seed, history=True), X, y, r.lam)
    return out


def _check_weights(got, expected_weights):
    for run_id, ((w, _), _, _, _) in expected_weights.items():
        mine = got[got.run_id == run_id].sort_values("j")
        assert list(mine.j) == list(range(len(w)))
        np.testing.assert_allclose(mine.w.to_numpy(), w, rtol=1e-7, atol=1e-9)


def _logistic_objective(X, c, w, reg=0.1):
    m = X @ w
    s = 2 * c - 1
    return np.mean(np.logaddexp(0, -s * m)) + 0.5 * reg * w @ w


def _newton(X, c, reg=0.1, iters=50):
    w = np.zeros(X.shape[1])
    s = 2 * c - 1
    for _ in range(iters):
        m = X @ w
        p = 1 / (1 + np.exp(s * m))
        g = -(X.T @ (s * p)) / len(c) + reg * w
        H = (X.T * (p * (1 - p))) @ X / len(c) + reg * np.eye(len(w))
        w = w - np.linalg.solve(H, g)
    return w


def test_embedding_logreg_is_the_optimum(spark, sf001):
    got = classify.embedding_logreg(spark, sf001).toPandas()
    assert abs(got.w.iloc[64] - (-0.022824)) < 1e-6
    assert abs(got.objective.iloc[0] - 0.690479) < 1e-6


def test_logreg_fit_near_optimum(spark, sf001, ref):
    got = classify.logreg_fit(spark, sf001).toPandas()
    assert got.dataset.nunique() >= 10
    for ds in got.dataset.unique():
        if (got.dataset == ds).sum() > 3000:  # a dense Newton solve would not fit
            continue
        X, y, ids = _dense(ref, ds)
        train = np.array([u(11, 0, i) < 0.6 for i in ids])
        Xb = np.hstack([X[train], np.ones((train.sum(), 1))])
        c = (y[train] > 0).astype(float)
        best = _logistic_objective(Xb, c, _newton(Xb, c))
        mine = got[got.dataset == ds].sort_values("j")
        assert list(mine.is_intercept) == [False] * X.shape[1] + [True]
        assert _logistic_objective(Xb, c, mine.w.to_numpy()) <= best * 1.01


def _auc(scores, labels):
    pos, neg = scores[labels > 0], scores[labels <= 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_roc_auc_exact(spark, sf001):
    scored = classify.logreg_score(spark, sf001).toPandas()
    got = classify.roc_auc(spark, sf001).toPandas().set_index("model_id")
    for mid, g in scored.groupby("model_id"):
        assert abs(got.auc[mid] - _auc(g.score.to_numpy(), g.label.to_numpy())) < 1e-12
        assert got.n_pos[mid] == (g.label > 0).sum()


def test_roc_auc_ties_count_half(spark):
    from tessera.models.logistic import roc_auc

    df = spark.createDataFrame(
        [(0, 0.9, 1.0), (0, 0.7, 1.0), (0, 0.7, 0.0), (0, 0.4, 1.0), (0, 0.2, 0.0)], "k int, score double, label double"
    )
    assert abs(roc_auc(df, ["k"]).collect()[0].auc - 0.75) < 1e-12


def test_logreg_score_by_hand(spark, sf001, ref):
    scored = classify.logreg_score(spark, sf001).toPandas()
    coefs = pd.read_parquet(os.path.join(sf001, "model_coefs.parquet"))
    mid = coefs.model_id.iloc[0]
    mc = coefs[coefs.model_id == mid]
    ds = mc.dataset.iloc[0]
    w = dict(zip(mc[~mc.is_intercept].j, mc[~mc.is_intercept].w))
    b = float(mc[mc.is_intercept].w.iloc[0])
    cells = ref["cells"][ref["cells"].dataset == ds]
    margin = cells.assign(t=[w.get(j, 0.0) * v for j, v in zip(cells.j, cells.v)]).groupby("i").t.sum()
    mine = scored[scored.model_id == mid].set_index("i")
    labels = ref["labels"][ref["labels"].dataset == ds]
    assert len(mine) == len(labels)
    for i in labels.i:
        want = 1 / (1 + np.exp(-(margin.get(i, 0.0) + b)))
        assert abs(mine.score[i] - want) < 1e-12


def test_logreg_score_matches_sql(spark, sf001, duck):
    from tests.helpers import assert_frames_match

    got = classify.logreg_score(spark, sf001).toPandas()
    want = duck.execute(classify.LOGREG_SCORE_SQL).df()
    assert_frames_match(got, want, ["model_id", "i"], rel=1e-12, abs_tol=1e-12)

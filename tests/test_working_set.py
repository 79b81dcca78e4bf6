"""Lasso fits on working sets against long coordinate descent on dense data."""

import numpy as np
import pytest

from tessera.models import working_set as ws

ROWS = "key long, label double, indices array<long>, vals array<double>"


def minimum(x, y, lam, sweeps=3000):
    n, w, r = len(y), np.zeros(x.shape[1]), y.copy()
    size = (x * x).sum(axis=0)
    for _ in range(sweeps):
        for j in np.flatnonzero(size):
            pull = x[:, j] @ r + size[j] * w[j]
            new = np.sign(pull) * max(abs(pull) - lam * n, 0) / size[j]
            if new != w[j]:
                r -= x[:, j] * (new - w[j])
                w[j] = new
    return r @ r / (2 * n) + lam * np.abs(w).sum()


@pytest.fixture(scope="module")
def problem():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 90)) * (rng.random((120, 90)) < 0.3)
    x[:, 1] = x[:, 0] + 0.01 * x[:, 2]  # nearly equal features
    y = x[:, :40] @ rng.normal(size=40) + 0.1 * rng.normal(size=120)
    return x, y


def frame(spark, x, y, key=1, spread=1):
    return spark.createDataFrame(
        [(key, float(b), (np.flatnonzero(a) * spread).tolist(), a[a != 0].tolist()) for a, b in zip(x, y, strict=True)], ROWS
    ).repartition(3)


def objective(m, x, y, spread=1):
    w = np.zeros(x.shape[1])
    w[m.features // spread] = m.weights
    return ((x @ w - y) ** 2).sum() / (2 * len(y)) + m.lam * np.abs(w).sum()


def test_models_reach_the_minimum(spark, monkeypatch, problem):
    monkeypatch.setattr(ws, "FIRST", 3)
    x, y = problem
    far = 10_000_019  # the same features, far apart
    models = [ws.Model(k, 1, lam) for k, lam in enumerate((0.0, 0.001, 0.05, 0.5, 100.0))] + [ws.Model(9, 2, 0.1), ws.Model(8, 7, 0.1)]
    rows = frame(spark, x, y, spread=far).union(frame(spark, x[:0:-1], 2 * y[:0:-1], 2, far))
    ws.fit(rows, models)
    for m in models[:5]:
        value, best = objective(m, x, y, far), minimum(x, y, m.lam)
        assert abs(value - m.objective) <= 1e-9 * max(value, 1)
        assert value <= best * 1.001 + 1e-6 * (y @ y) / (2 * len(y)) and value >= best - 1e-9
    assert not len(models[4].features) and not len(models[6].features) and models[6].objective == 0
    assert objective(models[5], x[:0:-1], 2 * y[:0:-1], far) <= 1.001 * minimum(x[:0:-1], 2 * y[:0:-1], 0.1)


def test_good_weights_cost_one_pass(spark, monkeypatch, problem):
    x, y = problem
    model = ws.Model(1, 1, 0.05)
    rows = frame(spark, x, y).cache()
    ws.fit(rows, [model])
    before = model.weights.tolist()
    monkeypatch.setattr(ws, "_products", None)
    ws.fit(rows, [model])
    assert before and model.weights.tolist() == before


def test_labels_and_rows_of_zeros(spark):
    model = ws.Model(1, 1, 0.1)
    ws.fit(spark.createDataFrame([(1, 0.0, [1], [2.0]), (1, 0.0, [], []), (1, 0.0, [3], [0.0])], ROWS), [model])
    assert model.objective == 0 and not len(model.features)
    ws.fit(spark.createDataFrame([(1, 3.0, [], []), (1, 1.0, [3], [0.0])], ROWS), [model])
    assert model.objective == 2.5 and not len(model.features)

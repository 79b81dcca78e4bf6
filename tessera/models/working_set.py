"""Lasso models at their optimum, whatever their width, in few passes over the data.

Most weights of a Lasso model are 0, and only features whose correlation with the
residual exceeds λ can be otherwise. So each model keeps a small working set. One
pass over the rows gives the correlations at the current weights; the features that
exceed λ the most join the set. A second pass sums the products of the set's features,
and the driver solves the model on these alone. The same correlations bound how far
the objective is from its minimum, and that bound ends the fit.

Rows are stored once per dataset and serve all models of it. What returns to the
driver grows with the square of a working set, never with the rows or the width.
With λ = 0 every feature that occurs joins the set in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.models.kernels import row_cells

GAP = 2e-4  # share of the objective by which it may exceed its minimum
FIRST = 64  # features that may join in the first round; twice as many in each further one


@dataclass(eq=False)
class Model:
    """One model: minimise ``‖Xw − y‖² / (2n) + λ‖w‖₁`` over the rows with its ``key``."""

    run: int
    key: int
    lam: float
    features: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))  # ascending
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    objective: float = 0.0

    def set_nonzero(self) -> None:
        used = self.weights != 0
        self.features, self.weights = self.features[used], self.weights[used]


def _places(features: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which cells lie in the features, and where there."""
    at = np.minimum(np.searchsorted(features, cols), max(len(features) - 1, 0))
    return (features[at] == cols if len(features) else np.zeros(len(cols), bool)), at


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Labels and cells of the rows of each key of each batch."""
    for batch in batches:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
        rows, cols, values = row_cells(batch)
        for key in np.unique(keys).tolist():
            own = keys == key
            cells = own[rows]
            yield key, labels[own], (np.cumsum(own) - 1)[rows[cells]], cols[cells], values[cells]


N, RR, RY, YY = -1, -2, -3, -4  # sums that travel beside the correlations


def _correlations(shared):
    """Kernel: per model ``Xᵀr`` with the residual ``r = y − Xw``, and the sums n, r·r, r·y, y·y."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, y, rows, cols, values in _by_key(batches):
            touched, at = np.unique(cols, return_inverse=True)
            for number, features, weights in shared.value.get(key, ()):
                known, place = _places(features, cols)
                r = y - np.bincount(rows[known], values[known] * weights[place[known]], len(y))
                j = np.concatenate([touched, [N, RR, RY, YY]])
                sums = np.concatenate([np.bincount(at, values * r[rows], len(touched)), [len(y), r @ r, r @ y, y @ y]])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(j), number)), pa.array(j), pa.array(sums)], names=["run", "j", "v"])

    return run


def _products(shared):
    """Kernel: per model the products of its features with each other (``a <= b``) and with the label (``b = −1``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for key, y, rows, cols, values in _by_key(batches):
            for number, features, _ in shared.value.get(key, ()):
                size = len(features)
                total = sums.setdefault(number, np.zeros((size, size + 1)))
                known, place = _places(features, cols)
                used, row = np.unique(rows[known], return_inverse=True)
                for first in range(0, len(used), 1024):
                    part = (row >= first) & (row < first + 1024)
                    dense = np.zeros((min(1024, len(used) - first), size + 1))
                    dense[row[part] - first, place[known][part]] = values[known][part]
                    dense[:, size] = y[used[first : first + 1024]]
                    total += dense[:, :size].T @ dense
        for number, total in sums.items():
            size = len(total)
            a, b = np.nonzero(total)
            upper = a <= b
            a, b = a[upper], b[upper]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), number)), pa.array(a), pa.array(np.where(b == size, -1, b)), pa.array(total[a, b])],
                names=["run", "a", "b", "v"],
            )

    return run


def gap_of(lam: float, w: np.ndarray, largest: float, n: float, rr: float, ry: float) -> tuple[float, float]:
    """Objective and a bound on its distance from the minimum; ``largest`` is the greatest ``|xⱼ·r|``."""
    value = rr / (2 * n) + lam * np.abs(w).sum()
    shrink = min(1.0, lam * n / largest) if largest > 0 else 1.0
    return value, value - (2 * shrink * ry - shrink * shrink * rr) / (2 * n)


def solve(gram: np.ndarray, xy: np.ndarray, yy: float, n: float, lam: float, w: np.ndarray, gap: float) -> np.ndarray:
    """The weights on a working set by coordinate descent, from its products alone."""
    if lam == 0:
        return np.linalg.lstsq(gram, xy, rcond=1e-12)[0]
    w, size = w.copy(), np.diag(gram)
    fitted = gram @ w
    live = np.flatnonzero(size > 0)
    while True:
        for _ in range(10):
            for j in live.tolist():
                pull = xy[j] - fitted[j] + size[j] * w[j]
                new = np.sign(pull) * max(abs(pull) - lam * n, 0.0) / size[j]
                if new != w[j]:
                    fitted += gram[j] * (new - w[j])
                    w[j] = new
        fitted = gram @ w
        rest = np.abs(xy - fitted).max(initial=0.0)
        value, over = gap_of(lam, w, rest, n, yy - 2 * xy @ w + w @ fitted, yy - xy @ w)
        if over <= gap * value + 1e-9 * yy / n:
            return w


def fit(rows: DataFrame, models: list[Model], gap: float = GAP) -> None:
    """Bring all models to their optimum in place, starting from the weights they have.

    ``rows`` are ``key, label, indices, vals``. Models whose weights are good enough
    already cost one pass. A model without rows gets no weights and the objective 0.
    """
    spark, context = rows.sparkSession, rows.sparkSession.sparkContext
    counts = {r["key"]: r["n"] for r in rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect()}
    for m in models:
        if not counts.get(m.key):
            m.features, m.weights, m.objective = np.empty(0, np.int64), np.empty(0), 0.0
    active, room = [m for m in models if counts.get(m.key)], FIRST

    def shared(models: list[Model]):
        by_key: dict[int, list] = {}
        for m in models:
            by_key.setdefault(m.key, []).append((m.run, m.features, m.weights))
        return context.broadcast(by_key)

    while active:
        limits = F.broadcast(spark.createDataFrame([(m.run, m.lam * counts[m.key]) for m in active], "run long, least double"))
        size = F.abs("v")
        order = Window.partitionBy("run").orderBy((F.col("j") < 0).desc(), size.desc(), "j")
        found = (
            rows.mapInArrow(_correlations(shared(active)), "run long, j long, v double")
            .groupBy("run", "j").agg(F.sum("v").alias("v")).join(limits, "run")
            .where((F.col("j") < 0) | (size > F.col("least") * (1 + 1e-7)))
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= room + 4 + max(len(m.features) for m in active))
            .select("run", "j", "v").toArrow().to_pandas()
        )
        grown, known = [], {}
        for m in active:
            own = found[found["run"] == m.run].set_index("j")["v"]
            n, rr, ry, yy = own[[N, RR, RY, YY]]
            over = own[own.index >= 0].abs().sort_values(ascending=False, kind="stable")
            m.objective, excess = gap_of(m.lam, m.weights, over.max() if len(over) else 0.0, n, rr, ry)
            new = over.index[~np.isin(over.index, m.features)].to_numpy()[:room]
            noise = over.max() <= 1e-9 * np.sqrt(yy * n) if len(over) else True
            if excess <= gap * m.objective + 1e-7 * yy / n or not len(new) and (noise or not m.lam):
                m.set_nonzero()
                continue
            features = np.union1d(m.features, new)
            weights = np.zeros(len(features))
            weights[np.searchsorted(features, m.features)] = m.weights
            m.features, m.weights = features, weights
            known[m.run] = n, yy
            grown.append(m)
        active, room = grown, 2 * room
        if not active:
            break
        sums = (
            rows.mapInArrow(_products(shared(active)), "run long, a long, b long, v double")
            .groupBy("run", "a", "b").agg(F.sum("v").alias("v")).toArrow().to_pandas()
        )
        for m in active:
            own = sums[sums["run"] == m.run]
            a, b, v = (own[c].to_numpy() for c in ("a", "b", "v"))
            gram, xy = np.zeros((len(m.features), len(m.features))), np.zeros(len(m.features))
            xy[a[b < 0]] = v[b < 0]
            gram[a[b >= 0], b[b >= 0]] = gram[b[b >= 0], a[b >= 0]] = v[b >= 0]
            n, yy = known[m.run]
            m.weights = solve(gram, xy, yy, n, m.lam, m.weights, gap / 4)


def weights_table(spark, models: list[Model], widths: dict[int, int]) -> DataFrame:
    """``run_id, d, objective, features, weights`` with one row per model."""
    rows = [(m.run, int(widths.get(m.key, 0)), float(m.objective), m.features.tolist(), m.weights.tolist()) for m in models]
    return spark.createDataFrame(rows, "run_id long, d long, objective double, features array<long>, weights array<double>")

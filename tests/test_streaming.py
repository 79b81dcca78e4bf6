"""Streaming ingest: any batch split and order, restarts, replayed batches."""

import os
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import datasets


def _split_files(lines: pd.DataFrame, folder: str, parts: int, seed: int) -> list[str]:
    """Write the line table as ``parts`` files: rows shuffled, newest versions first,
    so older versions and pieces of one version arrive in later batches."""
    rng = np.random.default_rng(seed)
    order = lines.assign(_r=rng.random(len(lines))).sort_values(["file_mtime", "_r"], ascending=[False, True])
    os.makedirs(folder, exist_ok=True)
    names = []
    order = order.drop(columns="_r")
    bounds = np.linspace(0, len(order), parts + 1).astype(int)
    for k in range(parts):
        chunk = order.iloc[bounds[k] : bounds[k + 1]]
        name = os.path.join(folder, f"lines-{k:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def odd(data_root):
    d = os.path.join(data_root, "odd")
    lines = pd.read_parquet(os.path.join(d, "svm_lines.parquet"))
    catalog = pd.read_parquet(os.path.join(d, "datasets.parquet"))
    return d, lines, catalog


LINES = "dataset string, path string, file_mtime timestamp_ntz, byte_offset long, line string"


def _lines(rng, dataset, path, day, n):
    """A file version with ``n`` examples of a noisy linear relation."""
    out = []
    for k in range(n):
        x = rng.normal(size=8).round(3)
        y = 3 * x[0] - 2 * x[3] + rng.normal()
        out.append((dataset, path, pd.Timestamp(2026, 10, day).to_pydatetime(), 100 * k, f"{y:.3f} " + " ".join(f"{j + 1}:{v}" for j, v in enumerate(x))))
    return out


def test_lasso_refits_follow_the_files(spark, tmp_path, monkeypatch):
    from tessera.models import working_set
    from tessera.streaming import lasso_stream
    from tests.test_working_set import minimum

    cat = spark.createDataFrame([("a", 1, None), ("b", 1, 20), ("c", 1, 3)], "dataset string, index_base int, n_features int")
    runs = spark.createDataFrame(
        [(1, "a", 0.05), (2, "a", 0.5), (3, "b", 0.1), (4, "c", 0.1), (5, "a", float("nan")), (6, "gone", 0.1)], "run_id long, dataset string, lam double"
    )
    rng = np.random.default_rng(1)
    first = _lines(rng, "a", "/a1", 2, 40) + _lines(rng, "a", "/a2", 2, 30) + _lines(rng, "b", "/b1", 2, 30)
    second = _lines(rng, "a", "/a1", 5, 35) + _lines(rng, "b", "/b1", 1, 50)
    src, root = tmp_path / "src", str(tmp_path / "state")
    src.mkdir()

    def deliver(name, rows):
        spark.createDataFrame(rows, LINES).coalesce(1).toPandas().to_parquet(src / name, coerce_timestamps="us")

    def check(current):
        got = lasso_stream.run_refits(spark, str(src), cat, runs, root).toPandas()
        assert set(got.run_id) == {1, 2, 3, 4} and (got[got.run_id == 3].j.size, got[got.run_id == 4].w.abs().sum()) == (20, 0)
        for run, dataset, lam in ((1, "a", 0.05), (2, "a", 0.5), (3, "b", 0.1)):
            rows = [r[4].split(" ") for r in current if r[0] == dataset]
            y, x = np.array([float(r[0]) for r in rows]), np.array([[float(t.split(":")[1]) for t in r[1:]] for r in rows])
            own = got[got.run_id == run].sort_values("j")
            value = ((x @ own.w.to_numpy()[:8] - y) ** 2).sum() / (2 * len(y)) + lam * own.w.abs().sum()
            assert abs(value - own.objective.iloc[0]) < 1e-9 and value <= 1.001 * minimum(x, y, lam, 200)

    deliver("1.parquet", first)
    check(first)
    deliver("2.parquet", second)
    with monkeypatch.context() as patch:  # a stop after the lines were stored, before the weights were
        patch.setattr(working_set, "fit", None)
        with pytest.raises(Exception):
            lasso_stream.run_refits(spark, str(src), cat, runs, root)
    check([r for r in first if r[1] != "/a1"] + second[:35])
    check([r for r in first if r[1] != "/a1"] + second[:35])

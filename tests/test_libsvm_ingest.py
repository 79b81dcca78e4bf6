import os

import pandas as pd
import pytest

from tessera.plans import datasets
from tessera.sources.libsvm import parse_lines
from tests import libsvm_brute
from tests.helpers import assert_frames_match


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    lines = pd.read_parquet(os.path.join(d, "svm_lines.parquet"))
    catalog = pd.read_parquet(os.path.join(d, "datasets.parquet"))
    return d, libsvm_brute.read(lines, catalog)


def test_cells(spark, case):
    d, (cells, _, _, _) = case
    got = datasets.ingest_libsvm_entries(spark, d).toPandas()
    assert_frames_match(got, cells, ["dataset", "i", "j"])


def test_labels(spark, case):
    d, (_, labels, _, _) = case
    got = datasets.ingest_libsvm_labels(spark, d).toPandas()
    assert_frames_match(got, labels, ["dataset", "i"])


def test_quarantine(spark, case):
    d, (_, _, bad, _) = case
    got = datasets.quarantine_bad_lines(spark, d).toPandas()
    assert_frames_match(got, bad, ["path", "byte_offset"])


def test_file_versions(spark, case):
    d, (_, _, _, files) = case
    got = datasets.current_file_versions(spark, d).toPandas()
    got["file_mtime"] = pd.to_datetime(got.file_mtime)
    files = files.assign(file_mtime=pd.to_datetime(files.file_mtime))
    assert_frames_match(got, files, ["path"])


def test_rows_are_sorted_and_match_cells(spark, case):
    d, (cells, labels, _, _) = case
    got = datasets.libsvm_rows(spark, d).toPandas()
    assert len(got) == len(labels)
    for r in got.itertuples():
        idx = list(r.indices)
        assert idx == sorted(set(idx)) and len(idx) == len(r.vals)
    exploded = got.explode(["indices", "vals"]).dropna(subset=["indices"])
    exploded = exploded.rename(columns={"indices": "j", "vals": "v"})[["dataset", "i", "j", "v"]]
    exploded = exploded.astype({"j": "int64", "v": "float64"})
    assert_frames_match(exploded, cells, ["dataset", "i", "j"])


def test_changed_tables_give_new_results(spark, tmp_path):
    pd.DataFrame({"dataset": ["a"], "n_features": [9], "index_base": [1]}).astype({"n_features": "int32", "index_base": "int32"}).to_parquet(
        tmp_path / "datasets.parquet"
    )
    for text in ("1 2:3", "1 2:3 5:4 2:1"):
        pd.DataFrame(
            {"dataset": ["a"], "path": ["p"], "file_mtime": [pd.Timestamp("2026-11-01")], "byte_offset": [0], "line": [text]}
        ).to_parquet(tmp_path / "svm_lines.parquet", coerce_timestamps="us")
        got = [(r.i, r.j, r.v) for r in datasets.ingest_libsvm_entries(spark, str(tmp_path)).orderBy("j").collect()]
        assert got == ([(0, 1, 3.0)] if text == "1 2:3" else [(0, 1, 4.0), (0, 4, 4.0)])


def test_long_lines_that_repeat_an_index(spark):
    line = "1 " + "7:1 " * 60_000 + " ".join(f"{k}:2" for k in range(100_000, 60_000, -1)) + " 7:0.5"
    df = spark.createDataFrame([(line,), ("2",), ("3 4:1 4:1",)], "line string").selectExpr("line", "0 as base", "null as n")
    rows = {r.label: r for r in parse_lines(df, "line", "base", "n").drop("line").collect()}
    assert rows[1.0].indices == [7, *range(60_001, 100_001)] and rows[1.0].vals == [60_000.5] + [2.0] * 40_000
    assert rows[2.0].indices == rows[2.0].vals == [] and (rows[3.0].indices, rows[3.0].vals) == ([4], [2.0])

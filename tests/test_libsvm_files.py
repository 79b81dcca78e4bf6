"""LibSVM text files read over several splits, ingested, written and read back."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import datasets
from tessera.sources.libsvm import ingest
from tessera.sources.libsvm_files import read_libsvm_lines
from tests import libsvm_brute
from tests.helpers import assert_frames_match

# Lines made up for the test: odd spacing, a comment, a blank line, a label-only
# line, a repeated index, a stored zero, unsorted indices and bad lines.
ODD_LINES = [
    "\ufeff1 3:1 1:2",
    "",
    "# a comment",
    "-1\t2:0.5  2:0.25 ",
    "+1",
    "0 4:0 9:1e-1\r",
    "? 1:1",
    "1 1:",
    "1 0:1",
]


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    root = tmp_path_factory.mktemp("libsvm")
    folder = root / "demo"
    folder.mkdir()
    body = ODD_LINES + [f"{k % 2} {1 + k % 7}:{k} {8 + k % 5}:{k / 3:.4f}" for k in range(4000)]
    (folder / "part-0.svm").write_text("\n".join(body[:2000]) + "\n")
    (folder / "part-1.svm").write_text("\n".join(body[2000:]) + "\n")
    return str(root), body


def _expected(body, base=1, n_features=None):
    rows = []
    offset = 0
    for name, chunk in [("part-0.svm", body[:2000]), ("part-1.svm", body[2000:])]:
        for k, line in enumerate(chunk):
            rows.append(("demo", name, pd.Timestamp("2026-01-01"), offset + k, line))
        offset += 10_000
    lines = pd.DataFrame(rows, columns=["dataset", "path", "file_mtime", "byte_offset", "line"])
    catalog = pd.DataFrame({"dataset": ["demo"], "n_features": [n_features], "index_base": [base]})
    return libsvm_brute.read(lines, catalog)


def test_reads_files_in_line_order_over_splits(spark, files):
    root, body = files
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_libsvm_lines(spark, os.path.join(root, "demo"))
        assert lines.rdd.getNumPartitions() > 4
        got = lines.toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (got.dataset == "demo").all()
    for name, chunk in [("part-0.svm", body[:2000]), ("part-1.svm", body[2000:])]:
        mine = got[got.path.str.endswith(name)].sort_values("byte_offset")
        # the text reader drops a UTF-8 byte-order mark at the start of a file
        assert list(mine.line) == [chunk[0].lstrip("\ufeff")] + chunk[1:]
        assert mine.byte_offset.is_unique


def test_ingest_of_files_matches_line_rules(spark, files):
    root, body = files
    catalog = spark.createDataFrame([("demo", None, 1)], "dataset string, n_features int, index_base int")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        ing = ingest(spark, read_libsvm_lines(spark, os.path.join(root, "demo")), catalog)
        cells = ing.cells().toPandas()
        bad = ing.bad_lines().toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want_cells, _, want_bad, _ = _expected(body)
    assert_frames_match(cells, want_cells, ["dataset", "i", "j"])
    assert sorted(zip(bad.i, bad.reason)) == sorted(zip(want_bad.i, want_bad.reason))


def test_normalized_text_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "normalized")
    text = datasets.normalize_libsvm_text(spark, sf001, out_dir=out)
    one = "fraud_counts_v7"
    read = read_libsvm_lines(spark, os.path.join(out, f"dataset={one}"), dataset=one)
    catalog = spark.read.parquet(os.path.join(sf001, "datasets.parquet"))
    again = ingest(spark, read, catalog)
    assert again.bad_lines().count() == 0
    # normalized text holds only the good rows, so row numbers become their positions
    good = datasets.ingested(spark, sf001).good_rows().where(F.col("dataset") == one).select("i").toPandas()
    position = {i: k for k, i in enumerate(sorted(good.i))}
    original = datasets.ingested(spark, sf001).cells().where(F.col("dataset") == one).toPandas()
    original["i"] = original.i.map(position)
    assert_frames_match(again.cells().toPandas(), original, ["dataset", "i", "j"], rel=0, abs_tol=0)
    assert again.labels().count() == text.where(F.col("dataset") == one).count()


def test_read_libsvm_in_one_call(spark, files):
    from tessera.sources.libsvm_files import read_libsvm

    root, body = files
    ing = read_libsvm(spark, os.path.join(root, "demo"), index_base=1)
    want_cells, want_labels, _, _ = _expected(body)
    assert_frames_match(ing.cells().toPandas(), want_cells, ["dataset", "i", "j"])
    assert ing.labels().count() == len(want_labels)


def test_matches_spark_libsvm_source_on_its_example_file(spark, tmp_path):
    import shutil

    import pyspark

    source = os.path.join(os.path.dirname(pyspark.__file__), "data", "mllib", "sample_libsvm_data.txt")
    if not os.path.exists(source):
        pytest.skip("example file not shipped")
    folder = tmp_path / "sample"
    folder.mkdir()
    shutil.copy(source, folder / "part-0.txt")
    from tessera.sources.libsvm_files import read_libsvm

    ing = read_libsvm(spark, str(folder), index_base=1)
    ours = ing.cells().toPandas()
    assert len(ours) == 13510 and ing.labels().count() == 100 and ing.bad_lines().count() == 0
    from pyspark.ml.functions import vector_to_array

    builtin = spark.read.format("libsvm").load(str(folder)).select(vector_to_array("features").alias("x")).collect()
    dense_sum = sum(sum(r.x) for r in builtin)
    assert abs(ours.v.sum() - dense_sum) < 1e-6
    assert int(ours.j.max()) + 1 == len(builtin[0].x)

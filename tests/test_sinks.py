"""Written outputs: versioned replacement, partitioned ingest tables, ordered text."""

import glob
import os

from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.plans import datasets


def test_ingest_writes_three_tables_by_dataset(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    tables = datasets.ingest_tables(spark, sf001, out_dir=out)
    for name in ["cells", "labels", "quarantine"]:
        folders = {os.path.basename(p) for p in glob.glob(os.path.join(out, name, "version=*", "dataset=*"))}
        assert folders, name
    ing = datasets.ingested(spark, sf001)
    assert tables["cells"].count() == ing.cells().count()
    assert tables["labels"].count() == ing.labels().count()
    assert tables["quarantine"].count() == ing.bad_lines().count()


def test_text_folders_hold_lines_in_row_order(spark, sf001, tmp_path):
    out = str(tmp_path / "sparse")
    text = datasets.write_sparse_text(spark, sf001, out_dir=out)
    one = "news_stats_v5"
    want = [r.line for r in text.where(F.col("dataset") == one).orderBy("i").collect()]
    lines = []
    for part in sorted(glob.glob(os.path.join(out, f"dataset={one}", "part-*"))):
        with open(part) as fh:
            lines.extend(fh.read().split("\n")[:-1])
    assert lines == want


def test_physical_partition_profile(spark):
    df = spark.range(1000).repartition(7)
    sizes = profile.partition_sizes(df).collect()
    assert len(sizes) == 7 and sum(r.n for r in sizes) == 1000
    summary = profile.skew_summary(profile.partition_sizes(df)).collect()[0]
    assert summary.n_parts == 7 and summary.min_n <= summary.avg_n <= summary.max_n


def test_ingest_rerun_reads_latest_committed_version(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest-versions")
    first = datasets.ingest_tables(spark, sf001, out_dir=out)["cells"].count()
    # a stopped run: data written for a version that was never committed
    datasets.ingested(spark, sf001).cells().limit(5).write.partitionBy("dataset").parquet(
        os.path.join(out, "cells", "version=99999999999999999999-stopped")
    )
    again = datasets.ingest_tables(spark, sf001, out_dir=out)["cells"].count()
    assert first == again == datasets.ingested(spark, sf001).cells().count()


def test_train_test_export_writes_both_folders(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    text = datasets.export_train_test_libsvm(spark, sf001, out_dir=out)
    one = "news_stats_v5"
    for part, split in [("train", 0), ("test", 1)]:
        files = sorted(glob.glob(os.path.join(out, f"dataset={one}", f"part={part}", "part-*")))
        lines = [ln for f in files for ln in open(f).read().split("\n")[:-1]]
        want = [r.line for r in text.where((F.col("dataset") == one) & (F.col("split") == split)).orderBy("i").collect()]
        assert lines == want and lines

"""Dataset jobs against the same results stated in SQL and run by DuckDB."""

import pytest

from tessera.plans import datasets
from tests.helpers import assert_frames_match

CASES = {
    "ingest_libsvm_entries": ["dataset", "i", "j"],
    "ingest_libsvm_labels": ["dataset", "i"],
    "quarantine_bad_lines": ["path", "byte_offset"],
    "feature_stats": ["dataset", "j"],
    "matvec_xty": ["dataset", "j"],
    "gram_cols": ["dataset", "i", "j"],
    "dataset_gram_stats": ["dataset"],
    "safe_step_size": ["dataset"],
    "split_rows": ["dataset", "i"],
    "partition_counts": ["path"],
    "partition_skew": ["dataset"],
    "take_sample": ["dataset", "i"],
    "sample_per_partition": ["dataset", "i"],
    "sample_schedule": ["dataset", "step", "i"],
    "partition_gram": ["path", "i", "j"],
    "dataset_profile": ["dataset"],
    "catalog_reconcile": ["dataset"],
    "sampled_matvec": ["dataset", "step", "i"],
    "current_file_versions": ["path"],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, duck, name):
    got = getattr(datasets, name)(spark, sf001).toPandas()
    want = duck.execute(getattr(datasets, name.upper() + "_SQL")).df()
    # the engines return timestamps and nullable integers in different pandas types
    for frame in (got, want):
        for col in frame.columns:
            if str(frame[col].dtype).startswith("datetime64"):
                frame[col] = frame[col].astype("datetime64[us]")
        if "declared_features" in frame:
            frame["declared_features"] = frame["declared_features"].astype("float64")
    assert_frames_match(got, want, CASES[name])

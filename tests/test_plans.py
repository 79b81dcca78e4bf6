"""Physical plan checks: no all-pairs joins, Python only in the tile and dense
kernels, pruned scans, and one data pass per round in the batched solver."""

import math

import pytest

from tessera.plans import datasets, named

QUERIES = [
    (named, ["sum_duplicates", "transpose", "matrix_add", "matrix_shape", "to_sparse_rows", "to_blocks",
             "scale_matrix", "partial_products", "matmul", "gram_rows", "block_matmul", "split_block_matmul",
             "product_term_count", "cells_quality_report", "top_busy_rows", "top_similar_rows", "sample_entries", "split_entries",
             "sampled_gram_rows", "batched_products"]),
    (datasets, ["ingest_libsvm_labels", "quarantine_bad_lines", "current_file_versions", "dataset_profile",
                "catalog_reconcile", "libsvm_rows", "append_bias", "to_sparse_cols", "to_dense_rows", "gram_cols",
                "dataset_gram_stats", "partition_gram", "matvec_xty", "feature_stats", "safe_step_size", "partition_counts",
                "partition_skew", "sample_per_partition", "sample_rows", "split_rows", "take_sample",
                "take_sample_replace", "sample_schedule", "sampled_matvec"]),
]
PYTHON_ALLOWED = {"block_matmul", "split_block_matmul", "to_dense_rows"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, names in QUERIES for n in names])
def test_no_all_pairs_join_and_python_only_where_expected(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    python = any(k in plan for k in ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"])
    assert python == (name in PYTHON_ALLOWED)

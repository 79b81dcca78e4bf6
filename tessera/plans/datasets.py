"""Jobs over LibSVM datasets delivered as line tables (``svm_lines``) with a
catalog (``datasets``).

All of them start from :func:`tessera.sources.libsvm.ingested`: the current
version of every file, exact repeats removed, lines numbered per dataset in
``(path, byte_offset)`` order and validated. ``X`` is a dataset's cells
(``dataset, i, j, v``), ``y`` its labels; a dataset's width ``d`` is its
declared ``n_features``, else its largest ``j + 1``.
"""

from __future__ import annotations

import hashlib

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_uniform_sql
from tessera.operators import algebra, layout, profile, sampling, stepped
from tessera.session import frame_from_pandas, output_dir, output_root, path_identity, scratch_dir
from tessera.sinks.text import write_ordered_text
from tessera.sinks.versioned import new_version
from tessera.sources.libsvm import Ingested, ingested

BY = ["dataset"]


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or output_dir(spark, name)


# --- ingest --------------------------------------------------------------------


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write the cells, labels and quarantine tables, partitioned by dataset.

    Each run writes all three under a new ``version=<id>`` folder and then
    appends a commit record; readers take the latest committed version. A run
    stopped part-way leaves an uncommitted version that is never read, so a
    rerun yields no missing or repeated rows, and the three tables always come
    from the same run.
    """
    ing = ingested(spark, data_dir)
    root = (out_dir or f"{output_root(spark)}/libsvm-ingest/{_location_key(data_dir)}").rstrip("/")
    version = new_version()
    tables = {"cells": ing.cells(), "labels": ing.labels(), "quarantine": ing.bad_lines()}
    for name, df in tables.items():
        df.write.mode("errorifexists").partitionBy("dataset").parquet(f"{root}/{name}/version={version}")
    commit = frame_from_pandas(spark, pd.DataFrame({"version": [version]}))
    commit.coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    latest = spark.read.parquet(f"{root}/_commits").agg(F.max("version")).collect()[0][0]
    return {
        name: spark.read.schema(df.schema).parquet(f"{root}/{name}/version={latest}").select(*df.columns)
        for name, df in tables.items()
    }


def _location_key(data_dir: str) -> str:
    return hashlib.sha1(path_identity(data_dir).encode()).hexdigest()[:16]


def ingest_libsvm_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate cells of every dataset's current files (and write all ingest tables)."""
    return ingest_tables(spark, data_dir)["cells"]


def ingest_libsvm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).labels()


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).bad_lines()


def current_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: the version in force, how many versions arrived, and line counts."""
    ing = ingested(spark, data_dir)
    versions = ing.raw.groupBy("path").agg(F.countDistinct("file_mtime").cast("int").alias("n_versions"))
    is_data = F.col("kind") == "data"
    counts = ing.lines.groupBy("dataset", "path", "file_mtime").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(is_data.cast("bigint")).alias("n_data_lines"),
        F.sum((is_data & F.col("status").isNotNull()).cast("bigint")).alias("n_bad"),
    )
    return counts.join(versions, "path").select(
        "dataset", "path", "file_mtime", "n_versions", "n_lines", "n_data_lines", "n_bad"
    )


def _row_stats(ing: Ingested) -> DataFrame:
    data = ing.data_lines()
    good = F.col("status").isNull()
    return data.groupBy("dataset").agg(
        F.sum(good.cast("bigint")).alias("n_rows"),
        F.sum((~good).cast("bigint")).alias("n_bad"),
        F.sum(F.when(good, F.size("indices"))).cast("bigint").alias("nnz"),
        (F.max(F.when(good, F.array_max("indices"))) + 1).cast("bigint").alias("n_cols"),
        F.min(F.when(good, F.col("label"))).alias("label_min"),
        F.max(F.when(good, F.col("label"))).alias("label_max"),
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ing = ingested(spark, data_dir)
    zero = F.lit(0).cast("bigint")
    return ing.catalog.join(_row_stats(ing), "dataset", "left").select(
        "dataset",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_bad", zero).alias("n_bad"),
        F.coalesce("nnz", zero).alias("nnz"),
        F.coalesce("n_cols", zero).alias("n_cols"),
        F.col("n_features").cast("int").alias("declared_features"),
        "label_min",
        "label_max",
    )


def catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets without files and files of unregistered datasets."""
    ing = ingested(spark, data_dir)
    files = ing.raw.groupBy("dataset").agg(F.countDistinct("path").alias("n_files"))
    rows = ing.good_rows().groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))
    names = ing.catalog.select("dataset", F.lit(True).alias("in_catalog"))
    zero = F.lit(0).cast("bigint")
    return (
        names.join(files, "dataset", "full")
        .join(rows, "dataset", "left")
        .select(
            "dataset",
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
            F.coalesce("n_files", zero).alias("n_files"),
            F.coalesce("n_rows", zero).alias("n_rows"),
        )
    )


# --- rows and layouts ----------------------------------------------------------


def rows(ing: Ingested) -> DataFrame:
    """``dataset, i, label, size, indices, vals`` of the good lines."""
    cat = ing.catalog.select("dataset", F.col("n_features").cast("int").alias("size"))
    return ing.good_rows().join(cat, "dataset").select(
        "dataset", "i", "label", "size",
        F.col("indices").cast("array<int>").alias("indices"), "vals",
    )


def libsvm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows(ingested(spark, data_dir))


def rows_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack labelled sparse rows back into coordinate entries (inverse of packing)."""
    packed = libsvm_rows(spark, data_dir).select("dataset", "i", "indices", "vals")
    return algebra.unpack_rows(packed, BY).select("dataset", "i", F.col("j").cast("bigint").alias("j"), "v")


def _widths(ing: Ingested) -> DataFrame:
    return ing.widths()


def append_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    ing = ingested(spark, data_dir)
    with_d = rows(ing).join(_widths(ing).where(F.col("d") > 0), "dataset")
    return layout.append_bias(with_d, F.col("d")).select("dataset", "i", "label", "size", "indices", "vals")


def to_sparse_cols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed columns: per feature, its row numbers ascending and values."""
    cells = ingested(spark, data_dir).cells()
    return algebra.pack_rows(cells, BY, key="j", other="i")


def to_dense_rows(spark: SparkSession, data_dir: str, max_width: int = 4096) -> DataFrame:
    """Dense rows for narrow datasets (1 ≤ d ≤ ``max_width``); bad and empty rows are zeros."""
    ing = ingested(spark, data_dir)
    narrow = _widths(ing).where((F.col("d") >= 1) & (F.col("d") <= max_width))
    data = ing.data_lines().join(narrow, "dataset").select("dataset", "i", "indices", "vals", "d")
    return layout.dense_rows(data, F.col("d")).select("dataset", "i", "vals")


# --- algebra over datasets -----------------------------------------------------


def gram_cols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset ``Xᵀ X``, the sum of the rows' outer products."""
    return algebra.gram_from_rows(ingested(spark, data_dir).good_rows(), BY, row_id="i")


def dataset_gram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and Frobenius norm of every dataset's ``Xᵀ X``, to size products before running them.

    The cells are summed and counted where they lie; one row per dataset is returned.
    """
    ing = ingested(spark, data_dir)
    stats = algebra.gram_stats(algebra.gram_upper(ing.good_rows(), BY, row_id="i"), BY)
    return ing.catalog.select("dataset").join(stats, "dataset", "left").select(
        "dataset", F.coalesce("nnz", F.lit(0).cast("bigint")).alias("nnz"), F.coalesce("frobenius", F.lit(0.0)).alias("frobenius")
    )


def partition_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, the Gram matrix of its rows; files add up to :func:`gram_cols`."""
    return algebra.gram_from_rows(ingested(spark, data_dir).good_rows(), ["dataset", "path"], row_id="i")


def matvec_xty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset ``Xᵀ y``: feature-label correlations (labels as written)."""
    good = ingested(spark, data_dir).good_rows()
    return (
        good.select("dataset", "label", F.inline(F.arrays_zip(F.col("indices").alias("j"), F.col("vals").alias("v"))))
        .groupBy("dataset", F.col("j").cast("bigint").alias("j"))
        .agg(F.sum(F.col("v") * F.col("label")).alias("v"))
    )


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = ingested(spark, data_dir).cells()
    return cells.groupBy("dataset", "j").agg(
        F.count(F.lit(1)).alias("nnz"),
        F.sum("v").alias("sum_v"),
        F.sum(F.col("v") * F.col("v")).alias("sum_sq"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
    )


def row_norms(ing: Ingested) -> DataFrame:
    """``dataset, i, sq_norm`` of every good row (label-only rows give 0)."""
    return ing.good_rows().select(
        "dataset", "i",
        F.aggregate("vals", F.lit(0.0), lambda acc, x: acc + x * x).alias("sq_norm"),
    )


def safe_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest squared row norm and the step ``1 / max‖x‖²`` of gradient solvers."""
    norms = row_norms(ingested(spark, data_dir))
    return norms.groupBy("dataset").agg(F.max("sq_norm").alias("max_sq_norm")).select(
        "dataset", "max_sq_norm",
        F.when(F.col("max_sq_norm") > 0, F.lit(1.0) / F.col("max_sq_norm")).alias("eta"),
    )


# --- partitions (delivered files) ----------------------------------------------


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good examples per delivered file (current version); empty files give 0."""
    ing = ingested(spark, data_dir)
    good = (F.col("kind") == "data") & F.col("registered") & F.col("status").isNull()
    return ing.lines.groupBy("dataset", "path").agg(F.sum(good.cast("bigint")).alias("n"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.skew_summary(partition_counts(spark, data_dir), BY)


def sample_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three examples from each delivered file, without replacement."""
    good = ingested(spark, data_dir).good_rows().select("dataset", "path", "i")
    return sampling.take(good, 3, 1, "i", ["path"]).select("dataset", "path", "i")


# --- sampling ------------------------------------------------------------------


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample(libsvm_rows(spark, data_dir), 0.2, 1, ["i"])


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split(ingested(spark, data_dir).labels(), [0.6, 0.4], 11, ["i"])


def take_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.take(ingested(spark, data_dir).labels(), 3, 1, "i", BY)


def take_sample_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    drawn = sampling.take_with_replacement(ingested(spark, data_dir).labels(), 3, 1, "i", BY)
    return drawn.select("dataset", "draw", "i", "label")


def sample_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = ingested(spark, data_dir).labels().select("dataset", "i")
    return sampling.schedule(labels, 100, 5, 0.2, 1, ["i"]).select(
        "dataset", "round", F.col("step").cast("int").alias("step"), "i"
    )


def sampled_matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    ing = ingested(spark, data_dir)
    return stepped.sampled_matvec(ing.cells(), ing.labels(), 100, 5, 0.2, 1, BY).select(
        "dataset", F.col("round").cast("int").alias("round"), F.col("step").cast("int").alias("step"), "i", "v"
    )


# --- text exports --------------------------------------------------------------


def normalized_text(ing: Ingested) -> DataFrame:
    """``dataset, i, line``: canonical LibSVM text in the dataset's own index base."""
    base = ing.catalog.select("dataset", F.col("index_base").cast("bigint").alias("base"))
    return ing.good_rows().join(base, "dataset").select(
        "dataset", "i", layout.libsvm_line(F.col("label"), F.col("indices"), F.col("vals"), F.col("base")).alias("line")
    )


def normalize_libsvm_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean LibSVM text per dataset; writes one text folder per dataset in row order."""
    text = normalized_text(ingested(spark, data_dir))
    write_ordered_text(text, _out(spark, "libsvm-normalized", out_dir), BY, ["i"])
    return text


def write_sparse_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature rows as ``j:v`` text, one line per row number; bad and empty rows give ''."""
    ing = ingested(spark, data_dir)
    with_good = ing.good_rows().select("dataset").distinct()
    text = ing.data_lines().join(with_good, "dataset", "left_semi").select(
        "dataset", "i", layout.sparse_text(F.col("indices"), F.col("vals")).alias("line")
    )
    write_ordered_text(text, _out(spark, "sparse-text", out_dir), BY, ["i"])
    return text


def gram_cols_to_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per dataset, ``Xᵀ X`` as sparse text, one line per feature row ``0 .. d-1``."""
    ing = ingested(spark, data_dir)
    g = algebra.pack_rows(algebra.gram_from_rows(ing.good_rows(), BY, row_id="i"), BY)
    frame = _widths(ing).where(F.col("d") > 0).select(
        "dataset", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("d") - 1)).alias("i")
    )
    text = frame.join(g, ["dataset", "i"], "left").select(
        "dataset", F.col("i").alias("r"), layout.sparse_text(F.col("indices"), F.col("vals")).alias("line")
    )
    # computed once: the written text and the returned rows share a compressed table
    table = scratch_dir(spark, "gram-lines")
    text.write.option("compression", "zstd").parquet(table)
    text = spark.read.schema(text.schema).parquet(table)
    write_ordered_text(text, _out(spark, "gram-text", out_dir), BY, ["r"])
    return text


def export_train_test_libsvm(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean LibSVM text split 60/40; writes ``part=train`` and ``part=test`` folders per dataset."""
    ing = ingested(spark, data_dir)
    text = sampling.split(normalized_text(ing), [0.6, 0.4], 11, ["i"]).select("dataset", "i", "split", "line")
    folders = text.withColumn("part", F.when(F.col("split") == 0, "train").otherwise("test"))
    write_ordered_text(folders, _out(spark, "train-test", out_dir), ["dataset", "part"], ["i"])
    return text


# --- the same results in SQL ---------------------------------------------------

# Current lines, cleaned, numbered per dataset in (path, byte_offset) order,
# validated, and split into cells and labels, as common table expressions.
LIBSVM_CTES = """WITH latest AS (SELECT path, max(file_mtime) AS m FROM svm_lines GROUP BY path),
cur AS (
  SELECT DISTINCT s.dataset, s.path, s.file_mtime, s.byte_offset, s.line
  FROM svm_lines s JOIN latest l ON s.path = l.path AND s.file_mtime = l.m
),
cl AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', ''),
                           '^[ \\t]+|[ \\t]+$', '', 'g') AS c
  FROM cur
),
data AS (
  SELECT cl.*, string_split_regex(c, '[ \\t]+') AS toks, k.index_base AS base, k.n_features AS nf
  FROM cl JOIN datasets k USING (dataset)
  WHERE c <> '' AND NOT starts_with(c, '#')
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY path, byte_offset) - 1 AS i FROM data
),
checked AS (
  SELECT *,
    regexp_full_match(toks[1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(toks[1] AS DOUBLE)) AS label_ok,
    len(list_filter(toks[2:], lambda t: NOT (
        regexp_full_match(t, '[+-]?[0-9]+:[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND TRY_CAST(split_part(t, ':', 1) AS BIGINT) IS NOT NULL
        AND isfinite(TRY_CAST(split_part(t, ':', 2) AS DOUBLE))))) = 0 AS tokens_ok
  FROM numbered
),
status AS (
  SELECT *, CASE
    WHEN NOT label_ok THEN 'bad_label'
    WHEN NOT tokens_ok THEN 'bad_token'
    WHEN len(list_filter(toks[2:], lambda t: TRY_CAST(split_part(t, ':', 1) AS BIGINT) - base < 0
         OR (nf IS NOT NULL AND TRY_CAST(split_part(t, ':', 1) AS BIGINT) - base >= nf))) > 0
      THEN 'index_out_of_range'
    END AS reason
  FROM checked
),
good AS (SELECT * FROM status WHERE reason IS NULL),
tokens AS (
  SELECT dataset, i, unnest(toks[2:]) AS t, base FROM good
),
cells AS (
  SELECT dataset, i, CAST(split_part(t, ':', 1) AS BIGINT) - base AS j, sum(CAST(split_part(t, ':', 2) AS DOUBLE)) AS v
  FROM tokens GROUP BY ALL
),
labels AS (SELECT dataset, i, CAST(toks[1] AS DOUBLE) AS label FROM good)
"""
INGEST_LIBSVM_ENTRIES_SQL = LIBSVM_CTES + """
SELECT dataset, i, j, v FROM cells
"""
INGEST_LIBSVM_LABELS_SQL = LIBSVM_CTES + """
SELECT dataset, i, label FROM labels
"""
QUARANTINE_BAD_LINES_SQL = LIBSVM_CTES + """
SELECT dataset, path, byte_offset, i, reason FROM status WHERE reason IS NOT NULL
"""
FEATURE_STATS_SQL = LIBSVM_CTES + """
SELECT dataset, j, count(*) AS nnz, sum(v) AS sum_v, sum(v * v) AS sum_sq, min(v) AS min_v, max(v) AS max_v FROM cells GROUP BY 1, 2
"""
MATVEC_XTY_SQL = LIBSVM_CTES + """
SELECT c.dataset, c.j, sum(c.v * l.label) AS v FROM cells c JOIN labels l USING (dataset, i) GROUP BY 1, 2
"""
GRAM_COLS_SQL = LIBSVM_CTES + """
SELECT a.dataset, a.j AS i, b.j AS j, sum(a.v * b.v) AS v FROM cells a JOIN cells b USING (dataset, i) GROUP BY 1, 2, 3
"""
DATASET_GRAM_STATS_SQL = LIBSVM_CTES + """,
g AS (SELECT a.dataset, a.j AS i, b.j AS j, sum(a.v * b.v) AS v FROM cells a JOIN cells b USING (dataset, i) GROUP BY 1, 2, 3)
SELECT k.dataset, count(g.v) AS nnz, coalesce(sqrt(sum(g.v * g.v)), 0) AS frobenius FROM datasets k LEFT JOIN g USING (dataset) GROUP BY 1
"""
SAFE_STEP_SIZE_SQL = LIBSVM_CTES + """
SELECT l.dataset, max(coalesce(s.sq, 0.0)) AS max_sq_norm, CASE WHEN max(coalesce(s.sq, 0.0)) > 0 THEN 1.0 / max(coalesce(s.sq, 0.0)) END AS eta FROM labels l LEFT JOIN (SELECT dataset, i, sum(v * v) AS sq FROM cells GROUP BY 1, 2) s USING (dataset, i) GROUP BY 1
"""
SPLIT_ROWS_SQL = LIBSVM_CTES + """
SELECT dataset, i, label, CASE WHEN (('0x' || substr(md5('11:0:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.6 THEN 0 ELSE 1 END AS split FROM labels
"""
PARTITION_COUNTS_SQL = LIBSVM_CTES + """
SELECT c.dataset, c.path, count(g.i) AS n FROM cur c LEFT JOIN good g USING (path, byte_offset) GROUP BY 1, 2
"""
PARTITION_SKEW_SQL = LIBSVM_CTES + """
SELECT dataset, min(n) AS min_n, max(n) AS max_n, avg(n::DOUBLE) AS avg_n, count(*) AS n_parts FROM (SELECT c.dataset, c.path, count(g.i) AS n FROM cur c LEFT JOIN good g USING (path, byte_offset) GROUP BY 1, 2) GROUP BY 1
"""
TAKE_SAMPLE_SQL = LIBSVM_CTES + f"""
SELECT dataset, i, label FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY {keyed_uniform_sql("1", "0", "i")}, i) AS r FROM labels) WHERE r <= 3
"""
SAMPLE_PER_PARTITION_SQL = LIBSVM_CTES + f"""
SELECT dataset, path, i FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY {keyed_uniform_sql("1", "0", "i")}, i) AS r FROM good) WHERE r <= 3
"""
SAMPLE_SCHEDULE_SQL = LIBSVM_CTES + f"""
SELECT l.dataset, ((k.step - 1) // 5)::INTEGER AS round, k.step::INTEGER AS step, l.i FROM labels l, range(1, 101) AS k(step) WHERE {keyed_uniform_sql("1", "k.step", "l.i")} < 0.2
"""
PARTITION_GRAM_SQL = LIBSVM_CTES + """
SELECT a.dataset, g.path, a.j AS i, b.j AS j, sum(a.v * b.v) AS v FROM cells a JOIN cells b USING (dataset, i) JOIN good g ON g.dataset = a.dataset AND g.i = a.i GROUP BY 1, 2, 3, 4
"""
DATASET_PROFILE_SQL = LIBSVM_CTES + """
SELECT k.dataset, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_bad, 0) AS n_bad, coalesce(c.nnz, 0) AS nnz, coalesce(c.n_cols, 0) AS n_cols, k.n_features AS declared_features, s.label_min, s.label_max
   FROM datasets k
   LEFT JOIN (SELECT dataset, count(*) FILTER (WHERE reason IS NULL) AS n_rows, count(*) FILTER (WHERE reason IS NOT NULL) AS n_bad,
                     min(CASE WHEN reason IS NULL THEN CAST(toks[1] AS DOUBLE) END) AS label_min, max(CASE WHEN reason IS NULL THEN CAST(toks[1] AS DOUBLE) END) AS label_max FROM status GROUP BY 1) s USING (dataset)
   LEFT JOIN (SELECT dataset, count(*) AS nnz, max(j) + 1 AS n_cols FROM cells GROUP BY 1) c USING (dataset)
"""
CATALOG_RECONCILE_SQL = LIBSVM_CTES + """
SELECT n.dataset, n.dataset IN (SELECT dataset FROM datasets) AS in_catalog, coalesce(f.n_files, 0) AS n_files, coalesce(r.n_rows, 0) AS n_rows
   FROM (SELECT dataset FROM datasets UNION SELECT dataset FROM svm_lines) n
   LEFT JOIN (SELECT dataset, count(DISTINCT path) AS n_files FROM svm_lines GROUP BY 1) f USING (dataset)
   LEFT JOIN (SELECT dataset, count(*) AS n_rows FROM labels GROUP BY 1) r USING (dataset)
"""
SAMPLED_MATVEC_SQL = LIBSVM_CTES + f"""
SELECT x.dataset, ((k.step - 1) // 5)::INTEGER AS round, k.step::INTEGER AS step, x.i, sum(x.v * y.label) AS v
   FROM cells x JOIN labels y ON y.dataset = x.dataset AND y.i = x.j, range(1, 101) AS k(step)
   WHERE {keyed_uniform_sql("1", "k.step", "y.i")} < 0.2 AND {keyed_uniform_sql("1", "k.step", "x.i", "x.j")} < 0.2 GROUP BY ALL
"""
CURRENT_FILE_VERSIONS_SQL = LIBSVM_CTES + """
SELECT c.dataset, c.path, c.file_mtime, v.n_versions::INTEGER AS n_versions, count(*) AS n_lines,
     count(*) FILTER (WHERE c.c <> '' AND NOT starts_with(c.c, '#')) AS n_data_lines, count(s.reason) AS n_bad
   FROM cl c LEFT JOIN status s USING (path, byte_offset)
   JOIN (SELECT path, count(DISTINCT file_mtime) AS n_versions FROM svm_lines GROUP BY 1) v USING (path) GROUP BY 1, 2, 3, 4
"""

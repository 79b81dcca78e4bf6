"""Data-quality and shape profiles: repeats, hot keys, product sizes, skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cells_quality(terms: DataFrame, by: Sequence[str] = ("mat",)) -> DataFrame:
    """Per matrix: input rows, null values, exact repeats, cells and zero cells."""
    distinct_rows = (
        terms.groupBy(*by, "i", "j", "v")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    per_cell = (
        terms.where(F.col("v").isNotNull())
        .groupBy(*by, "i", "j")
        .agg(F.sum("v").alias("_s"))
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.sum((F.col("_s") == 0).cast("bigint")).alias("n_zero_cells"),
        )
    )
    totals = terms.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_input"),
        F.sum(F.col("v").isNull().cast("bigint")).alias("n_null_v"),
    )
    return (
        totals.join(distinct_rows, list(by))
        .join(per_cell, list(by), "left")
        .select(
            *by,
            "n_input",
            "n_null_v",
            (F.col("n_input") - F.col("_distinct")).alias("n_exact_repeats"),
            F.coalesce(F.col("n_cells"), F.lit(0)).cast("bigint").alias("n_cells"),
            F.coalesce(F.col("n_zero_cells"), F.lit(0)).cast("bigint").alias("n_zero_cells"),
        )
    )


def top_rows_by_degree(cells: DataFrame, n: int = 10, by: Sequence[str] = ("mat",)) -> DataFrame:
    """The ``n`` row ids with most cells per matrix; ties go to the smaller id."""
    degree = cells.groupBy(*by, "i").agg(F.count(F.lit(1)).alias("nnz"))
    w = Window.partitionBy(*by).orderBy(F.col("nnz").desc(), F.col("i"))
    return (
        degree.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*by, F.col("rank").cast("int").alias("rank"), "i", "nnz")
    )


def product_term_counts(cells: DataFrame, by: Sequence[str] = ("mat",)) -> DataFrame:
    """Terms generated by ``A·A``, ``Aᵀ·A`` and ``A·Aᵀ`` before any join runs.

    With ``r(k)`` the cells in row ``k`` and ``c(k)`` those in column ``k``:
    ``A·A`` has ``Σ c(k)·r(k)``, ``Aᵀ·A`` has ``Σ r(k)²``, ``A·Aᵀ`` has ``Σ c(k)²``.
    """
    rows = cells.groupBy(*by, F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("r"))
    cols = cells.groupBy(*by, F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("c"))
    both = rows.join(cols, [*by, "k"], "full")
    return both.groupBy(*by).agg(
        F.coalesce(F.sum(F.col("c") * F.col("r")), F.lit(0)).cast("bigint").alias("terms_aa"),
        F.coalesce(F.sum(F.col("r") * F.col("r")), F.lit(0)).cast("bigint").alias("terms_ata"),
        F.coalesce(F.sum(F.col("c") * F.col("c")), F.lit(0)).cast("bigint").alias("terms_aat"),
    )


def partition_sizes(df: DataFrame, by: Sequence[str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """Records per partition: physical partitions, or groups of ``by`` when given.

    Physical partitions are numbered by ``spark_partition_id()``; empty ones
    are reported with ``n = 0``.
    """
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    if num_partitions:
        df = df.repartition(num_partitions)
    parts = df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    all_parts = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    return all_parts.join(counts, "part", "left").select("part", F.coalesce("n", F.lit(0)).alias("n"))


def skew_summary(sizes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """min, max, true mean and count of partition sizes."""
    return sizes.groupBy(*by).agg(
        F.min("n").cast("bigint").alias("min_n"),
        F.max("n").cast("bigint").alias("max_n"),
        F.avg(F.col("n").cast("double")).alias("avg_n"),
        F.count(F.lit(1)).alias("n_parts"),
    )

"""Coordinate matrices read from tables.

* ``matrix_cells``: delivered terms of named matrices, ``mat, i, j, v``.
* Order tables: quantity matrices built from order lines — order × supplier
  (``OS``), order × part (``OP``), part × line slot (``PL``) — and the part
  size vector (``Z``). Repeated coordinates are summed.
* Embeddings: one row per vector, array position as the feature index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def named_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mat, i, j, v`` terms as delivered (v may be null)."""
    return read_table(spark, data_dir, "matrix_cells").select("mat", "i", "j", "v")


def _quantity(lineitem: DataFrame, i, j) -> DataFrame:
    q = lineitem.select(i.alias("i"), j.alias("j"), F.col("l_quantity").cast("double").alias("v"))
    return (
        q.where(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())
        .groupBy("i", "j")
        .agg(F.sum("v").alias("v"))
    )


def order_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS: order × supplier, summed quantity."""
    li = read_table(spark, data_dir, "lineitem")
    return _quantity(li, F.col("l_orderkey").cast("bigint"), F.col("l_suppkey").cast("bigint"))


def order_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """OP: order × part, summed quantity."""
    li = read_table(spark, data_dir, "lineitem")
    return _quantity(li, F.col("l_orderkey").cast("bigint"), F.col("l_partkey").cast("bigint"))


def part_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """PL: part × (line number - 1), summed quantity."""
    li = read_table(spark, data_dir, "lineitem")
    return _quantity(li, F.col("l_partkey").cast("bigint"), (F.col("l_linenumber") - 1).cast("bigint"))


def part_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z: part size as a one-column vector ``i, v``."""
    part = read_table(spark, data_dir, "part")
    return part.where(F.col("p_size").isNotNull()).select(
        F.col("p_partkey").cast("bigint").alias("i"), F.col("p_size").cast("double").alias("v")
    )


def embedding_rows(spark: SparkSession, data_dir: str, require_label: bool = False) -> DataFrame:
    """Embedding vectors as packed rows ``i, label, indices, vals``.

    Null elements give no cell; rows with a null vector are dropped.
    """
    e = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
    if require_label:
        e = e.where(F.col("label").isNotNull())
    zipped = F.filter(
        F.transform(F.col("embedding"), lambda x, k: F.struct(k.cast("int").alias("j"), x.cast("double").alias("v"))),
        lambda p: p["v"].isNotNull(),
    )
    return e.select(
        F.col("vec_id").cast("bigint").alias("i"),
        F.col("label").cast("double").alias("label"),
        F.transform(zipped, lambda p: p["j"]).alias("indices"),
        F.transform(zipped, lambda p: p["v"]).alias("vals"),
    )


def embedding_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """E: ``i = vec_id, j = position, v = element``."""
    rows = embedding_rows(spark, data_dir)
    return rows.select("i", F.inline(F.arrays_zip(F.col("indices").alias("j"), F.col("vals").alias("v")))).select(
        "i", F.col("j").cast("bigint").alias("j"), "v"
    )

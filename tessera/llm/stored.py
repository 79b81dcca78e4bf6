"""Intermediate tables in the shared checkpoint folder.

A stored table cuts the lineage: an executor that is lost later costs a re-read,
not a recomputation, and values drawn while writing (row numbers) stay fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back."""
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

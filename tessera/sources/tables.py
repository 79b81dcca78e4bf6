"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import path_identity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tables_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """The folder with a checksum of its tables' file names, sizes and times; no file is opened."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return f"{path_identity(data_dir)}#{state}"

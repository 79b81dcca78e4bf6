"""Read LibSVM text files into the line table that :mod:`tessera.sources.libsvm` ingests.

``spark.read.text`` splits large files into byte ranges read by many tasks.
Each line gets an order key within its file: the start byte of its split plus
its position inside the split. Lines of a split come in file order and a split
of ``n`` bytes holds at most ``n`` lines, so keys increase along the file and
never collide with the next split. The per-split first row id comes from a
small aggregate (one row per split), so no task ever sees more than its split.
The dataset is the name of the file's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_libsvm_lines(spark: SparkSession, path: str, dataset: str | None = None) -> DataFrame:
    """``dataset, path, file_mtime, byte_offset, line`` for every line under ``path``.

    ``byte_offset`` is the order key described above (the split start plus the
    line's position in its split); ``file_mtime`` is the file's modification
    time. ``dataset`` overrides the folder name.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Materialise the row ids once: the per-split minimum and the lines must
    # see the same ids.
    raw = raw.checkpoint(eager=True)
    firsts = raw.groupBy("path", "split_start").agg(F.min("_row").alias("_first"))
    folder = F.element_at(F.split(F.col("path"), "/"), -2)
    return raw.join(firsts, ["path", "split_start"]).select(
        F.lit(dataset).alias("dataset") if dataset is not None else folder.alias("dataset"),
        "path",
        F.col("file_mtime").cast("timestamp_ntz").alias("file_mtime"),
        (F.col("split_start") + F.col("_row") - F.col("_first")).alias("byte_offset"),
        "line",
    )


def read_libsvm(
    spark: SparkSession,
    path: str,
    index_base: int = 1,
    n_features: int | None = None,
    dataset: str | None = None,
):
    """Read, number, validate and parse LibSVM files in one call.

    Every dataset found under ``path`` (one per folder, or ``dataset``) uses
    the given ``index_base`` and declared width. Returns the ingested table
    (:class:`tessera.sources.libsvm.Ingested`): good rows, cells, labels and
    quarantined lines.
    """
    from tessera.sources.libsvm import ingest

    lines = read_libsvm_lines(spark, path, dataset)
    catalog = lines.select("dataset").distinct().select(
        "dataset",
        F.lit(n_features).cast("int").alias("n_features"),
        F.lit(int(index_base)).cast("int").alias("index_base"),
    )
    return ingest(spark, lines, catalog)

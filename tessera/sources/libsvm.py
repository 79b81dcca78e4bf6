"""LibSVM ingest: delivered text lines to numbered, validated sparse rows.

Input is a table of physical lines, one row per line of a delivered file
version: ``dataset, path, file_mtime, byte_offset, line``. A path can be
delivered again with a later ``file_mtime``; the latest version is the file's
content, and exactly repeated rows count once. A catalog table gives each
dataset's ``index_base`` and declared ``n_features``.

Each current line is classified as blank, comment or data. Data lines of a
dataset are numbered ``i = 0, 1, ...`` in ``(path, byte_offset)`` order, and are
validated: a bad label, a malformed token or an index outside the declared
range makes the line bad. Bad lines keep their number and carry no cells.

Row numbers come from prefix sums, never from a global ``row_number``: each
file is cut into byte ranges of ``bucket_bytes``; a window ranks lines only
inside one ``(path, byte range)``, so no task holds more than one range of one
file, and a small table of per-range counts, summed in order per dataset,
gives every range its starting number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import DECIMAL_PATTERN, FEATURES_PATTERN
from tessera.session import scratch_dir
from tessera.sources.tables import read_table, tables_version

DEFAULT_BUCKET_BYTES = 1 << 26

BAD_LABEL = "bad_label"
BAD_TOKEN = "bad_token"
OUT_OF_RANGE = "index_out_of_range"

_INF = float("inf")


def current_lines(lines: DataFrame) -> DataFrame:
    """Rows of each path's latest file version (repeats not yet removed)."""
    latest = lines.groupBy("path").agg(F.max("file_mtime").alias("file_mtime"))
    return lines.join(latest, ["path", "file_mtime"], "left_semi")


def clean_line(line: Column) -> Column:
    """Drop one trailing CR and a leading byte-order mark, trim spaces and tabs."""
    x = F.regexp_replace(line, r"\r\z", "")
    x = F.regexp_replace(x, r"\A\x{FEFF}", "")
    return F.regexp_replace(x, r"\A[ \t]+|[ \t]+\z", "")


def line_kind(clean: Column) -> Column:
    return (
        F.when(clean == "", F.lit("blank"))
        .when(clean.startswith("#"), F.lit("comment"))
        .otherwise(F.lit("data"))
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x) < F.lit(_INF))


def parse_lines(df: DataFrame, clean: str, index_base: str, n_features: str) -> DataFrame:
    """Validate and parse the cleaned data line in column ``clean``.

    Adds ``status`` (null for a good line), ``label`` and the row's
    ``indices`` (0-based, ascending, unique) with matching summed ``vals``.
    The work is staged as successive projections so that each intermediate
    array is computed once per line (lambda expressions are not shared
    between output columns otherwise).
    """
    base, nf = F.col(index_base), F.col(n_features)
    df = df.withColumn("_toks", F.split(F.col(clean), r"[ \t]+"))
    label_tok = F.col("_toks")[0]
    df = df.withColumn(
        "_label_ok", label_tok.rlike(rf"\A{DECIMAL_PATTERN}\z") & _finite(label_tok.try_cast("double"))
    ).withColumn(
        "_pairs",
        F.transform(
            F.slice(F.col("_toks"), 2, F.size("_toks") - 1),
            lambda t: F.struct(
                F.try_subtract(F.substring_index(t, ":", 1).try_cast("bigint"), base).alias("j"),
                F.substring_index(t, ":", -1).try_cast("double").alias("v"),
            ),
        ),
    )
    # One pattern over the whole line checks the syntax of every feature token;
    # the per-token lambdas only catch numbers that overflow: an index beyond 64
    # bits is out of range, such a value is a bad token.
    syntax_ok = F.col(clean).rlike(rf"\A[^ \t]+{FEATURES_PATTERN}\z")
    overflow = F.exists("_pairs", lambda p: ~_finite(p["v"]))
    out_of_range = F.exists("_pairs", lambda p: p["j"].isNull() | (p["j"] < 0) | (nf.isNotNull() & (p["j"] >= nf)))
    df = df.withColumn(
        "status",
        F.when(~F.col("_label_ok"), F.lit(BAD_LABEL))
        .when(~syntax_ok | overflow, F.lit(BAD_TOKEN))
        .when(out_of_range, F.lit(OUT_OF_RANGE)),
    )
    # Sort by index; a repeated index within a line is summed. The merge runs
    # only for the rare lines that repeat an index.
    good = F.col("status").isNull()
    df = df.withColumn("_ordered", F.when(good, F.array_sort("_pairs")))
    df = df.withColumn("_js", F.transform("_ordered", lambda p: p["j"])).withColumn(
        "_ujs", F.array_distinct("_js")
    )
    no_repeat = F.size("_ujs") == F.size("_js")
    # Where each index begins among the sorted tokens, so that every token is read once.
    df = df.withColumn(
        "_begins",
        F.when(
            ~no_repeat,
            F.filter(
                F.sequence(F.lit(1), F.size("_js")),
                lambda k: (k == 1) | (F.get("_js", k - 1) != F.get("_js", k - 2)),
            ),
        ),
    )
    merged_vals = F.transform(
        "_begins",
        lambda k, n: F.aggregate(
            F.slice("_ordered", k, F.coalesce(F.get("_begins", n + 1), F.size("_js") + 1) - k),
            F.lit(0.0),
            lambda acc, p: acc + p["v"],
        ),
    )
    return (
        df.withColumn("label", F.when(F.col("_label_ok"), label_tok.try_cast("double")))
        .withColumn("indices", F.when(no_repeat, F.col("_js")).otherwise(F.col("_ujs")))
        .withColumn("vals", F.when(no_repeat, F.transform("_ordered", lambda p: p["v"])).otherwise(merged_vals))
        .drop("_toks", "_label_ok", "_pairs", "_ordered", "_js", "_ujs", "_begins")
    )


def number_lines(
    current: DataFrame, catalog: DataFrame, bucket_bytes: int = DEFAULT_BUCKET_BYTES, per_file: bool = False
) -> DataFrame:
    """Classify, deduplicate, parse and number the current lines.

    ``current`` holds one file version per path (see :func:`current_lines`),
    possibly with exact repeats. Returns one row per distinct physical line:
    ``dataset, path, file_mtime, byte_offset, registered, kind, i, status,
    label, indices, vals``. ``i`` is set for data lines of registered
    datasets; ``indices``/``vals`` for their good lines. With ``per_file``
    the numbers restart at 0 in every file instead of running on through the
    dataset.
    """
    cat = catalog.select(
        "dataset",
        F.col("index_base").cast("bigint").alias("index_base"),
        F.col("n_features").cast("bigint").alias("n_features"),
        F.lit(True).alias("registered"),
    )
    df = (
        current.select("dataset", "path", "file_mtime", "byte_offset", "line")
        .withColumn("bucket", F.floor(F.col("byte_offset") / F.lit(bucket_bytes)).cast("bigint"))
    )
    w = Window.partitionBy("dataset", "path", "bucket").orderBy("byte_offset")
    df = (
        df.withColumn("_prev", F.lag("byte_offset").over(w))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("byte_offset")))
        .drop("_prev")
        .withColumn("clean", clean_line(F.col("line")))
        .withColumn("kind", line_kind(F.col("clean")))
        .withColumn(
            "r",
            F.sum((F.col("kind") == "data").cast("bigint")).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    df = df.join(cat, "dataset", "left").withColumn(
        "registered", F.coalesce(F.col("registered"), F.lit(False))
    ).withColumn("index_base", F.coalesce(F.col("index_base"), F.lit(1).cast("bigint")))
    is_data = F.col("kind") == "data"
    df = parse_lines(df.withColumn("clean", F.when(is_data, F.col("clean"))), "clean", "index_base", "n_features")
    df = df.select(
        "dataset", "path", "file_mtime", "byte_offset", "bucket", "r", "registered", "kind",
        "status", "label", "indices", "vals",
    )
    # Materialise once: the per-range counts and the numbered rows both read it.
    df = df.checkpoint(eager=True)
    counts = df.groupBy("dataset", "path", "bucket").agg(
        F.sum((F.col("kind") == "data").cast("bigint")).alias("n")
    )
    scope = ["dataset", "path"] if per_file else ["dataset"]
    before = Window.partitionBy(*scope).orderBy("path", "bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "dataset", "path", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return df.join(offsets, ["dataset", "path", "bucket"]).select(
        "dataset", "path", "file_mtime", "byte_offset", "registered", "kind",
        F.when(is_data & F.col("registered"), F.col("offset") + F.col("r") - 1).alias("i"),
        "status", "label", "indices", "vals",
    )


@dataclass(frozen=True)
class Ingested:
    """The numbered current lines of every dataset, written once as a table."""

    lines: DataFrame
    catalog: DataFrame
    raw: DataFrame
    path: str

    def data_lines(self) -> DataFrame:
        """Data lines of registered datasets, good and bad, with their row number."""
        return self.lines.where((F.col("kind") == "data") & F.col("registered"))

    def good_rows(self) -> DataFrame:
        """``dataset, i, label, indices, vals`` per good line, plus its location."""
        return self.data_lines().where(F.col("status").isNull())

    def bad_lines(self) -> DataFrame:
        return self.data_lines().where(F.col("status").isNotNull()).select(
            "dataset", "path", "byte_offset", "i", F.col("status").alias("reason")
        )

    def cells(self) -> DataFrame:
        """Coordinate entries ``dataset, i, j, v`` of the good lines."""
        return self.good_rows().select(
            "dataset", "i", F.inline(F.arrays_zip(F.col("indices").alias("j"), F.col("vals").alias("v")))
        ).select("dataset", "i", F.col("j").cast("bigint").alias("j"), "v")

    def labels(self) -> DataFrame:
        return self.good_rows().select("dataset", "i", "label")

    def widths(self) -> DataFrame:
        """Per registered dataset: ``d`` = declared n_features, else largest j + 1 (0 if none)."""
        observed = self.good_rows().select(
            "dataset", F.array_max("indices").alias("mx")
        ).groupBy("dataset").agg((F.max("mx") + 1).alias("observed"))
        return self.catalog.select("dataset", "n_features").join(observed, "dataset", "left").select(
            "dataset",
            F.coalesce(
                F.col("n_features").cast("bigint"), F.col("observed").cast("bigint"), F.lit(0).cast("bigint")
            ).alias("d"),
        )


_MEMO: dict[tuple[str, str], str] = {}


def ingest(
    spark: SparkSession,
    lines: DataFrame,
    catalog: DataFrame,
    bucket_bytes: int = DEFAULT_BUCKET_BYTES,
    out_path: str | None = None,
) -> Ingested:
    """Number, validate and parse every current line; write and return the table."""
    numbered = number_lines(current_lines(lines), catalog, bucket_bytes)
    path = out_path or scratch_dir(spark, "libsvm-lines")
    numbered.write.mode("errorifexists").partitionBy("dataset").parquet(path)
    return Ingested(spark.read.parquet(path), catalog, lines, path)


def ingested(spark: SparkSession, data_dir: str) -> Ingested:
    """The ingested ``svm_lines``/``datasets`` tables of a data folder.

    The numbered table is written once per application and state of the tables'
    files, and reused by every query of the session.
    """
    key = (spark.sparkContext.applicationId, tables_version(spark, data_dir, "svm_lines", "datasets"))
    lines = read_table(spark, data_dir, "svm_lines")
    catalog = read_table(spark, data_dir, "datasets")
    if key in _MEMO:
        return Ingested(spark.read.parquet(_MEMO[key]), catalog, lines, _MEMO[key])
    result = ingest(spark, lines, catalog)
    _MEMO[key] = result.path
    return result

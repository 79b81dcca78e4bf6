"""Shards of near-equal size from sampled splitters.

Records are laid out along a range of 64-bit keys: the upper bits hash the text,
the lower bits the record, so equal texts lie side by side while even one text
that fills several shards can still be divided. A size-weighted sample of keys
gives the boundaries of small ranges, ranges that turn out overfull are divided
again, and prefix sums over the ranges place every record. Only the records'
digests are shuffled, never their texts, and the number of ranges follows the
number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored

ROWS_PER_RANGE = 20_000
SAMPLES_PER_RANGE = 64


def _search(splitters: list[int], key: Column) -> Column:
    """Number of splitters at or below ``key``, by binary search in a constant array."""
    if not splitters:
        return F.lit(0)
    values = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]

    def step(at: Column, width: Column) -> Column:
        fits = F.coalesce(F.get(values, at + width - 1) <= key, F.lit(False))
        return F.when(fits, at + width).otherwise(at)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), step)


def _quantiles(keys: DataFrame, parts: int) -> list[int]:
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    found = keys.agg(F.percentile_approx("key", shares, 20 * parts).alias("q")).first()["q"]
    return sorted(set(found or []))


def split_evenly(records: DataFrame, shards: int, size: str = "size", group: str = "group") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    ``size`` is a column of positive numbers, ``group`` a hash that keeps equal
    records together. Shards differ in size by about one record. Every other
    column is kept; nulls in them do not matter. An empty table gives an empty one.
    """
    names = records.columns
    keyed = stored(
        records.withColumn("__row", F.monotonically_increasing_id()).withColumn(
            "key",
            F.shiftleft(F.shiftright(F.xxhash64(group), 24), 24).bitwiseOR(
                F.shiftrightunsigned(F.xxhash64("__row"), 40)
            ),
        ),
        "shard-keys",
    )
    rows, total = keyed.agg(F.count("*"), F.sum(size)).first()
    if not rows:
        return records.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = max(4 * shards, -(-rows // ROWS_PER_RANGE))
    chance = F.col(size) * (SAMPLES_PER_RANGE * ranges / total)
    drawn = F.shiftrightunsigned(F.xxhash64("__row", F.lit("sample")), 11) / float(1 << 53)
    splitters = _quantiles(keyed.where(drawn < chance), ranges)
    while True:
        placed = keyed.withColumn("range", _search(splitters, F.col("key")))
        overfull = (
            placed.groupBy("range")
            .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"),
                 F.percentile_approx("key", [0.25, 0.5, 0.75], 1000).alias("q"))
            .where((F.col("n") > 4 * F.lit(max(rows / ranges, 1000))) & (F.col("low") < F.col("high")))
            .select(F.explode(F.concat("q", F.array("high"))).alias("key"))
            .distinct()
        )
        more = {r["key"] for r in overfull.collect()} - set(splitters)
        if not more:
            break
        splitters = sorted({*splitters, *more})
    order = "partition by range order by key, __row rows between unbounded preceding and current row"
    summed = stored(
        placed.select(
            *names, "range",
            F.expr(f"sum({size}) over ({order})").alias("__upto"),
            F.expr(f"count(*) over ({order})").alias("__nth"),
        ),
        "shard-ranges",
    )
    before = (
        summed.groupBy("range").agg(F.max("__upto").alias("bytes"), F.max("__nth").alias("n"))
        .selectExpr("range", "sum(bytes) over (order by range) - bytes as __bytes", "sum(n) over (order by range) - n as __rows")
    )
    middle = F.col("__bytes") + F.col("__upto") - F.col(size) / 2
    dealt = (
        summed.join(before, "range")
        .withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
        .withColumn("__nth", F.col("__rows") + F.col("__nth") - 1)
    )
    starts = {r["shard"]: r["first"] for r in dealt.groupBy("shard").agg(F.min("__nth").alias("first")).collect()}
    first = F.array(*[F.lit(starts.get(s, 0)).cast("long") for s in range(shards)])
    return dealt.select(*names, "shard", (F.col("__nth") - F.get(first, F.col("shard"))).alias("slot"))


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Place documents into shards of near-equal bytes; equal texts lie side by side.

    A document's size is the UTF-8 length of its text (null: none) plus one for
    its separator. Returns ``doc_id, size, text_crc32, shard, slot``.
    """
    text = F.coalesce("text", F.lit(""))
    digests = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    return split_evenly(digests, shards).drop("group")

"""Credentials in running text: fixed patterns plus windows of high entropy.

Everything is a column expression, so a scan is one pass over the table without
a shuffle. Besides passwords and keys with a telling shape, the scan looks at
every long unbroken string: a window slides over it, the counts of the window's
characters change by one step in and one step out, and a string is a secret if
some window's Shannon entropy reaches the limit of its character class. An
allow-list suppresses such finds (placeholders, counting rows, UUIDs); it never
suppresses a fixed pattern.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
FIRST, LAST = ord("+"), ord("z")  # of these characters
# Least entropy in bits per character of a window that only a random string reaches,
# by the characters of the whole string. Random windows of 20 lie near 3.4 for
# hexadecimal digits and near 4.0 for letters with digits; words stay below 3.6.
LIMITS = ((r"^[0-9]+$", 9.0), (r"^[0-9a-fA-F]+$", 3.0), (r"^(?=.*[0-9])(?=.*[A-Za-z]).*$", 3.7), (r"", 4.1))
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|0123456|1234567|abcdefg"
    r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
)

_SPAN = "struct<start:int,rank:int,stop:int>"


def _spans(text: Column, pattern: str, rank: int, least: int = 0, group: int = 0, keep: Column | None = None) -> Column:
    """Where a pattern matches, leftmost first: the lengths of matches and of the texts between add up.

    ``least`` drops matches whose ``group`` is shorter, after they have taken their
    place, and so does ``keep``, an array with a verdict on each match.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(hits, F.length).alias("size"),
        F.transform(tested, F.length).alias("tested"),
        (F.transform(hits, lambda x: F.lit(True)) if keep is None else keep).alias("keep"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + part["gap"]
        stop = begin + F.coalesce(part["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"))
        good = F.coalesce((part["tested"] >= least) & part["keep"], F.lit(False))
        return F.struct(
            stop.alias("at"), F.when(good, F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found")
        )

    found = F.aggregate(parts, start, step, lambda acc: acc["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest entropy, in bits per character, of any window of a string of at least that length.

    The string holds characters of :data:`CANDIDATE` only. The window's characters, how
    often each occurs and the sum of ``c * log2(c)`` over these counts go along; each
    step takes one character out and puts one in.
    """
    state = F.struct(
        F.array().cast("array<int>").alias("window"), F.array_repeat(F.lit(0), LAST - FIRST + 1).alias("counts"),
        F.lit(0.0).alias("sum"), F.lit(float(window * 99)).alias("least"),
    )

    def step(acc: Column, char: Column) -> Column:
        new, full = F.ascii(char) - FIRST, F.size(acc["window"]) == window
        old = F.when(full, F.get(acc["window"], F.lit(0))).otherwise(-1)
        lost = F.when(full, F.get(acc["counts"], old)).otherwise(0)
        gained = F.get(acc["counts"], new) - (new == old).cast("int")
        total = acc["sum"] - _weight(lost) + _weight(lost - 1) + _weight(gained + 1) - _weight(gained)
        begin = F.when(full, 2).otherwise(1)
        filled = F.size(acc["window"]) >= window - 1
        return F.struct(
            F.concat(F.slice(acc["window"], begin, window), F.array(new)).alias("window"),
            F.transform(acc["counts"], lambda n, i: n + (i == new).cast("int") - (i == old).cast("int")).alias("counts"),
            total.alias("sum"), F.when(filled, F.least(acc["least"], total)).otherwise(acc["least"]).alias("least"),
        )

    return F.aggregate(F.split(string, ""), state, step, lambda acc: F.lit(math.log2(window)) - acc["least"] / window)


def _random_looking(string: Column, allowed: str) -> Column:
    limit = F.lit(LIMITS[-1][1])
    for pattern, least in reversed(LIMITS[:-1]):
        limit = F.when(string.rlike(pattern), F.lit(least)).otherwise(limit)
    return ~string.rlike(allowed) & (peak_entropy(string) >= limit)


def find_secrets(documents: DataFrame, text: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add ``secret_base`` and ``secret_spans``: arrays of ``start, rank, stop``, sorted.

    Positions are code points from 0, ends exclusive; ``rank`` is the position in
    :data:`KINDS`. ``secret_base`` holds the fixed patterns, ``secret_spans`` those
    and the entropy finds that overlap none of them. A null text has no spans.
    All input columns stay as they are (these two names are replaced).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.array_sort(
        F.concat(_spans(whole, ASSIGN, 0, 12, 2), _spans(whole, ACCESS, 1), _spans(whole, HEX, 2))
    )
    with_base = documents.withColumn("secret_base", base)
    strings = F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0))
    found = _spans(whole, CANDIDATE, 3, keep=F.transform(strings, lambda x: _random_looking(x, allowed)))

    def clear(span: Column) -> Column:
        return ~F.exists(F.col("secret_base"), lambda b: (b["start"] < span["stop"]) & (span["start"] < b["stop"]))

    return with_base.withColumn("secret_spans", F.array_sort(F.concat("secret_base", F.filter(found, clear))))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["stop"])), ","
    )


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, span: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= acc["at"], F.concat(acc["parts"], F.array(kept, F.lit(mark))))
            .otherwise(acc["parts"])
            .alias("parts"),
        )

    tail = F.aggregate(
        spans, state, step, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, tail).otherwise(text)


def scan_digest(documents: DataFrame) -> DataFrame:
    """Per document the number of finds of each fixed kind, their checksum and all spans as text."""
    found = find_secrets(documents.select("doc_id", "text"))

    def count(rank: int) -> Column:
        return F.size(F.filter("secret_base", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:3])]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("secret_base")), 256).alias("base_sha256"),
        written(F.col("secret_spans")).alias("spans"),
    )


def redact_documents(documents: DataFrame) -> DataFrame:
    """All documents with the secrets in ``text`` replaced; ``n_chars``, if present, follows the text."""
    found = find_secrets(documents)
    out = found.withColumn("text", redacted(F.col("text"), F.col("secret_spans")))
    if "n_chars" in documents.columns:
        changed = F.size("secret_spans") > 0
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(documents.columns)

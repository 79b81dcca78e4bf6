"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its distinct five-word shingles. The steps:

1. One pass sketches every whole text. In round *r* each shingle falls into one
   hashed bin of the sketch with a value that grows with *r*, so early rounds win;
   after as many rounds as there are bins, round ``bins + k`` puts every shingle
   into bin *k*. Every coordinate is therefore filled, and the share of equal
   coordinates of two sketches concentrates around their Jaccard similarity.
2. Documents with equal shingle sets form a class; only one document of each
   class goes on, so exact copies cost one row each.
3. Classes that agree on all coordinates of a band share a bucket.
4. Full buckets, as large groups of near copies make them, are cut into blocks.
   Each pair of blocks gets its texts once, computes all exact similarities as a
   matrix product and reports one link per class to its local group.
5. In the other buckets, sketches decide which pairs of still separate classes
   are worth a look, and these are confirmed on the full sets.

With 32 bands of 4 coordinates a pair at similarity 0.75 shares no bucket with
probability 5e-6, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.stored import stored
from tessera.llm.words import U64, mix, shingle_hashes, slices, word_hashes

SHINGLE = 5
BINS = 128
BAND = 4
PERCENT = 75
FULL = 32  # classes from which a bucket is compared in blocks
BLOCK = 256  # classes on each side of such a comparison
COLUMNS = 8192

_OPEN = np.iinfo(np.uint64).max
_SKETCHED = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"


def fill_bins(hashes: np.ndarray, owner: np.ndarray, n: int, bins: int = BINS) -> np.ndarray:
    """Sketches of ``n`` sets, one row each; ``owner`` names the set of every hash.

    Equal coordinates of two rows mean equal winning shingles. Rows of empty sets stay open.
    """
    table = np.full(n * bins, _OPEN, U64)
    for r in range(2 * bins):
        drawn = mix(hashes ^ mix(np.full(1, r + 1, U64)))
        at = (drawn % U64(bins)).astype(np.int64) if r < bins else r - bins
        np.minimum.at(table, owner * bins + at, (U64(r) << U64(55)) | (drawn >> U64(9)))
        unfilled = (table.reshape(n, bins) == _OPEN).any(axis=1)[owner]
        if not unfilled.any():
            break
        hashes, owner = hashes[unfilled], owner[unfilled]
    return table.reshape(n, bins)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            n = len(texts)
            hashes, before = shingle_hashes(*word_hashes(texts), SHINGLE)
            sets = [np.unique(hashes[a:b]) for a, b in zip(before[:-1], before[1:], strict=True)]
            sizes = np.array([len(s) for s in sets])
            flat = np.concatenate(sets)
            table = fill_bins(flat, np.repeat(np.arange(n), sizes), n)
            bands = np.zeros((n, BINS // BAND), U64)
            for k in range(BAND):
                bands = mix(bands * U64(3) + table[:, k::BAND])
            bands = mix(bands ^ np.arange(1, BINS // BAND + 1, dtype=U64))
            short = mix(table).astype(np.uint16)
            marks = [(int(s.sum()), int(mix(s ^ U64(1)).sum())) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, n),
                    batch.column("text_key").slice(first, n),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array([m[0] for m in marks], U64).view(np.int64)),
                    pa.array(np.array([m[1] for m in marks], U64).view(np.int64)),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                    pa.ListArray.from_arrays(
                        np.arange(n + 1, dtype=np.int32) * (BINS // BAND), bands.view(np.int64).ravel()
                    ),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "sketch", "bands"],
            )


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for _, part in slices(texts):
        hashes, before = shingle_hashes(*word_hashes(part), SHINGLE)
        for a, b in zip(before[:-1], before[1:], strict=True):
            yield np.unique(hashes[a:b])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs, as a product of membership matrices in bounded pieces."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n[column] > 1
    owner, column = owner[common], (np.cumsum(n > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.diag([float(len(s)) for s in sets])
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        member = np.zeros((len(sets), COLUMNS), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        total += member @ member.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _block_links(percent: int):
    """One link from each class to the first class of its group within the compared blocks."""

    def run(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        sets = list(_sets(table.column("text")))
        size = np.array([len(s) for s in sets])
        shared = _shared(sets)
        linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        group, before = np.arange(len(node)), None
        while before is None or (group != before).any():
            before = group
            group = np.where(linked, group[None, :], len(node)).min(axis=1)
        moved = group != np.arange(len(node))
        return pa.table({"a": node[moved], "b": node[group[moved]]})

    return run


def _full_buckets(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links within buckets of many classes; every two blocks of a bucket meet in one group."""
    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("long")
    dealt = (
        members.where(F.col("n") > FULL).select("bucket", "node", "n").join(texts, "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "text")
    )
    return dealt.groupBy("bucket", "low", "high").applyInArrow(_block_links(percent), "a long, b long")


def _similar(group: dict[str, np.ndarray], least: float) -> np.ndarray:
    """Pairs of row positions of one bucket worth confirming.

    A pair counts only in the first band that its two classes share, so it leaves one bucket only.
    """
    equal = group["sketch"][:, None, :] == group["sketch"][None, :, :]
    fit = np.triu(equal.sum(axis=2) >= least * BINS, 1) & (group["root"][:, None] != group["root"][None, :])
    i, j = np.nonzero(fit)
    bands = equal[i, j].reshape(len(i), BINS // BAND, BAND).all(axis=2)
    first = bands.argmax(axis=1) == group["band"][0]
    return np.stack([i[first], j[first]], axis=1)


def _similar_batches(least: float):
    def pairs(rows: dict[str, np.ndarray], edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        out = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1:
                group = {k: v[a:b] for k, v in rows.items()}
                out.append(group["node"][_similar(group, least)])
        if out:
            both = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None
        for batch in batches:
            rows = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in ("bucket", "band", "node", "root")}
            rows["sketch"] = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, BINS)
            if held is not None:
                rows = {k: np.concatenate([held[k], v]) for k, v in rows.items()}
            edges = np.concatenate([[0], np.flatnonzero(np.diff(rows["bucket"])) + 1])
            yield from pairs(rows, edges)
            held = {k: v[edges[-1] :] for k, v in rows.items()}
        if held is not None:
            yield from pairs(held, np.array([0, len(held["node"])]))

    return run


def _candidates(members: DataFrame, least: float) -> DataFrame:
    """Pairs of similar classes of different roots in the buckets that are not full."""
    return (
        members.where(F.col("n") <= FULL).select("bucket", "band", "node", "root", "sketch")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_similar_batches(least), "a long, b long")
    )


def _confirm_batches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, two in zip(_sets(batch.column("text_a")), _sets(batch.column("text_b")), strict=True):
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm_batches(percent), "a long, b long"
    )


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked at a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; further columns are ignored. Returns one row per
    input row: ``doc_id, text_key`` (the text's hash), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable, itself included) and
    ``kept`` (``doc_id = component_id``). Texts without words, empty or null, are
    linked with nothing. A repeated ``doc_id`` is a document of its own per row; a
    null one never becomes a component's id unless all ids of it are null.
    """
    sketched = stored(
        documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
        .mapInArrow(_sketch_batches, _SKETCHED)
        .withColumn("row", F.monotonically_increasing_id()),
        "sketches",
    )
    key = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        sketched.where("n_shingles > 0").groupBy(key).agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")),
        "classes",
    )
    chosen = sketched.join(classes.select(F.col("node").alias("row")), "row")
    spots = chosen.select(F.col("row").alias("node"), F.posexplode("bands").alias("band", "bucket"))
    shared = spots.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(
        spots.join(shared, "bucket").join(sketched.select(F.col("row").alias("node"), "sketch"), "node"), "buckets"
    )
    wanted = members.select("node").distinct()
    rows = sketched.select(F.col("row").alias("node"), "doc_id", "text_key").join(wanted, "node")
    texts = stored(
        documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
        .join(
            rows.select("node", F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text")),
            F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_text")),
        )
        .select("node", "text")
        .dropDuplicates(["node"]),
        "candidate-texts",
    )
    similarity = percent / 100
    least = similarity - 4 * (similarity * (1 - similarity) / BINS) ** 0.5
    roots = components(_full_buckets(members, texts, percent))
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rest = _confirm(_candidates(rooted, least), texts, percent)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest))
    classes = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(classes.join(smallest, "root").select(*key, "component_id"), "components")
    return (
        sketched.select("doc_id", "text_key", *key)
        .join(named, key, "left")
        .select(
            "doc_id", "text_key", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def without_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each component of near copies, with all its columns.

    The one with the smallest ``doc_id`` stays; of rows that repeat both id and
    text one stays. Documents without words link with nothing, so all ids of them stay.
    """
    kept = near_duplicates(documents, percent).where("kept or doc_id is null").select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text")
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_text"))
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])

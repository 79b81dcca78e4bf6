"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector by the signs of its projections on random directions and
orders the vectors by these bits. Vectors with the same leading bits lie side by side,
so each one is compared with a bounded window of neighbours. A range of equal leading
bits that is longer than a window, as dense topics make them, is compared block by
block. So a pair at the limit is missed only by passes in which its leading bits differ,
and the number of passes follows from that and the wanted recall. How many bits lead
is at least what even ranges of one window need; denser tables use more, at the least
cost. Links of all passes are united into groups, and inside each group all vectors are
compared, so every link is counted.

Equal vectors are first reduced to one, with their number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.stored import stored

COSINE = 0.95
MISSED = 1e-3  # share of pairs at exactly the limit that all passes together may miss
BITS = 63
BLOCK = 512
WINDOW = 256  # neighbours that a vector is compared with
BUCKET = 2048  # vectors of a longer range compared at once
DEEPEST = 40
MOVED = 1000  # what sending a vector through one pass costs, in comparisons
TASK = 20_000_000  # comparisons of a task


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def passes_for(depth: int, cosine: float = COSINE, missed: float = MISSED) -> int:
    """Passes after which a pair at the limit has shared ``depth`` leading bits with probability 1 - ``missed``."""
    share = (1 - math.acos(cosine) / math.pi) ** depth
    return math.ceil(math.log(missed) / math.log1p(-share)) if share < 1 else 1


def _sign(vectors: np.ndarray, number: int) -> np.ndarray:
    """The sort key of one pass: the signs of projections on that pass's random directions."""
    directions = np.random.default_rng(number).standard_normal((vectors.shape[1], BITS))
    return (vectors @ directions > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all that the matrix ``near`` connects, fewer than it has rows."""
    root = np.full(len(near), -1)
    for first in np.flatnonzero(near.any(axis=1)).tolist():
        if root[first] < 0:
            front = np.array([first])
            root[first] = first
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & (root < 0))
                root[front] = first
    found = np.flatnonzero((root >= 0) & (root != np.arange(len(near))))
    return root[found], found


def _compare_windows(cosine: float):
    """Links of sorted vectors with at least the ``WINDOW`` ones that follow in the same pass."""

    def links(node: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = np.zeros((len(node), len(node)), bool)
        near[:WINDOW] = vectors[:WINDOW] @ vectors.T >= cosine
        near |= near.T
        np.fill_diagonal(near, False)
        i, j = _forest(near)
        return node[i], node[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = batch.column("number").to_numpy(), batch.column("node").to_numpy(), _matrix(batch.column("vector"))
                held = rows if held is None else tuple(np.concatenate(x) for x in zip(held, rows, strict=True))
            if held is None:
                continue
            number, node, vectors = held
            found, first = [], 0
            while first < len(node):
                end = int(np.searchsorted(number, number[first], side="right"))
                if batch is not None and end == len(node) and end - first < 2 * WINDOW:
                    break  # the rest of this window comes with the next batch
                found.append(links(node[first : min(end, first + 2 * WINDOW)], vectors[first : min(end, first + 2 * WINDOW)]))
                first = first + WINDOW if end - first > WINDOW else end
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["a", "b"])
            held = tuple(x[first:] for x in held)

    return run


def _compare_blocks(cosine: float):
    """Links inside each long range, or between two blocks of it; an unfinished one waits for the next batch."""

    def links(node: np.ndarray, own: np.ndarray, low: int, high: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if low == high:
            near = vectors @ vectors.T >= cosine
            np.fill_diagonal(near, False)
        else:
            near = np.zeros((len(node), len(node)), bool)
            a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
            near[np.ix_(a, b)] = vectors[a] @ vectors[b].T >= cosine
            near |= near.T
        i, j = _forest(near)
        return node[i], node[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                keys = np.stack([batch.column(c).to_numpy() for c in ("number", "bucket", "low", "high", "own", "node")], axis=1)
                rows = keys, _matrix(batch.column("vector"))
                held = rows if held is None else tuple(np.concatenate(x) for x in zip(held, rows, strict=True))
            if held is None or not len(held[0]):
                continue
            keys, vectors = held
            edges = [0, *(np.flatnonzero((keys[1:, :4] != keys[:-1, :4]).any(axis=1)) + 1).tolist()]
            if batch is None:
                edges.append(len(keys))
            found = [
                links(keys[a:b, 5], keys[a:b, 4], keys[a, 2], keys[a, 3], vectors[a:b])
                for a, b in itertools.pairwise(edges) if b - a > 1
            ]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["a", "b"])
            held = keys[edges[-1] :], vectors[edges[-1] :]

    return run


def _count_links(cosine: float):
    """Links of each vector within its block, or to the other block; copies count each."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        vectors = _matrix(table.column("vector").combine_chunks())
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        if low[0] != high[0]:
            linked &= own[:, None] != own[None, :]
        return pa.table({"node": node, "links": linked @ copies})

    return run


def near_duplicate_vectors(table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``.

    Takes ``vec_id`` and ``embedding`` (arrays of one length; other columns are
    ignored). Returns per row ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (``vec_id =
    component_id``). Vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing. Vectors of different lengths never link.
    """
    vector = F.col("embedding").cast("array<double>")
    fit = F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    rows = table.select(
        F.col("vec_id").cast("long"), "embedding", fit.alias("fit"),
        F.xxhash64("embedding").alias("mark_a"), F.xxhash64(F.lit(1), "embedding").alias("mark_b"),
    )
    marks = ["mark_a", "mark_b"]
    classes = stored(
        rows.where("fit").groupBy(*marks)
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.min("embedding").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    roots = [components(_links(part, cosine)) for part in _by_length(classes)]
    spark = table.sparkSession
    grouped = spark.createDataFrame([], "node long, root long")
    for part in roots:
        grouped = grouped.union(part)
    members = stored(classes.join(grouped, "node").select("node", "root", "copies", "vector"), "groups")
    size = members.groupBy("root").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("long").alias("blocks"))
    dealt = (
        members.join(size, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "vector")
    )
    counted = stored(
        dealt.groupBy("root", "low", "high").applyInArrow(_count_links(cosine), "node long, links long")
        .groupBy("node").agg(F.sum("links").alias("links")),
        "link-counts",
    )
    named = (
        classes.drop("vector").join(grouped, "node", "left").join(counted, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = stored(
        named.join(smallest, "root").select(
            *marks, "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        ),
        "components",
    )
    return (
        rows.select("vec_id", "fit", *marks).join(known, marks, "left")
        .select(
            "vec_id",
            F.when(F.col("fit"), F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("fit"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def _by_length(classes: DataFrame) -> list[DataFrame]:
    """One table per vector length."""
    lengths = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    return [classes.where(F.size("vector") == n) for n in sorted(lengths)]


def _signed(classes: DataFrame, passes: int, whole: bool) -> DataFrame:
    """``number, key, node`` of every vector in every pass, with the vector if ``whole``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            for number in range(passes):
                columns = [pa.array(np.full(len(vectors), number)), pa.array(_sign(vectors, number)), batch.column("node")]
                names = ["number", "key", "node"]
                if whole:
                    columns, names = [*columns, batch.column("vector")], [*names, "vector"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = classes.schema["vector"].dataType.simpleString()
    return classes.select("node", "vector").mapInArrow(run, "number long, key long, node long" + f", vector {kind}" * whole)


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    """Links over vectors of one length that connect all near ones."""
    rows = classes.count()
    least = math.ceil(math.log2(max(1, rows / WINDOW)))
    shared = (
        _signed(classes, 1, False).select("key", F.explode(F.sequence(F.lit(least), F.lit(max(least, DEEPEST)))).alias("depth"))
        .groupBy("depth", F.expr(f"shiftright(key, {BITS} - depth)")).agg(F.count("*").cast("double").alias("n"))
        .groupBy("depth").agg(F.sum(F.col("n") * F.greatest(F.col("n") / 2, F.lit(WINDOW))).alias("pairs"))
    )
    costs = {r["depth"]: passes_for(r["depth"], cosine) * (MOVED * rows + r["pairs"]) for r in shared.collect()}
    depth = min(costs, key=lambda d: (costs[d], d))
    passes, tasks = passes_for(depth, cosine), math.ceil(costs[depth] / TASK)
    bucket = F.shiftright("key", BITS - depth).alias("bucket")
    sizes = (
        _signed(classes, passes, False).groupBy("number", bucket).agg(F.count("*").alias("size"))
        .where(F.col("size") > WINDOW).select("number", "bucket", F.ceil(F.col("size") / BUCKET).cast("long").alias("blocks"))
    )
    signed = _signed(classes, passes, True).select("*", bucket).join(sizes, ["number", "bucket"], "left")
    neighbours = (
        signed.where("blocks is null").select("number", "bucket", "key", "node", "vector")
        .repartition(tasks, "number", "bucket").sortWithinPartitions("number", "key").mapInArrow(_compare_windows(cosine), "a long, b long")
    )
    where = ["number", "bucket", "low", "high"]
    dealt = (
        signed.where("blocks is not null").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("number", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "vector")
        .repartition(tasks, *where).sortWithinPartitions(*where)
    )
    return neighbours.union(dealt.mapInArrow(_compare_blocks(cosine), "a long, b long")).distinct()

"""Hard negatives of labelled vectors by exact integer scores.

A score is the inner product of two integer vectors. It is computed as a residue
number system does it: once modulo each of a few primes, where a float32 matrix
product is exact, and then put together from the residues by mixed-radix Chinese
remaindering. How many primes are needed follows from the longest vector.

Anchors travel to the rows in blocks of bounded size, so the table itself is never
shuffled: one pass finds each anchor's positives, the next one the best negatives in
the score window of each positive. Every task keeps the best few per anchor only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored

POSITIVES = 5
NEGATIVES = 3
LOWEST, HIGHEST = 50, 95  # percent of the positive's score between which a negative counts as hard
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983, 977)
DIMS = 64  # products of this many residues add up to less than 2^24, which float32 holds exactly
BLOCK = 1 << 22  # components of the anchors that travel at once
ROWS, ANCHORS = 512, 2048  # sides of one matrix of scores
WAITING = 1 << 18  # candidates held before the best are chosen

_NONE = np.iinfo(np.int64).min


def _near(x: np.ndarray, prime: int) -> np.ndarray:
    """The residue of whole float32 numbers that lies nearest to 0; exact below 2^24."""
    return x - np.rint(x * np.float32(1 / prime)) * np.float32(prime)


def primes_for(largest: int) -> tuple[int, ...]:
    """As many primes as scores up to ``largest`` in size need, with room for rounded residues."""
    n = next(n for n in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:n]) > 4 * largest + 4 * PRIMES[0])
    return PRIMES[:n]


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """One float32 matrix of residues per prime, from -p/2 to p/2."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def scores(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, given as residues."""
    digits: list[np.ndarray] = []
    for n, prime in enumerate(primes):
        rest = np.zeros((len(a[n]), len(b[n])), np.float32)
        for k in range(0, a[n].shape[1], DIMS):
            rest += _near(a[n][:, k : k + DIMS] @ b[n][:, k : k + DIMS].T, prime)
        rest = _near(rest, prime)
        for digit, base in zip(digits, primes, strict=False):
            inverse = pow(base, -1, prime)
            rest = _near((rest - digit) * np.float32(inverse if 2 * inverse < prime else inverse - prime), prime)
        digits.append(rest)
    total = digits[-1].astype(np.int64)
    for digit, base in zip(digits[-2::-1], primes[-2::-1], strict=True):
        total = total * base + digit.astype(np.int64)
    return total


class Best:
    """The first few rows of each slot: higher scores first, ties by smaller id."""

    def __init__(self, slots: int, keep: int, least: np.ndarray | None = None) -> None:
        self.keep = keep
        self.least = np.full(slots, _NONE) if least is None else least.copy()  # a lower score can't enter any more
        self.rows = np.empty((3, 0), np.int64)  # slot, score, id
        self.waiting: list[np.ndarray] = []
        self.room = WAITING

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.waiting.append(np.stack([slot, score, ids]))
        self.room -= len(slot)
        if self.room < 0:
            self.merge()

    def merge(self) -> None:
        slot, score, ids = np.concatenate([self.rows, *self.waiting], axis=1)
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        nth = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = nth < self.keep
        self.rows = np.stack([slot[kept], score[order][kept], ids[order][kept]])
        last = self.rows[:2, nth[kept] == self.keep - 1]
        self.least[last[0]] = last[1]
        self.waiting, self.room = [], max(WAITING, self.rows.shape[1])

    def found(self) -> pa.RecordBatch:
        self.merge()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in self.rows], names=["slot", "score", "id"])


_BEST = "slot long, score long, id long"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Block:
    """Anchors of one block, sorted by label."""

    def __init__(self, table: pa.Table, primes: tuple[int, ...]) -> None:
        table = table.sort_by([("label", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        self.primes = primes
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        self.residues = residues(_matrix(table.column("vector").combine_chunks()), primes)

    def scores(self, first: int, last: int, rows: list[np.ndarray]) -> np.ndarray:
        return scores([r[first:last] for r in self.residues], rows, self.primes)

    def positives(self, batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
        """The best rows of each anchor's own label, by the anchor's place in the block."""
        best = Best(len(self.ids), keep)
        for ids, labels, vectors in _parts(batches):
            for label in np.unique(labels).tolist():
                own = labels == label
                rows = residues(vectors[own], self.primes)
                begin, end = np.searchsorted(self.labels, label), np.searchsorted(self.labels, label, side="right")
                for first in range(begin, end, ANCHORS):
                    last = min(first + ANCHORS, end)
                    score = self.scores(first, last, rows)
                    a, r = np.nonzero((score >= best.least[first:last, None]) & (self.ids[first:last, None] != ids[own]))
                    best.add(a + first, score[a, r], ids[own][r])
        yield best.found()

    def negatives(self, batches: Iterator[pa.RecordBatch], bounds: np.ndarray, keep: int) -> Iterator[pa.RecordBatch]:
        """The best rows of other labels in each score window; ``bounds``: per anchor and window the least and greatest score."""
        windows = bounds.shape[1]
        best = Best(len(self.ids) * windows, keep, bounds[:, :, 0].ravel())
        for ids, labels, vectors in _parts(batches):
            rows = residues(vectors, self.primes)
            for first in range(0, len(self.ids), ANCHORS):
                last = min(first + ANCHORS, len(self.ids))
                score = self.scores(first, last, rows)
                score[self.labels[first:last, None] == labels] = _NONE
                for w in range(windows):
                    least = best.least.reshape(-1, windows)[first:last, w]
                    a, r = np.nonzero((score >= least[:, None]) & (score <= bounds[first:last, w, 1, None]) & (score > _NONE))
                    if len(a):
                        best.add((a + first) * windows + w, score[a, r], ids[r])
        yield best.found()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"))


def _merged(found: DataFrame, keep: int) -> DataFrame:
    """The best rows of each slot over all tasks, with their rank from 1."""
    order = "row_number() over (partition by slot order by score desc, id)"
    return found.select("*", F.expr(order).cast("int").alias("rank")).where(F.col("rank") <= keep)


def _mine(rows: DataFrame, anchors: pa.Table, primes: tuple[int, ...], positives: int, negatives: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    context = rows.sparkSession.sparkContext
    block = Block(anchors, primes)
    shared = context.broadcast(block)
    near = _merged(rows.mapInArrow(lambda batches: shared.value.positives(batches, positives), _BEST), positives).toArrow()
    slot, rank, score, ids = (near.column(c).to_numpy() for c in ("slot", "rank", "score", "id"))
    bounds = np.zeros((len(block.ids), positives, 2), np.int64)
    bounds[:, :, 1] = -1  # no window
    bounds[slot, rank - 1] = np.stack([-(-score * LOWEST // 100), score * HIGHEST // 100], axis=1)
    windows = context.broadcast(bounds)
    hard = _merged(rows.mapInArrow(lambda batches: shared.value.negatives(batches, windows.value, negatives), _BEST), negatives)
    pairs = pa.table({"slot": slot * positives + rank - 1, "anchor_id": block.ids[slot], "positive_id": ids, "positive_score": score})
    return stored(
        hard.join(F.broadcast(rows.sparkSession.createDataFrame(pairs)), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ),
        "hard-negatives",
    )


def hard_negatives(
    vectors: DataFrame, anchor: Column, scale: float = 256.0, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    Takes ``vec_id, label, embedding``; rows where ``anchor`` holds are anchors. A
    component x counts as ``floor(scale * x)``. The positives of an anchor are the
    ``positives`` rows of its label with the highest scores; for each, the first
    ``negatives`` rows of other labels follow whose score lies between 50 and 95
    percent of the positive's. Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a null id, label or vector, or with a null or
    non-finite component take no part, nor do vectors whose scores need more than 64
    bits or that have another number of components than most. Of rows that repeat an
    id, the one with the smallest label and components counts.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform(numbers, lambda x: F.floor(x * F.lit(scale)).cast("double")))
    fit = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < float(1 << 61)
    rows = stored(
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), anchor.alias("anchor"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & fit)
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
        .select("vec_id", "row.label", F.col("row.vector").cast("array<long>").alias("vector"), "row.anchor"),
        "whole-vectors",
    )
    sizes = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dims").first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sizes["dims"])
    longest, anchors = rows.agg(
        F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)), F.count_if("anchor")
    ).first()
    blocks = -(-anchors * sizes["dims"] // BLOCK)
    table = rows.select("vec_id", "label", "vector")
    parts = (
        rows.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)).drop("anchor").toArrow()
        for number in range(blocks)
    )
    found = [_mine(table, part, primes_for(longest), positives, negatives) for part in parts if part.num_rows]
    return reduce(DataFrame.union, found) if found else vectors.sparkSession.createDataFrame([], schema)

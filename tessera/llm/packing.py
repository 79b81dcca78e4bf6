"""Documents packed into training sequences by cutting-stock column generation.

Every document is tokenised whole and cut into full sequences and one rest. How
the rests share sequences is a cutting-stock problem over their length
histogram, whose size depends on the sequence length only: a linear program
picks how often each pattern of lengths is used, and a knapsack over its prices
proposes new patterns until none helps. Rounded patterns are then handed to the
documents by their rank within each length, so the plan is a small table and
no document passes through the driver.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.words import U64, _POWERS, mix, slices, text_bytes

LENGTH = 1024
GRID = 8  # lengths are planned in steps of eight tokens
END = 0
ADDED = {b"<|endoftext|>": 50256}  # tokens that the vocabulary has beside its ranks; they stand for themselves anywhere
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
KNOWN = 1 << 19  # distinct chunks whose tokens a worker remembers

# First bytes of characters that are never white space; a space before one starts a new token.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xE0] = True
_VISIBLE[0xE4:] = True
_BYTE = mix(np.arange(1, 257, dtype=U64))


class Tokens:
    """Token ids of texts by byte-level byte-pair encoding.

    A space before a visible character always starts a token, so texts are cut
    there, and around added tokens, and each distinct chunk is encoded once.
    """

    def __init__(self, vocabulary: str) -> None:
        import tiktoken

        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.chunks = np.empty(0, U64)  # sorted hashes; where their ids start, and how many
        self.start = self.size = np.empty(0, np.int64)
        self.ids = array("i")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts in order, and the number of ids before each text."""
        raw, offsets = text_bytes(texts)
        if not len(raw):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        starts = np.zeros(len(raw), bool)
        starts[:-1] = (raw[:-1] == 32) & _VISIBLE[raw[1:]]
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        data = raw.tobytes()
        for token in ADDED:
            at = data.find(token)
            while at >= 0:
                end = at + len(token)
                if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, end - 1, side="right"):  # in one text
                    starts[at] = True
                    starts[end : end + 1] = True
                    starts[at - 1 : at] &= np.isin(at - 1, offsets)  # white space before the token stays together
                at = data.find(token, end)
        first = np.flatnonzero(starts)
        up, down = _POWERS.upto(len(raw))
        hashes = mix(np.add.reduceat(_BYTE[raw] * up[: len(raw)], first) * down[first])
        kinds, at, kind = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.chunks) > KNOWN:
            self._forget()
        place = np.searchsorted(self.chunks, kinds)
        new = np.flatnonzero(place == np.searchsorted(self.chunks, kinds, side="right"))
        if len(new):
            ends, lengths, known = np.append(first[1:], len(raw)), [], len(self.ids)
            for n in at[new].tolist():
                chunk = data[first[n] : ends[n]]
                ids = [ADDED[chunk]] if chunk in ADDED else self.encoding.encode_ordinary(chunk.decode())
                lengths.append(len(ids))
                self.ids.extend(ids)
            self.start = np.insert(self.start, place[new], known + np.cumsum(lengths) - lengths)
            self.size = np.insert(self.size, place[new], lengths)
            self.chunks = np.insert(self.chunks, place[new], kinds[new])
            place = np.searchsorted(self.chunks, kinds)
        size, start = self.size[place][kind], self.start[place][kind]
        before = np.concatenate([[0], np.cumsum(size)])
        flat = np.frombuffer(self.ids, np.int32)[np.repeat(start - before[:-1], size) + np.arange(before[-1])]
        return flat, before[np.searchsorted(first, offsets)]


_LOADED: dict[str, Tokens] = {}


def _tokens(vocabulary: str) -> Tokens:
    """The vocabulary, read once per Python worker."""
    if vocabulary not in _LOADED:
        _LOADED[vocabulary] = Tokens(vocabulary)
    return _LOADED[vocabulary]


def cut_documents(documents: DataFrame, vocabulary: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens per document: full ones and a rest.

    A document's tokens end with id 0; a null text has only that one. ``units``
    is a piece's length in planning steps, ``task`` and ``nth`` number the pieces
    of equal units, which is fixed once the result is stored.
    """
    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "units", "task", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = _tokens(vocabulary), TaskContext.get().partitionId()
        seen: Counter = Counter()
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                flat, before = tokens.encode(texts)
                rows, kept = [], []
                doc_ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                for doc_id, a, b in zip(doc_ids, before[:-1].tolist(), before[1:].tolist(), strict=True):
                    ids = np.append(flat[a:b], np.int32(END)).astype("<u4")
                    data = memoryview(ids).cast("B")
                    for start in range(0, len(ids), length):
                        size = min(length, len(ids) - start)
                        units = -(-size // GRID)
                        crc = zlib.crc32(data[4 * start : 4 * (start + size)])
                        rows.append((doc_id, start, size, crc, len(ids), units, task, seen[units]))
                        seen[units] += 1
                        if with_ids:
                            kept.append(ids[start : start + size].astype(np.int32))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(kept)))
                yield pa.RecordBatch.from_arrays(columns, names=fields + ["ids"] * with_ids)

    schema = ", ".join(f"{f} long" for f in fields) + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, by dynamic programming over the room."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fit = int(np.searchsorted(sizes, c, side="right"))
        value[c], last[c] = value[c - 1], -1
        if fit:
            gains = value[c - sizes[:fit]] + prices[:fit]
            top = int(gains.argmax())
            if gains[top] > value[c] + 1e-12:
                value[c], last[c] = gains[top], top
    pattern, c = np.zeros(len(sizes)), room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= sizes[last[c]]
    return float(value[room]), pattern


def plan_patterns(histogram: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of sizes and how many sequences use each, together covering the histogram exactly.

    The linear program is solved by the revised simplex method; columns enter
    until the bound on the optimum is within a hundredth. Rounding down
    leaves few pieces, which are placed largest first.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n))
    if not len(sizes):
        return []
    demand = np.array([histogram[s] for s in sizes], float)
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ demand
    while True:
        value, pattern = _best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1.01:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * change, 0)
        use[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out] = pattern
    left = demand.astype(int)
    plan = []
    for k in range(len(sizes)):
        pattern = patterns[:, k].astype(int)
        used = np.flatnonzero(pattern)
        copies = int(min(np.floor(use[k] + 1e-6), (left[used] // pattern[used]).min()))
        if copies > 0:
            left -= copies * pattern
            plan.append(({int(sizes[i]): int(pattern[i]) for i in used}, copies))
    while left.any():
        pattern, free = {}, room
        for i in range(len(sizes) - 1, -1, -1):
            n = min(int(left[i]), free // int(sizes[i]))
            if n:
                pattern[int(sizes[i])] = n
                free -= n * int(sizes[i])
        copies = min(int(left[np.searchsorted(sizes, s)]) // n for s, n in pattern.items())
        for s, n in pattern.items():
            left[np.searchsorted(sizes, s)] -= copies * n
        plan.append((pattern, copies))
    return plan


def pack(documents: DataFrame, vocabulary: str | None = None, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their ``sequence_id`` and ``offset`` there.

    Sequences hold at most ``length`` tokens; pieces follow each other without a
    gap. ``vocabulary`` is a rank file, by default the one in ``TOKENIZER_DIR``.
    ``with_ids`` adds each piece's token ids. An empty table gives no pieces; equal
    rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = stored(cut_documents(documents, vocabulary, length, with_ids), "pieces")
    counts = pieces.groupBy("task", "units").agg(F.count("*").alias("n"))
    before = counts.selectExpr("task", "units", "sum(n) over (partition by units order by task) - n as before", "n")
    histogram = {r["units"]: r["n"] for r in counts.groupBy("units").agg(F.sum("n").alias("n")).collect()}
    taken: Counter = Counter()
    rows, sequences = [], 0
    for pattern, copies in plan_patterns(histogram, length // GRID):
        for units, n in pattern.items():
            rows.append((units, taken[units], taken[units] + n * copies, sequences, copies))
            taken[units] += n * copies
        sequences += copies
    plan = spark.createDataFrame(rows, "of_units long, low long, high long, first_sequence long, copies long")
    rank = F.col("before") + F.col("nth")
    placed = (
        pieces.join(F.broadcast(before.drop("n")), ["task", "units"])
        .withColumn("rank", rank)
        .join(F.broadcast(plan), (F.col("units") == F.col("of_units")) & F.col("rank").between(F.col("low"), F.col("high") - 1))
        .withColumn("sequence_id", F.col("first_sequence") + (F.col("rank") - F.col("low")) % F.col("copies"))
    )
    order = "partition by sequence_id order by units desc, rank rows between unbounded preceding and current row"
    return placed.withColumn("offset", F.expr(f"sum(length) over ({order})") - F.col("length")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids
    )

"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words: the words under it are hashed, the
others are ignored, so a replaced word breaks few seeds. Seeds of the benchmark
are looked up at every word position of every whole document. Around each hit
the two texts are laid side by side, and the best-matching stretch decides.
Documents stay where they are: the benchmark travels, in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import U64, mix, slices, word_hashes

MASKS = ("111111", "11101011", "110010111", "1101100011")
LEAST = 12  # equal words that a stretch must have
MISMATCH = 2  # equal words that outweigh one replaced word
PART_BYTES = 32 << 20

_FILTER = 1 << 22


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Seed hashes at all positions where the mask fits."""
    n = len(words) - len(mask) + 1
    total = np.full(max(n, 0), len(mask), U64)
    for k, bit in enumerate(mask):
        if bit == "1" and n > 0:
            total = total * U64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(total)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words without regard to case or to marks at their end."""
    return word_hashes(pc.utf8_lower(texts), punctuation=False)


class Benchmark:
    """Seeds of a bounded set of benchmark texts, sorted for lookup."""

    def __init__(self, item_ids: list, texts: list) -> None:
        self.ids = item_ids
        runs = [_words(run) for _, run in slices(pa.array(texts, pa.large_string()))]
        self.words = [w[a:b] for w, c in runs for a, b in zip(c[:-1], c[1:], strict=True)]
        self.tables = []
        for mask in MASKS:
            seeds = [_seeds(w, mask) for w in self.words]
            item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
            place = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else np.empty(0, int)
            flat = np.concatenate(seeds) if seeds else np.empty(0, U64)
            order = np.argsort(flat, kind="stable")
            present = np.zeros(_FILTER, bool)
            present[(flat % U64(_FILTER)).astype(np.int64)] = True
            self.tables.append((flat[order], item[order], place[order], present))

    def overlaps(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``text, item, first word, end word, equal words`` of the best stretch of each text and item."""
        tried = set()
        for mask, (seeds, item, place, present) in zip(MASKS, self.tables, strict=True):
            found = _seeds(words, mask)
            at = np.flatnonzero(present[(found % U64(_FILTER)).astype(np.int64)])
            low, high = np.searchsorted(seeds, found[at]), np.searchsorted(seeds, found[at], side="right")
            hits = high - low
            at = np.repeat(at, hits)
            of = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            text = np.searchsorted(counts, at, side="right") - 1
            tried.update(zip(text.tolist(), item[of].tolist(), (at - place[of]).tolist(), strict=True))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in tried:
            known = self.words[item]
            first, end = max(counts[text], shift), min(counts[text + 1], shift + len(known))
            if end - first < LEAST:
                continue
            equal = words[first:end] == known[first - shift : end - shift]
            sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
            gain = sums - np.minimum.accumulate(sums)
            stop = int(gain.argmax())
            start = int(sums[: stop + 1].argmin())
            same = int(equal[start:stop].sum())
            if same >= LEAST and same > best.get((text, item), (0, 0, 0))[2]:
                base = first - counts[text]
                best[text, item] = (int(base + start), int(base + stop), same)
        for (text, item), stretch in sorted(best.items()):
            yield (text, item, *stretch)


def _parts(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in parts small enough to send to every executor."""
    texts = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield Benchmark(rows.column("item_id").to_pylist(), rows.column("text").to_pylist())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, end_word, equal_words`` per document and benchmark text it holds.

    A document counts if a stretch with at least 12 equal words matches, where a
    replaced word costs two equal ones. Benchmark texts with fewer words, null
    texts and documents without a match give no row; a document row that occurs
    twice gives its rows twice.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, first_word long, end_word long, equal_words long"
    rows = documents.select(F.col("doc_id").cast("long"), "text")

    def search(known: Benchmark) -> DataFrame:
        shared = spark.sparkContext.broadcast(known)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = batch.column("doc_id"), []
                for first, texts in slices(batch.column("text")):
                    for text, item, *stretch in shared.value.overlaps(*_words(texts)):
                        found.append((ids[first + text].as_py(), shared.value.ids[item], *stretch))
                columns = zip(*found, strict=True) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_LEAKS)

        return rows.mapInArrow(run, schema)

    return reduce(DataFrame.union, map(search, _parts(benchmark)), spark.createDataFrame([], schema))


_LEAKS = pa.schema([(n, pa.int64()) for n in ("doc_id", "item_id", "first_word", "end_word", "equal_words")])


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with all their columns."""
    for known in _parts(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(known)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, texts in slices(batch.column("text")):
                    clean[[first + hit[0] for hit in shared.value.overlaps(*_words(texts))]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents

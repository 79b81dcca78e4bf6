"""Document quality from supervised subword embeddings.

A document is the average of learned vectors of its words, word pairs (a word
repeated at once is one feature, whatever the word, since repetition tells more than
the word) and character 3- and 5-grams, all hashed into one table; a softmax over
that average gives the probability of good quality. The table is trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents. As the
softmax is linear in the average, scoring needs one number per hashed feature,
so whole texts of any length are scored in one pass without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import U64, mix, slices, text_bytes, word_hashes

BUCKETS = 1 << 18
WIDTH = 8
SAMPLE = 4_000  # labelled documents that the training reads at most
STEPS = 12_000  # documents that the training sees in all
RATE = 0.5
ACCEPT = 0.7


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a run of texts, and the text each belongs to."""
    raw, offsets = text_bytes(texts)
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(counts))
    pairs = np.where(words[:-1] == words[1:], U64(1), mix(words[:-1] * U64(3) + words[1:]))[owner[:-1] == owner[1:]]
    found = [(words % U64(BUCKETS)).astype(np.int32), (pairs % U64(BUCKETS)).astype(np.int32)]
    of = [owner, owner[:-1][owner[:-1] == owner[1:]]]
    letters = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    for n in (3, 5):
        if len(raw) < n:
            continue
        code = np.zeros(len(raw) - n + 1, np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) + raw[k : len(raw) - n + 1 + k]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        inside = letters[: len(code)] == letters[n - 1 :]
        found.append((code >> np.uint32(14)).astype(np.int32)[inside])
        of.append(letters[: len(code)][inside])
    return np.concatenate(found), np.concatenate(of)


def _training_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All features of each labelled text: its distinct buckets and their shares."""
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            found, of = _features(texts)
            keys, counts = np.unique(of.astype(np.int64) * BUCKETS + found, return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS).astype(np.int32)
            shares = (counts / np.bincount(of, minlength=len(texts))[keys // BUCKETS]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label").slice(first, len(texts)),
                    pa.ListArray.from_arrays(ends, (keys % BUCKETS).astype(np.int32)), pa.ListArray.from_arrays(ends, shares),
                ],
                names=["label", "buckets", "shares"],
            )


def train(labels: np.ndarray, features: list[tuple[np.ndarray, np.ndarray]], seed: int = 7) -> np.ndarray:
    """Fit the vectors and return each bucket's part in the logit of label 1.

    ``features`` are a document's distinct buckets and their shares of all its
    features. The last entry of the result is the intercept. Without labels all parts are 0.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    output = np.zeros((2, WIDTH), np.float32)
    bias = np.zeros(2, np.float32)
    done = 0
    while done < STEPS and len(labels):
        for d in rng.permutation(len(labels))[: STEPS - done]:
            rate = np.float32(RATE * (1 - done / STEPS))
            done += 1
            buckets, shares = features[d]
            own = vectors[buckets]
            mean = shares @ own
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[d]] -= 1
            own -= np.multiply.outer(shares, rate * (error @ output))
            vectors[buckets] = own
            output -= rate * np.outer(error, mean)
            bias -= rate * np.float32(0.1) * error
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0]).astype(np.float32)


def held_out(doc_id: Column) -> Column:
    """Rows kept for testing: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Train on at most ``sample`` labelled documents outside the test rows, drawn by hash.

    ``labelled``: ``doc_id, quality`` (0 or 1; null rows are ignored).
    """
    drawn = (
        labelled.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text")
        .mapInArrow(_training_batches, "label int, buckets array<int>, shares array<float>").toArrow()
    )
    if not rows.num_rows:
        return train(np.empty(0, int), [])
    labels = rows.column("label").to_numpy().astype(int)
    features = []
    for buckets, shares in zip(rows.column("buckets").chunks, rows.column("shares").chunks, strict=True):
        ends = buckets.offsets.to_numpy()
        flat = buckets.values.to_numpy(), shares.values.to_numpy()  # views, not copies
        features += [tuple(x[a:b] for x in flat) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    order = sorted(range(len(features)), key=lambda i: (len(features[i][0]), zlib.crc32(features[i][0])))
    return train(labels[order], [features[i] for i in order])


def _probabilities(texts: pa.Array, parts: np.ndarray) -> np.ndarray:
    out = []
    for _, run in slices(texts):
        found, of = _features(run)
        total = np.bincount(of, parts[found], len(run))
        count = np.bincount(of, minlength=len(run))
        out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + parts[-1]))))
    return np.concatenate(out) if out else np.empty(0)


def score(documents: DataFrame, parts: np.ndarray) -> DataFrame:
    """``doc_id, score``: probability of good quality per row.

    An empty or null text gets the intercept's score. Equal texts score equal.
    """
    shared = documents.sparkSession.sparkContext.broadcast(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _probabilities(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def accepted(documents: DataFrame, parts: np.ndarray, least: float = ACCEPT) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_probabilities(batch.column("text"), shared.value) >= least))

    return documents.mapInArrow(run, documents.schema)

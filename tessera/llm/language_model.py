"""Log-likelihood of whole documents under a recurrent language model.

Words are counted over all training documents. The most frequent ones have an
output of their own in the model; all others share groups by their first
letters, where the model predicts the group and the counts the word, so any text
has a probability. Tasks train the model on their own documents, and the average
of their weights is the next round's start. Each document trains in one of the
rounds, so the model learns from all of them while each task works alone.

A bounded table of frequent words travels to the executors. Words beyond it are
looked up by a join with the full counts, so every count is exact.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import recurrent
from tessera.llm.stored import stored
from tessera.llm.words import U64, mix, slices, word_hashes, word_heads

GROUPS = recurrent.WORDS - 1  # the model's first class: groups of rare words, then the end of a text
END = GROUPS
NAMED = recurrent.CLASSES * recurrent.WORDS - recurrent.WORDS
FREQUENT = 1 << 19  # words whose counts every executor holds
ROUNDS = 2


def held_out(doc_id: Column) -> Column:
    """Documents that nothing is learned from: a seventh of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _groups(texts: pa.Array) -> np.ndarray:
    return (mix(word_heads(texts).astype(U64)) % U64(GROUPS)).astype(np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in slices(batch.column("text"), 1 << 23):
            words, _ = word_hashes(texts)
            kinds, at, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds.view(np.int64)), pa.array(_groups(texts)[at]), pa.array(n)], names=["word", "family", "n"]
            )


class Lexicon:
    """Counts and model ids of the frequent words, and the totals of all words."""

    def __init__(self, counts: DataFrame, texts: int) -> None:
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
        n = top.column("n").to_numpy()
        words = top.column("word").to_numpy().view(U64)
        ranked = np.lexsort((words, -n))
        order = np.argsort(words)
        rank = np.empty(len(n), np.int64)
        rank[ranked] = np.arange(len(n))
        self.words, self.counts = words[order], n[order]
        self.ids = np.where(rank < NAMED, rank + recurrent.WORDS, -1)[order]
        tokens, kinds = counts.agg(F.sum("n"), F.count("*")).first()
        self.tokens, self.kinds, self.ends = (tokens or 0) + texts, kinds + (texts > 0), texts
        mass = np.zeros(GROUPS)
        sizes = np.zeros(GROUPS)
        for row in counts.groupBy("family").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
            mass[row["family"]], sizes[row["family"]] = row["n"], row["kinds"]
        named = ranked[:NAMED]
        family = top.column("family").to_numpy()[named]
        mass -= np.bincount(family, n[named], GROUPS)
        sizes -= np.bincount(family, minlength=GROUPS)
        self.room = mass + sizes + 1
        self.model_counts = np.concatenate([mass, [texts], n[named], np.zeros(NAMED - len(named))])

    def look_up(self, words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model id and count of each word; the count is -1 if only the full table knows it."""
        if not len(self.words):
            return groups, np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        ids = np.where(known, self.ids[at], -1)
        return np.where(ids < 0, groups, ids), np.where(known, self.counts[at], -1)


def _with_ends(values: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put one more token after each text."""
    return np.insert(values, counts[1:], end), counts + np.arange(len(counts))


def _encoded(column: pa.Array, lexicon: Lexicon) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: first text, words, their model ids and counts with ends, tokens before each text."""
    for first, texts in slices(column, 1 << 21):
        words, counts = word_hashes(texts)
        ids, known = lexicon.look_up(words, _groups(texts))
        all_ids, before = _with_ends(ids, counts, END)
        yield first, _with_ends(words, counts, 0)[0], all_ids, _with_ends(known, counts, lexicon.ends)[0], before


def _average(table: pa.Table) -> pa.Table:
    weights = table.column("weight").to_numpy()
    total = sum(w * np.frombuffer(d.as_py(), np.float32) for w, d in zip(weights, table.column("model"), strict=True))
    mean = (total / weights.sum()).astype(np.float32).tobytes()
    return pa.table({"task": table.column("task")[:1], "weight": [float(weights.sum())], "model": pa.array([mean], pa.binary())})


def fit(training: DataFrame, lexicon: Lexicon) -> recurrent.Model:
    """Train on every document once, in rounds; weights are averaged by number of tokens, at most a few dozen models at a time."""
    spark = training.sparkSession
    shared_lexicon = spark.sparkContext.broadcast(lexicon)
    model = recurrent.new_model(lexicon.model_counts)
    schema = "task long, weight double, model binary"
    for number in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, seen = {k: v.copy() for k, v in shared.value.items()}, 0
            trainer = recurrent.Trainer(own, END)
            for batch in batches:
                for _, _, ids, _, before in _encoded(batch.column("text"), shared_lexicon.value):
                    trainer.add(ids, before)
                    seen += len(ids)
            if seen:
                trainer.finish()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()]), pa.array([float(seen)]), pa.array([recurrent.pack(own)], pa.binary())],
                    names=["task", "weight", "model"],
                )

        drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == number
        models = training.where(drawn).select("text").mapInArrow(run, schema)
        for groups in (1024, 32, 1):
            models = models.groupBy(F.pmod("task", F.lit(groups)).alias("part")).applyInArrow(_average, schema)
        rows = models.collect()
        if rows:
            model = recurrent.unpack(model, rows[0]["model"])
    return model


def score_documents(documents: DataFrame) -> DataFrame:
    """Score all documents with a model learned from those that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``;
    scores are log10 probabilities of the whole text. ``base_score`` is that of
    independent words with add-one counts. A null text counts as empty: it has only
    its end. Repeated rows are scored, and counted, as often as they occur.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    training = rows.where(~held_out(F.col("doc_id")))
    counts = stored(
        training.select("text").mapInArrow(_count_batches, "word long, family long, n long")
        .groupBy("word").agg(F.min("family").alias("family"), F.sum("n").alias("n")),
        "word-counts",
    )
    lexicon = Lexicon(counts, training.count())
    model = fit(training, lexicon)
    shared = spark.sparkContext.broadcast((lexicon, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        all_tokens = np.log10(lexicon.tokens + lexicon.kinds + 1)
        scorer = recurrent.Scorer(model, END)
        waiting: deque[list[pa.Array]] = deque()  # all columns but the score of texts that are not through

        def through() -> Iterator[pa.RecordBatch]:
            while waiting and len(waiting[0][0]) <= scorer.through():
                *columns, within, rare = waiting.popleft()
                scores = pa.array(scorer.hand_out(len(within)) / np.log(10) + within)
                yield pa.RecordBatch.from_arrays(
                    [*columns, scores, rare], names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"]
                )

        for batch in batches:
            for first, words, ids, known, before in _encoded(batch.column("text"), lexicon):
                starts = before[:-1]
                counted = np.log10(np.maximum(known, 0) + 1)
                within = np.where(ids < GROUPS, counted - np.log10(lexicon.room[np.minimum(ids, GROUPS - 1)]), 0.0)
                open_words = known < 0
                tail = np.concatenate([[0], np.cumsum(open_words)])[before].astype(np.int32)
                waiting.append(
                    [
                        batch.column("doc_id").slice(first, len(starts)),
                        pa.array(np.diff(before)),
                        pa.array(np.add.reduceat((known > 0).astype(np.int64), starts)),
                        pa.array(np.add.reduceat(counted - all_tokens, starts)),
                        np.add.reduceat(within, starts),
                        pa.ListArray.from_arrays(tail, words[open_words].view(np.int64)),
                    ]
                )
                scorer.add(ids, before)
                yield from through()
        if waiting:
            scorer.finish()
            yield from through()

    scored = stored(
        rows.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "scores",
    )
    looked_up = (
        scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
        .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    )
    gain, found = F.coalesce("gain", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", (F.col("n_known") + found).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )

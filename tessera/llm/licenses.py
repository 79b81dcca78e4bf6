"""Licences that documents name: notice phrases and identifier tags.

An Aho-Corasick automaton runs once over the words of each whole text and finds
all phrases and tags. What follows a tag is a licence expression, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``; a
shunting-yard parser evaluates it to its labels and to how far it restricts reuse:
of alternatives the freest counts, of joint licences the strictest, and an
exception halves what its licence restricts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import slices

# Phrases that every scan reports by place, and their labels.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Further notices, which add labels only.
OTHER_NOTICES = {
    "the mit license": "mit",
    "apache license 2": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# How far a family of licences restricts reuse, from 0 (not at all) to 1 (no free reuse).
RESTRICTS = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "zlib": 0.1,
    "apache": 0.2, "cc-by": 0.2, "mpl": 0.5, "lgpl": 0.5, "epl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "all-rights-reserved": 1.0,
}
_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9.+:-]+)")

# A-Z become a-z; every other ASCII character that is no letter or digit separates words.
_FOLD = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_LOWER = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))


class Terms(NamedTuple):
    labels: frozenset[str]
    restricts: float


def _restricts(label: str) -> float | None:
    """The restriction of the longest known family that a label belongs to."""
    parts = label.split("-")
    return next((RESTRICTS[f] for n in range(len(parts), 0, -1) if (f := "-".join(parts[:n])) in RESTRICTS), None)


def _licence(name: str) -> Terms | None:
    """A licence by its id. The label leaves out "or later", zeros that end a version, and versions of shared-text licences."""
    label = re.sub(r"(\.0)+$", "", re.sub(r"(-only|-or-later|\+)$", "", name))
    label = re.sub(r"^(cc[a-z0-]*?)-[1-9][0-9.]*$", r"\1", label)
    if name.startswith(("licenseref-", "documentref-")):
        return Terms(frozenset([name]), 1.0)
    known = _restricts(label)
    return None if known is None else Terms(frozenset([label]), known)


def _combine(operator: str, values: list[Terms]) -> None:
    right, left = values.pop(), values.pop()
    if operator == "with":
        values.append(Terms(left.labels, left.restricts / 2))
    else:
        pick = min if operator == "or" else max
        values.append(Terms(left.labels | right.labels, pick(left.restricts, right.restricts)))


def evaluate(text: bytes, at: int = 0) -> Terms | None:
    """Value of the licence expression at a position of a lower-case text.

    ``with`` binds closest, then ``and``, then ``or``. The expression ends with its
    line or where the text no longer continues it; an operator or bracket left open
    there counts for nothing. None without a known licence at the start.
    """
    values: list[Terms] = []
    waiting: list[str] = []
    operand = True
    while found := _TOKEN.match(text, at):
        token = found[1].decode()
        if token == "(" and operand:
            waiting.append(token)
        elif operand and token not in (")", *_BINDS):
            exception = bool(waiting) and waiting[-1] == "with"
            value = Terms(frozenset(), 0.0) if exception else _licence(token.rstrip(".:"))
            if value is None:
                break
            values.append(value)
            operand = False
        elif not operand and token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                _combine(waiting.pop(), values)
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                _combine(waiting.pop(), values)
            waiting.pop()
        else:
            break
        at = found.end()
    if operand:  # what the last operator waits for never came
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    while waiting:
        operator = waiting.pop()
        if operator != "(":
            _combine(operator, values)
    return values[0] if values else None


@cache
def _automaton():
    import ahocorasick

    machine = ahocorasick.Automaton()
    for phrase in (*NOTICES, *OTHER_NOTICES, TAG):
        machine.add_word(f" {phrase} ", phrase)
    machine.make_automaton()
    return machine


class Found(NamedTuple):
    words: int
    places: list[tuple[int, str]]  # first word and label of each notice that is reported by place
    labels: set[str]
    restricts: float


def scan(text: bytes) -> Found:
    """All licences of one text, given as UTF-8."""
    folded = text.translate(_FOLD)
    words = folded.split()
    # one character for each byte, so that any text can be searched without decoding it
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, terms, starts = [], [], None
    seen = word = 0
    for end, phrase in _automaton().iter(line):
        first = end - len(phrase) - 1  # the space before the phrase
        word += line.count(" ", seen, first) if first >= seen else -line.count(" ", first, seen)
        seen, after = first, word + phrase.count(" ") + 1
        if phrase == TAG:
            if after < len(words):
                if starts is None:
                    gap = np.frombuffer(b" " + folded, np.uint8) == 32
                    starts, lower = np.flatnonzero(gap[:-1] & ~gap[1:]), text.translate(_LOWER)
                begin = int(starts[after])
                while lower[begin - 1 : begin] == b"(":
                    begin -= 1
                terms.append(evaluate(lower, begin))
            continue
        label = NOTICES.get(phrase)
        if label:
            places.append((word, label))
        else:
            label = OTHER_NOTICES[phrase]
            if words[after : after + 1] == [b"version"] and words[after + 1 : after + 2] and words[after + 1].isdigit():
                label += "-" + words[after + 1].decode()
        terms.append(Terms(frozenset([label]), _restricts(label)))
    terms = [t for t in terms if t]
    return Found(len(words), places, {x for t in terms for x in t.labels}, max((t.restricts for t in terms), default=0.0))


def find_licences(documents: DataFrame) -> DataFrame:
    """Licences of every whole text, one row per input row.

    Returns ``doc_id, n_words, n_base`` (places of the reported notices),
    ``first_word, last_word`` (where the first and last of them begin, else null),
    ``base_labels, labels`` (distinct, sorted, comma-joined) and ``score``: how far
    the licences together restrict reuse, 0 where none is found. A null text counts
    as empty: no words, no labels. Further columns are ignored; equal rows give equal rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                found = [scan(text) for text in texts.cast(pa.large_binary()).to_pylist()]
                starts = [[word for word, _ in f.places] for f in found]
                columns = [
                    batch.column("doc_id").slice(first, len(found)),
                    pa.array([f.words for f in found], pa.int64()),
                    pa.array([len(s) for s in starts], pa.int64()),
                    pa.array([min(s, default=None) for s in starts], pa.int64()),
                    pa.array([max(s, default=None) for s in starts], pa.int64()),
                    pa.array([",".join(sorted({label for _, label in f.places})) for f in found], pa.string()),
                    pa.array([",".join(sorted(f.labels)) for f in found], pa.string()),
                    pa.array([f.restricts for f in found], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=_COLUMNS)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )


_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

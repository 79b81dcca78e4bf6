"""Words and word shingles of whole texts as 64-bit hashes, a batch of texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Nothing is cut or capped: the work
is linear in the bytes of the texts, and :func:`slices` keeps the arrays of one
step small however many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 19

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BACK = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = _BYTE[_LOWER]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE[~_IS_WORD] = 0
_LETTERS = _BYTE.copy()
_LETTERS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, U64), np.full(size - 1, base, U64)]))
                for base in (_STEP, _BACK)
            )
        return self.up, self.down


_POWERS = _Powers()


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into runs of about ``max_bytes``; a longer text stands alone.

    Yields the position of a run's first text and the run, with null texts empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield first, texts.slice(first, after - first)
        first = after


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a run of texts, and where each text starts and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where words begin; a word ends with its text."""
    inside = _IS_WORD[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[begin] = inside[begin]
    return np.flatnonzero(starts)


def word_hashes(texts: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts in order, and the number of words before each text.

    The second array has one entry more than there are texts: the total. Without
    ``punctuation``, marks at the end of a word don't count.
    """
    raw, offsets = text_bytes(texts)
    first = _starts(raw, offsets)
    counts = np.searchsorted(first, offsets)
    if not len(first):
        return np.empty(0, U64), counts
    up, down = _POWERS.upto(len(raw))
    sums = np.add.reduceat((_BYTE if punctuation else _LETTERS)[raw] * up[: len(raw)], first)
    return mix(sums * down[first]), counts


def word_heads(texts: pa.Array) -> np.ndarray:
    """The first three bytes of every word as a number, shorter words filled up with zeros."""
    raw, offsets = text_bytes(texts)
    padded = np.append(np.where(_IS_WORD[raw], _LOWER[raw], 0), [0, 0]).astype(np.int64)
    first = _starts(raw, offsets)
    second = padded[first + 1]
    return (padded[first] << 16) | (second << 8) | np.where(second > 0, padded[first + 2], 0)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of runs before each text.

    A text with fewer words gives its whole sequence as one run, one without words none.
    """
    n = np.diff(counts)
    runs = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    before = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(counts[:-1] - before[:-1], runs) + np.arange(before[-1])
    end = np.repeat(counts[1:], runs) if (n < size).any() else None
    padded = np.concatenate([words, np.zeros(size, U64)])
    total = np.zeros(len(at), U64)
    for k in range(size):
        word = padded[at + k]
        if end is not None:
            word = np.where(at + k < end, word, U64(0))
        total = total * U64(_STEP) + word
    return mix(total), before

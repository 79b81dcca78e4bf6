"""Keyed uniform hash for reproducible sampling.

``u(seed, step, k1[, k2])`` maps integers to [0, 1): the MD5 digest of the
decimal integers joined by ':' (for example ``'1:0:5:7'``), its first eight hex
digits read as an unsigned 32-bit integer, divided by 2^32. Unlike
``DataFrame.sample`` it depends only on the keys, never on partitioning, so a
sample is the same at any cluster size and can be recomputed in SQL engines.
``step`` 0 is used for one-off draws; solvers pass the step number so that
every step draws an independent sample.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def key_text(*keys) -> Column:
    """The decimal integers joined by ':'; arguments are Columns or integers."""
    return F.concat_ws(":", *[_col(x).cast("bigint").cast("string") for x in keys])


def text_below(text: Column, fraction: float) -> Column:
    """Whether the hash of a key text is less than ``fraction``.

    The digits are compared as text, which spares their conversion to a number. Many
    draws of one record are cheapest with the text of its keys made once.
    """
    bound = math.ceil(float(fraction) * _TWO_POW_32)
    return F.lit(bound > 0) if not 0 < bound < _TWO_POW_32 else F.md5(text) < F.lit(f"{bound:08x}")


def keyed_uniform(seed, step, *keys) -> Column:
    """u(seed, step, *keys) as a Column; arguments are Columns or integers."""
    digest = F.md5(key_text(seed, step, *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def keyed_uniform_sql(seed: str, step: str, *keys: str) -> str:
    """The same hash as a DuckDB SQL expression over the given SQL terms."""
    text = " || ':' || ".join(f"CAST({x} AS VARCHAR)" for x in (seed, step, *keys))
    return f"(('0x' || substr(md5({text}), 1, 8))::BIGINT / 4294967296.0)"


def keyed_uniform_py(seed: int, step: int, *keys: int) -> float:
    """The same hash in plain Python, for model-sized driver work and tests."""
    import hashlib

    text = ":".join(str(int(x)) for x in (seed, step, *keys))
    return int(hashlib.md5(text.encode("ascii")).hexdigest()[:8], 16) / _TWO_POW_32

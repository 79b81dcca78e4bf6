"""Hard negatives against integer arithmetic in plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<double>, vector string, anchor int"


def brute(rows, anchors):
    """Rows are (id, label, whole numbers)."""
    rows = sorted({r[0]: r for r in sorted(rows, reverse=True)}.values())
    out = []
    for a, label, vector in rows:
        if a not in anchors:
            continue
        score = {r[0]: sum(x * y for x, y in zip(vector, r[2], strict=True)) for r in rows if r[0] != a}
        order = sorted((-score[r[0]], r[0], r[1]) for r in rows if r[0] != a)
        for s, p, _ in [o for o in order if o[2] == label][:5]:
            hard = [o for o in order if o[2] != label and 50 * -s <= 100 * -o[0] <= 95 * -s][:3]
            out += [(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("largest", [1, 10**5, 10**9, 2**61])
def test_scores_are_exact(largest):
    rng = np.random.default_rng(largest % 97)
    side = math.isqrt(largest // 150)
    a, b = (rng.integers(-side, side + 1, (n, 150)) for n in (40, 30))
    a[0], b[0], b[1] = side, side, -side
    primes = mining.primes_for(largest)
    found = mining.scores(mining.residues(a, primes), mining.residues(b, primes), primes)
    assert found.tolist() == (a.astype(object) @ b.astype(object).T).tolist()


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_brute_force(spark, monkeypatch, small):
    if small:  # several blocks of anchors, matrices and merges
        for name, value in (("BLOCK", 80), ("ROWS", 7), ("ANCHORS", 2), ("WAITING", 3)):
            monkeypatch.setattr(mining, name, value)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, 8))
    vectors = [(centres[i % 4] + 0.6 * rng.standard_normal(8)).round(1 + i % 2) for i in range(150)]
    rows = [(i, int(rng.integers(0, 4)) if i % 5 == 0 else i % 4, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200, 1, rows[0][2]), (201, 2, rows[0][2]), (-20, 7, rows[4][2]), (0, rows[0][1], rows[0][2]), (220, 3, [0.0] * 8)]
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    odd = [(300, None, rows[1][2]), (320, 1, None), (340, 1, [float("nan")] * 8), (360, 1, [None] * 8), (380, 1, []),
           (400, 1, [float("inf")] * 8), (420, 1, [1e300] * 8), (440, 1, [1.0] * 3), (None, 1, rows[1][2])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(3)
    found = mining.hard_negatives(table, F.col("vec_id") % 20 == 0)
    anchors = {i for i, *_ in rows if i % 20 == 0}
    expected = brute(whole, anchors)
    assert len(expected) > 50 and sorted(map(tuple, found.collect())) == expected


def test_empty_tables_and_missing_anchors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
    one = spark.createDataFrame([(1, 1, [1.0], "x", 1)], SCHEMA)
    assert mining.hard_negatives(one, F.col("vec_id") % 20 == 0).collect() == []
    assert mining.hard_negatives(one, F.col("vec_id") == 1).collect() == []

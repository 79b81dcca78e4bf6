"""Most similar rows against brute force, with ties, busy ids and zero rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import algebra
from tessera.operators.similar import top_similar

CELLS = "mat string, i long, j long, v double"


def brute(cells, k):
    rows = {}
    for mat, i, j, v in cells:
        rows.setdefault((mat, i), {})[j] = v
    out = {}
    for (mat, i), a in rows.items():
        found = []
        for (other, j), b in rows.items():
            size = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
            if other == mat and i != j and size > 0 and a.keys() & b.keys():
                found.append((round(-sum(a[c] * b[c] for c in a.keys() & b.keys()) / size, 9), j))
        for rank, (similarity, j) in enumerate(sorted(found)[:k]):
            out[mat, i, rank + 1] = (j, -similarity)
    return out


@pytest.mark.parametrize("k", [1, 4, 10])
def test_equal_brute_force(spark, k):
    rng = random.Random(k)
    cells = {}
    for _ in range(900):  # small whole numbers give many ties; id 3 occurs in most rows
        cells["a", rng.randrange(60), rng.choice([3, rng.randrange(40)])] = float(rng.choice([1, 1, 1, 2, -1]))
        cells["b", rng.randrange(60) << 40, rng.randrange(40)] = rng.random() - 0.3
    cells.update({("a", 900, 3): 0.0, ("a", 901, 3): 0.0, ("c", 1, 1): 5.0, ("d", 1, 1): 5.0, ("d", 2, 1): 0.5})
    cells.update({("e", i, 7): 1.0 for i in range(300)})  # one column of equal rows
    cells = [(*key, v) for key, v in cells.items()]
    want = brute(cells, k)
    table = spark.createDataFrame(cells, CELLS)
    for m in (table, table.withColumn("v", F.col("v") * 3e5)):
        got = {(r.mat, r.i, r["rank"]): (r.j, r.similarity) for r in top_similar(m, k, ["mat"]).collect()}
        assert got.keys() == want.keys()
        for key, (j, similarity) in want.items():
            assert got[key][0] == j and abs(got[key][1] - similarity) < 2e-9, key


def test_ties_across_a_step_count_as_ties(spark):
    # Two partners whose similarities differ by less than the tie, in different steps.
    edge = 0.5
    angles = [(2, edge + 4e-10), (1, edge - 4e-10), (3, 0.4)]
    cells = [("", 0, 0, 1.0)] + [c for i, x in angles for c in (("", i, 0, x), ("", i, i, math.sqrt(1 - x * x)))]
    found = top_similar(spark.createDataFrame(cells, CELLS), 1, ["mat"]).where("i = 0").collect()
    assert [r.j for r in found] == [1]


def test_gram_stats_of_wide_rows(spark):
    rng = random.Random(3)
    rows = [("w", i, sorted(rng.sample(range(1_000_000), 20)) + [1_000_000]) for i in range(50)]
    table = spark.createDataFrame([(d, i, js, [1.0 + j % 3 for j in js]) for d, i, js in rows], "d string, i long, indices array<long>, vals array<double>")
    (got,) = algebra.gram_stats(algebra.gram_upper(table, ["d"], row_id="i", long_row=4), ["d"]).collect()
    gram = {}
    for _, _, js in rows:
        for a in js:
            for b in js:
                gram[a, b] = gram.get((a, b), 0.0) + (1.0 + a % 3) * (1.0 + b % 3)
    assert got.nnz == len(gram) and math.isclose(got.frobenius, math.sqrt(sum(v * v for v in gram.values())), rel_tol=1e-12)

"""Small hand-checked matrices and algebraic identities."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.hashing import keyed_uniform_py
from tessera.operators import algebra, sampling, tiles

# A 5×5 matrix with 12 cells written as LibSVM lines (labels first, 1-based).
TINY_LINES = ["1 1:1 3:2", "0 2:3 4:4 5:1", "1 1:5 3:6", "0 2:1 4:2", "1 1:2 3:1 5:3"]
X = np.array([[1, 0, 2, 0, 0], [0, 3, 0, 4, 1], [5, 0, 6, 0, 0], [0, 1, 0, 2, 0], [2, 0, 1, 0, 3]], float)
Y = np.array([1, 0, 1, 0, 1], float)


def _cells(spark, m):
    rows = [(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))]
    return spark.createDataFrame(rows, "i bigint, j bigint, v double")


def _dense(df, shape):
    out = np.zeros(shape)
    for r in df.collect():
        out[r.i, r.j] += r.v
    return out


@pytest.fixture(scope="module")
def x(spark):
    return _cells(spark, X)


def test_products(spark, x):
    assert np.array_equal(_dense(algebra.matmul(x, x), (5, 5)), X @ X)
    assert np.array_equal(_dense(algebra.gram_rows(x), (5, 5)), X @ X.T)
    assert np.array_equal(_dense(algebra.gram_cols(x), (5, 5)), X.T @ X)
    assert np.array_equal(_dense(algebra.matrix_add(x, algebra.transpose(x)), (5, 5)), X + X.T)
    y = spark.createDataFrame([(i, float(v)) for i, v in enumerate(Y)], "i bigint, v double")
    xy = {r.i: r.v for r in algebra.matvec(x, y).collect()}
    assert xy == {0: 3.0, 1: 1.0, 2: 11.0, 3: 0.0, 4: 6.0}
    xty = {r.i: r.v for r in algebra.matvec(x, y, transpose_m=True).collect()}
    assert xty == {0: 8.0, 1: 0.0, 2: 9.0, 3: 0.0, 4: 3.0}


def test_gram_from_rows_equals_join_gram(spark, x):
    rows = algebra.pack_rows(x)
    assert np.array_equal(_dense(algebra.gram_from_rows(rows), (5, 5)), X.T @ X)


@pytest.mark.parametrize("block", [1, 2, 3, 1024])
def test_block_matmul_any_tile_size(spark, x, block):
    b = tiles.to_blocks(x, (), block, block)
    got = tiles.block_matmul(b, b, (), block, block, block)
    assert sorted((r.i, r.j, r.v) for r in got.collect()) == sorted(
        (r.i, r.j, r.v) for r in algebra.matmul(x, x).collect()
    )


def test_products_keep_cancelled_cells(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, 1.0)], "i bigint, j bigint, v double")
    b = spark.createDataFrame([(0, 0, 1.0), (1, 0, -1.0)], "i bigint, j bigint, v double")
    assert [(r.i, r.j, r.v) for r in algebra.matmul(a, b).collect()] == [(0, 0, 0.0)]
    blocks = tiles.block_matmul(tiles.to_blocks(a, (), 2, 2), tiles.to_blocks(b, (), 2, 2), (), 2, 2, 2)
    assert [(r.i, r.j, r.v) for r in blocks.collect()] == [(0, 0, 0.0)]


def test_keyed_uniform_matches_python(spark):
    from pyspark.sql import functions as F

    from tessera.functions.hashing import keyed_uniform

    got = spark.range(5).select(keyed_uniform(1, 0, F.col("id")).alias("u")).collect()
    want = [0.961083, 0.920237, 0.604094, 0.515633, 0.031408]
    assert np.allclose([r.u for r in got], want, atol=1e-6)
    assert np.allclose([keyed_uniform_py(1, 0, i) for i in range(5)], want, atol=1e-6)


def test_sampling_golden_and_partition_independent(spark, x):
    kept = sorted((r.i, r.j) for r in sampling.sample(x, 0.2, 1, ["i", "j"]).collect())
    assert kept == [(1, 3), (2, 2), (3, 1), (3, 3), (4, 0), (4, 2), (4, 4)]
    again = sorted((r.i, r.j) for r in sampling.sample(x.repartition(7), 0.2, 1, ["i", "j"]).collect())
    assert again == kept
    parts = sampling.split(x, [0.7, 0.3], 11, ["i", "j"])
    second = sorted((r.i, r.j) for r in parts.where("split = 1").collect())
    assert second == [(0, 0), (2, 0), (2, 2), (3, 1), (3, 3), (4, 0)]
    assert parts.count() == x.count()
    assert sampling.sample(x, 0.0, 1, ["i", "j"]).count() == 0
    assert sampling.sample(x, 1.0, 1, ["i", "j"]).count() == x.count()


def test_take_and_schedule(spark):
    df = spark.range(10).withColumnRenamed("id", "i")
    assert sampling.take(df, 30, 1, "i").count() == 10
    sched = sampling.schedule(df, 7, 3, 0.5, 1, ["i"])
    rounds = {r.step: r["round"] for r in sched.collect()}
    assert all(rounds[s] == (s - 1) // 3 for s in rounds)
    assert max(rounds) <= 7


matrices = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(-3, 3).map(float)), min_size=0, max_size=25
)


@settings(max_examples=15, deadline=None)
@given(a=matrices, b=matrices)
def test_identities(spark, a, b):
    schema = "i bigint, j bigint, v double"
    da, db = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    A = np.zeros((7, 7))
    B = np.zeros((7, 7))
    for i, j, v in a:
        A[i, j] += v
    for i, j, v in b:
        B[i, j] += v
    sa, sb = algebra.sum_duplicates(da), algebra.sum_duplicates(db)
    ab = algebra.matmul(sa, sb)
    assert np.allclose(_dense(ab, (7, 7)), A @ B)
    # (AB)ᵀ = BᵀAᵀ, cell for cell
    left = sorted((r.i, r.j, r.v) for r in algebra.transpose(ab).collect())
    right = sorted((r.i, r.j, r.v) for r in algebra.matmul(algebra.transpose(sb), algebra.transpose(sa)).collect())
    assert left == right
    # summing the unsummed terms gives the product
    summed = algebra.sum_duplicates(algebra.partial_products(sa, sb))
    assert sorted((r.i, r.j, r.v) for r in summed.collect()) == sorted((r.i, r.j, r.v) for r in ab.collect())


def test_long_rows_take_the_join_path(spark):
    rng = np.random.default_rng(4)
    rows = []
    dense = np.zeros((6, 40))
    for r in range(6):
        n = 30 if r < 2 else 5
        idx = np.sort(rng.choice(40, n, replace=False))
        val = rng.integers(-3, 4, n).astype(float)
        dense[r, idx] = val
        rows.append((r, idx.tolist(), val.tolist()))
    df = spark.createDataFrame(rows, "i bigint, indices array<bigint>, vals array<double>")
    split = algebra.gram_from_rows(df, row_id="i", long_row=10, salts=4)
    plain = algebra.gram_from_rows(df)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    got = np.zeros((40, 40))
    for r in split.collect():
        got[r.i, r.j] = r.v
    touched = dense.T @ dense
    assert np.allclose(got, touched)


def test_gram_of_many_matrices_moves_rows_not_pairs(spark):
    rng = np.random.default_rng(6)
    rows, want = [], {}
    for d, n_rows, width in [("small", 3, 4), ("busy", 30, 40), ("busy", 2, 300), ("empty", 1, 0)]:
        for r in range(n_rows):
            idx = np.sort(rng.choice(320, width, replace=False)).tolist()
            val = rng.integers(-3, 4, width).astype(float).tolist()
            rows.append((d, r, idx, val))
            for x, a in zip(idx, val, strict=True):
                for y, b in zip(idx, val, strict=True):
                    want[d, x, y] = want.get((d, x, y), 0.0) + a * b
    df = spark.createDataFrame(rows, "d string, i bigint, indices array<bigint>, vals array<double>")
    got = algebra.gram_from_rows(df, ["d"], row_id="i", long_row=60, salts=4)
    assert {(r.d, r.i, r.j): r.v for r in got.collect()} == want
    small = algebra.gram_from_rows(df.where("d = 'small'"), ["d"], row_id="i")
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert {(r.d, r.i, r.j): r.v for r in small.collect()} == {k: v for k, v in want.items() if k[0] == "small"}
    assert ", j#" not in "".join(p.split(")")[0] for p in plan.split("hashpartitioning(")[1:])


def test_short_rows_of_a_large_matrix_are_summed_once(spark):
    rows = [("d", r, [r % 3, 3 + r % 5, 8 + r % 7], [1.0, 2.0, float(r)]) for r in range(40)]
    df = spark.createDataFrame(rows, "d string, i bigint, indices array<bigint>, vals array<double>")
    got = algebra.gram_upper(df, ["d"], row_id="i", long_row=10, salts=4)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, algebra.gram_upper(df, ["d"]).collect()))
    by_cell = got._jdf.queryExecution().optimizedPlan().children().last().toString()
    assert "Aggregate" in by_cell and "_p#" not in by_cell

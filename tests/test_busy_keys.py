"""Products and draws on data where one id holds most rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.hashing import key_text, keyed_uniform, keyed_uniform_py, text_below
from tessera.operators import sampling, tiles

OPTIONS = {"steps": 4, "round_size": 3, "fraction": 0.5, "seed": 1}


@pytest.fixture(scope="module")
def hub(spark):
    """Id 0 occurs in every row and column, all others are rare; two matrices."""
    cells = {(i, 0): float(i % 5 - 2) for i in range(150)} | {(0, j): 1.0 + j % 3 for j in range(150)}
    cells |= {(i, (i * 7) % 50 + 1): 0.5 for i in range(1, 120)}
    rows = [(m, i, j, v * w) for m, w in (("a", 1.0), ("b", 2.0)) for (i, j), v in cells.items()]
    return spark.createDataFrame(rows, "mat string, i long, j long, v double")


def same(one, other):
    return one.count() > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def tasks_of_one_step(df):
    return df._jdf.queryExecution().analyzed().toString().count("_salt")


def test_tiles_on_one_inner_block_meet_in_several_tasks(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-3, 4, (160, 4)).astype(float), rng.integers(-3, 4, (4, 160)).astype(float)
    # one inner block of four ids joins 40 row tiles with 40 column tiles
    frames = [
        tiles.to_blocks(
            spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in np.ndindex(m.shape)], "i long, j long, v double"),
            rows_per_block=4, cols_per_block=4,
        )
        for m in (a, b)
    ]
    got = np.zeros((160, 160))
    for r in tiles.block_matmul(*frames, rows_per_block=4, inner_per_block=4, cols_per_block=4, busy_pairs=100).collect():
        got[r.i, r.j] = r.v
    assert np.array_equal(got, a @ b)


@pytest.mark.parametrize("width", [1, 7, 1 << 16])
def test_draws_with_replacement_equal_brute_force(spark, width):
    groups = {"large": list(range(3, 400, 3)), "spread": [1, 50, 51, 10**12], "single": [9]}
    df = spark.createDataFrame([(g, i, -float(i)) for g, ids in groups.items() for i in ids], "g string, i long, label double")
    u = [r.u for r in spark.range(20).orderBy("id").select(keyed_uniform(1, 0, F.col("id")).alias("u")).collect()]
    got = sampling.take_with_replacement(df, 20, 1, "i", ["g"], bucket_width=width)
    want = {(g, d, ids[math.floor(u[d] * len(ids))]) for g, ids in groups.items() for d in range(20)}
    rows = got.collect()
    assert len(rows) == 60 and {(r.g, r.draw, r.i) for r in rows} == want and all(r.label == -r.i for r in rows)
    assert sampling.take_with_replacement(df.where("false"), 3, 1, "i", ["g"]).isEmpty()
    assert sampling.take_with_replacement(df.where("g = 'large'"), 3, 1, "i").count() == 3


def test_sparse_tiles_meet_only_where_they_share_an_index(spark):
    # every row tile of a and column tile of b lies on inner block 0, each on an index of its own
    n = 64
    a = spark.createDataFrame([(16 * k, k, 2.0) for k in range(n)], "i long, j long, v double")
    b = spark.createDataFrame([(k, 16 * k + 1, 3.0) for k in range(n)], "i long, j long, v double")
    shape = {"rows_per_block": 16, "cols_per_block": n}
    blocks = tiles.to_blocks(a, **shape), tiles.to_blocks(b, rows_per_block=n, cols_per_block=16)
    left = blocks[0].select("bi", F.col("bj").alias("_bk"), F.col("bi").alias("a_bi"), F.col("cells").alias("a_cells"), F.lit(False).alias("_a_full"))
    right = blocks[1].select(F.col("bi").alias("_bk"), F.col("bj").alias("b_bj"), F.col("cells").alias("b_cells"), F.lit(False).alias("_b_full"))
    assert tiles._sharing_pairs(left, right, ["_bk"]).count() == n
    got = tiles.block_matmul(*blocks, rows_per_block=16, inner_per_block=n, cols_per_block=16)
    assert sorted(map(tuple, got.collect())) == [(16 * k, 16 * k + 1, 6.0) for k in range(n)]


@pytest.mark.parametrize("fraction", [0.0, 1e-12, 0.2, 0.5, 1.0, 1.5])
def test_draws_by_text_equal_draws_by_number(spark, fraction):
    ids = spark.range(2000)
    by_text = ids.where(text_below(key_text(1, 7, F.col("id")), fraction))
    assert sorted(r.id for r in by_text.collect()) == [i for i in range(2000) if keyed_uniform_py(1, 7, i) < fraction]

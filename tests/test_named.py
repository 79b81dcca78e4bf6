import pytest

from tessera.plans import named
from tests.helpers import assert_frames_match

CASES = {
    "sum_duplicates": ["mat", "i", "j"],
    "matrix_add": ["i", "j"],
    "matrix_shape": ["mat"],
    "matmul": ["mat", "i", "j"],
    "gram_rows": ["mat", "i", "j"],
    "block_matmul": ["mat", "i", "j"],
    "split_block_matmul": ["mat", "i", "j"],
    "product_term_count": ["mat"],
    "cells_quality_report": ["mat"],
    "top_busy_rows": ["mat", "rank"],
    "top_similar_rows": ["mat", "i", "rank"],
    "sample_entries": ["mat", "i", "j"],
    "split_entries": ["mat", "i", "j"],
    "sampled_gram_rows": ["mat", "step", "i", "j"],
    "batched_products": ["mat", "step", "i", "j"],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, duck, name):
    got = getattr(named, name)(spark, sf001).toPandas()
    want = duck.execute(getattr(named, name.upper() + "_SQL")).df()
    assert_frames_match(got, want, CASES[name])


@pytest.mark.parametrize("name", ["transpose", "scale_matrix", "partial_products"])
def test_multisets_match_sql(spark, sf001, duck, name):
    got = getattr(named, name)(spark, sf001).toPandas()
    want = duck.execute(getattr(named, name.upper() + "_SQL")).df()
    cols = ["mat", "i", "j", "v"]
    g = got[cols].sort_values(cols, na_position="first").reset_index(drop=True)
    w = want[cols].sort_values(cols, na_position="first").reset_index(drop=True)
    assert len(g) == len(w)
    assert (g[["mat", "i", "j"]].values == w[["mat", "i", "j"]].values).all()
    assert ((g.v - w.v).abs().fillna(0) <= 1e-9).all()
    assert (g.v.isna() == w.v.isna()).all()


def test_transpose_twice_is_identity(spark, sf001):
    from tessera.operators import algebra

    t = named.transpose(spark, sf001)
    back = algebra.transpose(t, ["mat"])
    orig = named.named_matrices(spark, sf001).where("v IS NOT NULL")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_to_sparse_rows_round_trip(spark, sf001):
    from tessera.operators import algebra

    rows = named.to_sparse_rows(spark, sf001)
    assert dict(rows.dtypes)["indices"] == "array<bigint>"
    back = algebra.unpack_rows(rows, ["mat"])
    a = named.cells(spark, sf001)
    assert back.exceptAll(a.select("mat", "i", "j", "v")).count() == 0
    assert a.select("mat", "i", "j", "v").exceptAll(back).count() == 0


def test_to_blocks_round_trip_and_edges(spark, sf001):
    from pyspark.sql import functions as F

    blocks = named.to_blocks(spark, sf001)
    shape = named.matrix_shape(spark, sf001)
    back = blocks.select(
        "mat", "bi", "bj", F.inline("cells")
    ).select("mat", (F.col("bi") * 1024 + F.col("r")).alias("i"), (F.col("bj") * 1024 + F.col("c")).alias("j"), "v")
    a = named.cells(spark, sf001).select("mat", "i", "j", "v")
    assert back.exceptAll(a).count() == 0 and a.exceptAll(back).count() == 0
    j = blocks.join(shape.withColumnRenamed("n_rows", "N").withColumnRenamed("n_cols", "M"), "mat")
    wrong = j.where(
        (F.col("n_rows") != F.least(F.lit(1024), F.col("N") - 1024 * F.col("bi")))
        | (F.col("n_cols") != F.least(F.lit(1024), F.col("M") - 1024 * F.col("bj")))
    )
    assert wrong.count() == 0


def test_write_entries_csv_round_trip(spark, sf001):
    from pyspark.sql import functions as F

    out = named.write_entries_csv(spark, sf001)
    parts = F.split("line", ",")
    back = out.select(
        "mat", parts[0].cast("bigint").alias("i"), parts[1].cast("bigint").alias("j"), parts[2].cast("double").alias("v")
    )
    a = named.cells(spark, sf001).select("mat", "i", "j", "v")
    assert back.exceptAll(a).count() == 0 and a.exceptAll(back).count() == 0


def test_blocks_of_very_large_ids_come_back_exactly(spark):
    from tessera.operators.tiles import to_blocks

    big = (1 << 60) + 1023
    cells = spark.createDataFrame([("a", big, 5, 1.0)], "mat string, i long, j long, v double")
    block = to_blocks(cells, ["mat"]).collect()[0]
    assert block.bi * 1024 + block.cells[0].r == big


def test_tiled_product_rejects_shapes_that_do_not_conform(spark):
    from tessera.operators.tiles import block_matmul, to_blocks

    cells = spark.createDataFrame([(0, 0, 1.0), (1, 2, 2.0)], "i long, j long, v double")
    blocks = to_blocks(cells)  # 2 rows, 3 columns
    with pytest.raises(Exception, match="shapes do not conform"):
        block_matmul(blocks, blocks).collect()

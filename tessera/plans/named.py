"""Jobs over the named coordinate matrices of ``matrix_cells``.

Every matrix of the table is processed by one plan: ``mat`` is a key column of
every operator. ``A`` is a matrix's cells after summing repeated terms (null
values ignored); rows and columns share one id space, so ``A`` is square.
The ``*_SQL`` constants state the results in SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_uniform_sql
from tessera.functions.text import number_text
from tessera.operators import algebra, profile, sampling, similar, stepped, tiles
from tessera.session import checkpoint_root, output_dir
from tessera.sources.matrices import named_matrices

BY = ["mat"]
BLOCK = 1024


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A`` of every named matrix: one summed cell per coordinate."""
    return algebra.sum_duplicates(named_matrices(spark, data_dir), BY)


def sum_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells(spark, data_dir)


def transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = named_matrices(spark, data_dir).where(F.col("v").isNotNull())
    return algebra.transpose(terms, BY)


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """All named matrices added into one."""
    return algebra.sum_duplicates(named_matrices(spark, data_dir))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return algebra.matrix_shape(cells(spark, data_dir), BY)


def to_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return algebra.pack_rows(cells(spark, data_dir), BY)


def to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.to_blocks(cells(spark, data_dir), BY, BLOCK, BLOCK)


def scale_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return algebra.scale(named_matrices(spark, data_dir), 2.0, BY)


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    a = cells(spark, data_dir)
    return algebra.partial_products(a, a, BY)


def matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    a = cells(spark, data_dir)
    return algebra.matmul(a, a, BY)


def gram_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return algebra.gram_rows(cells(spark, data_dir), BY)


def _square_shape(a: DataFrame) -> DataFrame:
    """Rows and columns of the named matrices share one id space."""
    side = F.greatest("n_rows", "n_cols")
    return algebra.matrix_shape(a, BY).select(*BY, side.alias("n_rows"), side.alias("n_cols"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def block_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    a = cells(spark, data_dir)
    blocks = _stored(tiles.to_blocks(a, BY, BLOCK, BLOCK, _square_shape(a)))
    return tiles.block_matmul(blocks, blocks, BY, BLOCK, BLOCK, BLOCK)


def split_block_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """A times its 30% part (split 1 at seed 11), on tiles; B keeps A's shape."""
    a = cells(spark, data_dir)
    shape = _square_shape(a)
    b = sampling.split(a, [0.7, 0.3], 11, ["i", "j"]).where(F.col("split") == 1).drop("split")
    a_blocks = _stored(tiles.to_blocks(a, BY, BLOCK, BLOCK, shape))
    b_blocks = _stored(tiles.to_blocks(b, BY, BLOCK, BLOCK, shape))
    return tiles.block_matmul(a_blocks, b_blocks, BY, BLOCK, BLOCK, BLOCK)


def product_term_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.product_term_counts(cells(spark, data_dir), BY)


def cells_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cells_quality(named_matrices(spark, data_dir), BY)


def top_busy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_rows_by_degree(cells(spark, data_dir), 10, BY)


def top_similar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows most similar to each row, as for "viewed together" recommendations."""
    return similar.top_similar(cells(spark, data_dir), 10, BY)


def sample_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample(cells(spark, data_dir), 0.2, 1, ["i", "j"])


def split_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split(cells(spark, data_dir), [0.7, 0.3], 11, ["i", "j"])


def sampled_gram_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stepped.sampled_gram_rows(cells(spark, data_dir), 100, 10, 0.2, 1, BY)


def batched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return stepped.batched_products(cells(spark, data_dir), 100, 5, 0.2, 1, BY)


def entries_csv_lines(a: DataFrame) -> DataFrame:
    """``mat, line`` with ``line = 'i,j,v'``; v written to read back exactly."""
    return a.select(
        "mat",
        F.concat_ws(",", F.col("i").cast("string"), F.col("j").cast("string"), number_text(F.col("v"))).alias("line"),
    )


def write_entries_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV folder per matrix (``mat=<name>``) and return what was written."""
    path = out_dir or output_dir(spark, "entries-csv")
    entries_csv_lines(cells(spark, data_dir)).write.mode("errorifexists").partitionBy("mat").text(path)
    written = spark.read.option("basePath", path).text(path)
    return written.select(F.col("mat").cast("string").alias("mat"), F.col("value").alias("line"))


# --- the same results in SQL ---------------------------------------------------

_A = "SELECT mat, i, j, sum(v) AS v FROM matrix_cells WHERE v IS NOT NULL GROUP BY 1, 2, 3"
_U11 = keyed_uniform_sql("11", "0", "i", "j")

SUM_DUPLICATES_SQL = _A
TRANSPOSE_SQL = "SELECT mat, j AS i, i AS j, v FROM matrix_cells WHERE v IS NOT NULL"
MATRIX_ADD_SQL = "SELECT i, j, sum(v) AS v FROM matrix_cells WHERE v IS NOT NULL GROUP BY 1, 2"
MATRIX_SHAPE_SQL = f"""
SELECT mat, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, count(*) AS n_entries FROM ({_A}) GROUP BY 1
"""
SCALE_MATRIX_SQL = "SELECT mat, i, j, v * 2 AS v FROM matrix_cells"
PARTIAL_PRODUCTS_SQL = f"""
WITH a AS ({_A})
SELECT x.mat, x.i, y.j, x.v * y.v AS v FROM a x JOIN a y ON x.mat = y.mat AND x.j = y.i
"""
MATMUL_SQL = f"""
WITH a AS ({_A})
SELECT x.mat, x.i, y.j, sum(x.v * y.v) AS v FROM a x JOIN a y ON x.mat = y.mat AND x.j = y.i GROUP BY 1, 2, 3
"""
BLOCK_MATMUL_SQL = MATMUL_SQL
GRAM_ROWS_SQL = f"""
WITH a AS ({_A})
SELECT x.mat, x.i, y.i AS j, sum(x.v * y.v) AS v FROM a x JOIN a y ON x.mat = y.mat AND x.j = y.j GROUP BY 1, 2, 3
"""
SPLIT_BLOCK_MATMUL_SQL = f"""
WITH a AS ({_A}), b AS (SELECT * FROM a WHERE {_U11} >= 0.7)
SELECT a.mat, a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.mat = b.mat AND a.j = b.i GROUP BY 1, 2, 3
"""
PRODUCT_TERM_COUNT_SQL = f"""
WITH a AS ({_A}),
r AS (SELECT mat, i AS k, count(*) AS r FROM a GROUP BY 1, 2),
c AS (SELECT mat, j AS k, count(*) AS c FROM a GROUP BY 1, 2)
SELECT coalesce(r.mat, c.mat) AS mat,
       coalesce(sum(c.c * r.r), 0)::BIGINT AS terms_aa,
       coalesce(sum(r.r * r.r), 0)::BIGINT AS terms_ata,
       coalesce(sum(c.c * c.c), 0)::BIGINT AS terms_aat
FROM r FULL JOIN c ON r.mat = c.mat AND r.k = c.k GROUP BY 1
"""
CELLS_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT mat, count(*) AS n_input, count(*) FILTER (WHERE v IS NULL) AS n_null_v FROM matrix_cells GROUP BY 1),
d AS (SELECT mat, count(*) AS n_distinct FROM (SELECT DISTINCT mat, i, j, v FROM matrix_cells) GROUP BY 1),
c AS (SELECT mat, count(*) AS n_cells, count(*) FILTER (WHERE v = 0) AS n_zero_cells FROM ({_A}) GROUP BY 1)
SELECT t.mat, t.n_input, t.n_null_v, t.n_input - d.n_distinct AS n_exact_repeats,
       coalesce(c.n_cells, 0) AS n_cells, coalesce(c.n_zero_cells, 0) AS n_zero_cells
FROM t JOIN d USING (mat) LEFT JOIN c USING (mat)
"""
TOP_BUSY_ROWS_SQL = f"""
WITH n AS (SELECT mat, i, count(*) AS nnz FROM ({_A}) GROUP BY 1, 2),
r AS (SELECT mat, i, nnz, row_number() OVER (PARTITION BY mat ORDER BY nnz DESC, i) AS rank FROM n)
SELECT mat, rank::INTEGER AS rank, i, nnz FROM r WHERE rank <= 10
"""
TOP_SIMILAR_ROWS_SQL = f"""
WITH g AS ({GRAM_ROWS_SQL}),
d AS (SELECT mat, i, v FROM g WHERE i = j AND v > 0),
s AS (
  SELECT g.mat, g.i, g.j, g.v / sqrt(a.v * b.v) AS similarity
  FROM g JOIN d a ON a.mat = g.mat AND a.i = g.i JOIN d b ON b.mat = g.mat AND b.i = g.j WHERE g.i <> g.j
),
apart AS (
  SELECT *, coalesce(lag(similarity) OVER (PARTITION BY mat, i ORDER BY similarity DESC, j) - similarity >= 1e-9, false) AS apart FROM s
),
level AS (SELECT *, sum(apart::INT) OVER (PARTITION BY mat, i ORDER BY similarity DESC, j) AS level FROM apart),
r AS (SELECT *, row_number() OVER (PARTITION BY mat, i ORDER BY level, j) AS rank FROM level)
SELECT mat, i, rank::INTEGER AS rank, j, similarity FROM r WHERE rank <= 10
"""
SAMPLE_ENTRIES_SQL = f"SELECT * FROM ({_A}) WHERE {keyed_uniform_sql('1', '0', 'i', 'j')} < 0.2"
SPLIT_ENTRIES_SQL = f"SELECT mat, i, j, v, CASE WHEN {_U11} < 0.7 THEN 0 ELSE 1 END AS split FROM ({_A})"
SAMPLED_GRAM_ROWS_SQL = f"""
WITH a AS ({_A}),
s AS (SELECT a.*, k.step FROM a, range(1, 101) AS k(step) WHERE {keyed_uniform_sql('1', 'k.step', 'a.i', 'a.j')} < 0.2)
SELECT x.mat, ((x.step - 1) // 10)::INTEGER AS round, x.step::INTEGER AS step, x.i, y.i AS j, sum(x.v * y.v) AS v
FROM s x JOIN s y ON x.mat = y.mat AND x.step = y.step AND x.j = y.j GROUP BY ALL
"""
BATCHED_PRODUCTS_SQL = f"""
WITH a AS ({_A}),
s AS (SELECT a.*, k.step FROM a, range(1, 101) AS k(step) WHERE {keyed_uniform_sql('1', 'k.step', 'a.i', 'a.j')} < 0.2)
SELECT x.mat, ((x.step - 1) // 5)::INTEGER AS round, x.step::INTEGER AS step, x.i, y.j, sum(x.v * y.v) AS v
FROM s x JOIN s y ON x.mat = y.mat AND x.step = y.step AND x.j = y.i GROUP BY ALL
"""

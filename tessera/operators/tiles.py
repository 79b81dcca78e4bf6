"""Tiled layout and tile-by-tile products.

:func:`to_blocks` packs the cells of each matrix into fixed-size tiles (edge
tiles are smaller, empty tiles absent). :func:`block_matmul` brings together the
tiles of two matrices that share an inner index and multiplies each tile pair with
NumPy inside an Arrow batch function, choosing a dense or a sparse kernel by the
pair's term count. Tiles of very sparse matrices hold a few cells each, and most of
those on one inner block have no index in common: such pairs are never formed. Partial tile products are summed by cell with a partial and
final aggregate, and only cells that received a term are emitted, so the result
equals the cell-wise :func:`tessera.operators.algebra.matmul` at any tile size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.skew import DEFAULT_SALTS, salted_join

# Tile pairs on one inner block beyond which they are split over several tasks.
BUSY_PAIRS = 256

# A tile pair with more terms is multiplied on its own, smaller ones many at a time.
LARGE_PAIR = 1 << 14

# Terms of small tile pairs that are held in memory at a time.
TERMS_AT_ONCE = 1 << 21


def to_blocks(
    cells: DataFrame,
    by: Sequence[str] = (),
    rows_per_block: int = 1024,
    cols_per_block: int = 1024,
    shape: DataFrame | None = None,
) -> DataFrame:
    """Tiles ``bi, bj, n_rows, n_cols, cells`` with cells ordered by ``(r, c)``.

    ``shape`` (``by..., n_rows, n_cols``) fixes the matrix shape; by default it
    is inferred as the largest index + 1 per matrix.
    """
    R, C = int(rows_per_block), int(cols_per_block)
    if shape is None:
        shape = cells.groupBy(*by).agg((F.max("i") + 1).alias("N"), (F.max("j") + 1).alias("M"))
    else:
        shape = shape.select(*by, F.col("n_rows").alias("N"), F.col("n_cols").alias("M"))
    tiles = (
        cells.select(
            *by,
            F.expr(f"i div {R}").alias("bi"),
            F.expr(f"j div {C}").alias("bj"),
            F.struct(
                (F.col("i") % R).cast("int").alias("r"),
                (F.col("j") % C).cast("int").alias("c"),
                F.col("v").cast("double").alias("v"),
            ).alias("cell"),
        )
        .groupBy(*by, "bi", "bj")
        .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    )
    # a constant key joins the one-row shape of a matrix without grouping keys
    keys = list(by) or ["_all"]
    if not by:
        tiles, shape = tiles.withColumn("_all", F.lit(0)), shape.withColumn("_all", F.lit(0))
    return tiles.join(shape, keys).select(
        *by,
        "bi",
        "bj",
        F.least(F.lit(R), F.col("N") - F.col("bi") * R).cast("int").alias("n_rows"),
        F.least(F.lit(C), F.col("M") - F.col("bj") * C).cast("int").alias("n_cols"),
        "cells",
    )


def tile_product(ar, ac, av, br, bc, bv, n_rows: int, n_inner: int, n_cols: int):
    """Cells ``(r, c, v)`` of the product of two tiles that receive a term.

    Sparse path: match A's column with B's row by binary search over B sorted by
    row, expand the matches and sum by cell. Dense path, when the term count is
    a sizeable share of the dense work: two dense products, one of the values
    and one of the stored-cell masks, the latter telling which cells got terms.
    """
    order = np.argsort(br, kind="stable")
    br_sorted = br[order]
    lo = np.searchsorted(br_sorted, ac, "left")
    hi = np.searchsorted(br_sorted, ac, "right")
    counts = hi - lo
    n_terms = int(counts.sum())
    empty = (np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float64))
    if n_terms == 0:
        return empty
    if n_terms * 8 >= n_rows * n_inner * n_cols and n_rows * n_cols <= (1 << 22):
        a = np.zeros((n_rows, n_inner))
        am = np.zeros((n_rows, n_inner))
        np.add.at(a, (ar, ac), av)
        am[ar, ac] = 1.0
        b = np.zeros((n_inner, n_cols))
        bm = np.zeros((n_inner, n_cols))
        np.add.at(b, (br, bc), bv)
        bm[br, bc] = 1.0
        hit = (am @ bm) > 0
        prod = a @ b
        rr, cc = np.nonzero(hit)
        return rr.astype(np.int32), cc.astype(np.int32), prod[rr, cc]
    a_idx = np.repeat(np.arange(len(ac)), counts)
    starts = np.repeat(lo, counts)
    within = np.arange(n_terms) - np.repeat(np.cumsum(counts) - counts, counts)
    b_idx = order[starts + within]
    key = ar[a_idx].astype(np.int64) * n_cols + bc[b_idx].astype(np.int64)
    vals = av[a_idx] * bv[b_idx]
    uniq, inv = np.unique(key, return_inverse=True)
    sums = np.bincount(inv, weights=vals, minlength=len(uniq))
    return (uniq // n_cols).astype(np.int32), (uniq % n_cols).astype(np.int32), sums


def _cells_of(list_arr: pa.ListArray):
    values = list_arr.values
    return (
        list_arr.offsets.to_numpy(),
        values.field("r").to_numpy(zero_copy_only=False),
        values.field("c").to_numpy(zero_copy_only=False),
        values.field("v").to_numpy(zero_copy_only=False),
    )


def _small_products(pair, a_r, b_c, a_v, b_v, lo, counts, n_cols: int):
    """Summed cells ``(pair, r, c, v)`` of many tile pairs at once.

    Every cell of A is given with its pair and the run ``lo, counts`` of the cells of B that it meets.
    """
    a_idx = np.repeat(np.arange(len(pair)), counts)
    b_idx = np.arange(len(a_idx)) + np.repeat(lo - np.cumsum(counts) + counts, counts)
    rows, row = np.unique(np.stack([pair, a_r]), axis=1, return_inverse=True)
    key, inv = np.unique(row.reshape(-1)[a_idx] * n_cols + b_c[b_idx], return_inverse=True)
    sums = np.bincount(inv, weights=a_v[a_idx] * b_v[b_idx], minlength=len(key))
    at, r = rows[:, key // n_cols]
    return at, r, key % n_cols, sums


def _multiply_pairs(by: Sequence[str], R: int, K: int, C: int):
    def products(batch):
        """``(pair, r, c, v)`` arrays; large pairs one at a time, the others together."""
        a_off, a_r, a_c, a_v = _cells_of(batch.column("a_cells"))
        b_off, b_r, b_c, b_v = _cells_of(batch.column("b_cells"))
        n_rows, n_inner, n_cols = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("n_rows", "n_inner", "n_cols")
        )
        every = np.arange(batch.num_rows)
        a_own, b_own = slice(a_off[0], a_off[-1]), slice(b_off[0], b_off[-1])
        pair = np.repeat(every, np.diff(a_off))
        met = pair * K + a_c[a_own]
        inner = np.repeat(every, np.diff(b_off)) * K + b_r[b_own]
        order = np.argsort(inner, kind="stable")
        lo = np.searchsorted(inner[order], met, "left")
        counts = np.searchsorted(inner[order], met, "right") - lo
        terms = np.bincount(pair, weights=counts, minlength=batch.num_rows).astype(np.int64)
        large = terms > LARGE_PAIR
        for row in np.flatnonzero(large):
            sa, sb = slice(a_off[row], a_off[row + 1]), slice(b_off[row], b_off[row + 1])
            r, c, v = tile_product(
                a_r[sa], a_c[sa], a_v[sa], b_r[sb], b_c[sb], b_v[sb],
                int(n_rows[row]), int(n_inner[row]), int(n_cols[row]),
            )
            yield np.full(len(v), row), r, c, v
        part = np.cumsum(np.where(large, 0, terms)) // TERMS_AT_ONCE
        kept = (counts > 0) & ~large[pair]
        ar, av, bc, bv = a_r[a_own].astype(np.int64), a_v[a_own], b_c[b_own][order].astype(np.int64), b_v[b_own][order]
        for p in np.unique(part[pair[kept]]):
            own = kept & (part[pair] == p)
            yield _small_products(pair[own], ar[own], bc, av[own], bv, lo[own], counts[own], C)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a_bi = batch.column("a_bi").to_numpy(zero_copy_only=False)
            b_bj = batch.column("b_bj").to_numpy(zero_copy_only=False)
            for at, r, c, v in products(batch):
                cols = {k: batch.column(k).take(pa.array(at)) for k in by}
                cols["i"] = pa.array(a_bi[at] * R + r.astype(np.int64), pa.int64())
                cols["j"] = pa.array(b_bj[at] * C + c.astype(np.int64), pa.int64())
                cols["v"] = pa.array(v, pa.float64())
                yield pa.RecordBatch.from_pydict(cols)

    return run


def _sharing_pairs(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs of tiles that are not both full, one for each inner index that they share, with its cells only."""
    def by_index(df: DataFrame, cells: str, inner: str) -> DataFrame:
        at = df.withColumn("_k", F.explode(F.array_distinct(f"{cells}.{inner}")))
        return at.withColumn(cells, F.filter(cells, lambda cell: cell[inner] == F.col("_k")))

    met = salted_join(by_index(a, "a_cells", "c"), by_index(b, "b_cells", "r"), [*keys, "_k"], "a_bi", "b_bj")
    return met.where(~(F.col("_a_full") & F.col("_b_full")))


def _conformity(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """No rows; stops the job if tiles of both sides on one inner block differ in their inner size."""
    sizes = a.select(*keys, F.col("n_inner").alias("_a"), F.lit(None).cast("int").alias("_b")).unionByName(
        b.select(*keys, F.lit(None).cast("int").alias("_a"), F.col("_b_inner").alias("_b"))
    )
    mismatch = F.raise_error(F.lit("shapes do not conform: inner tile sizes differ")).cast("boolean")
    found = sizes.groupBy(*keys).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return found.where(F.when(F.col("_a") != F.col("_b"), mismatch).otherwise(F.lit(False)))


def block_matmul(
    a_blocks: DataFrame,
    b_blocks: DataFrame,
    by: Sequence[str] = (),
    rows_per_block: int = 1024,
    inner_per_block: int = 1024,
    cols_per_block: int = 1024,
    busy_pairs: int = BUSY_PAIRS,
) -> DataFrame:
    """Product of two tiled matrices, returned as summed cells ``by..., i, j, v``.

    The tiles are read several times, so store them first if they are costly to build.
    They must share the inner block size: A's column tiles meet B's row
    tiles on the block index. Two tiles on one inner block with different inner sizes stop
    the job: the matrices' shapes do not conform.

    Full tiles, with a cell or more per inner index, meet all full tiles on their inner
    block. If these are more than ``busy_pairs`` pairs, the tiles of the block's longer side
    are dealt over several tasks, those of the other side copied to each. A sparser tile
    meets others only at the inner indices that they share, so there are never more pairs than terms.
    """
    a = a_blocks.select(
        *by, F.col("bi").alias("a_bi"), F.col("bj").alias("_bk"), "n_rows",
        F.col("n_cols").alias("n_inner"), F.col("cells").alias("a_cells"),
        (F.size("cells") >= F.col("n_cols")).alias("_a_full"),
    )
    b = b_blocks.select(
        *by, F.col("bi").alias("_bk"), F.col("bj").alias("b_bj"),
        F.col("n_rows").alias("_b_inner"), "n_cols", F.col("cells").alias("b_cells"),
        (F.size("cells") >= F.col("n_rows")).alias("_b_full"),
    )
    keys = [*by, "_bk"]
    full = salted_join(a.where("_a_full"), b.where("_b_full"), keys, "a_bi", "b_bj", DEFAULT_SALTS, busy_pairs, sample_rate=1)
    columns = [*by, "a_bi", "b_bj", "n_rows", "n_inner", "n_cols", "a_cells", "b_cells"]
    pairs = full.select(*columns).unionByName(_sharing_pairs(a, b, keys).select(*columns))
    schema = T.StructType(
        [pairs.schema[k] for k in by]
        + [T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("v", T.DoubleType())]
    )
    partial = pairs.mapInArrow(
        _multiply_pairs(list(by), int(rows_per_block), int(inner_per_block), int(cols_per_block)), schema
    )
    product = partial.groupBy(*by, "i", "j").agg(F.sum("v").alias("v"))
    return product.unionByName(_conformity(a, b, keys).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))

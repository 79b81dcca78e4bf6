"""Sparse matrix algebra on coordinate entries.

A matrix is a DataFrame with columns ``i, j, v`` plus optional key columns
(``by``) that name which matrix a row belongs to, so one plan handles a whole
family of matrices (every ``mat`` of a table, every ``dataset``, every sampling
``step``). An absent cell is zero; a stored zero, or a sum that cancels to
zero, is kept as a cell.

Products join on the contracted index and sum with ``groupBy``, which Spark
plans as a partial (map-side) and a final aggregate, so only one row per
output cell and map task crosses the shuffle. Contraction keys with a very
large term count are split over several tasks before the join. Gram matrices of rows that are
already packed (:func:`gram_from_rows`) need no join at all: each row's outer
product is emitted where the row lives and pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import DEFAULT_HOT_TERMS, DEFAULT_SALTS, salted_join
from tessera.session import collect_pandas, frame_from_pandas

Keys = Sequence[str]

# Pairs of cells that one task of a Gram matrix sums; its result stays in memory.
PAIRS_PER_TASK = 1 << 21


def sum_duplicates(m: DataFrame, by: Keys = ()) -> DataFrame:
    """One cell per coordinate, summing repeated terms; null values are ignored."""
    return (
        m.where(F.col("v").isNotNull())
        .groupBy(*by, "i", "j")
        .agg(F.sum("v").alias("v"))
    )


def transpose(m: DataFrame, by: Keys = ()) -> DataFrame:
    """Swap row and column ids of every term (no summing)."""
    return m.select(*by, F.col("j").alias("i"), F.col("i").alias("j"), "v")


def scale(m: DataFrame, alpha: float, by: Keys = ()) -> DataFrame:
    """Multiply every term by ``alpha``; null values stay null."""
    return m.select(*by, "i", "j", (F.col("v") * F.lit(float(alpha))).alias("v"))


def matrix_add(*ms: DataFrame, by: Keys = ()) -> DataFrame:
    """Sum of matrices of the same shape."""
    cols = [*by, "i", "j", "v"]
    total = ms[0].select(*cols)
    for m in ms[1:]:
        total = total.unionByName(m.select(*cols))
    return sum_duplicates(total, by)


def matrix_shape(m: DataFrame, by: Keys = ()) -> DataFrame:
    """Inferred ``n_rows = max(i) + 1``, ``n_cols = max(j) + 1`` and cell count."""
    return m.groupBy(*by).agg(
        (F.max("i") + 1).alias("n_rows"),
        (F.max("j") + 1).alias("n_cols"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def partial_products(
    a: DataFrame, b: DataFrame, by: Keys = (), salts: int = DEFAULT_SALTS, hot_terms: int = DEFAULT_HOT_TERMS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Every unsummed term ``A[i,k] * B[k,j]``; coordinates repeat.

    Contraction keys that would yield more than ``hot_terms`` terms are split
    over ``salts`` tasks (:func:`tessera.operators.skew.salted_join`).
    """
    left = a.select(*by, F.col("i"), F.col("j").alias("_k"), F.col("v").alias("_a"))
    right = b.select(*by, F.col("i").alias("_k"), F.col("j"), F.col("v").alias("_b"))
    joined = salted_join(left, right, [*by, "_k"], "i", "j", salts, hot_terms, hot=hot)
    return joined.select(*by, "i", "j", (F.col("_a") * F.col("_b")).alias("v"))


def matmul(
    a: DataFrame, b: DataFrame, by: Keys = (), salts: int = DEFAULT_SALTS, hot_terms: int = DEFAULT_HOT_TERMS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Sparse product; a cell exists exactly when at least one term does."""
    return partial_products(a, b, by, salts, hot_terms, hot).groupBy(*by, "i", "j").agg(F.sum("v").alias("v"))


def matvec(
    m: DataFrame, vec: DataFrame, by: Keys = (), transpose_m: bool = False,
    salts: int = DEFAULT_SALTS, hot_terms: int = DEFAULT_HOT_TERMS,
) -> DataFrame:
    """``M x`` (or ``Mᵀ x``) for a vector given as ``i, v`` rows; returns ``i, v``."""
    x = vec.select(*by, F.col("i").alias("_k"), F.col("v").alias("_x"))
    row, inner = ("j", "i") if transpose_m else ("i", "j")
    cells = m.select(*by, F.col(row).alias("i"), F.col(inner).alias("_k"), "v")
    terms = salted_join(cells, x, [*by, "_k"], "i", "_k", salts, hot_terms)
    return terms.groupBy(*by, "i").agg(F.sum(F.col("v") * F.col("_x")).alias("v"))


def mirror(upper: DataFrame, by: Keys = (), i: str = "i", j: str = "j") -> DataFrame:
    """Both triangles of a symmetric matrix given by its cells with ``i <= j``."""
    cell = F.struct(F.col(i).alias("_r"), F.col(j).alias("_c"))
    swapped = F.struct(F.col(j).alias("_r"), F.col(i).alias("_c"))
    both = F.when(F.col(i) == F.col(j), F.array(cell)).otherwise(F.array(cell, swapped))
    rest = [c for c in upper.columns if c not in (*by, i, j)]
    return upper.select(*by, F.explode(both).alias("_rc"), *rest).select(
        *by, F.col("_rc._r").alias(i), F.col("_rc._c").alias(j), *rest
    )


def gram_rows(
    m: DataFrame, by: Keys = (), salts: int = DEFAULT_SALTS, hot_terms: int = DEFAULT_HOT_TERMS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``M Mᵀ``: inner products of all row pairs that share a column.

    Only pairs with ``i <= j`` are summed; the other triangle is mirrored.
    """
    a = m.select(*by, "i", F.col("j").alias("_k"), F.col("v").alias("_a"))
    b = m.select(*by, F.col("i").alias("j"), F.col("j").alias("_k"), F.col("v").alias("_b"))
    upper = (
        salted_join(a, b, [*by, "_k"], "i", "j", salts, hot_terms, hot=hot)
        .where(F.col("i") <= F.col("j"))
        .groupBy(*by, "i", "j")
        .agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))
    )
    return mirror(upper, by)


def gram_cols(m: DataFrame, by: Keys = (), salts: int = DEFAULT_SALTS, hot_terms: int = DEFAULT_HOT_TERMS) -> DataFrame:
    """``Mᵀ M`` from coordinate entries: a self-join on the row id."""
    return gram_rows(transpose(m, by), by, salts, hot_terms)


def _pair_sums(blocks: DataFrame, keys: Keys) -> DataFrame:
    """Summed products of every cell of ``_x`` with every cell of ``_y``, as cells with ``i <= j``.

    A null ``_y`` stands for ``_x`` itself. Its pairs are then made once: each cell
    meets half of itself and the whole cells behind it, and equal columns count twice.
    """
    half = F.struct(F.col("_a.j").alias("j"), (F.col("_a.v") / 2).alias("v"))
    behind = F.concat(F.array(half), F.slice("_x", F.col("_at") + 2, F.size("_x")))
    cells = blocks.select(*keys, "_x", "_y", F.posexplode("_x").alias("_at", "_a"))
    pairs = cells.select(*keys, "_a", F.col("_y").isNull().alias("_own"), F.explode(F.coalesce("_y", behind)).alias("_b"))
    times = F.when(F.col("_own") & (F.col("_a.j") == F.col("_b.j")), 2.0).otherwise(1.0)
    return (
        pairs.select(
            *keys, F.least("_a.j", "_b.j").alias("i"), F.greatest("_a.j", "_b.j").alias("j"),
            (F.col("_a.v") * F.col("_b.v") * times).alias("_t"),
        )
        .groupBy(*keys, "i", "j")
        .agg(F.sum("_t").alias("v"))
    )


def _busy_matrices(packed: DataFrame, keys: Keys, most: int, long_cells: int) -> tuple[DataFrame | None, int]:
    """Keys of the matrices whose rows make more than ``most`` pairs, if any, and the pairs of all matrices.

    ``_long`` tells which of them hold rows of more than ``long_cells`` cells.
    """
    n = F.coalesce(F.size("_x"), F.lit(0)).cast("bigint")
    work = packed.groupBy(*keys).agg(F.sum((n * (n + 1) / 2).cast("bigint")).alias("_n"), F.max(n > long_cells).alias("_long"))
    busy = F.col("_n") > most
    found = work.groupBy(busy.alias("_busy"), *[F.when(busy, F.col(k)).alias(k) for k in keys]).agg(
        F.max("_long").alias("_long"), F.sum("_n").alias("_n")
    )
    counted = collect_pandas(found)
    named = counted[counted["_busy"]][["_busy", *keys, "_long"]]
    frame = frame_from_pandas(packed.sparkSession, named, found.drop("_n").schema) if len(named) else None
    return frame, int(counted["_n"].sum())


def _tiled(long_rows: DataFrame, keys: Keys, stripe, stripes: int) -> DataFrame:
    """Long rows cut into stripes of columns, one record for each two stripes that meet."""
    cut = F.transform(F.sequence(F.lit(0), F.lit(stripes - 1)), lambda s: F.filter("_x", lambda c: stripe(c["j"]) == s))
    left = long_rows.select(*keys, cut.alias("_cut")).select(*keys, "_cut", F.posexplode("_cut").alias("_p", "_l"))
    met = left.where(F.size("_l") > 0).select(*keys, "_p", "_l", F.posexplode("_cut").alias("_q", "_r"))
    return met.where((F.col("_p") <= F.col("_q")) & (F.size("_r") > 0)).select(
        *keys, "_p", "_q", F.col("_l").alias("_x"), F.when(F.col("_p") < F.col("_q"), F.col("_r")).alias("_y")
    )


def gram_upper(
    rows: DataFrame,
    by: Keys = (),
    indices: str = "indices",
    vals: str = "vals",
    row_id: str | None = None,
    long_row: int = 1024,
    salts: int = 16,
) -> DataFrame:
    """The cells of ``Xᵀ X`` with ``i <= j`` from packed rows, as the sum of the rows' outer products.

    Each row emits its own pairs and the aggregate combines them map-side, so no join is
    needed. That suits narrow data. When ``row_id`` names a row key, rows can be
    long and most cells of the result come from one row, so rows travel instead of pairs:

    * a matrix with no more pairs than one row of ``long_row`` cells is summed in one task;
    * a larger one of short rows only, whose pairs repeat, is summed by cell;
    * of one with long rows too, the columns are dealt over ``salts`` stripes and each two
      stripes are summed in one task. Long rows are cut accordingly; short rows are summed
      first and add their cells.

    The sizes are counted at once, in one pass over the rows.
    """
    keys = list(by) or ["_all"]
    keyed = rows if by else rows.withColumn("_all", F.lit(0))
    x = F.arrays_zip(F.col(indices).cast("array<bigint>").alias("j"), F.col(vals).cast("array<double>").alias("v"))
    packed = keyed.select(*keys, x.alias("_x"))
    whole = F.lit(None).cast(packed.schema["_x"].dataType).alias("_y")
    if row_id is None:
        return _pair_sums(packed.select(*keys, "_x", whole), keys).select(*by, "i", "j", "v")
    busy, n_pairs = _busy_matrices(packed, keys, long_row * (long_row + 1) // 2, 8 * int(salts))
    slots = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(n_pairs // PAIRS_PER_TASK, min(slots, n_pairs >> 16)) + 1
    corner = [F.lit(0).alias("_p"), F.lit(0).alias("_q")]
    if busy is None:
        dealt = packed.select(*keys, "_x", whole).repartition(tasks, *keys)
        return _pair_sums(dealt, keys).select(*by, "i", "j", "v")
    else:
        def stripe(j):
            return F.pmod(F.xxhash64(j), F.lit(int(salts))).cast("int")

        def one(j: str, v) -> Column:
            return F.array(F.struct(F.col(j).alias("j"), v.alias("v")))

        tagged = packed.join(F.broadcast(busy), keys, "left")
        is_long = F.size("_x") > 8 * int(salts)
        alone = _pair_sums(tagged.where(F.col("_busy") & ~F.col("_long")).select(*keys, "_x", whole), keys)
        short = _pair_sums(tagged.where(F.col("_busy") & F.col("_long") & ~is_long).select(*keys, "_x", whole), keys)
        ends = stripe(F.col("i")), stripe(F.col("j"))
        blocks = (
            tagged.where(F.col("_busy").isNull()).select(*keys, *corner, "_x", whole)
            .unionByName(_tiled(tagged.where(F.col("_busy") & is_long), keys, stripe, int(salts)))
            .unionByName(short.select(
                *keys, F.least(*ends).alias("_p"), F.greatest(*ends).alias("_q"),
                one("i", F.col("v")).alias("_x"), one("j", F.lit(1.0)).alias("_y"),
            ))
        )
    dealt = blocks.repartition(tasks, *keys, "_p", "_q")
    return _pair_sums(dealt, [*keys, "_p", "_q"]).select(*by, "i", "j", "v").unionByName(alone.select(*by, "i", "j", "v"))


def gram_from_rows(rows: DataFrame, by: Keys = (), **options) -> DataFrame:
    """``Xᵀ X`` from packed rows: :func:`gram_upper` with its other triangle mirrored."""
    return mirror(gram_upper(rows, by, **options), by)


def gram_stats(upper: DataFrame, by: Keys = ()) -> DataFrame:
    """``nnz`` and ``frobenius`` norm of symmetric matrices given by their cells with ``i <= j``."""
    times = F.when(F.col("i") == F.col("j"), 1).otherwise(2)
    return upper.groupBy(*by).agg(
        F.sum(times).cast("bigint").alias("nnz"), F.sqrt(F.sum(times * F.col("v") * F.col("v"))).alias("frobenius")
    )


def pack_rows(m: DataFrame, by: Keys = (), key: str = "i", other: str = "j") -> DataFrame:
    """Group cells by ``key`` into ``indices``/``vals`` arrays ordered by ``other``.

    One group holds one row (or column) of one matrix, bounded by its width.
    """
    return m.groupBy(*by, key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(other).alias("k"), F.col("v").alias("v")))).alias("_p")
    ).select(*by, key, F.col("_p.k").alias("indices"), F.col("_p.v").alias("vals"))


def unpack_rows(rows: DataFrame, by: Keys = (), key: str = "i", other: str = "j") -> DataFrame:
    """Inverse of :func:`pack_rows`."""
    return rows.select(
        *by, key, F.inline(F.arrays_zip(F.col("indices").alias(other), F.col("vals").alias("v")))
    )

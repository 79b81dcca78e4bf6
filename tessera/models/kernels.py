"""Arrow batch kernels for the iterative solvers.

Solvers keep model-sized vectors on the driver and send them to the executors
as broadcast variables. Each pass over the packed rows (``key, label,
indices, vals``) runs one of these kernels per Arrow batch and emits partial
sums keyed by ``(key, j)``; Spark's partial and final aggregation combine them,
so only one vector per key ever returns to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import collect_pandas

# Element budget of one broadcast set of vectors (8 bytes each).
MAX_BROADCAST_ELEMENTS = 1 << 27


def row_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every cell of a batch of packed rows."""
    idx = batch.column("indices")
    vals = batch.column("vals")
    lengths = pc.fill_null(pc.list_value_length(idx), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cols = idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vals.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(batch.num_rows), lengths)
    return rows, cols, values


GRADIENT_SCHEMA = T.StructType(
    [T.StructField("key", T.LongType()), T.StructField("j", T.LongType()), T.StructField("g", T.DoubleType())]
)


def gradient_parts(broadcast_vectors, subtract_label: bool):
    """Kernel: per key, ``Σ_i x_i (x_i · z - y_i)`` (or ``Σ_i x_i (x_i · z)``).

    Emits ``(key, j, g)`` for touched features and ``(key, -1, count)``.
    """

    def run(batches):
        vectors = broadcast_vectors.value
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            rows, cols, values = row_cells(batch)
            out_k, out_j, out_g = [], [], []
            for key in np.unique(keys):
                z = vectors[int(key)]
                sel_rows = keys == key
                keep = sel_rows[rows]
                r, c, v = rows[keep], cols[keep], values[keep]
                margin = np.bincount(r, weights=v * z[c], minlength=batch.num_rows)
                resid = margin - labels if subtract_label else margin
                g = np.bincount(c, weights=v * resid[r], minlength=len(z))
                touched = np.unique(c)
                out_k.append(np.full(len(touched) + 1, key, dtype=np.int64))
                out_j.append(np.concatenate([touched, [-1]]).astype(np.int64))
                out_g.append(np.concatenate([g[touched], [float(sel_rows.sum())]]))
            if out_k:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_k)), pa.array(np.concatenate(out_j)), pa.array(np.concatenate(out_g))],
                    names=["key", "j", "g"],
                )

    return run


def logistic_parts(broadcast_vectors):
    """Kernel: per key, ``Σ_i x_i (σ(x_i · z) - c_i)`` with ``c_i = 1`` for positive labels.

    Emits ``(key, j, g)`` for touched features, ``(key, -1, count)`` and ``(key, -2, summed log-loss)``.
    """

    def run(batches):
        vectors = broadcast_vectors.value
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            positive = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64) > 0
            rows, cols, values = row_cells(batch)
            for key in np.unique(keys):
                z, own = vectors[int(key)], keys == key
                keep = own[rows]
                r, v = rows[keep], values[keep]
                touched, c = np.unique(cols[keep], return_inverse=True)
                margin = np.bincount(r, weights=v * z[touched][c], minlength=batch.num_rows)
                against = np.where(positive, -margin, margin)
                resid = np.where(positive, -1.0, 1.0) * np.exp(-np.logaddexp(0, -against))
                g = np.bincount(c, weights=v * resid[r], minlength=len(touched))
                j = np.concatenate([touched, [-1, -2]]).astype(np.int64)
                sums = np.concatenate([g, [float(own.sum()), np.logaddexp(0, against[own]).sum()]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(j), key, dtype=np.int64)), pa.array(j), pa.array(sums)], names=["key", "j", "g"]
                )

    return run


def _vector_groups(vectors: dict[int, np.ndarray]):
    """The vectors in groups that each fit the broadcast budget; a larger one stands alone."""
    group, size = {}, 0
    for key, z in vectors.items():
        if group and size + len(z) > MAX_BROADCAST_ELEMENTS:
            yield group
            group, size = {}, 0
        group[int(key)] = np.asarray(z, dtype=np.float64)
        size += len(z)
    if group:
        yield group


def _summed_pass(rows: DataFrame, vectors: dict[int, np.ndarray], kernel):
    """``{key: (dense sums per feature, {negative j: sum})}`` of a kernel over the rows of all keys."""
    out = {}
    for group in _vector_groups(vectors):
        bc = rows.sparkSession.sparkContext.broadcast(group)
        try:
            own = rows.where(F.col("key").isin(list(group))).select("key", "label", "indices", "vals")
            parts = own.mapInArrow(kernel(bc), GRADIENT_SCHEMA)
            summed = collect_pandas(parts.groupBy("key", "j").agg(F.sum("g").alias("g")))
        finally:
            bc.unpersist()
        for key, z in group.items():
            part = summed[summed["key"] == key]
            feat, rest = part[part["j"] >= 0], part[part["j"] < 0]
            g = np.zeros(len(z))
            g[feat["j"].to_numpy(dtype=np.int64)] = feat["g"].to_numpy()
            out[key] = g, dict(zip(rest["j"].tolist(), rest["g"].tolist(), strict=True))
    return out


def gradient_pass(rows: DataFrame, vectors: dict[int, np.ndarray], subtract_label: bool = True):
    """One pass over ``rows`` (``key, label, indices, vals``) for every key's vector.

    Returns ``{key: (g, count)}`` with dense ``g`` of the vector's length.
    """
    sums = _summed_pass(rows, vectors, lambda bc: gradient_parts(bc, subtract_label))
    return {key: (g, rest.get(-1, 0.0)) for key, (g, rest) in sums.items()}


def logistic_pass(rows: DataFrame, vectors: dict[int, np.ndarray]):
    """``{key: (gradient sum, count, summed log-loss)}`` of the logistic loss at every key's vector."""
    sums = _summed_pass(rows, vectors, logistic_parts)
    return {key: (g, rest.get(-1, 0.0), rest.get(-2, 0.0)) for key, (g, rest) in sums.items()}


INTERCEPT = -1  # the feature index under which a model's intercept travels


def margin_parts(broadcast_models):
    """Kernel: ``w·x + b`` of each row under the model named in its column ``_model``; 0 without a model."""

    def run(batches):
        models = broadcast_models.value
        for batch in batches:
            of = pc.fill_null(batch.column("_model"), -1).to_numpy(zero_copy_only=False)
            rows, cols, values = row_cells(batch)
            margin = np.zeros(batch.num_rows)
            for key in np.unique(of[of >= 0]).tolist():
                features, weights, intercept = models[key]
                cells = of[rows] == key
                r, c, v = rows[cells], cols[cells], values[cells]
                if len(features):
                    at = np.minimum(np.searchsorted(features, c), len(features) - 1)
                    v = np.where(features[at] == c, v * weights[at], 0.0)
                    margin += np.bincount(r, weights=v, minlength=batch.num_rows)
                margin[of == key] += intercept
            kept = [c for c in batch.schema.names if c not in ("_model", "indices", "vals")]
            yield batch.select(kept).append_column("margin", pa.array(margin))

    return run


def _model_arrays(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """Per model its features, ascending, their weights, and the intercept."""
    key, j, w = (table.column(c).to_numpy() for c in ("_model", "j", "w"))
    order = np.lexsort((j, key))
    key, j, w = key[order], j[order], w[order]
    out = {}
    for k in np.unique(key).tolist():
        own = slice(np.searchsorted(key, k), np.searchsorted(key, k, side="right"))
        features, weights = j[own], w[own]
        out[k] = features[features >= 0], weights[features >= 0], float(weights[features == INTERCEPT].sum())
    return out


def margins(rows: DataFrame, coefficients: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows with ``margin = w·x + b`` instead of ``indices, vals``.

    ``coefficients`` are ``by, j, w``, with the intercept at :data:`INTERCEPT`. Models
    are sent in groups within the broadcast budget; each group is one pass over its rows.
    """
    spark = rows.sparkSession
    sizes = coefficients.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).orderBy(*by).collect()
    named, group, room = [], 0, MAX_BROADCAST_ELEMENTS
    for number, row in enumerate(sizes):
        if row["n"] > room and room < MAX_BROADCAST_ELEMENTS:
            group, room = group + 1, MAX_BROADCAST_ELEMENTS
        room -= row["n"]
        named.append((*[row[c] for c in by], number, group))
    keys = T.StructType([coefficients.schema[c] for c in by]).add("_model", T.LongType()).add("_group", T.IntegerType())
    names = F.broadcast(spark.createDataFrame(named, keys))
    known = rows.join(names, list(by), "left").withColumn("_group", F.coalesce("_group", F.lit(0)))
    schema = T.StructType([f for f in rows.schema if f.name not in ("indices", "vals")]).add("margin", T.DoubleType())
    parts = []
    for number in range(group + 1):
        table = coefficients.join(names, list(by)).where(F.col("_group") == number).select("_model", "j", "w").toArrow()
        shared = spark.sparkContext.broadcast(_model_arrays(table))
        own = known.where(F.col("_group") == number).drop("_group")
        parts.append(own.select(*[f.name for f in schema if f.name != "margin"], "_model", "indices", "vals").mapInArrow(margin_parts(shared), schema))
    return reduce(DataFrame.union, parts)


SSE_SCHEMA = T.StructType(
    [T.StructField("key", T.LongType()), T.StructField("k", T.LongType()), T.StructField("sse", T.DoubleType())]
)


def sse_parts(broadcast_iterates):
    """Kernel: per key and iterate ``k``, ``Σ_i (x_i · w_k - y_i)²``."""

    def run(batches):
        iterates = broadcast_iterates.value
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            rows, cols, values = row_cells(batch)
            out_key, out_k, out_s = [], [], []
            for key in np.unique(keys):
                first, W = iterates[int(key)]
                sel = keys == key
                keep = sel[rows]
                r, c, v = rows[keep], cols[keep], values[keep]
                n = batch.num_rows
                # margins[k, row] = Σ_cells W[k, c] * v, one iterate row at a time
                sse = np.empty(W.shape[0])
                for k in range(W.shape[0]):
                    margin = np.bincount(r, weights=v * W[k, c], minlength=n)
                    resid = (margin - labels)[sel]
                    sse[k] = float(resid @ resid)
                out_key.append(np.full(W.shape[0], key, dtype=np.int64))
                out_k.append(np.arange(first, first + W.shape[0], dtype=np.int64))
                out_s.append(sse)
            if out_key:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_key)), pa.array(np.concatenate(out_k)), pa.array(np.concatenate(out_s))],
                    names=["key", "k", "sse"],
                )

    return run


def sse_pass(rows: DataFrame, iterates: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Squared residual sums of every iterate (rows of ``W``) of every key.

    Iterates are sent in chunks that fit the broadcast budget; each chunk is
    one pass over ``rows``.
    """
    sc = rows.sparkSession.sparkContext
    result = {int(k): np.zeros(W.shape[0]) for k, W in iterates.items()}
    width = max((W.shape[1] for W in iterates.values()), default=1) or 1
    per_chunk = max(1, MAX_BROADCAST_ELEMENTS // (width * max(1, len(iterates))))
    longest = max((W.shape[0] for W in iterates.values()), default=0)
    for first in range(0, longest, per_chunk):
        chunk = {
            int(k): (first, np.asarray(W[first : first + per_chunk], dtype=np.float64))
            for k, W in iterates.items()
            if W.shape[0] > first
        }
        bc = sc.broadcast(chunk)
        try:
            sums = collect_pandas(
                rows.select("key", "label", "indices", "vals")
                .mapInArrow(sse_parts(bc), SSE_SCHEMA)
                .groupBy("key", "k")
                .agg(F.sum("sse").alias("sse"))
            )
        finally:
            bc.unpersist()
        for r in sums.itertuples():
            result[int(r.key)][int(r.k)] = r.sse
    return result

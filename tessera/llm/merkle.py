"""A Merkle manifest of a dataset, with a witness for every row.

Rows are leaves, in order within their group; every eight consecutive nodes are
hashed into one until a single node, the group's root, remains, and the groups' roots
form the top of the tree in the same way. A row's witness holds its siblings on each
level, so anyone with the root can check the row alone.

Leaves are appended to a tree one by one. Each complete run of eight siblings becomes
a node, and that extends the witnesses of all leaves below it. Tasks grow aligned
blocks of 4096 leaves this way; their roots are appended to further blocks, and so on.
On the way back each block passes the rest of its witness down, so no task holds more
than one block, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored

ARITY = 8
LEVELS = 4  # of a block
ROWS_PER_PART = 1 << 17

WITNESS = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value; a null is a hyphen."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and the siblings of its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(witness: Column) -> Column:
    """Digest of all siblings, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class Tree:
    """Open subtrees, their leaves and what is known of the leaves' witnesses."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, list[int]]]] = [[]]  # by level: nodes without a complete run, and their leaves
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._put(0, digest, [len(self.witnesses) - 1])

    def _put(self, level: int, digest: str, leaves: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == ARITY:
            self._join(level)

    def _join(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for k, (_, leaves) in enumerate(run):
            step = "".join(digests[:k]), "".join(digests[k + 1 :])
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        self._put(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), [leaf for _, leaves in run for leaf in leaves])

    def close(self, levels: int | None) -> str:
        """Hash what is left over, up to ``levels`` or, without that, until one node remains; return that node."""
        level = 0
        while level < levels if levels is not None else len(self.open[level]) > 1 or any(self.open[level + 1 :]):
            if self.open[level]:
                self._join(level)
            level += 1
        return self.open[level][0][0]


def _grow(table: pa.Table, levels: int) -> tuple[pa.Table, Tree, str]:
    """The tree of one block: of a group with further blocks it has all levels, else as many as it needs."""
    table = table.sort_by("place")
    tree = Tree()
    for digest in table.column("digest").to_pylist():
        tree.append(digest)
    return table, tree, tree.close(levels if table.column("nodes")[0].as_py() > ARITY**levels else None)


def _block_root(levels: int) -> Callable[[pa.Table], pa.Table]:
    """The root of one block as a node of the next level."""

    def run(table: pa.Table) -> pa.Table:
        table, _, root = _grow(table, levels)
        place, nodes = table.column("place")[0].as_py(), table.column("nodes")[0].as_py()
        return pa.table({
            "family": table.column("family")[:1], "place": [place // ARITY**levels], "nodes": [-(-nodes // ARITY**levels)], "digest": [root],
        })

    return run


def _attach(names: list[str], levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Witnesses of one block's leaves: their own part, then that of the block."""

    def run(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves, tree, _ = _grow(leaves, levels)
        above = [(step["left"], step["right"]) for step in block.column("witness")[0].as_py()]
        steps = [[{"left": left, "right": right} for left, right in own + above] for own in tree.witnesses]
        out = leaves.select(names).append_column("roots", pa.array([block.column("roots")[0].as_py()] * len(steps), pa.list_(pa.string())))
        return out.append_column("witness", pa.array(steps, _STEPS))

    return run


_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_NODES = "family string, place long, nodes long, digest string"


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0 within the family, in order) and ``nodes`` (the family's size).

    Ranges of the sorted rows are numbered on their own and then moved on by the
    sizes of the ranges before them.
    """
    parts = max(1, -(-rows.count() // ROWS_PER_PART))
    laid = stored(
        rows.repartitionByRange(parts, "family", *order).sortWithinPartitions("family", *order)
        .withColumn("nth", F.monotonically_increasing_id()).withColumn("part", F.shiftrightunsigned("nth", 33)),
        "ordered-rows",
    )
    ranges = (
        laid.groupBy("family", "part").agg(F.min("nth").alias("first"), F.count("*").alias("n"))
        .selectExpr(
            "family", "part", "sum(n) over (partition by family order by part) - n - first as shift",
            "sum(n) over (partition by family) as nodes",
        )
    )
    return laid.join(ranges, ["family", "part"]).select(*rows.columns, (F.col("nth") + F.col("shift")).alias("place"), "nodes")


def _witnessed(leaves: DataFrame, levels: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``witness`` and ``roots`` to leaves with ``family, place, nodes, digest``.

    ``top`` turns the families' root nodes into rows ``family, roots, witness``: the
    roots from the family's own one upwards, and the witness of the first of them.
    """
    block = (F.col("place") / ARITY**levels).cast("long").alias("block")
    tree = [leaves]
    while len(tree) == 1 or not tree[-1].where("place > 0").isEmpty():
        nodes = tree[-1].select("family", "place", "nodes", "digest")
        tree.append(stored(nodes.groupBy("family", block).applyInArrow(_block_root(levels), _NODES), "block-roots"))
    above = top(tree.pop()).withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(tree):
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        above = (
            nodes.groupBy("family", block)
            .cogroup(above.select("family", F.col("place").alias("block"), "roots", "witness").groupBy("family", "block"))
            .applyInArrow(_attach(nodes.columns, levels), f"{kinds}, roots array<string>, witness {WITNESS}")
        )
    return above


def _whole(last: DataFrame) -> DataFrame:
    """The one node at the very top."""
    return last.select("family", F.array("digest").alias("roots"), F.array().cast(WITNESS).alias("witness"))


def _over_families(levels: int) -> Callable[[DataFrame], DataFrame]:
    """The tree over all families' roots."""

    def run(roots: DataFrame) -> DataFrame:
        named = roots.select(F.lit("").alias("family"), F.col("family").alias("name"), "digest")
        found = _witnessed(_numbered(named, ["name"]), levels, _whole)
        return stored(found.select(F.col("name").alias("family"), F.concat(F.array("digest"), "roots").alias("roots"), "witness"), "roots")

    return run


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, levels: int = LEVELS) -> DataFrame:
    """All rows with ``leaf, subroot, root`` and ``witness``.

    ``leaf`` is a row's digest. Each value of ``group`` has a tree of its own, whose
    leaves ascend by ``order``, nulls first, and rows with equal ``order`` by digest; in
    the tree above them the null group comes first and the others follow bytewise. A
    lone row is its group's root, and a lone group's root is the dataset's. An empty
    table gives an empty one. Rows travel with all their columns, so drop long ones
    first, once ``leaf`` is a column; columns named like the new ones are replaced.
    ``levels`` sets how many rows a task holds at a time, not the result.
    """
    names = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "witness")]
    # no name is shorter than that of the null group
    family = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(
        rows.select(F.struct(*names).alias("payload"), leaf.alias("digest"), family.alias("family"), F.col(order).alias("at"))
        .withColumn("copy", F.monotonically_increasing_id()),  # equal rows may fill more than one range
        "leaves",
    )
    found = _witnessed(_numbered(leaves, ["at", "digest", "copy"]).drop("at", "copy"), levels, _over_families(levels))
    return found.select(
        "payload.*", F.col("digest").alias("leaf"), F.get("roots", F.lit(0)).alias("subroot"), F.get("roots", F.lit(1)).alias("root"), "witness"
    )

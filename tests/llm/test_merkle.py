"""Manifests against a tree that is hashed level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over some nodes, and each node's siblings by level: those on its left and right."""
    proofs = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, i in enumerate(at):
            proofs[leaf].append(("".join(runs[i // 8][: i % 8]), "".join(runs[i // 8][i % 8 + 1 :])))
        nodes, at = [digest(*run) for run in runs], [i // 8 for i in at]
    return nodes[0], proofs


def written(*values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


@pytest.mark.parametrize("levels", [1, 4])  # one level: trees of many blocks, and blocks of blocks
def test_witnesses_equal_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "ROWS_PER_PART", 50)
    sizes = {None: 3, "": 1, "a": 64, "b": 65, "de": 8, "é": 9, "z": 200}
    rows = [(1000 * g + i, lang, f"Text {i % 90} é") for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(2005, "a", None), (2005, "a", "x"), (2005, "a", "x"), (None, "a", ""), (None, None, "no id")]
    rows += [(7, f"only {k}", "one") for k in range(12)]
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    expected, subroots, proofs = [], [], {}
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        own = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, digest(written(*r))))
        root, proofs[lang] = climb([digest(written(*r)) for r in own])
        groups[lang] = own
        subroots.append(root)
    root, tops = climb(subroots)
    for lang, subroot, top in zip(order, subroots, tops, strict=True):
        for row, proof in zip(groups[lang], proofs[lang], strict=True):
            expected.append((str(row), digest(written(*row)), subroot, root, [*proof, *top]))
    table = spark.createDataFrame(rows, "root long, family string, place string").repartition(4)
    leaf = merkle.leaf_digest(F.col("root"), F.col("family"), F.col("place"))
    named = table.select(F.col("root").alias("id"), "family", "place", leaf.alias("digest"))
    found = merkle.manifest(named, F.col("digest"), "family", "id", levels).withColumns({
        "folded": merkle.folded(F.col("leaf"), F.col("witness")), "proof": merkle.siblings_digest(F.col("witness")),
        "other": merkle.folded(F.sha2(F.lit("other"), 256), F.col("witness")),
    }).collect()
    got = [(str((r.id, r.family, r.place)), r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in found]
    assert sorted(got) == sorted(expected)
    assert all(r.folded == r.root != r.other and r.proof == digest(*[x for s in r.witness for x in s]) for r in found)


def test_lone_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None)], "id long, lang string")
    (row,) = merkle.manifest(one, F.sha2(F.lit("x"), 256), "lang", "id").collect()
    assert (row.leaf, row.subroot, row.root, row.witness) == (digest("x"), digest("x"), digest("x"), [])
    assert merkle.manifest(one.where("id > 1"), F.sha2(F.lit("x"), 256), "lang", "id").collect() == []

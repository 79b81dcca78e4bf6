"""The corpus pipeline stage by stage, on a small corpus with odd rows."""

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n, kinds=400):
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, kinds, n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    good = [" ".join(words(i, 80)) for i in range(60)]
    item = " ".join(words(900, 40))
    texts = {i: t for i, t in enumerate(good)}
    texts |= {100 + i: "spam " * (20 + i) for i in range(30)}  # poor documents
    # The credential below is made up for this test.
    texts |= {200: good[3], 201: good[4] + " more", 202: f"{good[5]} {item}", 203: good[6][:200] + " password=hunter2hunter2 end", 204: None, 205: ""}
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in texts.items()]
    rows += [rows[7], (None, " ".join(words(950, 90)), None, None, 300)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(str(root / "documents.parquet"))
    labels = [(i, int(i < 100)) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(root / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def test_every_stage_works_on_what_its_predecessor_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    assert set(range(60)) | {200, 201, 202, 203, None} <= set(ids["quality"]) and not set(range(100, 130)) & set(ids["quality"])
    assert not {200, 201} & set(ids["near duplicates"]) and ids["near duplicates"].count(7) == 1 and None in ids["near duplicates"]
    assert set(ids["near duplicates"]) - set(ids["decontamination"]) == {202}
    assert sorted(map(str, ids["secrets"])) == sorted(map(str, ids["decontamination"]))
    changed = {r.doc_id: r for r in kept["secrets"]}[203]
    assert changed.text.endswith(" [SECRET] end") and changed.n_chars == len(changed.text)
    assert set(ids["packing"]) == set(ids["secrets"])
    assert sorted(map(str, {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()})) == sorted(map(str, set(ids["packing"])))


def test_empty_tables_pass_through(spark, tmp_path):
    for name, schema in (("documents", DOCS), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Dataset jobs against plain pandas computations over the brute-force reader."""

import os

import numpy as np
import pandas as pd
import pytest

from tessera.functions.hashing import keyed_uniform_py as u
from tessera.plans import datasets
from tests import libsvm_brute
from tests.helpers import assert_frames_match


@pytest.fixture(scope="module")
def ref(sf001):
    lines = pd.read_parquet(os.path.join(sf001, "svm_lines.parquet"))
    catalog = pd.read_parquet(os.path.join(sf001, "datasets.parquet"))
    cells, labels, bad, files = libsvm_brute.read(lines, catalog)
    observed = cells.groupby("dataset").j.max() + 1
    width = {
        r.dataset: int(r.n_features) if pd.notna(r.n_features) else int(observed.get(r.dataset, 0))
        for r in catalog.itertuples()
    }
    return {"lines": lines, "catalog": catalog, "cells": cells, "labels": labels, "bad": bad, "files": files, "width": width}


def _gram(cells, by):
    m = cells.merge(cells, on=[*by, "i"], suffixes=("_a", "_b"))
    m["v"] = m.v_a * m.v_b
    return m.groupby([*by, "j_a", "j_b"], as_index=False).v.sum().rename(columns={"j_a": "i", "j_b": "j"})


def test_dataset_profile(spark, sf001, ref):
    got = datasets.dataset_profile(spark, sf001).toPandas()
    cat, cells, labels, bad = ref["catalog"], ref["cells"], ref["labels"], ref["bad"]
    rows = []
    for r in cat.itertuples():
        c, lab, b = cells[cells.dataset == r.dataset], labels[labels.dataset == r.dataset], bad[bad.dataset == r.dataset]
        rows.append(
            (r.dataset, len(lab), len(b), len(c), int(c.j.max() + 1) if len(c) else 0,
             None if pd.isna(r.n_features) else int(r.n_features),
             lab.label.min() if len(lab) else None, lab.label.max() if len(lab) else None)
        )
    want = pd.DataFrame(rows, columns=got.columns)
    got["declared_features"] = got.declared_features.astype("object")
    want["declared_features"] = want.declared_features.astype("object")
    assert_frames_match(got, want, ["dataset"])


def test_catalog_reconcile(spark, sf001, ref):
    got = datasets.catalog_reconcile(spark, sf001).toPandas()
    names = set(ref["catalog"].dataset) | set(ref["lines"].dataset)
    files = ref["lines"].groupby("dataset").path.nunique()
    n = ref["labels"].groupby("dataset").size()
    want = pd.DataFrame(
        [(d, d in set(ref["catalog"].dataset), int(files.get(d, 0)), int(n.get(d, 0))) for d in names],
        columns=["dataset", "in_catalog", "n_files", "n_rows"],
    )
    assert_frames_match(got, want, ["dataset"])


def test_gram_cols_and_partition_gram(spark, sf001, ref):
    got = datasets.gram_cols(spark, sf001).toPandas()
    want = _gram(ref["cells"], ["dataset"])
    assert_frames_match(got, want, ["dataset", "i", "j"])
    parts = datasets.partition_gram(spark, sf001).toPandas()
    summed = parts.groupby(["dataset", "i", "j"], as_index=False).v.sum()
    assert_frames_match(summed, want, ["dataset", "i", "j"], rel=1e-9, abs_tol=1e-8)


def test_matvec_xty_and_feature_stats(spark, sf001, ref):
    cells = ref["cells"].merge(ref["labels"], on=["dataset", "i"])
    cells["xy"] = cells.v * cells.label
    want = cells.groupby(["dataset", "j"], as_index=False).xy.sum().rename(columns={"xy": "v"})
    assert_frames_match(datasets.matvec_xty(spark, sf001).toPandas(), want, ["dataset", "j"])
    c = ref["cells"].assign(sq=ref["cells"].v ** 2)
    stats = c.groupby(["dataset", "j"]).agg(
        nnz=("v", "size"), sum_v=("v", "sum"), sum_sq=("sq", "sum"), min_v=("v", "min"), max_v=("v", "max")
    ).reset_index()
    assert_frames_match(datasets.feature_stats(spark, sf001).toPandas(), stats, ["dataset", "j"])


def test_safe_step_size(spark, sf001, ref):
    sq = ref["cells"].assign(sq=ref["cells"].v ** 2).groupby(["dataset", "i"]).sq.sum()
    labels = ref["labels"].set_index(["dataset", "i"])
    norms = labels.join(sq, how="left").sq.fillna(0.0).groupby("dataset").max()
    want = pd.DataFrame({"dataset": norms.index, "max_sq_norm": norms.values})
    want["eta"] = [1 / x if x > 0 else None for x in want.max_sq_norm]
    assert_frames_match(datasets.safe_step_size(spark, sf001).toPandas(), want, ["dataset"])


def test_partition_counts_and_skew(spark, sf001, ref):
    got = datasets.partition_counts(spark, sf001).toPandas()
    files = ref["files"]
    good = files.n_data_lines - files.n_bad
    want = pd.DataFrame({"dataset": files.dataset, "path": files.path, "n": good.astype("int64")})
    assert_frames_match(got, want, ["path"])
    skew = datasets.partition_skew(spark, sf001).toPandas()
    g = want.groupby("dataset").n
    want_skew = pd.DataFrame(
        {"dataset": g.min().index, "min_n": g.min().values, "max_n": g.max().values,
         "avg_n": g.mean().values, "n_parts": g.size().values}
    )
    assert_frames_match(skew, want_skew, ["dataset"])


def test_sampling_jobs(spark, sf001, ref):
    labels = ref["labels"]
    uu = {i: u(1, 0, i) for i in labels.i.unique()}
    want = labels[labels.i.map(uu) < 0.2][["dataset", "i"]]
    got = datasets.sample_rows(spark, sf001).toPandas()[["dataset", "i"]]
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, want.values))

    split = datasets.split_rows(spark, sf001).toPandas()
    exp = labels.assign(split=[0 if u(11, 0, i) < 0.6 else 1 for i in labels.i])
    assert_frames_match(split, exp, ["dataset", "i"])

    take = datasets.take_sample(spark, sf001).toPandas()
    lab = labels.assign(u=labels.i.map(uu)).sort_values(["dataset", "u", "i"])
    exp_take = lab.groupby("dataset").head(3)[["dataset", "i", "label"]]
    assert_frames_match(take, exp_take, ["dataset", "i"])

    rep = datasets.take_sample_replace(spark, sf001).toPandas()
    rows = []
    for ds, g in labels.sort_values("i").groupby("dataset"):
        for draw in range(3):
            pos = int(np.floor(u(1, 0, draw) * len(g)))
            r = g.iloc[pos]
            rows.append((ds, draw, int(r.i), float(r.label)))
    assert_frames_match(rep, pd.DataFrame(rows, columns=["dataset", "draw", "i", "label"]), ["dataset", "draw"])


def test_sample_per_partition(spark, sf001, ref):
    ing = datasets.ingested(spark, sf001)
    good = ing.good_rows().select("dataset", "path", "i").toPandas()
    good["u"] = [u(1, 0, i) for i in good.i]
    want = good.sort_values(["path", "u", "i"]).groupby("path").head(3)[["dataset", "path", "i"]]
    got = datasets.sample_per_partition(spark, sf001).toPandas()
    assert_frames_match(got, want, ["dataset", "i"])


def test_sample_schedule_is_stepwise_hash(spark, sf001, ref):
    got = datasets.sample_schedule(spark, sf001).toPandas()
    labels = ref["labels"]
    small = labels[labels.dataset == "fraud_counts_v7"]
    want = [(i, k) for i in small.i for k in range(1, 101) if u(1, k, i) < 0.2]
    mine = got[got.dataset == "fraud_counts_v7"]
    assert sorted(zip(mine.i, mine.step)) == sorted(want)
    assert (mine["round"] == (mine.step - 1) // 5).all()


def test_sampled_matvec(spark, sf001, ref):
    got = datasets.sampled_matvec(spark, sf001).toPandas()
    ds = "fraud_counts_v7"
    c = ref["cells"][ref["cells"].dataset == ds]
    lab = ref["labels"][ref["labels"].dataset == ds].set_index("i").label
    rows = {}
    for k in range(1, 101):
        ys = {i: y for i, y in lab.items() if u(1, k, i) < 0.2}
        for r in c.itertuples():
            if r.j in ys and u(1, k, r.i, r.j) < 0.2:
                rows[(k, r.i)] = rows.get((k, r.i), 0.0) + r.v * ys[r.j]
    want = pd.DataFrame([(ds, (k - 1) // 5, k, i, v) for (k, i), v in rows.items()], columns=got.columns)
    assert_frames_match(got[got.dataset == ds], want, ["dataset", "step", "i"])


def _parse_tokens(line):
    out = {}
    for t in line.split(" ") if line else []:
        a, b = t.split(":")
        out[int(a)] = float(b)
    return out


def test_normalized_text_round_trip(spark, sf001, ref):
    got = datasets.normalize_libsvm_text(spark, sf001).toPandas()
    base = dict(zip(ref["catalog"].dataset, ref["catalog"].index_base))
    cells = ref["cells"].groupby(["dataset", "i"])
    labels = ref["labels"].set_index(["dataset", "i"]).label
    assert len(got) == len(labels)
    for r in got.itertuples():
        toks = r.line.split(" ")
        assert "  " not in r.line and not r.line.endswith(" ")
        assert float(toks[0]) == labels[(r.dataset, r.i)]
        parsed = {j - base[r.dataset]: v for j, v in _parse_tokens(" ".join(toks[1:])).items()}
        want = {} if (r.dataset, r.i) not in cells.groups else dict(zip(cells.get_group((r.dataset, r.i)).j, cells.get_group((r.dataset, r.i)).v))
        assert parsed == want


def test_write_sparse_text_and_dense_rows(spark, sf001, ref):
    got = datasets.write_sparse_text(spark, sf001).toPandas()
    cells = ref["cells"]
    data_lines = ref["labels"].groupby("dataset").size() + ref["bad"].groupby("dataset").size().reindex(
        ref["labels"].dataset.unique(), fill_value=0
    )
    for ds, g in got.groupby("dataset"):
        assert sorted(g.i) == list(range(int(data_lines[ds])))
    by_row = {k: dict(zip(g.j, g.v)) for k, g in cells.groupby(["dataset", "i"])}
    for r in got.itertuples():
        assert _parse_tokens(r.line) == by_row.get((r.dataset, r.i), {})
    dense = datasets.to_dense_rows(spark, sf001).toPandas()
    for r in dense.itertuples():
        d = ref["width"][r.dataset]
        assert 1 <= d <= 4096 and len(r.vals) == d
        row = by_row.get((r.dataset, r.i), {})
        nz = {k: v for k, v in enumerate(r.vals) if v != 0}
        assert nz == {k: v for k, v in row.items() if v != 0}


def test_gram_cols_to_text(spark, sf001, ref):
    got = datasets.gram_cols_to_text(spark, sf001)
    small = got.where("dataset IN ('fraud_counts_v7', 'news_pixels_v8', 'legacy_clicks_v0')").toPandas()
    gram = _gram(ref["cells"], ["dataset"])
    for ds in ["fraud_counts_v7", "news_pixels_v8", "legacy_clicks_v0"]:
        mine = small[small.dataset == ds]
        assert sorted(mine.r) == list(range(ref["width"][ds]))
        g = gram[gram.dataset == ds]
        for r in mine.itertuples():
            want = dict(zip(g[g.i == r.r].j, g[g.i == r.r].v))
            parsed = _parse_tokens(r.line)
            assert parsed.keys() == want.keys()
            assert all(abs(parsed[k] - want[k]) <= 1e-9 * max(1, abs(want[k])) for k in want)


def test_to_sparse_cols_and_append_bias(spark, sf001, ref):
    cols = datasets.to_sparse_cols(spark, sf001).toPandas()
    back = cols.explode(["indices", "vals"]).rename(columns={"indices": "i", "vals": "v"})
    back = back.astype({"i": "int64", "v": "float64"})[["dataset", "i", "j", "v"]]
    assert_frames_match(back, ref["cells"], ["dataset", "i", "j"])
    assert all(list(x) == sorted(x) for x in cols.indices)
    biased = datasets.append_bias(spark, sf001).toPandas()
    for r in biased.head(500).itertuples():
        d = ref["width"][r.dataset]
        assert r.indices[-1] == d and r.vals[-1] == 1.0 and r.size == d + 1


def test_export_train_test(spark, sf001, ref):
    got = datasets.export_train_test_libsvm(spark, sf001).toPandas()
    labels = ref["labels"]
    assert len(got) == len(labels)
    assert all(got.split == [0 if u(11, 0, i) < 0.6 else 1 for i in got.i])


def test_rows_to_entries_round_trip(spark, sf001, ref):
    assert_frames_match(datasets.rows_to_entries(spark, sf001).toPandas(), ref["cells"], ["dataset", "i", "j"])

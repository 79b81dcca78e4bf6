"""A line-by-line Python reading of LibSVM line tables, used to check the Spark
ingest. It follows the rules directly and makes no attempt at speed."""

from __future__ import annotations

import math
import re

import pandas as pd

DEC = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")
IDX = re.compile(r"[+-]?[0-9]+\Z")


def _finite_decimal(text: str):
    if not DEC.match(text):
        return None
    x = float(text)
    return x if math.isfinite(x) else None


def read(lines: pd.DataFrame, catalog: pd.DataFrame, per_file: bool = False):
    """Returns (cells, labels, bad, files) as pandas frames; with ``per_file``
    also the cells numbered by line within their file."""
    cat = {r.dataset: r for r in catalog.itertuples()}
    latest = lines.groupby("path").file_mtime.max()
    cur = lines[lines.file_mtime == lines.path.map(latest)]
    cur = cur.drop_duplicates(["path", "file_mtime", "byte_offset"])
    cur = cur.sort_values(["dataset", "path", "byte_offset"])
    cells, labels, bad, files, file_cells = [], [], [], {}, []
    counters: dict[str, int] = {}
    file_counters: dict[str, int] = {}
    for r in cur.itertuples():
        f = files.setdefault(r.path, [r.dataset, r.path, r.file_mtime, 0, 0, 0])
        f[3] += 1
        text = r.line
        if text.endswith("\r"):
            text = text[:-1]
        if text.startswith("\ufeff"):
            text = text[1:]
        toks = [t for t in re.split(r"[ \t]+", text) if t != ""]
        if not toks or toks[0].startswith("#"):
            continue
        f[4] += 1
        line_no = file_counters.get(r.path, 0)
        file_counters[r.path] = line_no + 1
        c = cat.get(r.dataset)
        base = int(c.index_base) if c is not None else 1
        nf = None if c is None or pd.isna(c.n_features) else int(c.n_features)
        label = _finite_decimal(toks[0])
        reason = None
        pairs = []
        if label is None:
            reason = "bad_label"
        else:
            for t in toks[1:]:
                parts = t.split(":")
                if len(parts) != 2 or not IDX.match(parts[0]) or _finite_decimal(parts[1]) is None:
                    reason = "bad_token"
                    break
                pairs.append((int(parts[0]) - base, float(parts[1])))
            if reason is None and any(j < 0 or (nf is not None and j >= nf) for j, _ in pairs):
                reason = "index_out_of_range"
        if reason is not None:
            f[5] += 1
        if c is None:
            continue
        i = counters.get(r.dataset, 0)
        counters[r.dataset] = i + 1
        if reason is not None:
            bad.append((r.dataset, r.path, r.byte_offset, i, reason))
            continue
        labels.append((r.dataset, i, label))
        summed: dict[int, float] = {}
        for j, v in pairs:
            summed[j] = summed.get(j, 0.0) + v
        for j, v in summed.items():
            cells.append((r.dataset, i, j, v))
            file_cells.append((r.dataset, r.path, line_no, j, v))
    versions = lines.groupby("path").file_mtime.nunique()
    files_df = pd.DataFrame(
        [(d, p, m, int(versions[p]), n, nd, nb) for d, p, m, n, nd, nb in files.values()],
        columns=["dataset", "path", "file_mtime", "n_versions", "n_lines", "n_data_lines", "n_bad"],
    )
    if per_file:
        return pd.DataFrame(file_cells, columns=["dataset", "path", "line_no", "j", "v"])
    return (
        pd.DataFrame(cells, columns=["dataset", "i", "j", "v"]),
        pd.DataFrame(labels, columns=["dataset", "i", "label"]),
        pd.DataFrame(bad, columns=["dataset", "path", "byte_offset", "i", "reason"]),
        files_df,
    )

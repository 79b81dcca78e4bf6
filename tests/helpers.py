"""Comparison helpers for query results."""

import math

import pandas as pd


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9):
    """Same key set; numeric columns equal within tolerance, others exactly."""
    keys = list(keys)
    assert list(sorted(got.columns)) == list(sorted(want.columns)), (got.columns, want.columns)
    assert not got.duplicated(keys).any(), "duplicate keys in result"
    assert len(got) == len(want), (len(got), len(want))
    m = got.merge(want, on=keys, how="outer", indicator=True, suffixes=("_got", "_want"))
    missing = m[m["_merge"] != "both"]
    assert missing.empty, missing.head(10)
    for c in got.columns:
        if c in keys:
            continue
        a, b = m[f"{c}_got"], m[f"{c}_want"]
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if (x is None or (isinstance(x, float) and math.isnan(x))) and (
                    y is None or (isinstance(y, float) and math.isnan(y))
                ):
                    continue
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, x, y)
            else:
                assert x == y or (pd.isna(x) and pd.isna(y)), (c, x, y)

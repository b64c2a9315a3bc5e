"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.ndarray):
        return tuple(_cell(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_cell(x) for x in v)
    return v


def _rows(df: pd.DataFrame, cols):
    return [tuple(_cell(v) for v in row) for row in df[list(cols)].itertuples(index=False, name=None)]


def _sort_key(row, float_pos):
    out = []
    for i, v in enumerate(row):
        if i in float_pos and v is not None:
            v = round(v, 6)
        out.append((v is None, repr(type(v)), v if v is not None else 0))
    return out


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same multiset of rows, comparing floats with a tolerance."""
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    float_pos = {
        i for i, c in enumerate(cols)
        if any(isinstance(r[i], float) for r in g[:50] + e[:50])
    }
    g.sort(key=lambda r: _sort_key(r, float_pos))
    e.sort(key=lambda r: _sort_key(r, float_pos))
    for rg, re_ in zip(g, e):
        for i, (a, b) in enumerate(zip(rg, re_)):
            if i in float_pos and a is not None and b is not None:
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (cols[i], rg, re_)
            else:
                assert a == b, (cols[i], rg, re_)


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas without Arrow type surprises."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)

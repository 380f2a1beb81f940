"""Row-set comparison of a Spark result with an expected result, floats within tolerance."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object)
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v if isinstance(v, str) else f"{float(v):.6e}"
                                           if isinstance(v, float) else v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert both frames hold the same rows (order ignored), matched on ``key``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    columns = list(actual.columns)
    order = [columns.index(k) for k in key] if key else list(range(len(columns)))
    a_rows = sorted(_rows(actual, columns), key=lambda r: _sort_key([r[i] for i in order]))
    e_rows = sorted(_rows(expected, columns), key=lambda r: _sort_key([r[i] for i in order]))
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
    for a, e in zip(a_rows, e_rows):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, e)), f"row differs:\n  spark {a}\n  duck  {e}"

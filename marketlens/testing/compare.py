"""Order-insensitive comparison of two result tables.

Rows are matched as multisets after sorting on every column; floating-point
values are compared with a relative tolerance, everything else exactly.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _normal(value):
    """Plain Python value: NaN and NaT become None, numpy scalars unwrap."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        else:
            key.append((1, str(v)))
    return tuple(key)


def _rows(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_normal(v) for v in row) for row in frame.itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                   abs_tol: float = 1e-9) -> list[str]:
    """Differences between two tables as readable lines (empty when equal)."""
    if list(actual.columns) != list(expected.columns):
        return [f"columns {list(actual.columns)} != {list(expected.columns)}"]
    problems = []
    if len(actual) != len(expected):
        problems.append(f"rows {len(actual)} != {len(expected)}")
    columns = list(actual.columns)
    for i, (a, b) in enumerate(zip(_rows(actual), _rows(expected))):
        bad = [columns[j] for j in range(len(columns)) if not _close(a[j], b[j], rel, abs_tol)]
        if bad:
            problems.append(f"row {i}: {bad}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems

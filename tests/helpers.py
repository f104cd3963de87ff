"""Comparison helpers for query results."""

from __future__ import annotations

import math


def rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples (order-free comparison)."""
    return sorted((tuple(r) for r in df.collect()), key=_row_key)


def _cell_key(v):
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    return (0, v)


def _row_key(row):
    return tuple(_cell_key(v) for v in row)


def _cell_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b and (a is None) == (b is None)


def assert_same_rows(actual_df, expected_rows: list[tuple], expected_columns: list[str]) -> None:
    """A Spark DataFrame equals the expected rows as a multiset; NaN equals NaN."""
    assert actual_df.columns == expected_columns
    a = sorted((tuple(r) for r in actual_df.collect()), key=_row_key)
    b = sorted((tuple(r) for r in expected_rows), key=_row_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        assert all(_cell_equal(x, y) for x, y in zip(ra, rb)), (ra, rb)

"""Multiset comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, f"{value:.6e}")
    if isinstance(value, (bytes, bytearray)):
        return (2, bytes(value).hex())
    if isinstance(value, dt.datetime):
        return (3, value.isoformat())
    return (4, repr(value))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: [_key(v) for v in r])
    e = sorted(expected, key=lambda r: [_key(v) for v in r])
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{x} != {y}"

"""Joins on table keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (for semi and anti joins on table keys)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    condition = None
    for k in keys:
        same = left[k].eqNullSafe(renamed[f"_r_{k}"])
        condition = same if condition is None else condition & same
    return left.join(renamed, condition, how)

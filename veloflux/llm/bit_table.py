"""A bit table of fixed size that keeps most rows without a partner out of a join's shuffle.

One bit is set for the hash of every wanted key; a row whose bit is not set has no partner for
certain. The table has BIT_WORDS rows of 64 bits at most, 1 MB whatever the number of keys, which
is what makes it safe to send to every task. With very many keys it lets more rows pass,
and the join that follows decides either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIT_WORDS = 1 << 16


def maybe_wanted(df: DataFrame, hashed: Column, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose hash may be among the column ``hash`` of ``wanted``."""
    word, bit = _place(F.col("hash"))
    table = wanted.select(word.alias("bit_word"), bit.alias("bit")).groupBy("bit_word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    word, bit = _place(hashed)
    return df.join(F.broadcast(table), (word == F.col("bit_word")) & (F.getbit("bits", bit) == 1)).drop("bit_word", "bits")


def narrow_join(df: DataFrame, wanted: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """``df`` joined with ``wanted`` on ``keys``, inner or semi, shuffling few rows without a partner."""
    hashed = F.xxhash64(*keys)
    return maybe_wanted(df, hashed, wanted.select(hashed.alias("hash"))).join(wanted, keys, how)


def _place(hashed: Column) -> tuple[Column, Column]:
    """Row of the table and bit in it for a hash."""
    return hashed.bitwiseAND(F.lit(BIT_WORDS - 1)), F.shiftrightunsigned(hashed, 40).bitwiseAND(F.lit(63)).cast("int")

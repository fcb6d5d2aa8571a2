"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veloflux.session import scratch_path

TEXT_KEY = ["text_key_1", "text_key_2"]


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with more columns, given as DDL."""
    return StructType(df.schema.fields + StructType.fromDDL(columns).fields)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back: cuts lineage and survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the table is deleted at the end of the block, so all that reads it must have run by then."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        # The shared folder may lie on any file system that Spark knows.
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def text_key(text: str = "text") -> list[Column]:
    """Two 64-bit hashes that identify a text.

    Results that depend on the text alone are joined back by this key, so NULL
    or repeated document ids neither lose nor multiply rows. NULL counts as empty.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    return [F.xxhash64(value).alias(TEXT_KEY[0]), F.xxhash64(F.lit("second"), value).alias(TEXT_KEY[1])]

"""Batch readers for the landed tables.

Each table is one Parquet file or folder named after it inside a data folder.
Reading with the declared schema keeps the plan independent of file footers
and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloflux.schemas import LANDED_TABLES
from veloflux.session import prepare


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_landed(spark: SparkSession, folder: str, name: str, positions: bool = True) -> DataFrame:
    """Read landed table ``name`` (snapshots, feed_pages, forecast_pages, city_codes).

    With ``positions`` each row also carries ``source_file`` and ``source_row``,
    its place in the input, which lets copies of a row be told apart without a
    shuffle (see ``operators.copies``). Unused, they are pruned from the scan.
    """
    return read_landed_at(spark, table_path(folder, name), name, positions)


def read_landed_at(spark: SparkSession, path: str, name: str, positions: bool = True) -> DataFrame:
    """Read landed table ``name`` from ``path`` (a Parquet file or folder); see ``read_landed``."""
    prepare(spark)
    table = spark.read.schema(LANDED_TABLES[name]).parquet(path)
    if not positions:
        return table
    return table.select(
        "*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.row_index").alias("source_row")
    )

"""Exports of stored tables for people without Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloflux.functions.time import format_hour
from veloflux.session import prepare

# Texts come back exactly: quotes are doubled, spaces at the edges and line breaks stay. An empty text is written as "",
# and NULL as nothing.
CSV = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# The reader takes an empty text for NULL unless it may give it another name first.
EMPTY = "\0empty text\0"
HOURLY_TEXT = "city string, station_id string, updated_at string, bikes double, capacity double"


def export_hourly(hourly: DataFrame, path: str) -> None:
    """Write the hourly table as CSV files to the folder ``path``, in place of an earlier export; hours as UTC text."""
    prepare(hourly.sparkSession)
    hourly.withColumn("updated_at", format_hour(F.col("updated_at"))).write.mode("overwrite").options(**CSV).csv(path)


def read_hourly_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the files of ``export_hourly`` back."""
    rows = spark.read.schema(HOURLY_TEXT).options(**CSV | {"emptyValue": EMPTY}).option("multiLine", "true").csv(path)
    return rows.withColumns({name: F.when(F.col(name) != EMPTY, F.col(name)).when(F.col(name) == EMPTY, "") for name in ("city", "station_id")})

"""A table store with keyed upsert and whole-table replace.

The result tables (``stations`` hourly means, ``realtime`` live status,
``daily`` report, ``weather``, ``prediction``) live under one root folder,
one sub-folder per table. Tables that are upserted by key are partitioned by
the UTC day of their time column, so an upsert rewrites only the days its
rows touch:

1. read the touched days of the stored table (their partition values are
   listed first and applied as a partition filter, so no other day is read),
2. drop stored rows whose key comes again (a null-safe anti join),
3. add the new rows and overwrite just those day partitions.

The result is the same however often the same rows are upserted. Day
partitions are swapped in at job commit, so a lost executor only re-runs tasks
against the untouched old files. The store assumes a single writer per table.

A store backed by a database that upserts by primary key on its own (such as
Cassandra) is used with ``native_upsert=True``: upserts become appends there.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from veloflux.schemas import STORED_TABLES
from veloflux.session import prepare

DAY_COLUMN = "day"


class TableStore:
    """Result tables under ``root`` in format ``fmt`` (Parquet by default)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        native_upsert: bool = False,
        **options: str,
    ) -> None:
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.native_upsert = native_upsert
        self.options = options

    # --- locations and reads -------------------------------------------------

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _reader(self, name: str, schema: StructType | None):
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        if self.native_upsert:
            return reader.option("table", name)
        return reader

    def _load(self, name: str, schema: StructType | None) -> DataFrame:
        reader = self._reader(name, schema)
        return reader.load() if self.native_upsert else reader.load(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self._load(name, None).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table with its declared columns (the day column is dropped).

        A table that was never written reads as empty.
        """
        schema = schema or STORED_TABLES.get(name)
        if schema is None:
            return self._load(name, None).drop(DAY_COLUMN)
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        stored = self._load(name, None)
        if DAY_COLUMN in stored.columns and not self.native_upsert:
            stored = self._load(name, _with_day(schema))
        return stored.select(*schema.fieldNames())

    def read_days(self, name: str, start, end, time_column: str = "updated_at") -> DataFrame:
        """Rows with ``start <= time_column < end`` (literal timestamps as columns).

        The same range is also applied to the day partition column, so only the
        folders of those days are listed and scanned.
        """
        table = self.read_partitioned(name)
        if DAY_COLUMN in table.columns:
            table = table.where((F.col(DAY_COLUMN) >= F.to_date(start)) & (F.col(DAY_COLUMN) <= F.to_date(end)))
        rows = table.where((F.col(time_column) >= start) & (F.col(time_column) < end))
        return rows.drop(DAY_COLUMN)

    def read_partitioned(self, name: str) -> DataFrame:
        """Read a stored table with its day column; a table that was never written reads as empty."""
        schema = STORED_TABLES[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], _with_day(schema))
        stored = self._load(name, None)
        if DAY_COLUMN in stored.columns:
            return self._load(name, _with_day(schema))
        return stored.select(*schema.fieldNames())

    # --- writes ----------------------------------------------------------------

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace the whole table with ``df``.

        ``df`` must not be computed from the table it replaces.
        """
        writer = df.write.format(self.fmt).options(**self.options).mode("overwrite")
        if self.native_upsert:
            writer.option("table", name).option("confirm.truncate", "true").save()
        else:
            writer.save(self.path(name))

    def upsert(self, df: DataFrame, name: str, keys: list[str], time_column: str = "updated_at") -> None:
        """Insert rows of ``df``, replacing stored rows with the same ``keys``.

        Idempotent: upserting the same rows again leaves the table unchanged.
        Only the UTC days of ``time_column`` present in ``df`` are rewritten.
        """
        columns = df.columns
        if self.native_upsert:
            df.write.format(self.fmt).options(**self.options).option("table", name).mode("append").save()
            return
        incoming = df.withColumn(DAY_COLUMN, F.to_date(time_column))
        if not self.exists(name):
            self._write_days(incoming.select(*columns, DAY_COLUMN), name)
            return
        # The batch is read three times: for its days, its keys and its rows.
        incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Partition values of the touched days: at most one per calendar day.
            days = [row[0] for row in incoming.select(DAY_COLUMN).distinct().collect()]
            if not days:
                return
            stored = self._load(name, _with_day(StructType([df.schema[c] for c in columns])))
            touched = F.col(DAY_COLUMN).isin([d for d in days if d is not None])
            if None in days:
                touched = touched | F.col(DAY_COLUMN).isNull()
            stored = stored.where(touched)
            new_keys = incoming.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
            same_key = reduce(
                lambda acc, cond: acc & cond, [stored[k].eqNullSafe(new_keys[f"_new_{k}"]) for k in keys]
            )
            kept = stored.join(new_keys, same_key, "left_anti")
            merged = kept.select(*columns, DAY_COLUMN).unionByName(incoming.select(*columns, DAY_COLUMN))
            self._write_days(merged, name)
        finally:
            incoming.unpersist()

    def _write_days(self, rows: DataFrame, name: str) -> None:
        """Overwrite only the day partitions present in ``rows``."""
        (
            rows.hint("rebalance", DAY_COLUMN)
            .write.format(self.fmt)
            .options(**self.options)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY_COLUMN)
            .save(self.path(name))
        )


def _with_day(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(DAY_COLUMN, DateType(), True)])

"""A register of every station's name, position and capacity, one row per period without a change.

A station's record in one poll is a period of that poll alone. Successive periods with equal values merge
into one (NULL equals NULL, text compares exactly), and merging works on periods as well as on records. So the stored register is
brought up to date by merging the newer polls with each station's latest period; closed periods are never read into it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veloflux.sinks.store import TableStore

STATION = ["city", "station_id"]
VALUES = ["name", "lat", "lon", "capacity"]
REGISTER = (
    "city string, station_id string, name string, lat double, lon double, capacity int, "
    "first_poll bigint, last_poll bigint, is_current boolean"
)


def poll_periods(records: DataFrame) -> DataFrame:
    """Each poll's last record of a station, as a period of one poll."""
    last = F.max_by(F.struct(*VALUES), F.struct("page_offset", "pos"))
    polls = records.where("station_id is not null").groupBy(*STATION, "poll_id").agg(last.alias("v"))
    return polls.select(*STATION, "v.*", F.col("poll_id").alias("first_poll"), F.col("poll_id").alias("last_poll"))


def merge_periods(periods: DataFrame) -> DataFrame:
    """Join successive periods of a station with equal values; the last one is current."""
    in_order = Window.partitionBy(*STATION).orderBy("first_poll")
    values = F.struct(*VALUES)
    changed = ~values.eqNullSafe(F.lag(values).over(in_order)) | (F.row_number().over(in_order) == 1)
    numbered = periods.withColumn("changed", changed.cast("int")).withColumn("number", F.sum("changed").over(in_order))
    merged = numbered.groupBy(*STATION, *VALUES, "number").agg(F.min("first_poll").alias("first_poll"), F.max("last_poll").alias("last_poll"))
    current = F.row_number().over(Window.partitionBy(*STATION).orderBy(F.desc("first_poll"))) == 1
    return merged.select(*STATION, *VALUES, "first_poll", "last_poll", current.alias("is_current"))


def update_register(store: TableStore, records: DataFrame, name: str = "station_history") -> DataFrame:
    """Bring the stored register up to date with newly landed ``records``; returns it.

    Polls land whole and in order: a city's polls up to its last registered one are known already and change nothing,
    so the same records can be given again.
    """
    schema = store.spark.createDataFrame([], REGISTER).schema
    register = store.read(name, schema) if store.exists(name) else store.spark.createDataFrame([], schema)
    current = register.where("is_current").drop("is_current")
    known = current.groupBy("city").agg(F.max("last_poll").alias("known_poll"))
    fresh = poll_periods(records).join(known, "city", "left").where("known_poll is null or first_poll > known_poll")
    merged = merge_periods(current.unionByName(fresh.drop("known_poll")))
    # Staged first, since a table cannot be replaced by rows read from it.
    store.replace(merged.unionByName(register.where("not is_current")), f"{name}_staged")
    store.replace(store.read(f"{name}_staged", schema), name)
    return store.read(name, schema)

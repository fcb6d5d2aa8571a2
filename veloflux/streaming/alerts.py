"""Alerts for stations that stop reporting, kept up to date as messages arrive.

The state holds each station's stretches of regular reports: session windows that close after a silence of ``bound``. A
late message extends, joins or adds stretches, however old it is, so alerts are corrected rather than repeated. The newest message of all tells the time, which
raises an alert while its station is still silent.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veloflux.operators.snapshots import snapshot_readings
from veloflux.sinks.store import TableStore
from veloflux.streaming.streams import _trigger

STATION = ["city", "station_id"]
SILENCES = "silent_stations"


def report_stretches(messages: DataFrame, bound: dt.timedelta) -> DataFrame:
    """Per station, stretches of reports no more than ``bound`` apart: first_at and last_at.

    Rows with a ``clock`` hold the arrival times of a queue partition instead, unreadable messages included.
    """
    # Reported times are whole seconds, so half a second more keeps steps of exactly the bound together.
    gap = f"{int(bound.total_seconds() * 1000) + 500} milliseconds"
    readings = snapshot_readings(messages, dedupe=False, carry=("timestamp",))
    ahead = F.unix_micros("last_reported") - F.unix_micros("timestamp")
    reports = readings.where(F.col("last_reported").isNotNull() & (ahead <= 86_400_000_000)).select(
        F.lit(None).cast("int").alias("clock"), *STATION, F.col("last_reported").alias("at")
    )
    unknown = F.lit(None).cast("string")
    clocks = messages.select(F.col("partition").alias("clock"), unknown.alias("city"), unknown.alias("station_id"), F.col("timestamp").alias("at"))
    stretch = F.session_window("at", gap).alias("stretch")
    return reports.unionByName(clocks).groupBy("clock", *STATION, stretch).agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))


def silences(stretches: DataFrame, bound: dt.timedelta) -> DataFrame:
    """The silences between a station's stretches, and after its last one if that has lasted longer than ``bound`` by now.

    Columns: city, station_id, silent_from, resumed_at (NULL while silent).
    """
    now = stretches.where("clock is not null").agg(F.unix_micros(F.max("last_at"))).first()[0]
    following = F.lead("first_at").over(Window.partitionBy(*STATION).orderBy("first_at"))
    ends = stretches.where("clock is null").select(*STATION, F.col("last_at").alias("silent_from"), following.alias("resumed_at"))
    lasting = F.lit(now) - F.unix_micros("silent_from") > int(bound.total_seconds() * 1_000_000)
    return ends.where(F.col("resumed_at").isNotNull() | lasting)


def start_silence_alerts(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    bound: dt.timedelta = dt.timedelta(hours=6),
    trigger: str | None = "10 minutes",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the table ``silent_stations``: one row per silence of more than ``bound``, open ones included."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        # Read twice: for the time and for the silences.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.replace(silences(batch, bound), SILENCES)
        finally:
            batch.unpersist()

    writer = report_stretches(messages, bound).writeStream.outputMode("complete").foreachBatch(replace)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger, available_now).start()

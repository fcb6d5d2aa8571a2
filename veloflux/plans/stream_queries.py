"""Ready-made streaming runs over a folder of landed tables.

The snapshot export in the folder stands in for the message topic: a file
stream over it delivers every message, and each run processes what is
available and stops (``availableNow``), then returns the table the query
maintains. In production the same queries run with processing-time triggers
against the topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from veloflux.plans.queries import new_store
from veloflux.schemas import READING
from veloflux.session import scratch_path
from veloflux.sources.stream import stream_landed
from veloflux.sources.tables import read_landed
from veloflux.streaming import alerts, percentiles, rain_join, streams


def snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot export in ``folder`` as a message stream."""
    return stream_landed(spark, folder, "snapshots")


def run_station_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three station queries to the end of the input; returns the hourly table.

    The live status table and the readings log are kept in the same store.
    """
    store = new_store(spark)
    running = streams.run_station_streams(
        snapshot_stream(spark, folder),
        store,
        scratch_path(spark, "checkpoints"),
        log_path=store.path("readings_log"),
        available_now=True,
    )
    streams.await_all(running)
    return store.read("stations")


def stream_hourly_availability(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    query = streams.start_hourly(
        snapshot_stream(spark, folder), store, scratch_path(spark, "checkpoint"), available_now=True
    )
    streams.await_all([query])
    return store.read("stations")


def _latest(spark: SparkSession, folder: str, by: str) -> DataFrame:
    store = new_store(spark)
    query = streams.start_latest(
        snapshot_stream(spark, folder), store, scratch_path(spark, "checkpoint"), by=by, available_now=True
    )
    streams.await_all([query])
    return store.read("realtime")


def stream_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder, "arrival")


def stream_latest_status_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder, "event_time")


def stream_readings_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Log every reading to Parquet files and return the log."""
    store = new_store(spark)
    log = store.path("readings_log")
    query = streams.start_tap(
        snapshot_stream(spark, folder), scratch_path(spark, "checkpoint"), fmt="parquet", path=log,
        available_now=True,
    )
    streams.await_all([query])
    return spark.read.schema(READING).parquet(log)


def silent_station_alerts(spark: SparkSession, folder: str, bound: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """One row per silence of a station, open ones included."""
    store = new_store(spark)
    query = alerts.start_silence_alerts(
        snapshot_stream(spark, folder), store, scratch_path(spark, "checkpoint"), bound, available_now=True
    )
    streams.await_all([query])
    return store.read(alerts.SILENCES)


def availability_percentiles(
    spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2025, 10, 27), end: dt.datetime = dt.datetime(2025, 11, 3)
) -> DataFrame:
    """Bikes at bad, usual and good times per station, from hourly summaries kept by a stream."""
    store = new_store(spark)
    query = percentiles.start_summaries(snapshot_stream(spark, folder), store, scratch_path(spark, "checkpoint"), available_now=True)
    streams.await_all([query])
    return percentiles.availability_percentiles(store, start, end)


def stream_readings_with_rain(spark: SparkSession, folder: str, lateness: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Readings with every rain forecast made for their hour, joined as both arrive."""
    log = new_store(spark).path("readings_with_rain")
    messages = snapshot_stream(spark, folder)
    pages = stream_landed(spark, folder, "forecast_pages")
    cities = read_landed(spark, folder, "city_codes", positions=False)
    query = rain_join.start_rain_join(messages, pages, cities, scratch_path(spark, "checkpoint"), log, lateness, available_now=True)
    streams.await_all([query])
    return rain_join.read_joined(spark, log)

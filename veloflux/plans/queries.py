"""Ready-made queries over a folder of landed tables.

Each function takes a session and the folder holding ``snapshots``,
``feed_pages``, ``forecast_pages`` and ``city_codes`` and returns a DataFrame.
Queries whose job writes tables run that job against a fresh table store
under the session's shared folder and return what it stored.

The default run date is 2025-11-03, the day after the span of the landed
data; every query that takes a run date accepts another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloflux.functions import utc_timestamp
from veloflux.operators import (
    bike_model, day_groups, feeds, history, nearby, occupancy, outages, snapshots, status,
)
from veloflux.plans import jobs, rebuild
from veloflux.session import prepare, scratch_path
from veloflux.sinks import export
from veloflux.sinks.store import TableStore
from veloflux.sources.tables import read_landed

AS_OF = dt.date(2025, 11, 3)
# Run dates of the daily backfill: every morning after a day of the data.
BACKFILL_FIRST = dt.date(2025, 10, 27)
BACKFILL_LAST = dt.date(2025, 11, 3)
# The last day of the data, which a model forecasts.
FORECAST_DAY = dt.date(2025, 11, 2)
# Moment at which the incremental upsert splits the messages into two batches.
UPSERT_SPLIT = dt.datetime(2025, 10, 30)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(prepare(spark), folder, "snapshots")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(prepare(spark), folder, "feed_pages")


def _forecast_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_landed(spark, folder, "forecast_pages"), read_landed(spark, folder, "city_codes")


def new_store(spark: SparkSession) -> TableStore:
    """An empty table store for one run, under the session's shared folder."""
    return TableStore(spark, scratch_path(spark, "store"))


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy.hourly_availability(snapshots.snapshot_readings(_messages(spark, folder)))


def _stored_hourly(spark: SparkSession, folder: str) -> TableStore:
    store = new_store(spark)
    store.upsert(_hourly(spark, folder), "stations", jobs.HOURLY_KEYS)
    return store


# --- snapshot messages ------------------------------------------------------

def decode_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.decode_snapshots(_messages(spark, folder))


def snapshot_readings(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.snapshot_readings(_messages(spark, folder))


def snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.snapshot_rejects(_messages(spark, folder))


def hourly_availability(spark: SparkSession, folder: str) -> DataFrame:
    return _hourly(spark, folder)


def hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy.with_occupancy(_hourly(spark, folder))


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    readings = snapshots.snapshot_readings(_messages(spark, folder), dedupe=False)
    return status.latest_status(readings, by="arrival")


def latest_status_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    readings = snapshots.snapshot_readings(_messages(spark, folder), dedupe=False)
    return status.latest_status(readings, by="event_time")


def station_baseline(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return occupancy.station_baseline(_hourly(spark, folder), as_of)


def station_baseline_week(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return occupancy.station_baseline(_hourly(spark, folder), as_of, span_days=7)


def station_baseline_full_day(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return occupancy.station_baseline(_hourly(spark, folder), as_of, end_hour=24)


def daily_occupancy_report(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Build the hourly table, then run the daily job against it."""
    return jobs.run_daily(_stored_hourly(spark, folder), as_of)


def daily_occupancy_full_day(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return occupancy.daily_occupancy(_hourly(spark, folder), as_of, end_hour=24)


def daily_backfill(spark: SparkSession, folder: str, first=BACKFILL_FIRST, last=BACKFILL_LAST) -> DataFrame:
    return jobs.run_daily_backfill(_stored_hourly(spark, folder), first, last)


def city_hourly_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and hour, the stations reporting and their total bikes and capacity."""
    return occupancy.city_hourly_availability(_hourly(spark, folder))


def station_stockouts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day, the share of readings with no bike or no free dock."""
    return occupancy.station_stockouts_daily(snapshots.snapshot_readings(_messages(spark, folder)))


def station_flow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes taken and returned per station and hour, from consecutive readings."""
    return occupancy.station_flow_hourly(snapshots.snapshot_readings(_messages(spark, folder)))


def stale_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than a day older than the arrival of their message."""
    return snapshots.stale_readings(_messages(spark, folder))


def stale_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and day, the stations heard of and those that sent only readings over a day old."""
    return snapshots.stale_station_summary(_messages(spark, folder))


def nearest_station_with_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """For every station that is empty now, the nearest one of its city that has a bike."""
    readings = snapshots.snapshot_readings(_messages(spark, folder), dedupe=False, located=True)
    return nearby.nearest_with_bikes(nearby.located_status(readings))


def backup_stations(spark: SparkSession, folder: str) -> DataFrame:
    """For every station that runs empty, the one within walking distance that most often had a bike then."""
    return nearby.backup_stations(snapshots.snapshot_readings(_messages(spark, folder), located=True))


def outage_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a station had no bike or no free dock."""
    return outages.outage_periods(snapshots.snapshot_readings(_messages(spark, folder), dedupe=False))


def station_day_groups(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Groups of stations whose bikes rise and fall at the same hours of the day."""
    return day_groups.group_stations(_hourly(spark, folder), k)


def export_hourly_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the hourly table as CSV files to the folder ``target`` and return what they hold."""
    target = target or scratch_path(spark, "hourly-csv")
    export.export_hourly(_hourly(spark, folder), target)
    return export.read_hourly_export(spark, target)


def hourly_table_upsert(spark: SparkSession, folder: str, split=UPSERT_SPLIT) -> DataFrame:
    """Build the hourly table from earlier messages, then upsert a later batch.

    Each batch recomputes only the hours it touches; the final table equals
    the hourly means over everything.
    """
    messages = _messages(spark, folder)
    cut = utc_timestamp(split)
    store = new_store(spark)
    earlier = messages.where(F.col("timestamp") < cut)
    jobs.upsert_hourly_batch(store, earlier)
    jobs.upsert_hourly_batch(store, messages.where(F.col("timestamp") >= cut))
    return store.read("stations")


# --- landed station feeds ----------------------------------------------------

def normalize_paris(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize(_pages(spark, folder), "paris")


def normalize_lille(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize(_pages(spark, folder), "lille")


def normalize_lille_dock_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize(_pages(spark, folder), "lille", feeds.LILLE_DOCK_CAPACITY)


def normalize_strasbourg(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize(_pages(spark, folder), "strasbourg")


def normalize_toulouse(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize(_pages(spark, folder), "toulouse")


def normalize_feeds_true_time(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.opendata_records(_pages(spark, folder), feeds.DIALECTS, honor_offset=True)


def feed_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.page_rejects(_pages(spark, folder))


def poll_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Polls that delivered fewer stations of a city than its feed announced, or none."""
    return jobs.poll_completeness(_pages(spark, folder))


def ingest_station_feeds(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    return jobs.ingest_station_feeds(_pages(spark, folder), store, store.path("messages"))


def publish_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the canonical records into messages, publish them, return what was published."""
    store = new_store(spark)
    target = store.path("messages")
    messages = snapshots.pack_snapshots(jobs.station_records(_pages(spark, folder)))
    jobs.publish_snapshots(messages, target)
    return spark.read.schema(messages.schema).parquet(target).select("city", "poll_id", "key", "value", "n_stations")


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """The register of stations, written from the earlier half of the polls and brought up to date with the later half."""
    pages, store = _pages(spark, folder), new_store(spark)
    middle = pages.select(((F.min("poll_id") + F.max("poll_id")) / 2).cast("long")).first()[0]
    dialects = feeds.DIALECTS | {"lille": feeds.LILLE_DOCK_CAPACITY}
    for polls in (F.col("poll_id") <= middle, F.col("poll_id") > middle):
        history.update_register(store, jobs.station_records(pages.where(polls), dialects=dialects))
    return store.read("station_history")


def rebuild_stored_tables(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Rebuild all stored tables from the landed responses, with station data passing through the message stream."""
    store = new_store(spark)
    forecast_pages, cities = _forecast_inputs(spark, folder)
    return rebuild.rebuild_stored_tables(_pages(spark, folder), forecast_pages, cities, store, store.path("topic"), BACKFILL_FIRST, as_of)


def _feed_readings(records: DataFrame) -> DataFrame:
    return records.withColumnRenamed("num_bikes_available", "bikes")


def feed_hourly_availability(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy.hourly_availability(_feed_readings(jobs.station_records(_pages(spark, folder))))


def feed_hourly_true_time(spark: SparkSession, folder: str) -> DataFrame:
    records = jobs.station_records(_pages(spark, folder), honor_offset=True)
    return occupancy.hourly_availability(_feed_readings(records))


def feed_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    records = _feed_readings(jobs.station_records(_pages(spark, folder)))
    return status.latest_status(records, arrival=("poll_id", "page_offset", "pos"))


# --- forecasts and predictions --------------------------------------------------


def refresh_weather(spark: SparkSession, folder: str) -> DataFrame:
    pages, cities = _forecast_inputs(spark, folder)
    return jobs.refresh_weather(pages, cities, new_store(spark))


def rain_prediction(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Build the hourly and weather tables, then run the prediction job."""
    store = _stored_hourly(spark, folder)
    pages, cities = _forecast_inputs(spark, folder)
    jobs.refresh_weather(pages, cities, store)
    return jobs.run_prediction(store, as_of)


def train_bike_forecast(spark: SparkSession, folder: str, day=FORECAST_DAY) -> DataFrame:
    """Train a model on what was known when ``day`` began, save it, and forecast every hour of the day with the saved model."""
    store, (pages, cities) = _stored_hourly(spark, folder), _forecast_inputs(spark, folder)
    path = scratch_path(spark, "bike-model")
    bike_model.train(store.read("stations"), pages, cities, day, path)
    return bike_model.forecast(store.read("stations"), pages, cities, day, path)

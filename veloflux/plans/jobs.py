"""The jobs a data team schedules, composed from the operators.

Each job reads its inputs, writes its result tables through a ``TableStore``
and returns the rows it wrote (read back from the store, so callers see what
is stored and the plan is not run twice). Run dates are parameters, never the
wall clock.

* ``ingest_station_feeds`` - raw feed pages to canonical records, quarantine
  tables, and snapshot messages keyed by city.
* ``run_daily``            - yesterday's occupancy report into ``daily``.
* ``run_daily_backfill``   - the daily report for a range of run dates.
* ``refresh_weather``      - the latest usable forecast run into ``weather``.
* ``run_prediction``       - rain-adjusted predictions into ``prediction``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from veloflux.functions import loose_int, parse_json
from veloflux.functions.time import day_bounds, hour_start, utc_timestamp
from veloflux.operators.feeds import DIALECTS, Dialect, opendata_records, page_rejects
from veloflux.operators.forecasts import forecast_rejects, latest_weather
from veloflux.operators.gbfs import GBFS_CITIES, information_latest, merge_gbfs, orphan_status, valid_documents
from veloflux.operators.joins import join_on_keys
from veloflux.operators.occupancy import (
    daily_occupancy,
    daily_occupancy_range,
    hourly_availability,
    station_baseline,
)
from veloflux.operators.prediction import predict
from veloflux.operators.snapshots import pack_snapshots, snapshot_readings
from veloflux.schemas import READING
from veloflux.sinks.messages import publish_snapshots
from veloflux.sinks.store import DAY_COLUMN, TableStore

HOURLY_KEYS = ["city", "station_id", "updated_at"]
DAILY_KEYS = ["city", "station_id", "updated_at"]
READING_KEYS = ["partition", "offset", "pos"]


def station_records(pages: DataFrame, honor_offset: bool = False, dialects: dict[str, Dialect] = DIALECTS) -> DataFrame:
    """Canonical records of all nine cities: four paged dialects and five GBFS feeds.

    Cities are routed by exact name; a bad page removes only its own records.
    """
    paged = opendata_records(pages, dialects, honor_offset=honor_offset)
    return paged.unionByName(merge_gbfs(pages, GBFS_CITIES))


def poll_completeness(pages: DataFrame) -> DataFrame:
    """Per poll and city: stations announced by the feed, stations received, and whether none is missing.

    Paged feeds announce a total with every page, GBFS feeds list their
    stations; ``announced`` is NULL if the poll has neither. Every poll has a row for
    every city, so a city that was not reached shows up. Columns: poll_id,
    city, announced, received, complete.
    """
    total = parse_json(F.col("body"), StructType([StructField("total_count", StringType())]))["total_count"]
    paged = pages.where((F.col("feed") == "opendata") & F.col("city").isin(list(DIALECTS)))
    announced = paged.groupBy("poll_id", "city").agg(F.max(loose_int(total)).cast("long").alias("announced"))
    listed = information_latest(pages, GBFS_CITIES).groupBy("poll_id", "city").agg(F.count("station_id").alias("n"))
    listed = valid_documents(pages, "gbfs_information", GBFS_CITIES).join(listed, ["poll_id", "city"], "left")
    announced = announced.unionByName(listed.select("poll_id", "city", F.coalesce("n", F.lit(0)).alias("announced")))
    received = station_records(pages).groupBy("poll_id", "city").agg(F.count_distinct("station_id").alias("received"))
    cities = F.explode(F.array(*map(F.lit, [*DIALECTS, *GBFS_CITIES]))).alias("city")
    polls = pages.select("poll_id").distinct().select("poll_id", cities)
    found = polls.join(announced, ["poll_id", "city"], "left").join(received, ["poll_id", "city"], "left")
    found = found.withColumn("received", F.coalesce("received", F.lit(0)))
    return found.withColumn("complete", F.coalesce(F.col("received") >= F.col("announced"), F.lit(False)))


def ingest_station_feeds(
    pages: DataFrame,
    store: TableStore,
    messages_path: str | None,
    fmt: str = "parquet",
    **sink_options: str,
) -> DataFrame:
    """Raw pages to canonical records, quarantines and snapshot messages.

    Writes ``feed_rejects`` (unreadable pages) and ``gbfs_orphans`` (status
    without information) to the store, publishes one message per city and
    poll to ``messages_path`` (or a topic with ``fmt="kafka"``), and returns the
    canonical records.
    """
    store.replace(page_rejects(pages), "feed_rejects")
    store.replace(orphan_status(pages, GBFS_CITIES), "gbfs_orphans")
    records = station_records(pages)
    store.replace(records, "station_records")
    stored = store.read("station_records", schema=records.schema)
    publish_snapshots(pack_snapshots(stored), messages_path, fmt=fmt, **sink_options)
    return stored


def upsert_hourly_batch(store: TableStore, batch: DataFrame) -> None:
    """Bring the hourly table up to date after ``batch`` of new messages.

    The batch's readings join those stored so far, which are kept by event day.
    The hours it touches are recomputed from those days alone and upserted; other
    hours stay as stored. Upserting a batch again changes nothing.
    """
    store.replace(snapshot_readings(batch).where("last_reported is not null"), "readings_batch")
    fresh = store.read("readings_batch", schema=READING)
    store.upsert(fresh, "readings", READING_KEYS, "last_reported")
    # One value per calendar day: the partitions that the batch touches.
    days = [row[0] for row in fresh.select(F.to_date("last_reported")).distinct().collect()]
    readings = store.read_partitioned("readings").where(F.col(DAY_COLUMN).isin(days))
    touched = fresh.select("city", "station_id", hour_start(F.col("last_reported")).alias("updated_at")).distinct()
    store.upsert(join_on_keys(hourly_availability(readings), touched, HOURLY_KEYS, "left_semi"), "stations", HOURLY_KEYS)


def run_daily(store: TableStore, as_of: dt.date | str, end_hour: int = 23) -> DataFrame:
    """Yesterday's occupancy report, upserted into ``daily``; returns that day's rows.

    Reads only yesterday's partition of the hourly table. Running it twice
    leaves ``daily`` unchanged.
    """
    start, end = day_bounds(as_of, lag_days=1, end_hour=end_hour)
    hourly = store.read_days("stations", utc_timestamp(start), utc_timestamp(end))
    report = daily_occupancy(hourly, as_of, end_hour=end_hour)
    store.upsert(report, "daily", DAILY_KEYS)
    stamp = utc_timestamp(start + dt.timedelta(hours=23))
    return store.read_days("daily", stamp, stamp + F.expr("INTERVAL 1 SECOND"))


def run_daily_backfill(
    store: TableStore, first_as_of: dt.date | str, last_as_of: dt.date | str, end_hour: int = 23
) -> DataFrame:
    """The daily report for every run date in a range, upserted day by day.

    One aggregation covers the whole range; each day's rows replace that day's
    rows in ``daily``. Returns the rows of the range.
    """
    start, _ = day_bounds(first_as_of, lag_days=1)
    end, _ = day_bounds(last_as_of, lag_days=0)
    hourly = store.read_days("stations", utc_timestamp(start), utc_timestamp(end))
    report = daily_occupancy_range(hourly, first_as_of, last_as_of, end_hour=end_hour)
    store.upsert(report, "daily", DAILY_KEYS)
    return store.read_days("daily", utc_timestamp(start), utc_timestamp(end))


def refresh_weather(pages: DataFrame, cities: DataFrame, store: TableStore) -> DataFrame:
    """Replace ``weather`` with the latest usable forecast run.

    Rejected responses and entries go to ``forecast_rejects``. When no run has
    a usable body the stored ``weather`` table is left as it was, so an outage
    of the forecast service does not empty it.
    """
    store.replace(forecast_rejects(pages, cities), "forecast_rejects")
    weather = latest_weather(pages, cities)
    store.replace(weather, "weather_staged")
    fresh = store.read("weather_staged", schema=weather.schema)
    if not fresh.isEmpty():
        store.replace(fresh, "weather")
    return store.read("weather")


def run_prediction(
    store: TableStore, as_of: dt.date | str, lag_days: int = 7, span_days: int = 1, end_hour: int = 23
) -> DataFrame:
    """Predict bikes per station and forecast hour; replaces ``prediction``.

    The baseline is each station's mean hourly bikes on the day ``lag_days``
    before ``as_of`` (``span_days`` widens it), read from the hourly table;
    the weather comes from the stored ``weather`` table.
    """
    start, end = day_bounds(as_of, lag_days=lag_days, span_days=span_days, end_hour=end_hour)
    hourly = store.read_days("stations", utc_timestamp(start), utc_timestamp(end))
    baseline = station_baseline(hourly, as_of, lag_days=lag_days, span_days=span_days, end_hour=end_hour)
    store.replace(predict(baseline, store.read("weather")), "prediction")
    return store.read("prediction")

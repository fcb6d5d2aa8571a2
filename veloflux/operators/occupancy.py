"""Hourly availability, occupancy, the daily report and the baseline.

The hourly table is the hub: one row per station and UTC hour with the mean
bikes and mean capacity of every reading in that hour. The daily report and
the baseline are means over its hours, so each hour weighs the same however
many readings it had.

All aggregations group by (city, station_id) plus time, use only built-in
aggregates (partial aggregation happens before the shuffle, so a busy station
does not concentrate raw readings in one task), and bound time with literal
ranges that reach the scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veloflux.functions import day_bounds, hour_start, utc_timestamp
from veloflux.functions.time import as_date

STATION = ["city", "station_id"]


def hourly_availability(readings: DataFrame, watermark: str | None = None, windowed: bool = False) -> DataFrame:
    """Mean bikes and capacity per station per event-time hour.

    Columns: city, station_id, updated_at (hour start), bikes, capacity.
    Readings without a time fall in no hour. Means skip NULL values and are
    NULL when an hour has none. Without ``watermark`` a reading of any age
    revises its hour; with one (for example ``"2 hours"``) a streaming query
    drops readings that arrive later than that behind the newest event time and
    can forget closed hours, which bounds its state. ``windowed=True`` groups
    by an event-time window for input that already carries a watermark.
    """
    timed = readings.where(F.col("last_reported").isNotNull())
    if watermark:
        timed = timed.withWatermark("last_reported", watermark)
    if watermark or windowed:
        bucket = F.window(F.col("last_reported"), "1 hour")
        grouped = timed.groupBy(*STATION, bucket.alias("hour"))
        updated_at = F.col("hour.start")
    else:
        grouped = timed.groupBy(*STATION, hour_start(F.col("last_reported")).alias("updated_at"))
        updated_at = F.col("updated_at")
    means = grouped.agg(F.avg("bikes").alias("bikes"), F.avg("capacity").alias("capacity"))
    return means.select(*STATION, updated_at.alias("updated_at"), "bikes", "capacity")


def with_occupancy(hourly: DataFrame) -> DataFrame:
    """Add ``occupancy_rate = bikes / capacity``, unclamped; NULL for capacity 0 or NULL."""
    rate = F.when(F.col("capacity") != 0, F.try_divide(F.col("bikes"), F.col("capacity")))
    return hourly.withColumn("occupancy_rate", rate)


def in_range(df: DataFrame, start: dt.datetime, end: dt.datetime, column: str = "updated_at") -> DataFrame:
    """Rows with ``start <= column < end``; the end is excluded."""
    return df.where((F.col(column) >= utc_timestamp(start)) & (F.col(column) < utc_timestamp(end)))


def daily_occupancy(hourly: DataFrame, as_of: dt.date | str, end_hour: int = 23) -> DataFrame:
    """Yesterday's mean bikes and mean hourly occupancy per station.

    Yesterday is the day before ``as_of``; its hours from 00:00 up to, not
    including, ``end_hour`` count (23 leaves out the last hour, as the report
    always has; 24 takes the whole day). ``avg_occupancy_rate`` is the mean of
    the hourly rates, not total bikes over total capacity. Every row is stamped
    yesterday 23:00.
    """
    start, end = day_bounds(as_of, lag_days=1, end_hour=end_hour)
    day_hours = with_occupancy(in_range(hourly, start, end))
    report = day_hours.groupBy(*STATION).agg(
        F.avg("bikes").alias("avg_bikes"), F.avg("occupancy_rate").alias("avg_occupancy_rate")
    )
    stamp = utc_timestamp(start + dt.timedelta(hours=23))
    return report.select(*STATION, "avg_bikes", "avg_occupancy_rate", stamp.alias("updated_at"))


def daily_occupancy_range(
    hourly: DataFrame, first_as_of: dt.date | str, last_as_of: dt.date | str, end_hour: int = 23
) -> DataFrame:
    """The daily report for every run date from ``first_as_of`` to ``last_as_of``.

    Equal to the union of ``daily_occupancy`` for each date, computed in one
    aggregation grouped by day instead of one pass per day. Rows are stamped
    23:00 of their own day.
    """
    start, _ = day_bounds(first_as_of, lag_days=1)
    last_day = as_date(last_as_of) - dt.timedelta(days=1)
    end = dt.datetime(last_day.year, last_day.month, last_day.day) + dt.timedelta(days=1)
    hours = with_occupancy(in_range(hourly, start, end))
    hours = hours.where(F.hour("updated_at") < end_hour)
    day = F.date_trunc("day", F.col("updated_at"))
    report = hours.groupBy(*STATION, day.alias("day")).agg(
        F.avg("bikes").alias("avg_bikes"), F.avg("occupancy_rate").alias("avg_occupancy_rate")
    )
    stamp = F.col("day") + F.expr("INTERVAL 23 HOURS")
    return report.select(*STATION, "avg_bikes", "avg_occupancy_rate", stamp.alias("updated_at"))


def station_baseline(
    hourly: DataFrame, as_of: dt.date | str, lag_days: int = 7, span_days: int = 1, end_hour: int = 23
) -> DataFrame:
    """Mean hourly bikes per station on the day ``lag_days`` before ``as_of``.

    The range runs from that day's 00:00 to ``end_hour`` o'clock of the day
    ``span_days - 1`` later, end excluded. Each hour counts once. Columns:
    city, station_id, baseline.
    """
    start, end = day_bounds(as_of, lag_days=lag_days, span_days=span_days, end_hour=end_hour)
    return in_range(hourly, start, end).groupBy(*STATION).agg(F.avg("bikes").alias("baseline"))


def baseline_by_day(hourly: DataFrame, end_hour: int = 23) -> DataFrame:
    """Mean hourly bikes per station and UTC day, over hours before ``end_hour``.

    Columns: city, station_id, day (date), baseline. The baseline of a run
    date is the row of the day seven days before it.
    """
    hours = hourly.where(F.hour("updated_at") < end_hour)
    return hours.groupBy(*STATION, F.to_date("updated_at").alias("day")).agg(F.avg("bikes").alias("baseline"))


# Cities whose capacity field holds the free docks, not all docks.
FREE_DOCK_CITIES = ["lille"]


def city_hourly_availability(hourly: DataFrame) -> DataFrame:
    """Per city and hour: stations reporting, their summed mean bikes and docks, and the ratio.

    Columns: city, updated_at, stations, bikes, capacity (all docks),
    occupancy_rate. The rate divides bikes by docks over the stations where both
    are known; it is NULL if there are none or they have no dock. A hot city is
    reduced by partial aggregation before the shuffle.
    """
    docks = F.when(F.col("city").isin(FREE_DOCK_CITIES), F.col("capacity") + F.col("bikes")).otherwise(F.col("capacity"))
    totals = hourly.withColumn("capacity", docks).groupBy("city", "updated_at").agg(
        F.count("*").alias("stations"),
        F.sum("bikes").alias("bikes"),
        F.sum("capacity").alias("capacity"),
        F.sum(F.when(F.col("capacity").isNotNull(), F.col("bikes"))).alias("in_docks"),
        F.sum(F.when(F.col("bikes").isNotNull(), F.col("capacity"))).alias("docks"),
    )
    rate = F.when(F.col("docks") != 0, F.col("in_docks") / F.col("docks")).alias("occupancy_rate")
    return totals.select("city", "updated_at", "stations", "bikes", "capacity", rate)


def station_stockouts_daily(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: how often riders found no bike, or no free dock.

    Counts readings with a time: ``empty_readings`` has 0 bikes,
    ``full_readings`` has no free dock (bikes at or above a positive capacity, or
    a capacity of 0 where that field holds the free docks); the shares
    divide by the readings whose bikes are known. Columns: city, station_id,
    day, readings, empty_readings, full_readings, empty_share, full_share.
    """
    timed = readings.where(F.col("last_reported").isNotNull())
    known = F.col("bikes").isNotNull()
    empty = (F.col("bikes") == 0).cast("int")
    all_taken = (F.col("capacity") > 0) & (F.col("bikes") >= F.col("capacity"))
    no_free_dock = F.when(F.col("city").isin(FREE_DOCK_CITIES), (F.col("capacity") == 0) & known).otherwise(all_taken)
    full = no_free_dock.cast("int")
    daily = timed.groupBy(*STATION, F.to_date("last_reported").alias("day")).agg(
        F.count("*").alias("readings"),
        F.count(F.when(known, 1)).alias("known"),
        F.coalesce(F.sum(empty), F.lit(0)).alias("empty_readings"),
        F.coalesce(F.sum(full), F.lit(0)).alias("full_readings"),
    )
    def share(count: str):
        return F.when(F.col("known") > 0, F.col(count) / F.col("known"))

    return daily.select(
        *STATION, "day", "readings", "empty_readings", "full_readings",
        share("empty_readings").alias("empty_share"), share("full_readings").alias("full_share"),
    )


def station_flow_hourly(readings: DataFrame) -> DataFrame:
    """Bikes taken and returned per station and hour, from consecutive readings.

    Readings with a time and a bike count are put in event-time order (ties
    by arrival); each change from one reading to the next counts in the hour
    of the later reading: a rise as bikes returned, a fall as bikes taken.
    Columns: city, station_id, updated_at (hour), returned, taken, net,
    changes (readings that differ from the one before). Hours without a
    preceding reading of the station give no row.

    No window spans a station's whole history: differences are taken within
    each station-hour, and the first reading of an hour is compared with the
    last of the station's previous hour through a window over one summary
    row per station-hour.
    """
    counted = readings.where(F.col("last_reported").isNotNull() & F.col("bikes").isNotNull())
    counted = counted.withColumn("updated_at", hour_start(F.col("last_reported")))
    order = [F.col("last_reported"), F.col("offset"), F.col("pos"), F.col("partition")]
    in_hour = Window.partitionBy(*STATION, "updated_at").orderBy(*order)
    within = counted.select(
        *STATION, "updated_at", (F.col("bikes") - F.lag("bikes").over(in_hour)).alias("delta")
    ).where(F.col("delta").isNotNull())
    rank = F.struct(*order)
    ends = counted.groupBy(*STATION, "updated_at").agg(
        F.min_by("bikes", rank).alias("first"), F.max_by("bikes", rank).alias("last")
    )
    hours = Window.partitionBy(*STATION).orderBy("updated_at")
    across = ends.select(
        *STATION, "updated_at", (F.col("first") - F.lag("last").over(hours)).alias("delta")
    ).where(F.col("delta").isNotNull())
    delta = F.col("delta")
    return within.unionByName(across).groupBy(*STATION, "updated_at").agg(
        F.sum(F.greatest(delta, F.lit(0))).cast("long").alias("returned"),
        F.sum(F.greatest(-delta, F.lit(0))).cast("long").alias("taken"),
        F.sum(delta).cast("long").alias("net"),
        F.count(F.when(delta != 0, 1)).alias("changes"),
    )

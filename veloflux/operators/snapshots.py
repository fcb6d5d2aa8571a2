"""Snapshot messages: decode, flatten into station readings, quarantine, pack.

A snapshot message is one city's poll: UTF-8 JSON ``{"stations": [...],
"city": ...}`` keyed by the city, as exported from the message queue with its
``partition`` and ``offset``. The same message may appear twice in an export
(same partition and offset); such copies are identical rows and count once.

Copies are removed after flattening, on the small reading rows rather than on
the raw JSON, with a hash aggregate that also collapses copies map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from veloflux.functions import encode_json, epoch_text, epoch_to_ts, parse_listing, utf8_text
from veloflux.functions.json import explode_array, parse_once
from veloflux.operators.copies import drop_copies, has_positions
from veloflux.schemas import SNAPSHOT_STATION

CITY = StructField("city", StringType())
PLACE = [StructField("lat", DoubleType()), StructField("lon", DoubleType())]

READING_COLUMNS = ["partition", "offset", "pos", "city", "station_id", "bikes", "capacity", "last_reported"]


def _parsed(messages: DataFrame, carry: tuple[str, ...] = (), element: StructType = SNAPSHOT_STATION) -> DataFrame:
    """partition, offset, key, ``carry`` columns, value flags, and the parsed body ``m``."""
    text = utf8_text(F.col("value"))
    return messages.select(
        "partition",
        "offset",
        "key",
        *carry,
        parse_once(
            F.col("value").isNull().alias("value_is_null"),
            parse_listing(text, "stations", element, CITY).alias("m"),
        ),
    )


def decode_snapshots(messages: DataFrame) -> DataFrame:
    """One row per readable message: partition, offset, city, n_stations.

    Messages whose value is NULL, not UTF-8, or not a JSON object give no row.
    ``n_stations`` is the length of the stations array, NULL when that field is
    missing or not an array.
    """
    parsed = _parsed(messages)
    readable = parsed.where(F.col("m").isNotNull())
    return readable.select(
        "partition",
        "offset",
        F.col("m.city").alias("city"),
        F.when(F.col("m.items").isNotNull(), F.size("m.items")).cast("int").alias("n_stations"),
    ).distinct()


def snapshot_readings(messages: DataFrame, dedupe: bool = True, carry: tuple[str, ...] = (), located: bool = False) -> DataFrame:
    """One reading per station element of each message.

    Columns: partition, offset, pos (element index), city (the message's),
    station_id, bikes, capacity, last_reported. Counts are strict JSON
    integers; a count sent as text is NULL. ``last_reported`` is decimal epoch
    seconds, fraction dropped; millisecond or ISO times are NULL. A broken
    message yields nothing; a mistyped field only blanks that field, and an
    element that is not an object gives a row of NULL fields.

    Copies of an exported message count once: they are dropped before
    parsing when the messages carry their input positions, else the readings
    are made distinct. ``dedupe=False`` keeps copies; use it only where they
    cannot change the result (picking the latest reading). ``carry`` names
    message columns (such as ``timestamp``) to keep on each reading;
    ``located`` adds lat and lon (JSON numbers, else NULL).
    """
    exact = dedupe and has_positions(messages)
    if exact:
        messages = drop_copies(messages, ["partition", "offset"])
    generator, present = explode_array(F.col("m.items"), ("pos", "s"))
    element = StructType(SNAPSHOT_STATION.fields + PLACE) if located else SNAPSHOT_STATION
    flat = _parsed(messages, carry, element).select(
        "partition", "offset", *carry, F.col("m.city").alias("city"), generator
    ).where(present)
    readings = flat.select(
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        "city",
        F.col("s.station_id").alias("station_id"),
        F.col("s.num_bikes_available").alias("bikes"),
        F.col("s.capacity").alias("capacity"),
        epoch_to_ts(F.col("s.last_reported")).alias("last_reported"),
        *[F.col(f"s.{field.name}").alias(field.name) for field in (PLACE if located else [])],
        *carry,
    )
    return readings.distinct() if dedupe and not exact else readings


def snapshot_rejects(messages: DataFrame) -> DataFrame:
    """Messages that yield no reading, with the first reason that applies.

    ``null_value``, then ``unreadable`` (not UTF-8 or not a JSON object), then
    ``no_stations`` (stations missing, NULL, not an array, or empty). ``city``
    is the message key as text.
    """
    parsed = _parsed(messages)
    reason = (
        F.when(F.col("value_is_null"), F.lit("null_value"))
        .when(F.col("m").isNull(), F.lit("unreadable"))
        .when(F.coalesce(F.size("m.items"), F.lit(-1)) <= 0, F.lit("no_stations"))
    )
    flagged = parsed.select("partition", "offset", F.col("key").cast("string").alias("city"), reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).distinct()


def pack_snapshots(records: DataFrame) -> DataFrame:
    """Pack canonical station records into one message per (poll_id, city).

    ``records`` has poll_id, city, page_offset, pos, station_id, name, lat,
    lon, capacity, num_bikes_available, last_reported. Each message is keyed by
    the city (UTF-8) and its value is ``{"stations": [...], "city": ...}`` with
    the records in (page_offset, pos) order, ``last_reported`` as epoch-seconds
    text and NULL fields left out. Columns: city, poll_id, key, value,
    n_stations.

    A message holds a whole poll of a city, so its size follows the number of
    stations a city has.
    """
    element = F.struct(
        "page_offset",
        "pos",
        "station_id",
        "name",
        "lat",
        "lon",
        "capacity",
        "num_bikes_available",
        epoch_text(F.col("last_reported")).alias("last_reported"),
    )
    grouped = records.groupBy("poll_id", "city").agg(F.sort_array(F.collect_list(element)).alias("elements"))
    stations = F.transform("elements", lambda e: e.dropFields("page_offset", "pos"))
    return grouped.select(
        "city",
        "poll_id",
        F.encode(F.col("city"), "UTF-8").alias("key"),
        encode_json(F.struct(stations.alias("stations"), F.col("city"))).alias("value"),
        F.size("elements").alias("n_stations"),
    )


def stale_readings(messages: DataFrame, bound_seconds: int = 86400) -> DataFrame:
    """Readings whose time trails the message's arrival by more than ``bound_seconds``.

    A station that stops updating keeps sending its old ``last_reported``;
    this lists each such reading with the broker time of its message and the
    lag in seconds. Readings without a time are left out. Columns:
    partition, offset, pos, city, station_id, last_reported, received_at,
    lag_seconds.
    """
    readings = snapshot_readings(messages, carry=("timestamp",))
    lag = F.unix_seconds(F.col("timestamp")) - F.unix_seconds(F.col("last_reported"))
    stale = readings.where(F.col("last_reported").isNotNull() & (lag > bound_seconds))
    return stale.select(
        "partition", "offset", "pos", "city", "station_id", "last_reported",
        F.col("timestamp").alias("received_at"), lag.alias("lag_seconds"),
    )


def stale_station_summary(messages: DataFrame, bound_seconds: int = 86400) -> DataFrame:
    """Per city and arrival day: stations with a timed reading, and how many sent only stale ones.

    A reading is stale if it trails its message's arrival by more than
    ``bound_seconds``; one fresh reading clears the station for that day.
    Columns: city, day, stations, stale_stations.
    """
    readings = snapshot_readings(messages, carry=("timestamp",)).where("last_reported is not null")
    lag = F.unix_micros("timestamp") - F.unix_micros("last_reported")
    stations = readings.groupBy("city", F.to_date("timestamp").alias("day"), "station_id").agg(F.min(lag).alias("least"))
    stale = F.count(F.when(F.col("least") > bound_seconds * 1_000_000, 1))
    return stations.groupBy("city", "day").agg(F.count("*").alias("stations"), stale.alias("stale_stations"))

"""Schemas of the landed tables, the wire formats and the stored tables.

Every reader applies an explicit schema, so an empty folder or a stream can be
read without inference, and so JSON parsing only materialises the fields the
operators use. Unknown JSON fields are skipped by the parser.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# --- landed tables --------------------------------------------------------

# Message-queue export of snapshot messages (the columns of Spark's Kafka source).
SNAPSHOT_ENVELOPE = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Raw responses of the station feeds, one row per fetched page.
FEED_PAGES = _struct(
    ("city", StringType()),
    ("poll_id", LongType()),
    ("feed", StringType()),
    ("page_offset", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

# Raw rain-forecast responses, one row per city per forecast run.
FORECAST_PAGES = _struct(
    ("poll_id", LongType()),
    ("city", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

# City dimension: city name to the commune code of the forecast feed.
CITY_CODES = _struct(("city", StringType()), ("insee", StringType()))

LANDED_TABLES = {
    "snapshots": SNAPSHOT_ENVELOPE,
    "feed_pages": FEED_PAGES,
    "forecast_pages": FORECAST_PAGES,
    "city_codes": CITY_CODES,
}

# --- snapshot message body -------------------------------------------------

# The fields of a station element the reading path uses. Integers are strict
# (a JSON integer, else NULL); last_reported is read as text so that both the
# "1761436882.0" strings and plain JSON numbers arrive intact.
SNAPSHOT_STATION = _struct(
    ("station_id", StringType()),
    ("num_bikes_available", IntegerType()),
    ("capacity", IntegerType()),
    ("last_reported", StringType()),
)

# --- readings ----------------------------------------------------------------

# One flattened station reading from a snapshot message.
READING = _struct(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("pos", IntegerType()),
    ("city", StringType()),
    ("station_id", StringType()),
    ("bikes", IntegerType()),
    ("capacity", IntegerType()),
    ("last_reported", TimestampType()),
)

# --- stored tables ----------------------------------------------------------

HOURLY = _struct(
    ("city", StringType()),
    ("station_id", StringType()),
    ("updated_at", TimestampType()),
    ("bikes", DoubleType()),
    ("capacity", DoubleType()),
)

REALTIME = _struct(
    ("city", StringType()),
    ("station_id", StringType()),
    ("updated_at", TimestampType()),
    ("bikes", IntegerType()),
    ("capacity", IntegerType()),
)

DAILY = _struct(
    ("city", StringType()),
    ("station_id", StringType()),
    ("avg_bikes", DoubleType()),
    ("avg_occupancy_rate", DoubleType()),
    ("updated_at", TimestampType()),
)

WEATHER = _struct(
    ("city", StringType()),
    ("forecast_at", TimestampType()),
    ("proba_rain", IntegerType()),
)

PREDICTION = _struct(
    ("city", StringType()),
    ("station_id", StringType()),
    ("forecast_at", TimestampType()),
    ("proba_rain", IntegerType()),
    ("prediction", DoubleType()),
)

# A quantile sketch of each station's bikes in an hour.
SUMMARIES = _struct(
    ("city", StringType()),
    ("station_id", StringType()),
    ("updated_at", TimestampType()),
    ("summary", BinaryType()),
)

SILENCES = _struct(
    ("city", StringType()),
    ("station_id", StringType()),
    ("silent_from", TimestampType()),
    ("resumed_at", TimestampType()),
)

RAIN_PAIRS = _struct(
    ("city", StringType()),
    ("baseline", DoubleType()),
    ("proba_rain", IntegerType()),
    ("bikes", DoubleType()),
)

STORED_TABLES = {
    "stations": HOURLY,
    "realtime": REALTIME,
    "daily": DAILY,
    "weather": WEATHER,
    "prediction": PREDICTION,
    "readings": READING,
    "availability_summaries": SUMMARIES,
    "silent_stations": SILENCES,
    "rain_pairs": RAIN_PAIRS,
}

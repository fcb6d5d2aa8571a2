"""Station readings joined with the rain forecasts made for their hour, as both arrive.

Either side may come first. A reading waits for forecasts until none can name its hour any more, and a forecast waits
for readings up to ``horizon`` after it was fetched. Both are then forgotten, so the state is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veloflux.functions import hour_start
from veloflux.operators.forecasts import forecast_entries
from veloflux.operators.snapshots import snapshot_readings
from veloflux.streaming.streams import _trigger

KEY = ["partition", "offset", "pos", "poll_id", "forecast_at"]
COLUMNS = ["partition", "offset", "pos", "city", "station_id", "bikes", "last_reported", "poll_id", "forecast_at", "proba_rain"]
LOG = (
    "partition int, offset bigint, pos int, city string, station_id string, bikes int, last_reported timestamp, "
    "poll_id bigint, forecast_at timestamp, proba_rain int, fetched_at timestamp, requested string, entry int"
)


def start_rain_join(
    messages: DataFrame,
    forecast_pages: DataFrame,
    cities: DataFrame,
    checkpoint: str,
    log: str,
    lateness: dt.timedelta = dt.timedelta(days=1),
    horizon: dt.timedelta = dt.timedelta(days=60),
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append a row per reading and forecast of its city and hour to the files at ``log``; read them with ``read_joined``.

    Readings further than ``lateness`` from their message's arrival are left out, and so are forecasts fetched after the time they
    speak of. Messages and responses may arrive up to ``lateness`` out of order. ``horizon`` is how far ahead a run may forecast.
    """
    late, hour = f"{int(lateness.total_seconds())} seconds", dt.timedelta(hours=1)
    messages = messages.withWatermark("timestamp", late).dropDuplicates(["partition", "offset", "timestamp"])
    lag = F.abs(F.unix_micros("last_reported") - F.unix_micros("timestamp"))
    readings = snapshot_readings(messages, dedupe=False, carry=("timestamp",)).where(lag <= int(lateness.total_seconds() * 1_000_000))
    readings = readings.drop("capacity").withColumn("hour", hour_start(F.col("last_reported"))).alias("r")

    entries = forecast_entries(forecast_pages.withWatermark("fetched_at", late)).join(cities.select("city", "insee"), "insee")
    forecasts = entries.where("fetched_at <= forecast_at").withColumn("hour", hour_start(F.col("forecast_at")))
    forecasts = forecasts.withColumnRenamed("pos", "entry").alias("f")

    # The times of arrival follow from the rest of the condition; they tell Spark when a row can be forgotten.
    same_hour = (F.col("r.city") == F.col("f.city")) & (F.col("r.hour") == F.col("f.hour"))
    in_time = (F.col("fetched_at") <= F.col("timestamp") + F.lit(lateness + hour)) & (
        F.col("timestamp") <= F.col("fetched_at") + F.lit(horizon + lateness + hour)
    )
    joined = readings.join(forecasts, same_hour & in_time).select(
        *[F.col(f"r.{c}") for c in COLUMNS[:7]], "poll_id", "forecast_at", "proba_rain", "fetched_at", "requested", "entry"
    )
    writer = joined.writeStream.outputMode("append").format("parquet").option("path", log)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger, available_now).start()


def read_joined(spark: SparkSession, log: str) -> DataFrame:
    """The joined rows; where a run speaks of a city's hour more than once, the forecast fetched last counts."""
    rows = spark.read.schema(LOG).parquet(log)
    newest = F.max_by(F.struct("city", "station_id", "bikes", "last_reported", "proba_rain"), F.struct("fetched_at", "requested", "entry"))
    return rows.groupBy(*KEY).agg(newest.alias("j")).select("*", "j.*").select(*COLUMNS)

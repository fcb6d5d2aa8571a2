"""Expected bikes per station for every hour of a day, by a trained model.

The model is a ridge regression on how far a station's bikes will be from its mean: its usual level at that hour
of the day, the same hour of the day before, the day before as a whole, its last known hour, and the rain
forecast. It learns from the latest known days, each described by nothing but what was known when that day began, so it is
trained on the task that it will do. ``train`` saves the fitted model; ``forecast`` reads it back, so a model can be trained once
a week and used every day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.functions.time import as_date, hour_start, utc_timestamp
from veloflux.operators.forecasts import forecast_records

STATION = ["city", "station_id"]
INPUTS = ["usual_gap", "yesterday_gap", "day_gap", "last_gap", "rain_level", "level"]


def known_rain(pages: DataFrame, cities: DataFrame, day: dt.date) -> DataFrame:
    """(city, hour, proba_rain) of the newest run that had been fetched completely before ``day``."""
    runs = pages.groupBy("poll_id").agg(F.max("fetched_at").alias("complete")).where(F.col("complete") < utc_timestamp(day))
    known = forecast_records(pages, cities).join(runs.select("poll_id"), "poll_id", "left_semi")
    newest = F.max_by("proba_rain", F.struct("poll_id", "forecast_at"))
    return known.groupBy("city", hour_start(F.col("forecast_at")).alias("hour")).agg(newest.alias("proba_rain"))


def station_hours(hourly: DataFrame, rain: DataFrame, day: dt.date) -> DataFrame:
    """A row for each hour of ``day`` and station with a known hour: the model's INPUTS, ``mean``, and ``actual`` (NULL if none).

    Only hours before ``day`` and ``rain`` enter the inputs. One aggregation per station gives all 24 rows.
    """
    start, before = utc_timestamp(day), utc_timestamp(day - dt.timedelta(days=1))
    at, known = F.col("updated_at"), F.col("updated_at") < start

    def of_hour(hour: int):
        later = F.expr(f"INTERVAL {hour} HOURS")
        return F.struct(
            F.avg(F.when(known & (F.hour(at) == hour), F.col("bikes"))).alias("usual"),
            F.max(F.when(at == before + later, F.col("bikes"))).alias("yesterday"),
            F.max(F.when(at == start + later, F.col("bikes"))).alias("actual"),
        )

    stations = hourly.where(at < start + F.expr("INTERVAL 1 DAY")).groupBy(*STATION).agg(
        F.avg(F.when(known, F.col("bikes"))).alias("mean"),
        F.avg(F.when(known & (at >= before), F.col("bikes"))).alias("last_day"),
        F.max_by("bikes", F.when(known & F.col("bikes").isNotNull(), at)).alias("last"),
        F.array(*map(of_hour, range(24))).alias("hours"),
    ).where("mean is not null")
    rows = stations.select(*STATION, "mean", "last_day", "last", F.posexplode("hours").alias("number", "h"))
    rows = rows.withColumn("hour", F.timestamp_seconds(F.unix_seconds(start) + 3600 * F.col("number")))
    rows = rows.join(rain, ["city", "hour"], "left")

    def gap(value: str):
        return F.coalesce(F.col(value) - F.col("mean"), F.lit(0.0))

    return rows.select(
        *STATION, "hour", "mean", F.col("h.actual").alias("actual"), gap("h.usual").alias("usual_gap"), gap("h.yesterday").alias("yesterday_gap"),
        gap("last_day").alias("day_gap"), gap("last").alias("last_gap"), F.col("mean").alias("level"),
        (F.coalesce(F.col("proba_rain") / 100, F.lit(0.0)) * F.col("mean")).alias("rain_level"),
    )


def train(hourly: DataFrame, pages: DataFrame, cities: DataFrame, day: dt.date | str, path: str, days: int = 4) -> None:
    """Fit the model on the latest ``days`` known days before ``day`` and save it at ``path``."""
    day = as_date(day)
    hourly = hourly.where(F.col("updated_at") < utc_timestamp(day))
    past = [day - dt.timedelta(days=back) for back in range(1, days + 1)]
    rows = reduce(DataFrame.unionByName, [station_hours(hourly, known_rain(pages, cities, d), d) for d in past]).where("actual is not null")
    if rows.isEmpty():
        # With a single known day there is nothing before it; the model then learns that day's own shape.
        rows = station_hours(hourly, known_rain(pages, cities, day), day).withColumn("actual", F.col("mean") + F.col("usual_gap"))
    regression = LinearRegression(featuresCol="inputs", labelCol="gap", predictionCol="expected_gap", regParam=0.1, standardization=True)
    stages = Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), regression])
    stages.fit(rows.withColumn("gap", F.col("actual") - F.col("mean"))).write().save(path)


def forecast(hourly: DataFrame, pages: DataFrame, cities: DataFrame, day: dt.date | str, path: str) -> DataFrame:
    """Expected bikes for every hour of ``day`` by the model saved at ``path``: city, station_id, hour, prediction, actual."""
    day = as_date(day)
    rows = PipelineModel.load(path).transform(station_hours(hourly, known_rain(pages, cities, day), day))
    prediction = F.greatest(F.col("mean") + F.col("expected_gap"), F.lit(0.0))
    return rows.select(*STATION, "hour", prediction.alias("prediction"), "actual")

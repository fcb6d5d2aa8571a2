"""Periods in which riders found no bike, or no free dock, at a station.

A period is a run of successive readings in the same state. Runs are first found within each station-hour. Only an
hour's first and last run can go on in another hour, so a station's whole history is ordered through at most two rows
an hour, however often the station reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veloflux.functions import hour_start
from veloflux.operators.occupancy import FREE_DOCK_CITIES, STATION


def reading_kind() -> Column:
    """``empty`` without a bike, ``full`` without a free dock, else NULL."""
    free_docks = F.col("city").isin(FREE_DOCK_CITIES) & F.col("city").isNotNull()
    full = F.when(free_docks, F.col("capacity") < 1).otherwise(F.col("bikes") >= F.col("capacity"))
    return F.when(F.col("bikes") < 1, "empty").when(full, "full")


def outage_periods(readings: DataFrame) -> DataFrame:
    """One row per longest run of ``empty`` or of ``full`` readings of a station.

    Readings without a time or bikes are left out; of those with equal times the last to arrive counts. Columns: city, station_id,
    kind, started_at, ended_at (the first reading after the run, NULL if there is none), readings.
    """
    known = readings.where("last_reported is not null and bikes is not null")
    last = F.max_by(F.struct(reading_kind().alias("kind")), F.struct("offset", "pos", "partition"))
    moments = known.groupBy(*STATION, F.col("last_reported").alias("at")).agg(last.alias("r"))
    moments = moments.select(*STATION, hour_start(F.col("at")).alias("hour"), "at", "r.kind")

    in_hour = Window.partitionBy(*STATION, "hour").orderBy("at")
    changed = (F.row_number().over(in_hour) == 1) | ~F.col("kind").eqNullSafe(F.lag("kind").over(in_hour))
    runs = moments.withColumn("changed", changed.cast("int")).withColumn("number", F.sum("changed").over(in_hour))
    runs = runs.groupBy(*STATION, "hour", "number", "kind").agg(F.min("at").alias("started_at"), F.count("*").alias("readings"))
    by_number = Window.partitionBy(*STATION, "hour").orderBy("number")
    runs = runs.withColumn("ended_at", F.lead("started_at").over(by_number))
    inner = (F.col("number") > 1) & F.col("ended_at").isNotNull()

    # A later run of an hour follows one of another kind, so only first runs can continue what came before.
    in_order = Window.partitionBy(*STATION).orderBy("started_at")
    edges = runs.where(~inner).withColumn("ended_at", F.coalesce("ended_at", F.lead("started_at").over(in_order)))
    starts = (F.col("number") > 1) | (F.row_number().over(in_order) == 1) | ~F.col("kind").eqNullSafe(F.lag("kind").over(in_order))
    edges = edges.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(in_order))
    joined = edges.where("kind is not null").groupBy(*STATION, "period", "kind").agg(
        F.min("started_at").alias("started_at"), F.max_by("ended_at", "started_at").alias("ended_at"), F.sum("readings").alias("readings")
    )
    columns = [*STATION, "kind", "started_at", "ended_at", "readings"]
    return joined.select(*columns).unionByName(runs.where(inner & F.col("kind").isNotNull()).select(*columns))

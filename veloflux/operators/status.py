"""The live status of each station: its latest reading.

``by="arrival"`` takes the reading that arrived last, the greatest
(offset, pos): a city's messages share a key and therefore a partition, whose
offsets grow with arrival. A message delivered hours late therefore wins over
newer readings that arrived before it. ``by="event_time"`` takes the greatest
``last_reported`` instead (NULL lowest, ties to the later arrival), so late
messages cannot overwrite newer readings.

Time, bikes and capacity always come from the one chosen reading, NULLs
included. ``max_by`` over a struct is a built-in aggregate with a partial
step, so a station with very many readings is reduced before the shuffle.
Copies of a message are equal in key and value and cannot change the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION = ["city", "station_id"]


ARRIVAL = ("offset", "pos", "partition")


def latest_status(readings: DataFrame, by: str = "arrival", arrival: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """One row per station: city, station_id, updated_at, bikes, capacity.

    ``readings`` has city, station_id, last_reported, bikes, capacity and the
    ``arrival`` columns, most significant first (for landed feed records:
    poll_id, page_offset, pos).
    """
    arrival = [F.col(c) for c in arrival]
    if by == "arrival":
        order = F.struct(*arrival)
    elif by == "event_time":
        has_time = F.col("last_reported").isNotNull()
        order = F.struct(has_time.alias("has_time"), F.col("last_reported"), *arrival)
    else:
        raise ValueError(f"unknown ordering {by!r}; use 'arrival' or 'event_time'")
    value = F.struct(F.col("last_reported").alias("updated_at"), "bikes", "capacity")
    latest = readings.groupBy(*STATION).agg(F.max_by(value, order).alias("v"))
    return latest.select(*STATION, "v.updated_at", "v.bikes", "v.capacity")

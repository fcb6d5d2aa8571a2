"""How many bikes a station has at bad, usual and good times, from stored hourly summaries.

Each station-hour has a quantile sketch of its bikes. Sketches merge, so any period is answered from the stored ones without reading a message
again. A sketch of size ``SKETCH_SIZE`` misplaces a rank by about 0.25 % at most; small ones are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veloflux.functions import hour_start, utc_timestamp
from veloflux.operators.snapshots import snapshot_readings
from veloflux.plans.jobs import HOURLY_KEYS
from veloflux.sinks.store import TableStore
from veloflux.streaming.streams import HOURLY_TRIGGER, _trigger, unique_messages

STATION = ["city", "station_id"]
SUMMARIES = "availability_summaries"
SKETCH_SIZE = 2000
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def start_summaries(
    messages: DataFrame, store: TableStore, checkpoint: str, trigger: str | None = HOURLY_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Keep one summary per station and hour up to date as messages arrive, late ones included."""
    readings = snapshot_readings(unique_messages(messages), dedupe=False).where("bikes is not null and last_reported is not null")
    sketch = F.kll_sketch_agg_bigint(F.col("bikes").cast("long"), SKETCH_SIZE)
    hourly = readings.groupBy(*STATION, hour_start(F.col("last_reported")).alias("updated_at")).agg(sketch.alias("summary"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, SUMMARIES, HOURLY_KEYS)

    writer = hourly.writeStream.outputMode("update").foreachBatch(upsert)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger, available_now).start()


def availability_percentiles(store: TableStore, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per station, the number of readings from ``start`` up to ``end`` (whole hours) and the bikes at 10, 50 and 90 % of them."""
    hours = store.read_days(SUMMARIES, utc_timestamp(start), utc_timestamp(end))
    merged = hours.groupBy(*STATION).agg(F.kll_merge_agg_bigint("summary", SKETCH_SIZE).alias("summary"))
    quantiles = [F.kll_sketch_get_quantile_bigint("summary", F.lit(share)).cast("int").alias(name) for name, share in SHARES.items()]
    return merged.select(*STATION, F.kll_sketch_get_n_bigint("summary").alias("readings"), *quantiles)

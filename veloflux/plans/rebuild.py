"""Rebuild every stored table from the landed responses alone.

The chain is the one of daily operation: pages become one message per poll and city, the messages are read back as a
stream into the hourly and live status tables, and the daily report and the prediction follow from those. Everything can be
repeated: polls that are on the topic already are not published again, the streams go on from their checkpoints, and tables
are upserted or replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.operators.feeds import DIALECTS, page_rejects
from veloflux.operators.gbfs import GBFS_CITIES, orphan_status
from veloflux.operators.snapshots import pack_snapshots
from veloflux.plans import jobs
from veloflux.schemas import SNAPSHOT_ENVELOPE
from veloflux.sinks.store import TableStore
from veloflux.sources.stream import read_snapshot_stream
from veloflux.streaming.streams import await_all, run_station_streams


def publish_polls(records: DataFrame, topic: str) -> None:
    """Append one message per poll and city to the folder ``topic``, in the form of a message-queue export.

    A city has its own partition and a poll its own offset, so a poll that was published before is recognised and left out.
    """
    cities = F.array(*map(F.lit, [*DIALECTS, *GBFS_CITIES]))
    messages = pack_snapshots(records).select(
        "key", "value", F.lit("stations").alias("topic"), F.array_position(cities, F.col("city")).cast("int").alias("partition"),
        F.col("poll_id").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    try:
        published = records.sparkSession.read.schema(SNAPSHOT_ENVELOPE).parquet(topic).select("partition", "offset")
        messages = messages.join(published, ["partition", "offset"], "left_anti")
    except AnalysisException:
        pass  # Nothing was published to this folder so far.
    messages.select(*SNAPSHOT_ENVELOPE.fieldNames()).write.mode("append").parquet(topic)


def rebuild_stored_tables(
    pages: DataFrame, forecasts: DataFrame, cities: DataFrame, store: TableStore, topic: str, first_as_of: dt.date | str, as_of: dt.date | str
) -> DataFrame:
    """Fill ``stations``, ``realtime``, ``weather``, ``daily`` (for every run date in the range) and ``prediction``; returns the last.

    Unusable pages, orphaned station states and unusable forecasts go to ``feed_rejects``, ``gbfs_orphans`` and ``forecast_rejects``.
    """
    store.replace(page_rejects(pages), "feed_rejects")
    store.replace(orphan_status(pages, GBFS_CITIES), "gbfs_orphans")
    publish_polls(jobs.station_records(pages), topic)
    messages = read_snapshot_stream(store.spark, topic)
    await_all(run_station_streams(messages, store, store.path("checkpoints"), store.path("readings_log"), available_now=True))
    jobs.refresh_weather(forecasts, cities, store)
    jobs.run_daily_backfill(store, first_as_of, as_of)
    return jobs.run_prediction(store, as_of)

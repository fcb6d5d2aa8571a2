"""Long-running Structured Streaming queries over the snapshot stream.

Three queries keep the station dashboard's tables:

* ``start_hourly``  - running hourly means per station, upserted into the
  ``stations`` table on each trigger (update mode, so only changed hours are
  written). No lateness cutoff by default: a reading of any age revises its
  hour. ``watermark=`` bounds state by dropping readings that are later than
  that behind the newest event time.
* ``start_latest``  - the latest reading per station, replacing the
  ``realtime`` table on each trigger (complete mode over one row per station).
* ``start_tap``     - every flattened reading appended to a log (the console by
  default, untruncated), for inspection and replay.

Each can read the message stream itself; ``run_station_streams`` reads it once,
into the readings log, and feeds the other two from the log. Each query keeps
its own checkpoint, so a restart resumes where it stopped without losing or
double-counting messages. A message exported twice (same partition and
offset) is read once: repeated (partition, offset) keys are dropped with
streaming deduplication, whose state is one key per message. Picking the
latest reading is insensitive to copies and needs no such state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veloflux.operators.occupancy import hourly_availability
from veloflux.operators.snapshots import READING_COLUMNS, snapshot_readings
from veloflux.operators.status import latest_status
from veloflux.plans.jobs import HOURLY_KEYS
from veloflux.schemas import READING
from veloflux.sinks.store import TableStore

# Trigger intervals of the station dashboard: live status every 7 minutes,
# hourly means every 10 minutes; the log writes as data arrives.
LATEST_TRIGGER = "7 minutes"
HOURLY_TRIGGER = "10 minutes"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of executor memory.

    Without a watermark the hourly state grows by one row per station and
    hour, which outgrows memory on long runs. Call before a query first
    starts: its checkpoint records the provider.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def unique_messages(messages: DataFrame, within: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a message (same partition and offset).

    By default every key is remembered, so a copy is caught however late it
    comes (state: one key per message). ``within`` (such as ``"1 day"``)
    remembers keys only that long after their broker timestamp, which bounds
    the state; a copy delivered later than that is no longer caught.
    """
    if within:
        return messages.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(["partition", "offset"])
    return messages.dropDuplicates(["partition", "offset"])


def start_hourly(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: str | None = HOURLY_TRIGGER,
    available_now: bool = False,
    watermark: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep the ``stations`` table of hourly means up to date from the message stream.

    With ``watermark`` both state stores are bounded by event time: repeated
    readings are recognised by a key that includes their time, and hours older
    than the watermark are closed and forgotten.
    """
    if watermark:
        readings = snapshot_readings(messages, dedupe=False)
        return start_hourly_from_readings(readings, store, checkpoint, trigger, available_now, watermark,
                                          query_name, unique=False)
    readings = snapshot_readings(unique_messages(messages), dedupe=False)
    return start_hourly_from_readings(readings, store, checkpoint, trigger, available_now, None, query_name)


def start_hourly_from_readings(
    readings: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: str | None = HOURLY_TRIGGER,
    available_now: bool = False,
    watermark: str | None = None,
    query_name: str | None = None,
    unique: bool = True,
) -> StreamingQuery:
    """Keep the ``stations`` table up to date from a stream of readings.

    ``unique`` says each reading arrives once (as from the readings log);
    otherwise repeated readings are dropped: with ``watermark`` by a key that
    includes their time, so the state is bounded, else by position alone.
    """
    if watermark:
        readings = readings.where(F.col("last_reported").isNotNull()).withWatermark("last_reported", watermark)
        if not unique:
            readings = readings.dropDuplicates(["partition", "offset", "pos", "last_reported"])
        hourly = hourly_availability(readings, windowed=True)
    else:
        if not unique:
            readings = readings.dropDuplicates(["partition", "offset", "pos"])
        hourly = hourly_availability(readings)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, "stations", HOURLY_KEYS)

    writer = hourly.writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger, available_now).start()


def start_latest(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    by: str = "arrival",
    trigger: str | None = LATEST_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep the ``realtime`` table of each station's latest reading, replaced on each trigger.

    ``by="arrival"`` takes the last-arrived reading; ``by="event_time"`` the
    newest ``last_reported``, so late messages do not overwrite newer readings.
    """
    readings = snapshot_readings(messages, dedupe=False)
    return start_latest_from_readings(readings, store, checkpoint, by, trigger, available_now, query_name)


def start_latest_from_readings(
    readings: DataFrame,
    store: TableStore,
    checkpoint: str,
    by: str = "arrival",
    trigger: str | None = LATEST_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep the ``realtime`` table up to date from a stream of readings."""
    latest = latest_status(readings, by=by)

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, "realtime")

    writer = latest.writeStream.outputMode("complete").foreachBatch(replace)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger, available_now).start()


def start_tap(
    messages: DataFrame,
    checkpoint: str,
    fmt: str = "console",
    path: str | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    query_name: str | None = None,
    dedupe_within: str | None = None,
) -> StreamingQuery:
    """Append every reading to a log sink: the console (untruncated) or files at ``path``.

    ``dedupe_within`` bounds the memory of delivered messages (see ``unique_messages``).
    """
    readings = snapshot_readings(unique_messages(messages, dedupe_within), dedupe=False).select(*READING_COLUMNS)
    writer = readings.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if fmt == "console":
        writer = writer.option("truncate", "false")
    elif path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger, available_now).start()


def read_readings_log(spark, path: str) -> DataFrame:
    """The readings log as a stream: each committed reading once, in commit order."""
    return spark.readStream.schema(READING).parquet(path)


def run_station_streams(
    messages: DataFrame,
    store: TableStore,
    checkpoint_root: str,
    log_path: str,
    available_now: bool = False,
    hourly_trigger: str | None = HOURLY_TRIGGER,
    latest_trigger: str | None = LATEST_TRIGGER,
    rocksdb: bool = False,
    dedupe_within: str | None = None,
    watermark: str | None = None,
) -> list[StreamingQuery]:
    """Read the snapshot stream once and keep the hourly, live-status and log tables.

    The log query parses each message once, drops repeated deliveries and
    appends the readings to a Parquet log at ``log_path``; the file sink
    commits each micro-batch exactly once. The hourly and live-status queries
    stream from that log, so the JSON is parsed once however many tables are
    kept. Each query has its own checkpoint under ``checkpoint_root``.

    With ``available_now`` the log is brought up to date first and the two
    table queries then consume it; otherwise all three run side by side.
    Returns the queries; pass them to ``await_all`` to watch every one.
    ``rocksdb=True`` keeps their state in RocksDB (see ``use_rocksdb_state``);
    ``dedupe_within`` bounds the log query's memory of delivered messages, and
    ``watermark`` the hourly query's: readings later than that no longer revise their hour.
    """
    spark = messages.sparkSession
    if rocksdb:
        use_rocksdb_state(spark)
    log = start_tap(messages, os.path.join(checkpoint_root, "log"), "parquet", log_path, None, available_now,
                    dedupe_within=dedupe_within)
    if available_now:
        await_all([log])
    readings = read_readings_log(spark, log_path)
    hourly = start_hourly_from_readings(readings, store, os.path.join(checkpoint_root, "hourly"), hourly_trigger,
                                        available_now, watermark)
    latest = start_latest_from_readings(readings, store, os.path.join(checkpoint_root, "latest"), "arrival",
                                        latest_trigger, available_now)
    return [log, hourly, latest]


def await_all(queries: list[StreamingQuery], poll_seconds: int = 5) -> None:
    """Wait until every query has ended; a failure in any stops the rest and is raised.

    All queries are watched, not just one, so a failed query is noticed even
    while the others keep running.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                error = q.exception()
                if error is not None:
                    raise error
                if not q.isActive:
                    pending.remove(q)
            if pending:
                pending[0].awaitTermination(poll_seconds)
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise

"""Streaming queries: results independent of batch boundaries, restarts and late data."""

import os

import pyspark.sql.functions as F
import pytest

from tests import brute
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_folder
from tests.helpers import BASE_TIME, epoch, message, messages_df, station
from veloflux.functions import utc_timestamp
from veloflux.plans.stream_queries import stream_readings_tap
from veloflux.session import scratch_path
from veloflux.sinks.store import TableStore
from veloflux.sources.stream import read_snapshot_stream
from veloflux.sources.tables import read_landed
from veloflux.streaming import (
    await_all,
    run_station_streams,
    start_hourly,
    start_latest,
    start_tap,
    use_rocksdb_state,
)


def land(df, folder, name):
    """Write one arrival file; later writes get later modification times."""
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def stream_of(spark, folder):
    return read_snapshot_stream(spark, folder, recursiveFileLookup="true", maxFilesPerTrigger="1")


@pytest.fixture(scope="module")
def arrivals(spark):
    """The sf0.001 export in three arrival files; first-day messages arrive last."""
    messages = read_landed(spark, data_folder("sf0.001"), "snapshots")
    first_day = F.col("timestamp") < utc_timestamp(BASE_TIME.replace(day=27, hour=0))
    middle = F.col("timestamp") < utc_timestamp(BASE_TIME.replace(day=30, hour=0))
    return [
        messages.where(~first_day & middle),
        messages.where(~middle),
        messages.where(first_day),
    ]


def test_stream_tables_equal_batch_across_restart(spark, arrivals):
    folder = data_folder("sf0.001")
    landing = scratch_path(spark, "landing")
    store = TableStore(spark, scratch_path(spark, "store"))
    checkpoints = scratch_path(spark, "checkpoints")
    log = store.path("log")

    def run():
        stream = stream_of(spark, landing)
        await_all([
            start_hourly(stream, store, checkpoints + "/hourly", available_now=True),
            start_latest(stream, store, checkpoints + "/latest", available_now=True),
            start_tap(stream, checkpoints + "/log", fmt="parquet", path=log, available_now=True),
        ])

    land(arrivals[0], landing, "a")
    land(arrivals[1], landing, "b")
    run()
    land(arrivals[2], landing, "c")
    run()

    assert_same_rows(rows_of(store.read("stations")), brute.hourly_availability(folder))
    assert_same_rows(rows_of(store.read("realtime")), brute.latest_status(folder))
    assert_same_rows(rows_of(spark.read.parquet(log)), brute.snapshot_readings(folder))


def test_latest_by_event_time_ignores_late_messages(spark, arrivals):
    folder = data_folder("sf0.001")
    landing = scratch_path(spark, "landing")
    store = TableStore(spark, scratch_path(spark, "store"))
    checkpoint = scratch_path(spark, "checkpoint")
    for name, part in zip("abc", arrivals):
        land(part, landing, name)
    await_all([start_latest(stream_of(spark, landing), store, checkpoint, by="event_time", available_now=True)])
    assert_same_rows(rows_of(store.read("realtime")), brute.latest_status(folder, by="event_time"))


def _late_reading_batches(spark):
    """2 and 4 bikes in hour 10, then hour 15 twice, then a late 12 bikes in hour 10 (made up)."""
    t10 = epoch(BASE_TIME)
    t15 = epoch(BASE_TIME.replace(hour=15))
    return [
        messages_df(spark, [message(0, 1, "lyon", [station("s1", 2, 10, t10), station("s1", 4, 10, t10 + 60)])]),
        messages_df(spark, [message(0, 2, "lyon", [station("s1", 7, 10, t15)])]),
        messages_df(spark, [message(0, 3, "lyon", [station("s1", 8, 10, t15 + 60)])]),
        messages_df(spark, [message(0, 4, "lyon", [station("s1", 12, 10, t10 + 120)])]),
    ]


@pytest.mark.parametrize("watermark, expected", [(None, 6.0), ("2 hours", 3.0)])
def test_late_reading_revises_its_hour_unless_watermarked(spark, watermark, expected):
    landing = scratch_path(spark, "landing")
    store = TableStore(spark, scratch_path(spark, "store"))
    checkpoint = scratch_path(spark, "checkpoint")
    for i, batch in enumerate(_late_reading_batches(spark)):
        land(batch, landing, f"batch{i}")
        stream = stream_of(spark, landing)
        await_all([start_hourly(stream, store, checkpoint, available_now=True, watermark=watermark)])
    hour10 = store.read("stations").where(F.hour("updated_at") == 10).collect()
    assert [r.bikes for r in hour10] == [expected]


@pytest.mark.parametrize("watermark, expected", [(None, 6.0), ("2 hours", 3.0)])
def test_station_streams_pass_on_the_watermark(spark, watermark, expected):
    landing, store = scratch_path(spark, "landing"), TableStore(spark, scratch_path(spark, "store"))
    checkpoints, log = scratch_path(spark, "checkpoints"), scratch_path(spark, "log")
    for i, batch in enumerate(_late_reading_batches(spark)):
        land(batch, landing, f"f{i}")
        await_all(run_station_streams(stream_of(spark, landing), store, checkpoints, log, available_now=True, watermark=watermark))
    hour10 = store.read("stations").where(F.hour("updated_at") == 10).collect()
    assert [r.bikes for r in hour10] == [expected]


def test_copies_of_a_message_count_once_in_stream(spark):
    t = epoch(BASE_TIME)
    one = message(0, 7, "lyon", [station("s1", 2, 10, t)])
    landing = scratch_path(spark, "landing")
    store = TableStore(spark, scratch_path(spark, "store"))
    land(messages_df(spark, [one, one, message(0, 8, "lyon", [station("s1", 8, 10, t)])]), landing, "a")
    land(messages_df(spark, [one]), landing, "b")
    await_all([start_hourly(stream_of(spark, landing), store, scratch_path(spark, "ck"), available_now=True)])
    assert [r.bikes for r in store.read("stations").collect()] == [5.0]


def test_start_at_latest_skips_existing_messages(spark):
    t = epoch(BASE_TIME)
    landing = scratch_path(spark, "landing")
    store = TableStore(spark, scratch_path(spark, "store"))
    checkpoint = scratch_path(spark, "checkpoint")
    offsets = checkpoint + "-offsets"
    land(messages_df(spark, [message(0, 1, "lyon", [station("old", 1, 10, t)])]), landing, "a")

    def run():
        stream = read_snapshot_stream(spark, landing, starting="latest", offsets_location=offsets,
                                      recursiveFileLookup="true")
        await_all([start_latest(stream, store, checkpoint, available_now=True)])

    run()
    land(messages_df(spark, [message(0, 2, "lyon", [station("new", 3, 10, t)])]), landing, "b")
    run()
    assert [r.station_id for r in store.read("realtime").collect()] == ["new"]


def test_hourly_stream_with_rocksdb_state(spark):
    t = epoch(BASE_TIME)
    landing = scratch_path(spark, "landing")
    store = TableStore(spark, scratch_path(spark, "store"))
    land(messages_df(spark, [message(0, 1, "lyon", [station("s1", 2, 10, t), station("s1", 6, 10, t)])]), landing, "a")
    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    use_rocksdb_state(spark)
    try:
        await_all([start_hourly(stream_of(spark, landing), store, scratch_path(spark, "ck"), available_now=True)])
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)
    assert [r.bikes for r in store.read("stations").collect()] == [4.0]


def test_station_streams_read_the_topic_once_and_match_batch(spark, arrivals, capsys):
    folder = data_folder("sf0.001")
    landing = scratch_path(spark, "landing")
    store = TableStore(spark, scratch_path(spark, "store"))
    checkpoints = scratch_path(spark, "checkpoints")
    log = store.path("readings_log")

    def run():
        queries = run_station_streams(stream_of(spark, landing), store, checkpoints, log, available_now=True)
        await_all(queries)
        return queries

    land(arrivals[0], landing, "a")
    run()
    land(arrivals[1], landing, "b")
    land(arrivals[2], landing, "c")
    log_query, hourly_query, latest_query = run()

    assert_same_rows(rows_of(store.read("stations")), brute.hourly_availability(folder))
    assert_same_rows(rows_of(store.read("realtime")), brute.latest_status(folder))
    assert_same_rows(rows_of(spark.read.parquet(log)), brute.snapshot_readings(folder))
    capsys.readouterr()
    log_query.explain()
    assert "from_json" in capsys.readouterr().out
    for table_query in (hourly_query, latest_query):
        table_query.explain()
        assert "from_json" not in capsys.readouterr().out


def test_bounded_deduplication_catches_close_copies(spark):
    t = epoch(BASE_TIME)
    one = message(0, 7, "lyon", [station("s1", 2, 10, t)])
    landing = scratch_path(spark, "landing")
    log = scratch_path(spark, "log")
    land(messages_df(spark, [one, one, message(0, 8, "lyon", [station("s1", 8, 10, t)])]), landing, "a")
    await_all([start_tap(stream_of(spark, landing), scratch_path(spark, "ck"), fmt="parquet", path=log,
                         available_now=True, dedupe_within="1 day")])
    assert sorted(r.offset for r in spark.read.parquet(log).collect()) == [7, 8]


@pytest.mark.parametrize("count", [0, 6])
def test_stream_reads_a_table_that_is_a_folder_of_files(spark, count):
    folder = scratch_path(spark, "landed")
    rows = [message(0, i, "lyon", [station("s1", i, 10, epoch(BASE_TIME))]) for i in range(count)]
    messages_df(spark, rows).repartition(3).write.parquet(os.path.join(folder, "snapshots.parquet"))
    log = stream_readings_tap(spark, folder)
    assert sorted((r.offset, r.bikes) for r in log.collect()) == [(i, i) for i in range(count)]

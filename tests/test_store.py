"""The table store: keyed upsert by day partition, replace, and the jobs that write."""

import datetime as dt
import os

from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_folder
from veloflux.plans import jobs, queries
from veloflux.session import scratch_path
from veloflux.sinks.store import TableStore

HOURLY = "city string, station_id string, updated_at timestamp, bikes double, capacity double"


def test_upsert_replaces_keys_and_is_idempotent(spark):
    store = TableStore(spark, scratch_path(spark, "store"))
    day1, day2 = dt.datetime(2025, 10, 28, 10), dt.datetime(2025, 10, 29, 10)
    store.upsert(spark.createDataFrame([("lyon", "a", day1, 1.0, 5.0), ("lyon", "b", day1, 2.0, 5.0),
                                        ("lyon", "c", day2, 3.0, 5.0)], HOURLY), "stations", jobs.HOURLY_KEYS)
    day2_files = sorted(os.listdir(os.path.join(store.path("stations"), "day=2025-10-29")))
    batch = spark.createDataFrame([("lyon", "a", day1, 9.0, 5.0), ("lyon", "z", day1, 5.0, 5.0),
                                   ("lyon", None, day1, 7.0, 5.0)], HOURLY)
    for _ in range(2):
        store.upsert(batch, "stations", jobs.HOURLY_KEYS)
    got = rows_of(store.read("stations"))
    assert_same_rows(got, [("lyon", "a", day1, 9.0, 5.0), ("lyon", "b", day1, 2.0, 5.0),
                           ("lyon", "z", day1, 5.0, 5.0), ("lyon", None, day1, 7.0, 5.0),
                           ("lyon", "c", day2, 3.0, 5.0)])
    assert sorted(os.listdir(os.path.join(store.path("stations"), "day=2025-10-29"))) == day2_files


def test_daily_job_twice_leaves_table_unchanged(spark):
    store = queries.new_store(spark)
    folder = data_folder("sf0.001")
    store.upsert(queries.hourly_availability(spark, folder), "stations", jobs.HOURLY_KEYS)
    first = rows_of(jobs.run_daily(store, "2025-11-03"))
    second = rows_of(jobs.run_daily(store, "2025-11-03"))
    assert_same_rows(second, first)
    assert_same_rows(rows_of(store.read("daily")), first)


def test_ingest_publishes_one_message_per_city_and_poll(spark):
    folder = data_folder("sf0.001")
    published = queries.publish_snapshots(spark, folder)
    records = queries.ingest_station_feeds(spark, folder)
    keys = {(r.city, r.poll_id) for r in records.select("city", "poll_id").collect()}
    assert sorted((r.city, r.poll_id) for r in published.collect()) == sorted(keys)
    assert all(r.key.decode("utf-8") == r.city for r in published.collect())
    assert sum(r.n_stations for r in published.collect()) == records.count()

"""Physical plans: pushed filters, pruned partitions, broadcasts, no Python in the hot path."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from veloflux.functions import utc_timestamp
from veloflux.functions.time import day_bounds
from veloflux.operators.copies import drop_copies
from veloflux.plans import jobs, queries
from veloflux.sources.tables import read_landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["snapshot_readings", "hourly_availability", "latest_status",
                                  "ingest_station_feeds",
                                  "feed_page_rejects", "snapshot_rejects"])
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(queries, name)(spark, data_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(queries.hourly_availability(spark, data_folder("sf0.001")))
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    schemas = [schema for schema in schemas if "_first" not in schema]  # the small table of repeated keys
    read = {field.split(":")[0] for schema in schemas for field in schema.split(",")}
    # The row position used to tell copies apart comes with the scan; no other column is read.
    assert read <= {"value", "partition", "offset", "_tmp_metadata_row_index"}, schemas


def test_daily_read_prunes_days_and_pushes_time_filter(spark):
    store = queries.new_store(spark)
    store.upsert(queries.hourly_availability(spark, data_folder("sf0.001")), "stations", jobs.HOURLY_KEYS)
    start, end = day_bounds("2025-11-03", lag_days=1)
    df = store.read_days("stations", utc_timestamp(start), utc_timestamp(end))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


@pytest.mark.parametrize("name", ["decode_snapshots", "snapshot_rejects", "feed_page_rejects"
                                  ])
def test_quarantine_queries_parse_each_document_once(spark, name):
    plan = plan_of(getattr(queries, name)(spark, data_folder("sf0.001")))
    schemas = [chunk.split(")), ")[0] for chunk in plan.split("from_json(ArrayType")[1:]]
    assert len(schemas) == len(set(schemas)), plan


def test_repeated_keys_are_counted_by_hash(spark):
    messages = read_landed(spark, data_folder("sf0.001"), "snapshots")
    plan = plan_of(messages.groupBy("partition", "offset").count().where("count > 1"))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    stored = plan_of(drop_copies(messages, ["partition", "offset"]))
    assert "BroadcastHashJoin" in stored and "SortMergeJoin" not in stored


def test_upsert_reads_only_the_days_it_touches(spark):
    store = queries.new_store(spark)
    messages = read_landed(spark, data_folder("sf0.001"), "snapshots")
    jobs.upsert_hourly_batch(store, messages)
    before = sorted(map(str, store.read("stations").collect()))
    jobs.upsert_hourly_batch(store, messages.where("timestamp >= '2025-11-01'"))
    assert sorted(map(str, store.read("stations").collect())) == before
    day = store.read_partitioned("readings").where(F.col("day").isin([dt.date(2025, 10, 28)]))
    assert "PartitionFilters: [isnotnull(day" in plan_of(day)

"""Properties: results do not depend on partitioning; the console log runs untruncated."""

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_folder
from tests.helpers import BASE_TIME, epoch, message, messages_df, station
from veloflux.operators import occupancy, snapshots, status
from veloflux.session import scratch_path
from veloflux.sources.stream import read_snapshot_stream
from veloflux.sources.tables import read_landed
from veloflux.streaming import await_all, start_tap


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, parts):
    messages = read_landed(spark, data_folder("odd"), "snapshots")
    spread = messages.repartition(parts)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        for build in (
            lambda m: occupancy.hourly_availability(snapshots.snapshot_readings(m)),
            lambda m: status.latest_status(snapshots.snapshot_readings(m, dedupe=False)),
            snapshots.snapshot_rejects,
        ):
            assert_same_rows(rows_of(build(spread)), rows_of(build(messages)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_log_keeps_long_values_whole(spark):
    # A made-up station with a very long id.
    long_id = "station-" + "x" * 600
    landing = scratch_path(spark, "landing")
    rows = [message(0, 1, "lyon", [station(long_id, 2, 10, epoch(BASE_TIME))])]
    messages_df(spark, rows).coalesce(1).write.parquet(landing + "/a")
    stream = read_snapshot_stream(spark, landing, recursiveFileLookup="true")
    await_all([start_tap(stream, scratch_path(spark, "ck"), available_now=True)])
    await_all([start_tap(stream, scratch_path(spark, "ck"), fmt="memory", query_name="readings_log",
                         available_now=True)])
    assert [r.station_id for r in spark.table("readings_log").collect()] == [long_id]

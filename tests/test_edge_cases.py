"""Hand-built edge cases for parsing, aggregation and prediction rules.

All stations, counts, codes and times here are made up for the tests.
"""

import datetime as dt
import json

import pyspark.sql.functions as F
import pytest
from tests.helpers import BASE_TIME, epoch, message, messages_df, page, pages_df, station
from veloflux.operators import feeds, occupancy, snapshots, status
from veloflux.plans import jobs
from veloflux.sinks.store import TableStore
from veloflux.sources.tables import read_landed


def readings_of(spark, rows, dedupe=True):
    return snapshots.snapshot_readings(messages_df(spark, rows), dedupe=dedupe)


def test_epoch_text_and_numbers(spark):
    t = epoch(dt.datetime(2024, 1, 29, 10, 15))
    rows = [message(0, 1, "paris", [
        station("a", 1, 10, str(t)), station("b", 1, 10, f"{t}.0"), station("c", 1, 10, f"{t}.9"),
        station("d", 1, 10, t), station("e", 1, 10, "junk"), station("f", 1, 10, t * 1000),
        station("g", 1, 10, "2024-01-29T10:15:00Z"),
    ])]
    got = {r.station_id: r.last_reported for r in readings_of(spark, rows).collect()}
    want = dt.datetime(2024, 1, 29, 10, 15)
    assert [got[k] for k in "abcd"] == [want] * 4
    assert [got[k] for k in "efg"] == [None] * 3


def test_mistyped_field_blanks_only_that_field(spark):
    t = epoch(BASE_TIME)
    rows = [message(0, 1, "paris", [
        station("a", "8", 10, t, is_installed="OUI"),
        station("b", True, 12, t, is_installed=True),
        station(1001, 3, 10.5, t),
    ])]
    got = {r.station_id: (r.bikes, r.capacity) for r in readings_of(spark, rows).collect()}
    assert got == {"a": (None, 10), "b": (None, 12), "1001": (3, None)}


def test_broken_messages_give_no_readings_and_a_reason(spark):
    # Deliberately broken bodies, made up for the test.
    rows = [
        message(0, 1, "lille", raw='{"stations": [{"station_id": "1"'),
        message(0, 2, "lille", stations=[]),
        message(0, 3, "lille", raw=None),
        message(0, 4, "lille", raw='[{"stations": []}]'),
        message(0, 5, "lille", raw='{"city": "lille", "stations": "none"}'),
        message(0, 6, "lille", raw=b'{"city": "\xff"}'),
    ]
    df = messages_df(spark, rows)
    assert snapshots.snapshot_readings(df).count() == 0
    reasons = {r.offset: r.reason for r in snapshots.snapshot_rejects(df).collect()}
    assert reasons == {1: "unreadable", 2: "no_stations", 3: "null_value", 4: "unreadable",
                       5: "no_stations", 6: "unreadable"}
    decoded = {r.offset: r.n_stations for r in snapshots.decode_snapshots(df).collect()}
    assert decoded == {2: 0, 5: None}


def test_hour_boundaries_and_polls_weigh_again(spark):
    t = epoch(BASE_TIME)
    rows = [
        message(0, 1, "lyon", [station("s", 2, 10, t), station("s", 2, 10, t + 3599)]),
        message(0, 2, "lyon", [station("s", 8, 10, t + 1800), station("s", 5, 10, t + 3600)]),
        message(0, 3, "paris", [station("s", 1, 10, t)]),
    ]
    hourly = occupancy.hourly_availability(readings_of(spark, rows))
    got = sorted((r.city, r.updated_at.hour, r.bikes) for r in hourly.collect())
    assert got == [("lyon", 10, 4.0), ("lyon", 11, 5.0), ("paris", 10, 1.0)]


def hourly_df(spark, rows):
    return spark.createDataFrame(rows, "city string, station_id string, updated_at timestamp, bikes double, "
                                       "capacity double")


def test_daily_report_is_a_mean_of_hourly_rates(spark):
    day = dt.datetime(2024, 1, 29)
    rows = [("lyon", "s", day.replace(hour=0), 5.0, 10.0), ("lyon", "s", day.replace(hour=5), 10.0, 40.0),
            ("lyon", "s", day.replace(hour=22), 3.0, 0.0), ("lyon", "s", day.replace(hour=23), 100.0, 1.0)]
    report = occupancy.daily_occupancy(hourly_df(spark, rows), "2024-01-30").collect()
    assert len(report) == 1
    r = report[0]
    assert (r.avg_bikes, r.avg_occupancy_rate, r.updated_at) == (6.0, 0.375, day.replace(hour=23))
    whole = occupancy.daily_occupancy(hourly_df(spark, rows), "2024-01-30", end_hour=24).collect()[0]
    assert whole.avg_bikes == 29.5 and whole.updated_at == day.replace(hour=23)


def test_baseline_day_and_week(spark):
    rows = [("lyon", "s", dt.datetime(2024, 1, 23, 4), 10.0, 20.0),
            ("lyon", "s", dt.datetime(2024, 1, 24, 4), 20.0, 20.0)]
    hourly = hourly_df(spark, rows)
    assert occupancy.station_baseline(hourly, "2024-01-30").collect()[0].baseline == 10.0
    assert occupancy.station_baseline(hourly, "2024-01-30", span_days=7).collect()[0].baseline == 15.0


def test_latest_by_arrival_versus_event_time(spark):
    rows = [
        message(0, 1, "lyon", [station("s", 4, 10, epoch(BASE_TIME.replace(minute=30)))]),
        message(0, 2, "lyon", [station("s", 9, 10, epoch(BASE_TIME))]),
        message(0, 3, "lyon", [station("n", 9, 10, epoch(BASE_TIME)), station("n", None, 10, None)]),
    ]
    readings = readings_of(spark, rows, dedupe=False)
    arrival = {r.station_id: r.bikes for r in status.latest_status(readings).collect()}
    event = {r.station_id: r.bikes for r in status.latest_status(readings, by="event_time").collect()}
    assert arrival == {"s": 9, "n": None}
    assert event == {"s": 4, "n": 9}


def test_paged_dialects_and_time_offsets(spark):
    lille = {"libelle": 7, "nom": " Gare ", "nbplacesdispo": 5, "nbvelosdispo": "15",
             "geo": {"lat": 50.6, "lon": "3.0"}, "datemiseajour": "2024-01-29T10:15:00+01:00"}
    rows = [page("lille", 1, "opendata", {"total_count": 1, "results": [lille]}),
            page("lille", 1, "opendata", {"total_count": 1, "results": []}, page_offset=100),
            page("lille", 1, "opendata", '{"total_count": 1, "results": [', page_offset=200)]
    df = pages_df(spark, rows)
    r = feeds.normalize(df, "lille").collect()
    assert len(r) == 1
    assert (r[0].station_id, r[0].name, r[0].capacity, r[0].num_bikes_available, r[0].lat, r[0].lon) == \
        ("7", " Gare ", 5, 15, 50.6, None)
    assert r[0].last_reported == dt.datetime(2024, 1, 29, 10, 15)
    true_time = feeds.normalize(df, "lille", honor_offset=True).collect()[0]
    assert true_time.last_reported == dt.datetime(2024, 1, 29, 9, 15)
    docks = feeds.normalize(df, "lille", feeds.LILLE_DOCK_CAPACITY).collect()[0]
    assert docks.capacity == 20
    rejects = {(x.page_offset, x.reason) for x in feeds.page_rejects(df).collect()}
    assert rejects == {(200, "unreadable")}


def test_clock_change_epochs_fall_in_two_hours(spark):
    rows = [message(0, 1, "paris", [station("s", 1, 10, 1729989000), station("s", 3, 10, 1729992600)])]
    hourly = occupancy.hourly_availability(readings_of(spark, rows)).collect()
    assert sorted((r.updated_at, r.bikes) for r in hourly) == [
        (dt.datetime(2024, 10, 27, 0), 1.0), (dt.datetime(2024, 10, 27, 1), 3.0)]


def test_reading_without_time_counts_only_in_latest_status(spark):
    rows = [message(0, 1, "lyon", [station("s", 2, 10, epoch(BASE_TIME))]),
            message(0, 2, "lyon", [station("s", 7, 10, "not a time")])]
    readings = readings_of(spark, rows, dedupe=False)
    assert [r.bikes for r in occupancy.hourly_availability(readings).collect()] == [2.0]
    latest = status.latest_status(readings).collect()
    assert [(r.bikes, r.updated_at) for r in latest] == [(7, None)]


def test_bad_middle_page_removes_only_its_records(spark):
    record = {"stationcode": "1", "name": "A", "capacity": 10, "numbikesavailable": 2,
              "coordonnees_geo": {"lat": 48.8, "lon": 2.3}, "duedate": "2024-01-29T10:15:00+01:00"}
    rows = [page("paris", 1, "opendata", {"total_count": 3, "results": [record]}, page_offset=0),
            page("paris", 1, "opendata", '{"total_count": 3, "resu', page_offset=100),
            page("paris", 1, "opendata", {"total_count": 3, "results": [record]}, page_offset=200)]
    df = pages_df(spark, rows)
    assert sorted(r.page_offset for r in feeds.normalize(df, "paris").collect()) == [0, 200]
    assert [(r.page_offset, r.reason) for r in feeds.page_rejects(df).collect()] == [(100, "unreadable")]


def test_a_large_poll_is_one_message_that_reads_back_whole(spark, tmp_path):
    # Made-up stations, more than any city has.
    stations = [{"station_id": str(i), "num_bikes_available": i % 9, "last_reported": epoch(BASE_TIME)} for i in range(6000)]
    information = [{"station_id": str(i), "name": f"S{i}", "lat": 1.0, "lon": 2.0, "capacity": 20} for i in range(6000)]
    rows = [page("lyon", 5, "gbfs_information", {"data": {"stations": information}}),
            page("lyon", 5, "gbfs_status", {"data": {"stations": stations}})]
    store = TableStore(spark, str(tmp_path / "store"))
    jobs.ingest_station_feeds(pages_df(spark, rows), store, str(tmp_path / "messages"))
    sent = spark.read.parquet(str(tmp_path / "messages"))
    assert sent.count() == 1
    envelope = sent.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(1).alias("offset"))
    assert snapshots.snapshot_readings(envelope, dedupe=False).select("station_id").distinct().count() == 6000


ODD = [5, "x", None, [1]]


@pytest.mark.parametrize("body", ['{"stations": [1]} trailing', '{"stations": [1]}{"a": 2}', "{'stations': [1]}",
                                  '{"stations": [1]},{"stations": [2]}', '{"stations": [1', "[1]", "5", ""])
def test_only_one_whole_object_is_readable(spark, body):
    df = messages_df(spark, [message(0, 1, "lyon", raw=body)])
    assert [r.reason for r in snapshots.snapshot_rejects(df).collect()] == ["unreadable"]
    assert snapshots.decode_snapshots(df).count() == 0
    rejects = feeds.page_rejects(pages_df(spark, [page("paris", 1, "opendata", body)])).collect()
    assert [r.reason for r in rejects] == ["unreadable"]


def test_free_docks_count_as_capacity_in_lille(spark):
    t = epoch(BASE_TIME)
    rows = [message(0, 1, "lille", [station("a", 4, 0, t), station("b", 6, 10, t), station("c", 9, None, t)])]
    readings = readings_of(spark, rows)
    full = {r.station_id: r.full_readings for r in occupancy.station_stockouts_daily(readings).collect()}
    assert full == {"a": 1, "b": 0, "c": 0}
    city = occupancy.city_hourly_availability(occupancy.hourly_availability(readings)).first()
    assert (city.bikes, city.capacity, city.occupancy_rate) == (19.0, 20.0, 0.5)


def test_many_repeated_messages_count_once(spark, tmp_path):
    rows = [message(0, i, "lyon", [station("s", i % 7, 10, epoch(BASE_TIME))]) for i in range(300)]
    messages_df(spark, rows + rows).write.parquet(str(tmp_path / "snapshots.parquet"))
    df = read_landed(spark, str(tmp_path), "snapshots")
    assert snapshots.snapshot_readings(df).count() == 300


def test_flow_follows_event_time_across_hours(spark):
    def at(minutes):
        return epoch(BASE_TIME + dt.timedelta(minutes=minutes))

    rows = [message(0, 1, "lyon", [station("s", 5, 20, at(50))]),
            message(0, 2, "lyon", [station("s", 3, 20, at(70))]),
            message(0, 3, "lyon", [station("s", 6, 20, at(80))]),
            message(0, 4, "lyon", [station("s", 4, 20, at(55))])]
    flow = occupancy.station_flow_hourly(readings_of(spark, rows)).collect()
    got = sorted((r.updated_at.hour, r.returned, r.taken, r.net, r.changes) for r in flow)
    assert got == [(10, 0, 1, -1, 1), (11, 3, 1, 2, 2)]


def test_one_fresh_reading_clears_a_station(spark):
    t = epoch(BASE_TIME)
    old = t - 86401
    rows = [message(0, 1, "lyon", [station("a", 1, 9, old), station("b", 1, 9, old), station("c", 1, 9, t - 86400)]),
            message(0, 2, "lyon", [station("b", 1, 9, t)])]
    found = snapshots.stale_station_summary(messages_df(spark, rows)).collect()
    assert [(r.city, r.day, r.stations, r.stale_stations) for r in found] == [("lyon", BASE_TIME.date(), 3, 1)]


def test_completeness_compares_announced_and_received(spark):
    rows = [page("paris", 1, "opendata", {"total_count": 2, "results": [{"stationcode": "1"}, {"stationcode": "1"}]}),
            page("lyon", 1, "gbfs_information", {"data": {"stations": [{"station_id": "1"}]}}),
            page("lyon", 1, "gbfs_status", {"data": {"stations": [{"station_id": "1"}]}})]
    found = {r.city: (r.announced, r.received, r.complete) for r in jobs.poll_completeness(pages_df(spark, rows)).collect()}
    assert len(found) == 9
    assert (found["paris"], found["lyon"], found["nancy"]) == ((2, 1, False), (1, 1, True), (None, 0, False))

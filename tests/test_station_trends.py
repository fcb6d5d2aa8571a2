"""Silences, outages, percentiles, day groups, backups and rain joins against plain-Python versions."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_folder
from tests.helpers import BASE_TIME, message, messages_df, station
from veloflux.operators import day_groups, outages
from veloflux.plans import queries, stream_queries
from veloflux.schemas import HOURLY
from veloflux.session import scratch_path
from veloflux.sources.stream import read_snapshot_stream
from veloflux.streaming import alerts, percentiles

FOLDERS = ["sf0.001", "odd"]
DAY = dt.timedelta(days=1)


def arrivals(folder):
    return {(m["partition"], m["offset"]): brute.naive(m["timestamp"]) for m in brute.messages(folder)}


def readings_by_station(folder):
    """(city, station) to its readings: (partition, offset, pos, city, station, bikes, capacity, time)."""
    found = defaultdict(list)
    for r in brute.snapshot_readings(folder):
        found[r[3], r[4]].append(r)
    return found


def expected_silences(folder, bound):
    came = arrivals(folder)
    end = max(came.values())
    for (city, name), rows in readings_by_station(folder).items():
        times = sorted({r[7] for r in rows if r[7] is not None and r[7] - came[r[0], r[1]] <= DAY})
        for one, two in zip(times, times[1:] + [None]):
            if (two or end) - one > bound:
                yield city, name, one, two


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("hours", [1, 6])
def test_silences_equal_plain_python(spark, folder, hours):
    bound = dt.timedelta(hours=hours)
    found = stream_queries.silent_station_alerts(spark, data_folder(folder), bound)
    assert_same_rows(rows_of(found), list(expected_silences(data_folder(folder), bound)))


def split_by_arrival(df, cuts, order):
    """The rows of ``df`` in one part per period between ``cuts``."""
    edges = [dt.datetime(2000, 1, 1), *cuts, dt.datetime(2100, 1, 1)]
    return [df.where((F.col(order) >= F.lit(a)) & (F.col(order) < F.lit(b))) for a, b in zip(edges, edges[1:])]


def test_alerts_are_raised_while_silent_and_corrected_by_late_messages(spark):
    landing, checkpoint, store = scratch_path(spark, "landing"), scratch_path(spark, "checkpoint"), queries.new_store(spark)

    def arrive(offset, hour, reported):
        at = [station("a", 1, 2, str((BASE_TIME + dt.timedelta(hours=h)).replace(tzinfo=dt.timezone.utc).timestamp())) for h in reported]
        messages_df(spark, [message(0, offset, "nice", at, when=BASE_TIME + dt.timedelta(hours=hour))]).coalesce(1).write.parquet(f"{landing}/{offset}")
        stream = read_snapshot_stream(spark, landing, recursiveFileLookup="true")
        alerts.start_silence_alerts(stream, store, checkpoint, available_now=True).awaitTermination()
        hours = lambda t: t and (t - BASE_TIME).total_seconds() / 3600
        return sorted((hours(r.silent_from), hours(r.resumed_at)) for r in store.read(alerts.SILENCES).collect())

    assert arrive(1, 0, [0]) == []
    assert arrive(2, 6, []) == []
    assert arrive(3, 7, []) == [(0, None)]
    assert arrive(4, 20, [20]) == [(0, 20)]
    assert arrive(5, 21, [10]) == [(0, 10), (10, 20)]
    assert arrive(6, 22, [4, 16]) == []


def expected_outages(rows):
    for (city, name), found in rows.items():
        last = {}
        for r in sorted((r for r in found if r[7] is not None and r[5] is not None), key=lambda r: (r[1], r[2])):
            last[r[7]] = r
        runs = []
        for time, r in sorted(last.items()):
            full = r[6] is not None and (r[6] < 1 if city == "lille" else r[5] >= r[6])
            kind = "empty" if r[5] < 1 else "full" if full else None
            if runs and runs[-1][0] == kind:
                runs[-1][2] += 1
            else:
                runs.append([kind, time, 1])
        for (kind, start, n), after in zip(runs, runs[1:] + [[None, None]]):
            if kind:
                yield city, name, kind, start, after[1], n


@pytest.mark.parametrize("folder", FOLDERS)
def test_outages_equal_plain_python(spark, folder):
    expected = list(expected_outages(readings_by_station(data_folder(folder))))
    assert_same_rows(rows_of(queries.outage_periods(spark, data_folder(folder))), expected)


def test_outages_with_many_changes_an_hour(spark):
    rows = [(0, i, 0, city, "s", bikes, 3, BASE_TIME + dt.timedelta(minutes=7 * i)) for city in ("nice", None)
            for i, bikes in enumerate([0, 0, 1, 0, 3, 4, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2, 0, 2, 3, 3, 3])]
    table = spark.createDataFrame(rows, "partition int, offset long, pos int, city string, station_id string, bikes int, capacity int, last_reported timestamp")
    by_station = defaultdict(list)
    for r in rows:
        by_station[r[3], r[4]].append(r)
    assert_same_rows(rows_of(outages.outage_periods(table)), list(expected_outages(by_station)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_of_any_period_are_within_their_error(spark, folder):
    store = queries.new_store(spark)
    messages = stream_queries.snapshot_stream(spark, data_folder(folder))
    percentiles.start_summaries(messages, store, scratch_path(spark, "checkpoint"), available_now=True).awaitTermination()
    for start, end in [(dt.datetime(2025, 10, 27), dt.datetime(2025, 11, 3)), (dt.datetime(2025, 10, 28, 9), dt.datetime(2025, 10, 28, 12))]:
        expected = {k: sorted(r[5] for r in rows if r[5] is not None and r[7] is not None and start <= r[7] < end)
                    for k, rows in readings_by_station(data_folder(folder)).items()}
        found = percentiles.availability_percentiles(store, start, end).collect()
        assert len(found) == sum(map(bool, expected.values())) > 0
        for r in found:
            values = expected[r.city, r.station_id]
            assert r.readings == len(values)
            for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                assert value in values
                assert sum(v < value for v in values) <= (share + 0.01) * len(values)
                assert sum(v <= value for v in values) >= (share - 0.01) * len(values)


def profile(hours):
    """24 relative values from (hour of day, bikes) pairs."""
    means = [brute.mean([b for h, b in hours if h == hour]) for hour in range(24)]
    usual = brute.mean(means)
    top = max(m for m in means if m is not None)
    return [(usual if m is None else m) / top if top > 0 else 0.0 for m in means]


@pytest.mark.parametrize("k", [1, 5])
@pytest.mark.parametrize("folder", FOLDERS)
def test_day_groups_are_settled_and_repeatable(spark, folder, k):
    hours = defaultdict(list)
    for city, name, hour, bikes, _ in brute.hourly_availability(data_folder(folder)):
        if bikes is not None:
            hours[city, name].append((hour.hour, bikes))
    profiles = {key: profile(values) for key, values in hours.items()}
    found = {(r.city, r.station_id): (r.group, r.distance) for r in queries.station_day_groups(spark, data_folder(folder), k).collect()}
    assert found.keys() == profiles.keys() and {g for g, _ in found.values()} == set(range(1, k + 1))
    members = {g: [profiles[key] for key, (other, _) in found.items() if other == g] for g in range(1, k + 1)}
    centres = {g: [sum(column) / len(rows) for column in zip(*rows)] for g, rows in members.items()}
    for key, (group, distance) in found.items():
        assert abs(math.dist(profiles[key], centres[group]) - distance) < 1e-6
        assert distance <= min(math.dist(profiles[key], c) for c in centres.values()) + 1e-6
    shuffled = brute.hourly_availability(data_folder(folder))[::-1]
    again = day_groups.group_stations(spark.createDataFrame(shuffled, HOURLY).repartition(7), k).collect()
    assert {(r.city, r.station_id): r.group for r in again} == {key: g for key, (g, _) in found.items()}


def test_few_different_profiles_have_a_group_each(spark):
    rows = [("nice", f"s{i}", dt.datetime(2025, 10, 26, hour), float(bikes), None) for i in range(6) for hour, bikes in ((3, i % 2), (9, 1))]
    rows += [("nice", "dry", dt.datetime(2025, 10, 26, 3), 0.0, None), ("nice", "unknown", dt.datetime(2025, 10, 26, 3), None, None)]
    found = {r.station_id: (r.group, r.distance) for r in day_groups.group_stations(spark.createDataFrame(rows, HOURLY)).collect()}
    assert len(found) == 7 and all(d < 1e-9 for _, d in found.values())
    assert found["s0"] == found["s2"] == found["s4"] != found["s1"] and len({g for g, _ in found.values()}) == 3
    assert day_groups.group_stations(spark.createDataFrame([], HOURLY)).collect() == []


def metres(one, two):
    lat, lon, other_lat, other_lon = map(math.radians, (*one, *two))
    chord = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(chord)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_backups_equal_all_pairs(spark, folder):
    empties, helped = Counter(), defaultdict(Counter)
    for m in brute.messages(data_folder(folder)):
        body, here = brute.load_object(m["value"]), {}
        city = brute.as_text(body.get("city")) if body else None
        listed = body.get("stations") if body else None
        for e in listed if isinstance(listed, list) and city is not None else []:
            e = e if isinstance(e, dict) else {}
            name, bikes = brute.as_text(e.get("station_id")), brute.strict_int(e.get("num_bikes_available"))
            place = brute.number(e.get("lat")), brute.number(e.get("lon"))
            if None not in (name, bikes, *place) and abs(place[0]) <= 90 and abs(place[1]) <= 180:
                here[name] = bikes, place
        for name, (bikes, place) in here.items():
            if bikes == 0:
                empties[city, name] += 1
                helped[city, name].update(other for other, (n, there) in here.items() if n >= 1 and metres(place, there) <= 500)
    expected = [(*key, n, *min(((o, c) for o, c in helped[key].items()), key=lambda x: (-x[1], x[0]), default=(None, 0))) for key, n in empties.items()]
    assert any(r[3] for r in expected)
    assert_same_rows(rows_of(queries.backup_stations(spark, data_folder(folder))), expected)


def rms(gaps):
    return math.sqrt(sum(g * g for g in gaps) / len(gaps))


def expected_rules(pairs):
    by_city = defaultdict(list)
    for city, b, rain, a in pairs:
        by_city[city].append((b, 101 if rain is None else rain, a))
    for city, rows in by_city.items():
        fits = []
        for threshold in range(0, 101, 10):
            below = [(b, a) for b, rain, a in rows if rain < threshold]
            square = sum(b * b for b, _ in below)
            factor = sum(a * b for b, a in below) / square if square else 1.0
            fits.append((threshold, factor, rms([(b * factor if rain < threshold else b) - a for b, rain, a in rows])))
        best = next(f for f in fits if f[2] <= min(f[2] for f in fits) * 1.000000001)
        yield city, len(rows), *best, rms([(b * 0.5 if rain < 50 else b) - a for b, rain, a in rows])

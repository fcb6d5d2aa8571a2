"""Nearest stations, the station register, exports, the trained forecast and the rebuild of all tables.

All stations, names and counts built here are made up for the tests.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_folder
from tests.helpers import messages_df, page, pages_df, message, station
from veloflux.operators import bike_model, history, nearby
from veloflux.operators.snapshots import decode_snapshots, snapshot_readings
from veloflux.plans import queries, rebuild
from veloflux.schemas import HOURLY, SNAPSHOT_ENVELOPE
from veloflux.sinks import export


def metres(lat, lon, other_lat, other_lon):
    lat, lon, other_lat, other_lon = map(math.radians, (lat, lon, other_lat, other_lon))
    chord = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(chord)))


def nearest(stations):
    for city, name, bikes, lat, lon in stations:
        if bikes == 0:
            offers = [(metres(lat, lon, s[3], s[4]), s[1], s[2]) for s in stations if s[0] == city and s[2]]
            best = min(offers, default=(None, None, None))
            yield city, name, best[1], best[2], best[0]


def test_nearest_station_equals_all_pairs(spark):
    rng = random.Random(4)
    stations = [("town", f"s{i}", rng.choice([0, 0, 3, None]), 48 + rng.random() / 50, 2 + rng.random() / 50) for i in range(60)]
    stations += [("town", "far", 0, -40.0, 100.0), ("fiji", "west", 0, -17.0, 179.9999), ("fiji", "east", 2, -17.0, -179.9999), ("fiji", "b", 1, 10.0, 0.0)]
    stations += [("dry", "only", 0, 1.0, 1.0), ("tie", "z", 0, 5.0, 5.0), ("tie", "b", 1, 5.0, 5.0), ("tie", "a", 4, 5.0, 5.0), ("pole", "n", 0, 90.0, 0.0), ("pole", "m", 1, 89.9, 170.0)]
    status = spark.createDataFrame(stations, "city string, station_id string, bikes int, lat double, lon double")
    assert_same_rows(rows_of(nearby.nearest_with_bikes(status)), list(nearest(stations)))


def test_stations_without_a_place_take_no_part(spark):
    stations = [station("a", 0, 9, "1761645600", lat=1.0, lon=1.0), station("b", 3, 9, "1761645600", lat="1.0", lon=1.0), station("c", 3, 9, "1761645600", lat=91, lon=1.0)]
    readings = snapshot_readings(messages_df(spark, [message(0, 1, "nice", stations)]), dedupe=False, located=True)
    assert rows_of(nearby.nearest_with_bikes(nearby.located_status(readings))) == [("nice", "a", None, None, None)]


def register(records):
    """Periods by going through each station's polls in order."""
    last = {}
    for poll, city, page_offset, pos, name, *values in records:
        if name is not None:
            key = (city, name, poll)
            last[key] = max(last.get(key, ((-1, -1),)), ((page_offset, pos), *values), key=lambda v: v[0])
    rows = []
    for (city, name, poll), (_, *values) in sorted(last.items(), key=lambda item: item[0]):
        if rows and rows[-1][:2] == [city, name] and rows[-1][2] == values:
            rows[-1][4] = poll
        else:
            rows.append([city, name, values, poll, poll])
    return [(c, n, *v, a, b, i + 1 == len(rows) or rows[i + 1][:2] != [c, n]) for i, (c, n, v, a, b) in enumerate(rows)]


def test_register_is_the_same_for_any_batches(spark):
    rng = random.Random(5)
    records = [(poll, city, 0, pos, rng.choice(["x", "y", None]), rng.choice(["Gare", "gare", None]), 1.0, None, rng.choice([5, None]))
               for poll in range(12) for city in ("paris", "lyon") for pos in range(2)]
    table = spark.createDataFrame(records, "poll_id long, city string, page_offset int, pos int, station_id string, name string, lat double, lon double, capacity int")
    for cuts in ([12], [3, 4, 12], [6, 6, 12]):
        store, done = queries.new_store(spark), 0
        for cut in cuts:
            history.update_register(store, table.where(F.col("poll_id").between(done if cut > done else 0, cut - 1)))
            done = cut
        assert_same_rows(rows_of(store.read("station_history")), register(records))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_history_of_the_landed_polls(spark, folder):
    lille = brute.normalize(data_folder(folder), "lille", dock_capacity=True)
    records = [r for r in brute.ingest(data_folder(folder)) if r[1] != "lille"] + lille
    # Of each record: poll, city, page offset, position, station, name, place and capacity.
    assert_same_rows(rows_of(queries.station_history(spark, data_folder(folder))), register([r[:9] for r in records]))


def test_exported_texts_come_back_exactly(spark, tmp_path):
    texts = ['a,"b"', "back\\slash", '\\"', "line\nbreak\r\nand\rmore", " edges ", "", None, "é", '""', "#x", "\t", "null"]
    rows = [(text, f"s{i}", dt.datetime(2025, 10, 26, 9), 1 / 3, None) for i, text in enumerate(texts)]
    for _ in range(2):
        export.export_hourly(spark.createDataFrame(rows, HOURLY), str(tmp_path / "csv"))
    found = export.read_hourly_export(spark, str(tmp_path / "csv"))
    assert_same_rows(rows_of(found), [(a, b, "2025-10-26 09:00:00", c, d) for a, b, _, c, d in rows])


def test_forecast_beats_the_mean_and_knows_nothing_of_its_day(spark, tmp_path):
    hourly = queries._stored_hourly(spark, data_folder("sf0.01")).read("stations")
    pages, cities = queries._forecast_inputs(spark, data_folder("sf0.01"))
    day = dt.date(2025, 11, 2)
    start = F.lit("2025-11-02").cast("timestamp")
    bike_model.train(hourly, pages, cities, day, str(tmp_path / "one"))
    found = bike_model.forecast(hourly, pages, cities, day, str(tmp_path / "one")).toPandas()
    means = hourly.where(F.col("updated_at") < start).groupBy("city", "station_id").agg(F.avg("bikes").alias("mean")).where("mean is not null").toPandas()
    assert len(found) == 24 * len(means) and found["prediction"].notna().all() and (found["prediction"] >= 0).all()
    tested = found.merge(means, on=["city", "station_id"]).dropna(subset=["actual"])
    assert ((tested["prediction"] - tested["actual"]) ** 2).mean() <= ((tested["mean"] - tested["actual"]) ** 2).mean()

    changed = hourly.withColumn("bikes", F.when(F.col("updated_at") >= start, F.lit(99.0)).otherwise(F.col("bikes")))
    bike_model.train(changed, pages.where(F.col("fetched_at") < start), cities, day, str(tmp_path / "two"))
    again = bike_model.forecast(changed, pages.where(F.col("fetched_at") < start), cities, day, str(tmp_path / "two")).toPandas()
    both = found.merge(again, on=["city", "station_id", "hour"])
    assert len(both) == len(found) and (both["prediction_x"] - both["prediction_y"]).abs().max() < 1e-6


def test_rebuild_gives_the_tables_of_the_single_jobs_and_can_be_repeated(spark):
    folder = data_folder("sf0.001")
    store, pages = queries.new_store(spark), queries._pages(spark, folder)
    forecasts, cities = queries._forecast_inputs(spark, folder)
    for _ in range(2):
        predicted = rebuild.rebuild_stored_tables(pages, forecasts, cities, store, store.path("topic"), queries.BACKFILL_FIRST, queries.AS_OF)
        assert_same_rows(rows_of(store.read("stations")), brute.feed_hourly(folder))
        assert_same_rows(rows_of(store.read("realtime")), brute.feed_latest_status(folder))
        assert_same_rows(rows_of(store.read("weather")), brute.refresh_weather(folder))
        count = predicted.count()
    assert count == store.read("prediction").count() > 0


def test_text_elements_and_trailing_text_are_no_stations(spark):
    good = '{"station_id": "a", "num_bikes_available": 2}'
    rows = [message(0, 1, "x", raw='{"stations": [%s]}] trailing' % good), message(0, 2, "x", raw='{"stations": [%s, "{\\"station_id\\": \\"b\\"}", 7, null]}' % good)]
    assert rows_of(decode_snapshots(messages_df(spark, rows))) == [(0, 2, None, 4)]
    assert sorted(r.station_id or "" for r in snapshot_readings(messages_df(spark, rows)).collect()) == ["", "", "", "a"]


def test_queries_on_empty_tables(spark, tmp_path):
    pages_df(spark, [page("paris", 1, "opendata", "broken")]).write.parquet(str(tmp_path / "feed_pages.parquet"))
    spark.createDataFrame([], SNAPSHOT_ENVELOPE).write.parquet(str(tmp_path / "snapshots.parquet"))
    for name in ("publish_snapshots", "hourly_table_upsert", "nearest_station_with_bikes", "station_history", "export_hourly_table"):
        assert getattr(queries, name)(spark, str(tmp_path)).collect() == []

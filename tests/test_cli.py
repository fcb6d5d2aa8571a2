"""The command line runs the scheduled jobs against a store."""

import os

from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_folder
from veloflux.__main__ import main
from veloflux.plans import jobs, queries
from veloflux.session import scratch_path
from veloflux.sinks.store import TableStore


def test_daily_weather_and_predict_from_the_command_line(spark):
    folder = data_folder("sf0.001")
    root = scratch_path(spark, "store")
    TableStore(spark, root).upsert(queries.hourly_availability(spark, folder), "stations", jobs.HOURLY_KEYS)

    daily = main(["--store", root, "daily", "--as-of", "2025-11-03"], spark)
    assert_same_rows(rows_of(daily), rows_of(queries.daily_occupancy_report(spark, folder)))

    main(["--store", root, "weather", "--forecasts", os.path.join(folder, "forecast_pages.parquet"),
          "--cities", os.path.join(folder, "city_codes.parquet")], spark)
    predicted = main(["--store", root, "predict", "--as-of", "2025-11-03"], spark)
    assert_same_rows(rows_of(predicted), rows_of(queries.rain_prediction(spark, folder)))

    messages = scratch_path(spark, "messages")
    records = main(["--store", root, "ingest", "--pages", os.path.join(folder, "feed_pages.parquet"),
                    "--messages", messages], spark)
    assert_same_rows(rows_of(records), rows_of(queries.ingest_station_feeds(spark, folder)))
    assert spark.read.parquet(messages).count() > 0


def test_ingest_publishes_to_a_topic(spark, monkeypatch):
    given = {}
    monkeypatch.setattr(jobs, "publish_snapshots", lambda messages, path, **options: given.update(options, path=path))
    pages = os.path.join(data_folder("sf0.001"), "feed_pages.parquet")
    main(["--store", scratch_path(spark, "store"), "ingest", "--pages", pages, "--messages", "bikes",
          "--format", "kafka", "--bootstrap-servers", "host:9092"], spark)
    assert given == {"path": None, "fmt": "kafka", "topic": "bikes", "kafka.bootstrap.servers": "host:9092"}

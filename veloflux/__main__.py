"""Command line for the scheduled jobs.

Run as ``python -m veloflux --store PATH <job> ...``, or submit this file with
``spark-submit`` (shipping the package with ``--py-files``).

Jobs:

* ``ingest``   - landed feed pages to canonical records, quarantines and snapshot messages
* ``daily``    - yesterday's occupancy report into ``daily``
* ``backfill`` - the daily report for a range of run dates
* ``weather``  - the latest usable forecast run into ``weather``
* ``predict``  - rain-adjusted predictions into ``prediction``
* ``streams``  - the long-running hourly, live-status and log queries

Run dates are explicit (``--as-of``); the store is a folder of tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="veloflux", description="Bike-share station analytics jobs")
    parser.add_argument("--store", required=True, help="folder holding the result tables")
    jobs = parser.add_subparsers(dest="job", required=True)

    ingest = jobs.add_parser("ingest", help="normalise landed feed pages and publish snapshot messages")
    ingest.add_argument("--pages", required=True, help="landed feed pages (Parquet)")
    ingest.add_argument("--messages", required=True, help="folder (or topic with --format kafka) for messages")
    ingest.add_argument("--format", default="parquet")
    ingest.add_argument("--bootstrap-servers", help="Kafka bootstrap servers")

    daily = jobs.add_parser("daily", help="yesterday's occupancy report")
    daily.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    daily.add_argument("--end-hour", type=int, default=23)

    backfill = jobs.add_parser("backfill", help="daily reports for a range of run dates")
    backfill.add_argument("--first", required=True, type=dt.date.fromisoformat)
    backfill.add_argument("--last", required=True, type=dt.date.fromisoformat)

    weather = jobs.add_parser("weather", help="refresh the weather table")
    weather.add_argument("--forecasts", required=True, help="landed forecast pages (Parquet)")
    weather.add_argument("--cities", required=True, help="city codes (Parquet)")

    predict = jobs.add_parser("predict", help="rain-adjusted predictions")
    predict.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    predict.add_argument("--span-days", type=int, default=1)

    streams = jobs.add_parser("streams", help="run the station streams until stopped")
    streams.add_argument("--source", required=True, help="folder of snapshot files, or topic with --format kafka")
    streams.add_argument("--format", default="parquet")
    streams.add_argument("--bootstrap-servers", help="Kafka bootstrap servers")
    streams.add_argument("--checkpoints", required=True)
    streams.add_argument("--log", required=True, help="folder of the readings log")
    streams.add_argument("--rocksdb", action="store_true")
    streams.add_argument("--dedupe-within", help="bound on remembered deliveries, such as '1 day'")
    streams.add_argument("--watermark", help="how late a reading may revise its hour, such as '2 days' (default: any time)")
    streams.add_argument("--starting", choices=["earliest", "latest"], default="earliest",
                         help="where a first start begins; a restart resumes from its checkpoints")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None):
    """Run one job; returns what the job returns (rows written, or the running queries)."""
    from veloflux.plans import jobs
    from veloflux.session import build_session
    from veloflux.sinks.store import TableStore
    from veloflux.sources.stream import read_snapshot_stream
    from veloflux.sources.tables import read_landed_at
    from veloflux.streaming import await_all, run_station_streams

    args = _parser().parse_args(argv)
    spark = spark or build_session(f"veloflux-{args.job}")
    store = TableStore(spark, args.store)
    if args.job == "ingest":
        pages = read_landed_at(spark, args.pages, "feed_pages")
        if args.format == "kafka":
            topic = {"kafka.bootstrap.servers": args.bootstrap_servers, "topic": args.messages}
            return jobs.ingest_station_feeds(pages, store, None, fmt="kafka", **topic)
        return jobs.ingest_station_feeds(pages, store, args.messages, fmt=args.format)
    if args.job == "daily":
        return jobs.run_daily(store, args.as_of, end_hour=args.end_hour)
    if args.job == "backfill":
        return jobs.run_daily_backfill(store, args.first, args.last)
    if args.job == "weather":
        forecasts = read_landed_at(spark, args.forecasts, "forecast_pages")
        return jobs.refresh_weather(forecasts, read_landed_at(spark, args.cities, "city_codes"), store)
    if args.job == "predict":
        return jobs.run_prediction(store, args.as_of, span_days=args.span_days)
    options = {}
    if args.format == "kafka":
        options = {"kafka.bootstrap.servers": args.bootstrap_servers, "subscribe": args.source}
    stream = read_snapshot_stream(spark, None if args.format == "kafka" else args.source, args.format, args.starting,
                                  os.path.join(args.checkpoints, "start-offsets"), **options)
    running = run_station_streams(stream, store, args.checkpoints, args.log, rocksdb=args.rocksdb,
                                  dedupe_within=args.dedupe_within, watermark=args.watermark)
    await_all(running)
    return running


if __name__ == "__main__":
    main(sys.argv[1:])

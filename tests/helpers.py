"""Small hand-built inputs for tests.

All station names, ids, counts and times built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from veloflux.schemas import FEED_PAGES, FORECAST_PAGES, SNAPSHOT_ENVELOPE

BASE_TIME = dt.datetime(2025, 10, 28, 10, 0, 0)


def epoch(moment: dt.datetime) -> int:
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp())


def message(partition, offset, city, stations=None, raw=None, when=BASE_TIME):
    """One envelope row; ``raw`` gives the value text (or None) instead of a body."""
    if raw is None and stations is not None:
        raw = json.dumps({"stations": stations, "city": city})
    value = raw.encode("utf-8") if isinstance(raw, str) else raw
    key = city.encode("utf-8") if city is not None else None
    return (key, value, "bike-stations", partition, offset, when, 0)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_ENVELOPE)


def station(sid, bikes, capacity, reported, **extra):
    e = {"station_id": sid, "num_bikes_available": bikes, "capacity": capacity, "last_reported": reported}
    e.update(extra)
    return e


def page(city, poll_id, feed, body, page_offset=0, when=BASE_TIME):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (city, poll_id, feed, page_offset, when, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, FEED_PAGES)


def forecast_df(spark, rows):
    return spark.createDataFrame(rows, FORECAST_PAGES)

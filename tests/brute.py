"""Plain-Python versions of the queries, for checking the Spark results.

Each function reads the landed Parquet tables with pyarrow, walks the rows one
by one with ``json.loads`` and returns a list of tuples. They are deliberately
naive (no Spark, no shared code with the package) so that a disagreement
points at a real bug on one side.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc
PAGED = ("paris", "lille", "strasbourg", "toulouse")
GBFS = ("lyon", "bordeaux", "nancy", "amiens", "besancon")

_NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
_INTEGER = re.compile(r"^[+-]?[0-9]+$")


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def load_object(text):
    """The parsed JSON object, or None when text is not a JSON object."""
    if text is None:
        return None
    if isinstance(text, bytes):
        try:
            text = text.decode("utf-8")
        except UnicodeDecodeError:
            return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def strict_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def loose(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return strict_int(v)
    if isinstance(v, str) and _INTEGER.match(v):
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return None


def number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def epoch(v):
    text = as_text(v)
    if text is None or not _NUMBER.match(text):
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 11:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(d))


def iso_local(v):
    if not isinstance(v, str) or len(v) < 7:
        return None
    try:
        return dt.datetime.strptime(v[:-6], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def iso_true(v):
    if not isinstance(v, str):
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%S%z",):
        try:
            t = dt.datetime.strptime(v.replace("Z", "+00:00"), fmt)
        except ValueError:
            return None
        return t.astimezone(UTC).replace(tzinfo=None)
    return None


def naive(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(UTC).replace(tzinfo=None)
    return t


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


# --- snapshots --------------------------------------------------------------

def messages(folder):
    seen = {}
    for r in rows(folder, "snapshots"):
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def decode_snapshots(folder):
    out = []
    for m in messages(folder):
        o = load_object(m["value"])
        if o is None:
            continue
        st = o.get("stations")
        out.append((m["partition"], m["offset"], as_text(o.get("city")), len(st) if isinstance(st, list) else None))
    return out


def snapshot_readings(folder):
    out = []
    for m in messages(folder):
        o = load_object(m["value"])
        if o is None or not isinstance(o.get("stations"), list):
            continue
        for pos, e in enumerate(o["stations"]):
            e = e if isinstance(e, dict) else {}
            out.append((m["partition"], m["offset"], pos, as_text(o.get("city")), as_text(e.get("station_id")),
                        strict_int(e.get("num_bikes_available")), strict_int(e.get("capacity")),
                        epoch(e.get("last_reported"))))
    return out


def snapshot_rejects(folder):
    out = []
    for m in messages(folder):
        city = m["key"].decode("utf-8", "replace") if m["key"] is not None else None
        if m["value"] is None:
            out.append((m["partition"], m["offset"], city, "null_value"))
            continue
        o = load_object(m["value"])
        if o is None:
            out.append((m["partition"], m["offset"], city, "unreadable"))
        elif not isinstance(o.get("stations"), list) or not o["stations"]:
            out.append((m["partition"], m["offset"], city, "no_stations"))
    return out


def hourly_from(readings):
    groups = defaultdict(list)
    for city, sid, bikes, cap, t in readings:
        if t is not None:
            groups[(city, sid, hour(t))].append((bikes, cap))
    return [(c, s, h, mean([b for b, _ in v]), mean([k for _, k in v])) for (c, s, h), v in groups.items()]


def hourly_availability(folder):
    return hourly_from([(r[3], r[4], r[5], r[6], r[7]) for r in snapshot_readings(folder)])


def hourly_occupancy(folder):
    out = []
    for c, s, h, b, k in hourly_availability(folder):
        rate = b / k if (b is not None and k not in (None, 0)) else None
        out.append((c, s, h, b, k, rate))
    return out


def latest_status(folder, by="arrival"):
    best = {}
    for r in snapshot_readings(folder):
        part, off, pos, city, sid, bikes, cap, t = r
        key = (off, pos, part) if by == "arrival" else (t is not None, t or dt.datetime.min, off, pos, part)
        cur = best.get((city, sid))
        if cur is None or key > cur[0]:
            best[(city, sid)] = (key, (city, sid, t, bikes, cap))
    return [v for _, v in best.values()]


def _range(hourly, start, end):
    return [r for r in hourly if start <= r[2] < end]


def daily(folder, as_of=dt.date(2025, 11, 3), end_hour=23):
    d = dt.datetime.combine(as_of - dt.timedelta(days=1), dt.time())
    groups = defaultdict(list)
    for c, s, h, b, k, rate in hourly_occupancy(folder):
        if d <= h < d + dt.timedelta(hours=end_hour):
            groups[(c, s)].append((b, rate))
    stamp = d + dt.timedelta(hours=23)
    return [(c, s, mean([b for b, _ in v]), mean([r for _, r in v]), stamp) for (c, s), v in groups.items()]


def daily_backfill(folder):
    out = []
    for i in range(8):
        out += daily(folder, dt.date(2025, 10, 27) + dt.timedelta(days=i))
    return out


def baseline(folder, as_of=dt.date(2025, 11, 3), span_days=1, end_hour=23):
    b = dt.datetime.combine(as_of - dt.timedelta(days=7), dt.time())
    end = b + dt.timedelta(days=span_days - 1, hours=end_hour)
    groups = defaultdict(list)
    for c, s, h, bikes, _ in hourly_availability(folder):
        if b <= h < end:
            groups[(c, s)].append(bikes)
    return [(c, s, mean(v)) for (c, s), v in groups.items()]


# --- feed pages ----------------------------------------------------------------

def pages(folder):
    seen = {}
    for r in rows(folder, "feed_pages"):
        seen.setdefault((r["poll_id"], r["city"], r["feed"], r["page_offset"]), r)
    return list(seen.values())


def _get(e, path):
    for part in path.split("."):
        if not isinstance(e, dict):
            return None
        e = e.get(part)
    return e


DIALECT = {
    "paris": ("stationcode", "name", "capacity", "coordonnees_geo.lat", "coordonnees_geo.lon", "numbikesavailable",
              "duedate"),
    "lille": ("libelle", "nom", "nbplacesdispo", "geo.lat", "geo.lon", "nbvelosdispo", "datemiseajour"),
    "strasbourg": ("id", "na", "to", "la", "lg", "av", "last_reported"),
    "toulouse": ("number", "name", "bike_stands", "position.lat", "position.lon", "available_bikes", "last_update"),
}


def normalize(folder, city, true_time=False, dock_capacity=False):
    sid, name, cap, lat, lon, bikes, time = DIALECT[city]
    out = []
    for p in pages(folder):
        if p["feed"] != "opendata" or p["city"] != city:
            continue
        o = load_object(p["body"])
        if o is None or not isinstance(o.get("results"), list):
            continue
        for pos, e in enumerate(o["results"]):
            e = e if isinstance(e, dict) else {}
            if city == "strasbourg":
                t = epoch(e.get(time))
            else:
                t = iso_true(e.get(time)) if true_time else iso_local(e.get(time))
            capacity = loose(_get(e, cap))
            if dock_capacity:
                b = loose(_get(e, bikes))
                capacity = capacity + b if capacity is not None and b is not None else None
            out.append((p["poll_id"], city, p["page_offset"], pos, as_text(_get(e, sid)), as_text(_get(e, name)),
                        number(_get(e, lat)), number(_get(e, lon)), capacity, loose(_get(e, bikes)), t))
    return out


def _gbfs_docs(folder, feed):
    docs = {}
    for p in pages(folder):
        if p["feed"] != feed or p["city"] not in GBFS:
            continue
        o = load_object(p["body"])
        st = o.get("data", {}).get("stations") if o is not None and isinstance(o.get("data"), dict) else None
        if isinstance(st, list):
            docs[(p["poll_id"], p["city"])] = st
    return docs


def gbfs_information_latest(folder):
    out = {}
    for (poll, city), st in _gbfs_docs(folder, "gbfs_information").items():
        for e in st:
            e = e if isinstance(e, dict) else {}
            sid = as_text(e.get("station_id"))
            out[(poll, city, sid)] = (poll, city, sid, as_text(e.get("name")), number(e.get("lat")),
                                      number(e.get("lon")), loose(e.get("capacity")))
    return list(out.values())


def gbfs_merge(folder, orphans=False):
    info = {(r[0], r[1], r[2]): r for r in gbfs_information_latest(folder)}
    info_docs = _gbfs_docs(folder, "gbfs_information")
    out = []
    for (poll, city), st in _gbfs_docs(folder, "gbfs_status").items():
        if (poll, city) not in info_docs:
            continue
        for pos, e in enumerate(st):
            e = e if isinstance(e, dict) else {}
            sid = as_text(e.get("station_id"))
            i = info.get((poll, city, sid)) if sid is not None else None
            if orphans:
                if i is None:
                    out.append((poll, city, pos, sid))
            elif i is not None:
                out.append((poll, city, 0, pos, sid, i[3], i[4], i[5], i[6], loose(e.get("num_bikes_available")),
                            epoch(e.get("last_reported"))))
    return out


def feed_page_rejects(folder):
    out = []
    for p in pages(folder):
        o = load_object(p["body"])
        reason = None
        if o is None:
            reason = "unreadable"
        elif p["feed"] == "opendata" and not isinstance(o.get("results"), list):
            reason = "no_results"
        elif p["feed"].startswith("gbfs_"):
            d = o.get("data")
            if not (isinstance(d, dict) and isinstance(d.get("stations"), list)):
                reason = "no_data"
        if reason:
            out.append((p["poll_id"], p["city"], p["feed"], p["page_offset"], reason))
    return out


def ingest(folder, true_time=False):
    out = []
    for city in PAGED:
        out += normalize(folder, city, true_time=true_time)
    return out + gbfs_merge(folder)


def feed_hourly(folder, true_time=False):
    return hourly_from([(r[1], r[4], r[9], r[8], r[10]) for r in ingest(folder, true_time)])


def feed_latest_status(folder):
    best = {}
    for r in ingest(folder):
        key = (r[0], r[2], r[3])
        cur = best.get((r[1], r[4]))
        if cur is None or key > cur[0]:
            best[(r[1], r[4])] = (key, (r[1], r[4], r[10], r[9], r[8]))
    return [v for _, v in best.values()]


# --- forecasts ----------------------------------------------------------------------

def forecast_pages(folder):
    seen = {}
    for r in rows(folder, "forecast_pages"):
        seen.setdefault((r["poll_id"], r["city"]), r)
    return list(seen.values())


def codes(folder):
    return {r["insee"]: r["city"] for r in rows(folder, "city_codes")}


def _valid_forecast(p):
    o = load_object(p["body"])
    fc = o.get("forecast") if o is not None else None
    return fc if isinstance(fc, list) and fc else None


def forecast_records(folder):
    code = codes(folder)
    out = []
    for p in forecast_pages(folder):
        for e in _valid_forecast(p) or []:
            e = e if isinstance(e, dict) else {}
            insee = as_text(e.get("insee"))
            if insee in code:
                out.append((p["poll_id"], code[insee], iso_true(e.get("datetime")), strict_int(e.get("probarain"))))
    return out


def forecast_rejects(folder):
    code = codes(folder)
    out = []
    for p in forecast_pages(folder):
        if load_object(p["body"]) is None:
            out.append((p["poll_id"], p["city"], "unreadable", None))
            continue
        fc = _valid_forecast(p)
        if fc is None:
            out.append((p["poll_id"], p["city"], "no_forecast", None))
            continue
        for e in fc:
            e = e if isinstance(e, dict) else {}
            insee = as_text(e.get("insee"))
            if insee not in code:
                out.append((p["poll_id"], p["city"], "unknown_code", insee))
    return out


def refresh_weather(folder):
    valid = [p["poll_id"] for p in forecast_pages(folder) if _valid_forecast(p)]
    if not valid:
        return []
    run = max(valid)
    return [(c, t, pr) for poll, c, t, pr in forecast_records(folder) if poll == run]


def _predict(base, weather):
    out = []
    for c, s, b in base:
        for wc, t, pr in weather:
            if wc == c:
                pred = None if b is None else (b * 0.5 if pr is not None and pr < 50 else b)
                out.append((c, s, t, pr, pred))
    return out


def rain_prediction(folder, span_days=1):
    return _predict(baseline(folder, span_days=span_days), refresh_weather(folder))


def rain_prediction_backfill(folder):
    records = forecast_records(folder)
    first_fetch = {}
    for p in forecast_pages(folder):
        if _valid_forecast(p):
            t = naive(p["fetched_at"])
            first_fetch[p["poll_id"]] = min(first_fetch.get(p["poll_id"], t), t)
    # The earliest fetch counts over all landed copies and bodies of the run.
    for p in rows(folder, "forecast_pages"):
        if p["poll_id"] in first_fetch:
            first_fetch[p["poll_id"]] = min(first_fetch[p["poll_id"]], naive(p["fetched_at"]))
    out = []
    cache = {}
    for poll, as_of_t in first_fetch.items():
        as_of = as_of_t.date()
        if as_of not in cache:
            cache[as_of] = baseline(folder, as_of=as_of)
        weather = [(c, t, pr) for p2, c, t, pr in records if p2 == poll]
        out += [(poll,) + r for r in _predict(cache[as_of], weather)]
    return out


def city_hourly_availability(folder):
    groups = defaultdict(list)
    for c, s, h, b, k in hourly_availability(folder):
        if c == "lille":
            k = None if b is None or k is None else b + k
        groups[(c, h)].append((b, k))
    out = []
    for (c, h), v in groups.items():
        bikes = [b for b, _ in v if b is not None]
        caps = [k for _, k in v if k is not None]
        tb = sum(bikes) if bikes else None
        tk = sum(caps) if caps else None
        both = [(b, k) for b, k in v if b is not None and k is not None]
        docks = sum(k for _, k in both)
        out.append((c, h, len(v), tb, tk, sum(b for b, _ in both) / docks if docks else None))
    return out


def station_stockouts_daily(folder):
    groups = defaultdict(list)
    for r in snapshot_readings(folder):
        if r[7] is not None:
            groups[(r[3], r[4], r[7].date())].append((r[5], r[6]))
    out = []
    for (c, s, d), v in groups.items():
        known = [b for b, _ in v if b is not None]
        empty = sum(1 for b, _ in v if b == 0)
        full = sum(1 for b, k in v if b is not None and k is not None and (k == 0 if c == "lille" else 0 < k <= b))
        out.append((c, s, d, len(v), empty, full, empty / len(known) if known else None,
                    full / len(known) if known else None))
    return out


def station_flow_hourly(folder):
    by_station = defaultdict(list)
    for part, off, pos, city, sid, bikes, cap, t in snapshot_readings(folder):
        if t is not None and bikes is not None:
            by_station[(city, sid)].append(((t, off, pos, part), bikes))
    hours = defaultdict(list)
    for (city, sid), seq in by_station.items():
        seq.sort(key=lambda x: x[0])
        for (_, prev), (key, cur) in zip(seq, seq[1:]):
            hours[(city, sid, hour(key[0]))].append(cur - prev)
    return [(c, s, h, sum(max(d, 0) for d in v), sum(max(-d, 0) for d in v), sum(v), sum(1 for d in v if d))
            for (c, s, h), v in hours.items()]


def stale_readings(folder, bound=86400):
    received = {(m["partition"], m["offset"]): naive(m["timestamp"]) for m in messages(folder)}
    out = []
    for part, off, pos, city, sid, bikes, cap, t in snapshot_readings(folder):
        if t is None:
            continue
        at = received[(part, off)]
        epoch0 = dt.datetime(1970, 1, 1)
        lag = int((at - epoch0).total_seconds() // 1) - int((t - epoch0).total_seconds())
        if lag > bound:
            out.append((part, off, pos, city, sid, t, at, lag))
    return out

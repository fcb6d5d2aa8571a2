"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement reads views named after the landed tables (``snapshots``,
``feed_pages``, ``forecast_pages``, ``city_codes``) and computes the same rows
as the Spark query of the same name, by an independent route: DuckDB's JSON
functions instead of Spark's parser. Tests run both and compare.

Times are naive UTC timestamps. Means are left unrounded.
"""

from __future__ import annotations

# Messages of the export, copies collapsed, with the body as checked UTF-8 text.
_MESSAGES = """
messages AS (
    SELECT DISTINCT "partition", "offset", "key", "value", "timestamp" FROM snapshots
),
decoded AS (
    SELECT "partition", "offset", "key", "value", "timestamp",
           try(decode("value")) AS txt
    FROM messages
),
objects AS (
    SELECT "partition", "offset", "timestamp", txt::JSON AS j
    FROM decoded
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
)"""

# One reading per station element, with strict integers and epoch-second times.
_READINGS = _MESSAGES + """,
elements AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(j, '$.city') AS city,
           unnest(json_extract(j, '$.stations[*]')) AS e,
           generate_subscripts(json_extract(j, '$.stations[*]'), 1) - 1 AS pos
    FROM objects
    WHERE json_type(j, '$.stations') = 'ARRAY'
),
readings AS (
    SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, city,
           json_extract_string(e, '$.station_id') AS station_id,
           CASE WHEN json_type(e, '$.num_bikes_available') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(e, '$.num_bikes_available')::VARCHAR AS INTEGER) END AS bikes,
           CASE WHEN json_type(e, '$.capacity') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(e, '$.capacity')::VARCHAR AS INTEGER) END AS capacity,
           make_timestamp(CAST(trunc(TRY_CAST(json_extract_string(e, '$.last_reported') AS DECIMAL(38, 27)))
                               AS BIGINT) * 1000000) AS last_reported,
           timezone('UTC', "timestamp") AS received_at
    FROM elements
)"""

_HOURLY = _READINGS + """,
hourly AS (
    SELECT city, station_id, date_trunc('hour', last_reported) AS updated_at,
           avg(bikes) AS bikes, avg(capacity) AS capacity
    FROM readings
    WHERE last_reported IS NOT NULL
    GROUP BY city, station_id, date_trunc('hour', last_reported)
),
occupancy AS (
    SELECT *, CASE WHEN capacity <> 0 THEN bikes / capacity END AS occupancy_rate FROM hourly
)"""

DECODED_SNAPSHOTS_SQL = "WITH" + _MESSAGES + """
SELECT "partition", "offset", json_extract_string(j, '$.city') AS city,
       CASE WHEN json_type(j, '$.stations') = 'ARRAY'
            THEN CAST(json_array_length(j, '$.stations') AS INTEGER) END AS n_stations
FROM objects
"""

SNAPSHOT_READINGS_SQL = "WITH" + _READINGS + """
SELECT "partition", "offset", pos, city, station_id, bikes, capacity, last_reported FROM readings
"""

SNAPSHOT_REJECTS_SQL = "WITH" + _MESSAGES + """
SELECT d."partition", d."offset", try(decode(d."key")) AS city,
       CASE WHEN d."value" IS NULL THEN 'null_value'
            WHEN o.j IS NULL THEN 'unreadable'
            ELSE 'no_stations' END AS reason
FROM decoded d
LEFT JOIN objects o ON o."partition" = d."partition" AND o."offset" = d."offset"
WHERE o.j IS NULL
   OR json_type(o.j, '$.stations') IS DISTINCT FROM 'ARRAY'
   OR json_array_length(o.j, '$.stations') = 0
"""

HOURLY_AVAILABILITY_SQL = "WITH" + _HOURLY + """
SELECT city, station_id, updated_at, bikes, capacity FROM hourly
"""

HOURLY_OCCUPANCY_SQL = "WITH" + _HOURLY + """
SELECT city, station_id, updated_at, bikes, capacity, occupancy_rate FROM occupancy
"""

LATEST_BY_ARRIVAL_SQL = "WITH" + _READINGS + """
SELECT city, station_id, last_reported AS updated_at, bikes, capacity
FROM readings
QUALIFY row_number() OVER (PARTITION BY city, station_id
                           ORDER BY "offset" DESC, pos DESC, "partition" DESC) = 1
"""

LATEST_BY_EVENT_TIME_SQL = "WITH" + _READINGS + """
SELECT city, station_id, last_reported AS updated_at, bikes, capacity
FROM readings
QUALIFY row_number() OVER (PARTITION BY city, station_id
                           ORDER BY last_reported DESC NULLS LAST, "offset" DESC, pos DESC,
                                    "partition" DESC) = 1
"""


def _baseline(start: str, end: str) -> str:
    return "WITH" + _HOURLY + f"""
SELECT city, station_id, avg(bikes) AS baseline
FROM hourly
WHERE updated_at >= TIMESTAMP '{start}' AND updated_at < TIMESTAMP '{end}'
GROUP BY city, station_id
"""


def _daily(start: str, end: str, stamp: str) -> str:
    return "WITH" + _HOURLY + f"""
SELECT city, station_id, avg(bikes) AS avg_bikes, avg(occupancy_rate) AS avg_occupancy_rate,
       TIMESTAMP '{stamp}' AS updated_at
FROM occupancy
WHERE updated_at >= TIMESTAMP '{start}' AND updated_at < TIMESTAMP '{end}'
GROUP BY city, station_id
"""


# Run date 2025-11-03: the baseline day is 2025-10-27, the report day 2025-11-02.
STATION_BASELINE_SQL = _baseline("2025-10-27 00:00:00", "2025-10-27 23:00:00")
STATION_BASELINE_WEEK_SQL = _baseline("2025-10-27 00:00:00", "2025-11-02 23:00:00")
STATION_BASELINE_FULL_DAY_SQL = _baseline("2025-10-27 00:00:00", "2025-10-28 00:00:00")
DAILY_OCCUPANCY_SQL = _daily("2025-11-02 00:00:00", "2025-11-02 23:00:00", "2025-11-02 23:00:00")
DAILY_OCCUPANCY_FULL_DAY_SQL = _daily("2025-11-02 00:00:00", "2025-11-03 00:00:00", "2025-11-02 23:00:00")

# Daily reports for run dates 2025-10-27 .. 2025-11-03: days 2025-10-26 .. 2025-11-02.
DAILY_BACKFILL_SQL = "WITH" + _HOURLY + """
SELECT city, station_id, avg(bikes) AS avg_bikes, avg(occupancy_rate) AS avg_occupancy_rate,
       date_trunc('day', updated_at) + INTERVAL 23 HOUR AS updated_at
FROM occupancy
WHERE updated_at >= TIMESTAMP '2025-10-26 00:00:00' AND updated_at < TIMESTAMP '2025-11-03 00:00:00'
  AND hour(updated_at) < 23
GROUP BY city, station_id, date_trunc('day', updated_at)
"""

DAILY_PREVIEW_SQL = (
    "SELECT * FROM (" + DAILY_OCCUPANCY_SQL + ") ORDER BY city, station_id LIMIT 20"
)

ORACLE_SQL = {
    "decode_snapshots": DECODED_SNAPSHOTS_SQL,
    "snapshot_readings": SNAPSHOT_READINGS_SQL,
    "snapshot_rejects": SNAPSHOT_REJECTS_SQL,
    "hourly_availability": HOURLY_AVAILABILITY_SQL,
    "hourly_occupancy": HOURLY_OCCUPANCY_SQL,
    "hourly_table_upsert": HOURLY_AVAILABILITY_SQL,
    "run_station_streams": HOURLY_AVAILABILITY_SQL,
    "stream_hourly_availability": HOURLY_AVAILABILITY_SQL,
    "stream_readings_tap": SNAPSHOT_READINGS_SQL,
    "latest_status": LATEST_BY_ARRIVAL_SQL,
    "stream_latest_status": LATEST_BY_ARRIVAL_SQL,
    "latest_status_by_event_time": LATEST_BY_EVENT_TIME_SQL,
    "stream_latest_status_by_event_time": LATEST_BY_EVENT_TIME_SQL,
    "station_baseline": STATION_BASELINE_SQL,
    "station_baseline_week": STATION_BASELINE_WEEK_SQL,
    "station_baseline_full_day": STATION_BASELINE_FULL_DAY_SQL,
    "daily_occupancy_report": DAILY_OCCUPANCY_SQL,
    "daily_occupancy_full_day": DAILY_OCCUPANCY_FULL_DAY_SQL,
    "daily_backfill": DAILY_BACKFILL_SQL,
}


# --- landed station feeds -----------------------------------------------------

def _loose_int(path: str, doc: str = "e") -> str:
    """A JSON integer, or text holding a decimal integer, as INTEGER; else NULL."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract({doc}, '{path}')::VARCHAR AS INTEGER) "
        f"WHEN json_type({doc}, '{path}') = 'VARCHAR' "
        f"AND regexp_matches(json_extract_string({doc}, '{path}'), '^[+-]?[0-9]+$') "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS INTEGER) END"
    )


def _number(path: str, doc: str = "e") -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
        f"THEN json_extract({doc}, '{path}')::DOUBLE END"
    )


def _epoch(path: str, doc: str = "e") -> str:
    return (
        f"make_timestamp(CAST(trunc(TRY_CAST(json_extract_string({doc}, '{path}') AS DECIMAL(38, 27))) "
        f"AS BIGINT) * 1000000)"
    )


def _iso_local(path: str, doc: str = "e") -> str:
    text = f"json_extract_string({doc}, '{path}')"
    return f"try_strptime(left({text}, length({text}) - 6), '%Y-%m-%dT%H:%M:%S')"


def _iso_true(path: str, doc: str = "e") -> str:
    text = f"json_extract_string({doc}, '{path}')"
    return (
        f"CAST(timezone('UTC', coalesce(try_strptime({text}, '%Y-%m-%dT%H:%M:%S%z'), "
        f"try_strptime(replace({text}, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))) AS TIMESTAMP)"
    )


_PAGES = """
pages AS (
    SELECT DISTINCT poll_id, city, feed, page_offset, body FROM feed_pages
),
page_objects AS (
    SELECT poll_id, city, feed, page_offset, body::JSON AS j
    FROM pages
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
)"""

# Paged dialects: station_id, name, capacity, lat, lon, bikes, time, time kind.
_DIALECT_PATHS = {
    "paris": ("$.stationcode", "$.name", "$.capacity", "$.coordonnees_geo.lat", "$.coordonnees_geo.lon",
              "$.numbikesavailable", "$.duedate", "iso"),
    "lille": ("$.libelle", "$.nom", "$.nbplacesdispo", "$.geo.lat", "$.geo.lon", "$.nbvelosdispo",
              "$.datemiseajour", "iso"),
    "strasbourg": ("$.id", "$.na", "$.to", "$.la", "$.lg", "$.av", "$.last_reported", "epoch"),
    "toulouse": ("$.number", "$.name", "$.bike_stands", "$.position.lat", "$.position.lon", "$.available_bikes",
                 "$.last_update", "iso"),
}


def _paged_select(city: str, true_time: bool = False, dock_capacity: bool = False) -> str:
    sid, name, cap, lat, lon, bikes, time, kind = _DIALECT_PATHS[city]
    if kind == "epoch":
        reported = _epoch(time)
    else:
        reported = _iso_true(time) if true_time else _iso_local(time)
    capacity = _loose_int(cap)
    if dock_capacity:
        capacity = f"({capacity}) + ({_loose_int(bikes)})"
    return f"""
SELECT poll_id, city, page_offset, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '{sid}') AS station_id, json_extract_string(e, '{name}') AS name,
       {_number(lat)} AS lat, {_number(lon)} AS lon, {capacity} AS capacity,
       {_loose_int(bikes)} AS num_bikes_available, {reported} AS last_reported
FROM (
    SELECT poll_id, city, page_offset,
           unnest(json_extract(j, '$.results[*]')) AS e,
           generate_subscripts(json_extract(j, '$.results[*]'), 1) - 1 AS pos
    FROM page_objects
    WHERE feed = 'opendata' AND city = '{city}' AND json_type(j, '$.results') = 'ARRAY'
)"""


def _paged_sql(city: str, **kwargs) -> str:
    return "WITH" + _PAGES + _paged_select(city, **kwargs)


NORMALIZED_PARIS_SQL = _paged_sql("paris")
NORMALIZED_LILLE_SQL = _paged_sql("lille")
NORMALIZED_LILLE_DOCK_CAPACITY_SQL = _paged_sql("lille", dock_capacity=True)
NORMALIZED_STRASBOURG_SQL = _paged_sql("strasbourg")
NORMALIZED_TOULOUSE_SQL = _paged_sql("toulouse")
NORMALIZED_TRUE_TIME_SQL = "WITH" + _PAGES + "\nUNION ALL".join(
    _paged_select(city, true_time=True) for city in _DIALECT_PATHS
)

FEED_PAGE_REJECTS_SQL = "WITH" + _PAGES + """
SELECT p.poll_id, p.city, p.feed, p.page_offset,
       CASE WHEN o.j IS NULL THEN 'unreadable'
            WHEN p.feed = 'opendata' THEN 'no_results'
            ELSE 'no_data' END AS reason
FROM pages p
LEFT JOIN page_objects o
  ON o.poll_id = p.poll_id AND o.city = p.city AND o.feed = p.feed AND o.page_offset = p.page_offset
WHERE o.j IS NULL
   OR (p.feed = 'opendata' AND json_type(o.j, '$.results') IS DISTINCT FROM 'ARRAY')
   OR (p.feed LIKE 'gbfs_%' AND json_type(o.j, '$.data.stations') IS DISTINCT FROM 'ARRAY')
"""

_GBFS = _PAGES + """,
gbfs_docs AS (
    SELECT poll_id, city, feed, j FROM page_objects
    WHERE feed IN ('gbfs_information', 'gbfs_status')
      AND city IN ('lyon', 'bordeaux', 'nancy', 'amiens', 'besancon')
      AND json_type(j, '$.data.stations') = 'ARRAY'
),
gbfs_elements AS (
    SELECT poll_id, city, feed,
           unnest(json_extract(j, '$.data.stations[*]')) AS e,
           generate_subscripts(json_extract(j, '$.data.stations[*]'), 1) - 1 AS pos
    FROM gbfs_docs
),
info AS (
    SELECT poll_id, city, json_extract_string(e, '$.station_id') AS station_id,
           json_extract_string(e, '$.name') AS name, """ + _number("$.lat") + """ AS lat,
           """ + _number("$.lon") + """ AS lon, """ + _loose_int("$.capacity") + """ AS capacity
    FROM gbfs_elements
    WHERE feed = 'gbfs_information'
    QUALIFY row_number() OVER (PARTITION BY poll_id, city, json_extract_string(e, '$.station_id')
                               ORDER BY pos DESC) = 1
),
status AS (
    SELECT poll_id, city, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.station_id') AS station_id,
           """ + _loose_int("$.num_bikes_available") + """ AS num_bikes_available,
           """ + _epoch("$.last_reported") + """ AS last_reported
    FROM gbfs_elements
    WHERE feed = 'gbfs_status'
),
merged AS (
    SELECT s.poll_id, s.city, 0 AS page_offset, s.pos, s.station_id, i.name, i.lat, i.lon, i.capacity,
           s.num_bikes_available, s.last_reported
    FROM status s
    JOIN info i ON i.poll_id = s.poll_id AND i.city = s.city AND i.station_id = s.station_id
)"""

GBFS_INFORMATION_LATEST_SQL = "WITH" + _GBFS + """
SELECT poll_id, city, station_id, name, lat, lon, capacity FROM info
"""

GBFS_MERGE_SQL = "WITH" + _GBFS + """
SELECT * FROM merged
"""

GBFS_ORPHAN_STATUS_SQL = "WITH" + _GBFS + """
SELECT s.poll_id, s.city, s.pos, s.station_id
FROM status s
WHERE EXISTS (SELECT 1 FROM gbfs_docs d
              WHERE d.feed = 'gbfs_information' AND d.poll_id = s.poll_id AND d.city = s.city)
  AND NOT EXISTS (SELECT 1 FROM info i
                  WHERE i.poll_id = s.poll_id AND i.city = s.city AND i.station_id = s.station_id)
"""

_RECORDS = "WITH" + _GBFS + ",\nrecords AS (" + "\nUNION ALL".join(
    _paged_select(city) for city in _DIALECT_PATHS
) + "\nUNION ALL SELECT * FROM merged\n)"

STATION_RECORDS_SQL = _RECORDS + "\nSELECT * FROM records\n"

FEED_HOURLY_AVAILABILITY_SQL = _RECORDS + """
SELECT city, station_id, date_trunc('hour', last_reported) AS updated_at,
       avg(num_bikes_available) AS bikes, avg(capacity) AS capacity
FROM records
WHERE last_reported IS NOT NULL
GROUP BY city, station_id, date_trunc('hour', last_reported)
"""

FEED_LATEST_STATUS_SQL = _RECORDS + """
SELECT city, station_id, last_reported AS updated_at, num_bikes_available AS bikes, capacity
FROM records
QUALIFY row_number() OVER (PARTITION BY city, station_id ORDER BY poll_id DESC, page_offset DESC, pos DESC) = 1
"""

# --- forecasts ---------------------------------------------------------------------

_FORECASTS = """
responses AS (
    SELECT DISTINCT poll_id, city, fetched_at, body FROM forecast_pages
),
readable AS (
    SELECT poll_id, city, body::JSON AS j FROM responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
usable AS (
    SELECT * FROM readable
    WHERE json_type(j, '$.forecast') = 'ARRAY' AND json_array_length(j, '$.forecast') > 0
),
entries AS (
    SELECT poll_id, city AS requested, unnest(json_extract(j, '$.forecast[*]')) AS e FROM usable
),
resolved AS (
    SELECT en.poll_id, c.city,
           """ + _iso_true("$.datetime") + """ AS forecast_at,
           CASE WHEN json_type(e, '$.probarain') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(e, '$.probarain')::VARCHAR AS INTEGER) END AS proba_rain
    FROM entries en
    JOIN city_codes c ON c.insee = json_extract_string(en.e, '$.insee')
),
latest_run AS (
    SELECT max(poll_id) AS poll_id FROM usable
),
weather AS (
    SELECT r.city, r.forecast_at, r.proba_rain FROM resolved r JOIN latest_run l ON l.poll_id = r.poll_id
)"""

FORECAST_RECORDS_SQL = "WITH" + _FORECASTS + """
SELECT poll_id, city, forecast_at, proba_rain FROM resolved
"""

FORECAST_REJECTS_SQL = "WITH" + _FORECASTS + """
SELECT r.poll_id, r.city,
       CASE WHEN d.j IS NULL THEN 'unreadable' ELSE 'no_forecast' END AS reason, NULL::VARCHAR AS insee
FROM (SELECT DISTINCT poll_id, city, body FROM responses) r
LEFT JOIN readable d ON d.poll_id = r.poll_id AND d.city = r.city
WHERE d.j IS NULL OR json_type(d.j, '$.forecast') IS DISTINCT FROM 'ARRAY'
   OR json_array_length(d.j, '$.forecast') = 0
UNION ALL
SELECT en.poll_id, en.requested, 'unknown_code', json_extract_string(en.e, '$.insee')
FROM entries en
WHERE NOT EXISTS (SELECT 1 FROM city_codes c WHERE c.insee = json_extract_string(en.e, '$.insee'))
"""

REFRESHED_WEATHER_SQL = "WITH" + _FORECASTS + """
SELECT city, forecast_at, proba_rain FROM weather
"""


def _prediction(start: str, end: str) -> str:
    return "WITH" + _HOURLY + "," + _FORECASTS + f""",
baseline AS (
    SELECT city, station_id, avg(bikes) AS baseline FROM hourly
    WHERE updated_at >= TIMESTAMP '{start}' AND updated_at < TIMESTAMP '{end}'
    GROUP BY city, station_id
)
SELECT b.city, b.station_id, w.forecast_at, w.proba_rain,
       CASE WHEN w.proba_rain < 50 THEN b.baseline * 0.5 ELSE b.baseline END AS prediction
FROM baseline b JOIN weather w ON w.city = b.city
"""


RAIN_PREDICTION_SQL = _prediction("2025-10-27 00:00:00", "2025-10-27 23:00:00")
RAIN_PREDICTION_WEEK_BASELINE_SQL = _prediction("2025-10-27 00:00:00", "2025-11-02 23:00:00")

RAIN_PREDICTION_BACKFILL_SQL = "WITH" + _HOURLY + "," + _FORECASTS + """,
runs AS (
    SELECT poll_id, CAST(min(fetched_at) AS DATE) AS run_date FROM forecast_pages
    WHERE poll_id IN (SELECT poll_id FROM usable)
    GROUP BY poll_id
),
daily_baseline AS (
    SELECT city, station_id, CAST(updated_at AS DATE) AS day, avg(bikes) AS baseline FROM hourly
    WHERE hour(updated_at) < 23
    GROUP BY city, station_id, CAST(updated_at AS DATE)
)
SELECT r.poll_id, b.city, b.station_id, r.forecast_at, r.proba_rain,
       CASE WHEN r.proba_rain < 50 THEN b.baseline * 0.5 ELSE b.baseline END AS prediction
FROM resolved r
JOIN runs u ON u.poll_id = r.poll_id
JOIN daily_baseline b ON b.city = r.city AND b.day = u.run_date - INTERVAL 7 DAY
"""

ORACLE_SQL.update({
    "normalize_paris": NORMALIZED_PARIS_SQL,
    "normalize_lille": NORMALIZED_LILLE_SQL,
    "normalize_lille_dock_capacity": NORMALIZED_LILLE_DOCK_CAPACITY_SQL,
    "normalize_strasbourg": NORMALIZED_STRASBOURG_SQL,
    "normalize_toulouse": NORMALIZED_TOULOUSE_SQL,
    "normalize_feeds_true_time": NORMALIZED_TRUE_TIME_SQL,
    "feed_page_rejects": FEED_PAGE_REJECTS_SQL,
    "ingest_station_feeds": STATION_RECORDS_SQL,
    "feed_hourly_availability": FEED_HOURLY_AVAILABILITY_SQL,
    "feed_latest_status": FEED_LATEST_STATUS_SQL,
    "refresh_weather": REFRESHED_WEATHER_SQL,
    "rain_prediction": RAIN_PREDICTION_SQL,
})


CITY_HOURLY_AVAILABILITY_SQL = "WITH" + _HOURLY + """
SELECT city, updated_at, count(*) AS stations, sum(bikes) AS bikes, sum(docks) AS capacity,
       CASE WHEN sum(docks) FILTER (WHERE bikes IS NOT NULL) <> 0
            THEN (sum(bikes) FILTER (WHERE docks IS NOT NULL)) / (sum(docks) FILTER (WHERE bikes IS NOT NULL))
            END AS occupancy_rate
FROM (SELECT *, CASE WHEN city = 'lille' THEN capacity + bikes ELSE capacity END AS docks FROM hourly)
GROUP BY city, updated_at
"""

STATION_STOCKOUTS_DAILY_SQL = "WITH" + _READINGS + """
SELECT city, station_id, CAST(last_reported AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE bikes = 0) AS empty_readings,
       count(*) FILTER (WHERE CASE WHEN city = 'lille' THEN capacity = 0 AND bikes IS NOT NULL
                                  ELSE capacity > 0 AND bikes >= capacity END) AS full_readings,
       CASE WHEN count(bikes) > 0 THEN (count(*) FILTER (WHERE bikes = 0)) / count(bikes) END AS empty_share,
       CASE WHEN count(bikes) > 0
            THEN (count(*) FILTER (WHERE CASE WHEN city = 'lille' THEN capacity = 0 AND bikes IS NOT NULL
                                  ELSE capacity > 0 AND bikes >= capacity END)) / count(bikes) END AS full_share
FROM readings
WHERE last_reported IS NOT NULL
GROUP BY city, station_id, CAST(last_reported AS DATE)
"""

ORACLE_SQL.update({
    "city_hourly_availability": CITY_HOURLY_AVAILABILITY_SQL,
    "station_stockouts_daily": STATION_STOCKOUTS_DAILY_SQL,
})


STATION_FLOW_HOURLY_SQL = "WITH" + _READINGS + """,
ordered AS (
    SELECT city, station_id, last_reported,
           bikes - lag(bikes) OVER (PARTITION BY city, station_id
                                    ORDER BY last_reported, "offset", pos, "partition") AS delta
    FROM readings
    WHERE last_reported IS NOT NULL AND bikes IS NOT NULL
)
SELECT city, station_id, date_trunc('hour', last_reported) AS updated_at,
       CAST(sum(greatest(delta, 0)) AS BIGINT) AS returned,
       CAST(sum(greatest(-delta, 0)) AS BIGINT) AS taken,
       CAST(sum(delta) AS BIGINT) AS net,
       count(*) FILTER (WHERE delta <> 0) AS changes
FROM ordered
WHERE delta IS NOT NULL
GROUP BY city, station_id, date_trunc('hour', last_reported)
"""

ORACLE_SQL["station_flow_hourly"] = STATION_FLOW_HOURLY_SQL


_RECORDS_TRUE_TIME = "WITH" + _GBFS + ",\nrecords AS (" + "\nUNION ALL".join(
    _paged_select(city, true_time=True) for city in _DIALECT_PATHS
) + "\nUNION ALL SELECT * FROM merged\n)"

FEED_HOURLY_TRUE_TIME_SQL = _RECORDS_TRUE_TIME + """
SELECT city, station_id, date_trunc('hour', last_reported) AS updated_at,
       avg(num_bikes_available) AS bikes, avg(capacity) AS capacity
FROM records
WHERE last_reported IS NOT NULL
GROUP BY city, station_id, date_trunc('hour', last_reported)
"""

ORACLE_SQL["feed_hourly_true_time"] = FEED_HOURLY_TRUE_TIME_SQL


STALE_READINGS_SQL = "WITH" + _READINGS + """
SELECT "partition", "offset", pos, city, station_id, last_reported, received_at,
       CAST(floor(epoch(received_at)) AS BIGINT) - CAST(epoch(last_reported) AS BIGINT) AS lag_seconds
FROM readings
WHERE last_reported IS NOT NULL
  AND CAST(floor(epoch(received_at)) AS BIGINT) - CAST(epoch(last_reported) AS BIGINT) > 86400
"""

ORACLE_SQL["stale_readings"] = STALE_READINGS_SQL

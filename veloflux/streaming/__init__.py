"""Structured Streaming queries over the snapshot message stream."""

from veloflux.streaming.streams import (
    await_all,
    read_readings_log,
    run_station_streams,
    start_hourly,
    start_hourly_from_readings,
    start_latest,
    start_latest_from_readings,
    start_tap,
    unique_messages,
    use_rocksdb_state,
)

__all__ = [
    "await_all",
    "read_readings_log",
    "run_station_streams",
    "start_hourly",
    "start_hourly_from_readings",
    "start_latest",
    "start_latest_from_readings",
    "start_tap",
    "unique_messages",
    "use_rocksdb_state",
]

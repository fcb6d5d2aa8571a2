"""Column expressions shared by the operators: JSON, time and number parsing."""

from veloflux.functions.json import encode_json, parse_json, parse_listing, utf8_text
from veloflux.functions.numbers import loose_int
from veloflux.functions.time import (
    day_bounds,
    epoch_text,
    epoch_to_ts,
    hour_start,
    iso_local_to_ts,
    iso_to_ts,
    utc_timestamp,
)

__all__ = [
    "day_bounds",
    "encode_json",
    "epoch_text",
    "epoch_to_ts",
    "hour_start",
    "iso_local_to_ts",
    "iso_to_ts",
    "loose_int",
    "parse_json",
    "parse_listing",
    "utc_timestamp",
    "utf8_text",
]

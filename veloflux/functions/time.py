"""Time parsing and day arithmetic as Spark expressions.

All results are UTC instants. Literal bounds are built from epoch seconds so
they do not depend on the session or host time zone, and fold into constants
that reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local time without offset, as the open-data feeds send it before the offset.
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss"
# ISO time with an offset written +01:00 or Z, and with one written +0100 or Z.
ISO_COLON_OFFSET = ISO_LOCAL + "XXX"
ISO_COMPACT_OFFSET = ISO_LOCAL + "XX"
# Number of characters of a "+01:00" offset.
OFFSET_WIDTH = 6


def epoch_to_ts(text: Column) -> Column:
    """Decimal epoch seconds (text or number) to a timestamp, fraction dropped.

    NULL when the value is not a decimal number or has more than 11 integer
    digits, which rejects millisecond epochs and ISO text. The wide scale keeps
    the fraction exact, so it is truncated rather than rounded.
    """
    return F.timestamp_seconds(text.try_cast("decimal(38,27)").cast("bigint"))


def iso_local_to_ts(text: Column) -> Column:
    """ISO time with its six-character offset cut off, the rest read as UTC.

    ``2025-10-26T02:04:33+02:00`` gives 02:04:33 UTC: the wall-clock time is
    kept and the offset ignored, which is how the station feeds have always
    been read. A ``Z`` suffix leaves too little text and gives NULL.
    """
    return F.try_to_timestamp(text.substr(F.lit(1), F.length(text) - OFFSET_WIDTH), F.lit(ISO_LOCAL))


def iso_to_ts(text: Column) -> Column:
    """ISO time read at its true instant, honouring a +01:00, +0100 or Z offset."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(ISO_COLON_OFFSET)),
        F.try_to_timestamp(text, F.lit(ISO_COMPACT_OFFSET)),
    )


def epoch_text(ts: Column) -> Column:
    """A timestamp as whole epoch seconds, written as text."""
    return F.unix_seconds(ts).cast("string")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (hour h holds h <= t < h + 1 hour)."""
    return F.date_trunc("hour", ts)


def format_hour(ts: Column) -> Column:
    """An hour as text, such as ``2025-10-26 09:00:00``; the session's time zone must be UTC."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def _epoch(moment: dt.datetime) -> int:
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp())


def utc_timestamp(moment: dt.datetime | dt.date) -> Column:
    """A literal UTC timestamp, independent of any time zone setting."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime(moment.year, moment.month, moment.day)
    return F.timestamp_seconds(F.lit(_epoch(moment)))


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO date string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_bounds(
    as_of: dt.date | str, lag_days: int, span_days: int = 1, end_hour: int = 23
) -> tuple[dt.datetime, dt.datetime]:
    """Bounds ``[start, end)`` of the day ``lag_days`` before ``as_of``.

    ``start`` is that day's 00:00; ``end`` is ``end_hour`` o'clock of the day
    ``span_days - 1`` later. With the defaults the 23:00 hour is left out, as
    the daily report and the baseline have always done; ``end_hour=24`` takes
    the whole day and ``span_days=7`` a week.
    """
    day = as_date(as_of) - dt.timedelta(days=lag_days)
    start = dt.datetime(day.year, day.month, day.day)
    end = start + dt.timedelta(days=span_days - 1, hours=end_hour)
    return start, end

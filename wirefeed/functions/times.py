"""Time rules: the API's publish date text and the landing store's ISO text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The API writes "year-month-day hour:minute:second" with 1-2 digit fields
# (a 4-digit year); like Python's strptime, a run of white space may separate
# date and time.
_API_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})\z"
# The landing store keeps times as zero-padded ISO text without zone.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def parse_publish_time(col: Column, swap_minute_second: bool = False) -> Column:
    """API publish date text to ``yyyy-MM-ddTHH:mm:ss`` text, NULL if invalid.

    Impossible calendar dates and out-of-range fields give NULL, as do bare
    dates, ISO text with ``T``, words and NULL.  ``swap_minute_second=True``
    reads the text as ``hour:second:minute``, the order some legacy crawls used.
    """
    part = [F.regexp_extract(col, _API_TIME, i) for i in range(1, 7)]
    minute, second = (part[5], part[4]) if swap_minute_second else (part[4], part[5])
    padded = F.concat(
        part[0], F.lit("-"), F.lpad(part[1], 2, "0"), F.lit("-"), F.lpad(part[2], 2, "0"),
        F.lit("T"), F.lpad(part[3], 2, "0"), F.lit(":"), F.lpad(minute, 2, "0"),
        F.lit(":"), F.lpad(second, 2, "0"),
    )
    return F.when(col.rlike(_API_TIME) & padded.try_cast("timestamp_ntz").isNotNull(), padded)


def cast_publish_time(col: Column) -> Column:
    """Landing-store time text to ``TIMESTAMP_NTZ``; NULL when absent or invalid.

    Only ``yyyy-MM-ddTHH:mm:ss`` with a real calendar date is accepted; the
    result carries no zone, so it does not depend on the session time zone.
    """
    return F.when(col.rlike(ISO_TIME), col.try_cast("timestamp_ntz"))


def valid_iso_time(col: Column) -> Column:
    """True when the text is a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp."""
    return cast_publish_time(col).isNotNull()


def ntz(value: dt.datetime) -> Column:
    """A zone-free timestamp literal, independent of the session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole microseconds for two zone-free timestamps.

    Computed from the zone-free day-time interval of the two values, so a
    session time zone with daylight-saving changes cannot shift it.
    """
    iv = later.cast("timestamp_ntz") - earlier.cast("timestamp_ntz")
    whole = (
        F.extract(F.lit("DAY"), iv).cast("long") * F.lit(86_400)
        + F.extract(F.lit("HOUR"), iv).cast("long") * F.lit(3_600)
        + F.extract(F.lit("MINUTE"), iv).cast("long") * F.lit(60)
    ) * F.lit(1_000_000)
    return whole + (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds for two zone-free timestamps."""
    return micros_between(later, earlier) / F.lit(1_000_000.0)


def truncate_hour(ts: Column) -> Column:
    """A zone-free timestamp truncated to its hour, without passing through a time zone."""
    t = ts.cast("timestamp_ntz")
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.extract(F.lit("SECOND"), t))

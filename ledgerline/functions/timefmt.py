"""Publish-time parsing and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading `year-month-day hour:minute:second`; fields after the year may be unpadded.
# Anything after the seconds (a fraction, a zone word) is ignored.
LEADING_DATETIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def parse_leading_datetime(text: Column, zone: str = "UTC") -> Column:
    """The instant named by the leading date-time of ``text`` read in ``zone``.

    Null when the text does not start with a date-time or names an impossible one
    (February 30th, hour 25, second 60).  One regular-expression match extracts the
    date-time, a split yields its six numbers, and ``try_make_timestamp`` builds the
    instant in ``zone``, so the result does not depend on the session time zone.
    """
    m = F.regexp_extract(text, LEADING_DATETIME, 0)
    p = F.split(m, "[- :]", 6)

    def part(i: int) -> Column:
        return F.get(p, i).try_cast("int")

    sec = part(5)
    ts = F.try_make_timestamp(part(0), part(1), part(2), part(3), part(4),
                              sec.cast("decimal(16,6)"), F.lit(zone))
    return F.when((m != "") & (sec < 60), ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, fraction dropped (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def bucket_start(seconds: Column, interval_s: int) -> Column:
    """``t - (t mod interval)``: the start of the interval-second bucket holding ``t``."""
    return (seconds - F.pmod(seconds, F.lit(interval_s).cast("bigint"))).cast("bigint")


def bucket_index(ts: Column, interval_s: int) -> Column:
    """``floor(epoch seconds / interval)`` of a timestamp, counted in microseconds."""
    return F.floor(F.unix_micros(ts) / F.lit(interval_s * 1_000_000)).cast("bigint")

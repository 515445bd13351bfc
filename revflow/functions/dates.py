"""Date and time Column helpers.

Differences count calendar *boundaries crossed*, not whole elapsed units:
from 23:59:50 on Jan 31 to 00:00:10 on Feb 1 is one minute, one hour, one day
and one month.  Every helper works on naive (``timestamp_ntz``) values and
plain dates, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_boundaries(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Full-hour marks crossed from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    return day_boundaries(s, e) * 24 + (F.hour(e) - F.hour(s))


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Full-minute marks crossed from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    return hour_boundaries(s, e) * 60 + (F.minute(e) - F.minute(s))


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Month starts crossed from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date (never a zoned timestamp)."""
    return F.trunc(F.to_date(_col(c)), "month")


def hour_index(c: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 of a naive timestamp; a coarse, ordered bucket."""
    ts = _col(c)
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def midnight(d: Column | str) -> Column:
    """A date as the naive timestamp of its midnight."""
    return _col(d).cast("timestamp_ntz")


def local_to_utc(ts: Column | str, tz: Column | str) -> Column:
    """Naive local wall-clock time in IANA zone ``tz`` to naive UTC.

    In the repeated autumn hour the later instant is taken (01:30 in New York
    on 2025-11-02 is 06:30 UTC); a skipped spring time moves forward by the
    gap.  A null or empty zone, or a null time, gives null.
    """
    t, z = _col(ts), _col(tz)
    usable = z.isNotNull() & (z != "")
    earlier = F.convert_timezone(z, F.lit("UTC"), t)
    later = earlier + F.expr("INTERVAL 1 HOUR")
    # When one hour later still reads as the same local time, the wall-clock
    # time occurred twice and the second occurrence is the one we want.
    same_local = F.convert_timezone(F.lit("UTC"), z, later) == t
    return F.when(usable, F.when(same_local, later).otherwise(earlier))

"""Date and time-zone expressions that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL = "Asia/Seoul"


def wall_time(instant: Column, zone: str) -> Column:
    """Wall-clock time (timestamp without zone) of an instant in ``zone``.

    Casting an instant to a zoneless timestamp yields the session-zone wall
    time, which is then moved from the session zone to ``zone``; the result
    is the same whatever the session zone is.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), instant)


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(wall_time(instant, "UTC"))


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a wall-clock timestamp."""
    return F.hour(ts)


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, capitalised ('Monday')."""
    return F.date_format(F.to_date(ts), "EEEE")


def instant_from_local(date_text: Column, time_text: Column, zone: str) -> Column:
    """Instant of a ``MM/dd/yyyy`` date and ``HH:mm:ss`` time read as wall
    time in ``zone``; NULL when either text is not a valid date or time."""
    d = F.regexp_extract(date_text, r"^(\d{2})/(\d{2})/(\d{4})$", 0)
    t = F.regexp_extract(time_text, r"^(\d{2}):([0-5]\d):([0-5]\d)$", 0)
    ok = (d != "") & (t != "")
    return F.when(
        ok,
        F.try_make_timestamp(
            F.substring(d, 7, 4).cast("int"),
            F.substring(d, 1, 2).cast("int"),
            F.substring(d, 4, 2).cast("int"),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("decimal(16,6)"),
            F.lit(zone),
        ),
    )


def strict_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL unless it is exactly that
    pattern and a real calendar date."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def strict_wall_time(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a zoneless timestamp, else NULL."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        text.try_cast("timestamp_ntz"),
    )


def micros_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

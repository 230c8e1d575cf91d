"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `date_format` and `unix_timestamp` first convert such a timestamp to the session time zone,
which shifts any time that falls in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def utc_now() -> datetime:
    """Return the current time as a naive load timestamp. UTC avoids the repeated hour when daylight saving ends."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(moment: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal; `lit(datetime)` would produce a time-zone-aware timestamp."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_literal(datetime(1970, 1, 1)) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def day_of(moment: Column | str) -> Column:
    """Cast the timestamp to a date."""
    return as_column(moment).cast("date")


def truncate_to_month(moment: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(day_of(moment), "month")


def hour_of(moment: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return day_of(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def truncate_to_minute(moment: Column | str) -> Column:
    """Truncate the timestamp to the minute."""
    return hour_of(moment) + F.make_dt_interval(mins=F.minute(moment))


def truncate_to_second(moment: Column | str) -> Column:
    """Truncate the timestamp to the second."""
    return truncate_to_minute(moment) + F.make_dt_interval(secs=F.second(moment))


def hour_after(moment: Column | str) -> Column:
    """Return the first hour boundary strictly after the timestamp."""
    return hour_of(moment) + hours_interval(1)


def hour_from(moment: Column | str) -> Column:
    """Return the first hour boundary at or after the timestamp."""
    return hour_after(as_column(moment) - F.expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from `start` to `end` as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def timestamp_text(moment: Column | str) -> Column:
    """Format the timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`."""
    # Casting drops trailing fractional zeros, and the decimal point (character 20) for whole seconds. Restore both.
    return F.overlay(F.rpad(as_column(moment).cast("string"), 26, "0"), F.lit("."), 20)

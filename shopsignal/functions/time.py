"""Event-time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO = timedelta(0)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's streaming API."""
    return f"{micros(duration)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def shift_timestamp(ts: Column | str, delta: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros(delta))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / micros(SECOND)


def mean_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the aggregate mean of ``seconds_between``. Summing whole microseconds makes it order-independent."""
    elapsed_micros = (F.unix_micros(end) - F.unix_micros(start)).cast("double")
    return F.try_divide(F.sum(elapsed_micros) / micros(SECOND), F.count(elapsed_micros))


def period_number(ts: Column | str, length: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), micros(length))


def period_boundary(number: Column, length: timedelta) -> Column:
    """Return the start timestamp of period ``number``."""
    return F.timestamp_micros(number * micros(length))


def period_start(ts: Column | str, length: timedelta) -> Column:
    return period_boundary(period_number(ts, length), length)


def period_end(ts: Column | str, length: timedelta) -> Column:
    """Return the exclusive end of the period containing ``ts``."""
    return period_boundary(period_number(ts, length) + 1, length)


def hour_end(ts: Column | str = "ts") -> Column:
    """Return the end of the hour containing ``ts``, aliased as ``window_end``."""
    return period_end(ts, HOUR).alias("window_end")


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR), 24)


def calendar_day(ts: Column | str, utc_offset: timedelta = ZERO) -> Column:
    """Return the local date of ``ts`` in a time zone ``utc_offset`` ahead of UTC."""
    return F.date_from_unix_date(
        period_number(shift_timestamp(ts, utc_offset), DAY).cast("int")
    )


def format_timestamp(ts: Column | str, utc_offset: timedelta = ZERO) -> Column:
    """Format ``ts`` as a string such as ``2025-03-03 10:05:00.0``."""
    tenths = F.pmod(
        period_number(shift_timestamp(ts, utc_offset), SECOND / 10),
        DAY // (SECOND / 10),
    )
    return F.format_string(
        "%s %02d:%02d:%02d.%d",
        calendar_day(ts, utc_offset).cast("string"),
        floor_div(tenths, 36_000),
        floor_div(tenths, 600) % 60,
        floor_div(tenths, 10) % 60,
        tenths % 10,
    )

"""Strict parsers for text fields. Each returns null unless the input matches its format exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end of 2099. Greater values are usually milliseconds sent by mistake.
LAST_EPOCH_SECOND = 4_102_444_799

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_LOG_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(19[7-9][0-9]|20[0-9]{2}):([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer. A plain cast would also accept padding."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds as a timestamp, up to the end of 2099."""
    seconds = text.try_cast("bigint")
    return F.when(
        seconds.between(0, LAST_EPOCH_SECOND) & text.rlike(_INTEGER_PATTERN),
        F.timestamp_seconds(seconds),
    )


def parse_log_date(text: Column, zone: str = "UTC") -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` as local time in ``zone``. Only valid dates from 1970 to 2099 are accepted."""
    year, month, day, hour, minute, second = (
        F.substring(text, start, length).try_cast("int")
        for start, length in ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2))
    )
    as_utc = F.try_make_timestamp_ltz(
        year, month, day, hour, minute, second, F.lit("UTC")
    )
    return F.when(text.rlike(_LOG_DATE_PATTERN), F.to_utc_timestamp(as_utc, zone))

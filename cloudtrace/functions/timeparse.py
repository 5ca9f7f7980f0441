"""Zone-free time handling.

All trace times are naive wall-clock times (``TIMESTAMP_NTZ``). Text times are accepted only in the
ISO forms ``YYYY-MM-DD[T| ]HH:MM:SS[.f{1,6}][Z|+HH:MM|-HH:MM]``; an offset is dropped, not applied, so
``2024-01-01T10:00:00+02:00`` reads as 10:00:00. Anything else (``''``, ``'None'``,
``'0000-00-00 00:00:00'``, impossible dates) reads as NULL.

Arithmetic and formatting avoid ``timestamp_diff`` and ``date_format``, which consult the session
time zone and shift times that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType, TimestampType

# Strict ISO shape; group 1 is the date, group 2 the time with its optional fraction.
TEXT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?\z"


def parse_time(col: Column | str) -> Column:
    """Parse ISO text to ``TIMESTAMP_NTZ``; NULL for anything that is not an exact, real ISO time."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("string")
    wall = F.concat(
        F.regexp_extract(c, TEXT_TIME_PATTERN, 1), F.lit(" "), F.regexp_extract(c, TEXT_TIME_PATTERN, 2)
    )
    return F.when(c.rlike(TEXT_TIME_PATTERN), wall.try_cast("timestamp_ntz"))


def as_naive_time(col: Column | str, data_type: DataType) -> Column:
    """A capture-time column as ``TIMESTAMP_NTZ``, whatever its stored type.

    Text is parsed with :func:`parse_time`; a zoned ``TIMESTAMP`` is read as wall-clock time in the
    session zone; an integer is nanoseconds since 1970-01-01 (Parquet nanosecond timestamps read with
    ``spark.sql.legacy.parquet.nanosAsLong``), converted without any zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, TimestampNTZType):
        return c
    if isinstance(data_type, TimestampType):
        return c.cast("timestamp_ntz")
    if isinstance(data_type, StringType):
        return parse_time(c)
    if isinstance(data_type, IntegralType):
        day_ns = 86_400 * 1_000_000_000
        days = F.floor(c / F.lit(day_ns)).cast("int")
        rest = (c - days.cast("long") * F.lit(day_ns)).cast("decimal(20,0)") / F.lit(1_000_000_000)
        return parse_time(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(
            days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)")
        )
    raise TypeError(f"unsupported capture time type {data_type.simpleString()}")


def epoch_literal(epoch: str) -> Column:
    """The epoch setting as a ``TIMESTAMP_NTZ`` literal."""
    return parse_time(F.lit(epoch))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds (DOUBLE); NULL if either side is NULL; may be negative."""
    return (end - start).cast("decimal(24,6)").cast("double")


def machine_event_seconds(event_time: Column, epoch: str) -> Column:
    """Seconds since the epoch, with any time before the epoch clamped to -1."""
    sec = seconds_between(epoch_literal(epoch), event_time)
    return F.when(sec < 0, F.lit(-1.0)).otherwise(sec)


def iso_time(col: Column) -> Column:
    """ISO-8601 text of a naive time: ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` when the fraction is non-zero."""
    s = F.regexp_replace(col.cast("string"), " ", "T")
    return F.when(F.length(s) > 19, F.rpad(s, 26, "0")).otherwise(s)

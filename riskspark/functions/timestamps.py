"""Start-time text to UTC instants, and calendar parts read in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted start-time text: date, 'T' or one space, time of day with an
# optional fraction of a second, then 'Z', nothing (UTC) or a +HH:MM / -HH:MM offset.
START_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


def parse_start_time(text: Column) -> Column:
    """The UTC instant a start-time text denotes; null only for null text.

    Text without a zone is UTC, whatever the session zone is. Text that fits
    none of the accepted forms, or names a date that does not exist, makes
    the job fail instead of being dropped.
    """
    zoned = F.when(text.rlike(_ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    parsed = zoned.try_cast("timestamp")
    bad = text.isNotNull() & (~text.rlike(START_TIME_PATTERN) | parsed.isNull())
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable start time: "), text))).otherwise(parsed)


def time_parts(ts: Column) -> dict[str, Column]:
    """Hour of day, day of month and month of an instant, all in UTC whatever the session zone is."""
    seconds = F.unix_seconds(ts)
    date = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    return {"Hour": F.floor(F.pmod(seconds, F.lit(86_400)) / 3_600).cast("int"), "Day": F.dayofmonth(date), "Month": F.month(date)}


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed time from start to end in days of 86,400 s, rounded down (negative when end is earlier)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")

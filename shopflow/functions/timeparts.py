"""Day, hour and minute parts of epoch milliseconds and timestamps, in UTC.

The parts are computed arithmetically, so they do not depend on the
session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
US_PER_DAY = 86_400_000_000


#: Epoch milliseconds of the years 1 to 9999, beyond which there are no dates.
DATED_MS = (-62_135_596_800_000, 253_402_300_799_999)


def utc_date_of_millis(ms: Column) -> Column:
    """The UTC day; null where a clock is so far off that no date exists."""
    return F.when(ms.between(*DATED_MS), F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int")))


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_hour_of_millis(ms: Column) -> Column:
    """Two-digit UTC hour, '00' to '23'."""
    return _two_digits(F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)))


def utc_hour_minute_of_millis(ms: Column) -> Column:
    """UTC 'HH:mm'."""
    minute_of_day = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_MINUTE))
    return F.concat(
        _two_digits(F.floor(minute_of_day / 60)), F.lit(":"), _two_digits(F.pmod(minute_of_day, F.lit(60)))
    )


def utc_date_of_timestamp(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOCAL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_local_datetime(text: Column) -> Column:
    """True for a real calendar time written 'yyyy-MM-dd HH:mm:ss'."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(text.rlike(LOCAL_DATETIME) & parsed.isNotNull(), F.lit(False))


def local_date(text: Column) -> Column:
    """The date part of a valid 'yyyy-MM-dd HH:mm:ss' text, without zone conversion."""
    return F.when(is_local_datetime(text), F.substring(text, 1, 10).cast("date"))


def local_hour(text: Column) -> Column:
    """The two-digit hour of a valid 'yyyy-MM-dd HH:mm:ss' text."""
    return F.when(is_local_datetime(text), F.substring(text, 12, 2))


def strict_date(text: Column) -> Column:
    """A DATE for a valid 'yyyy-MM-dd' text, else NULL (31 April is NULL)."""
    return F.when(text.rlike(LOCAL_DATE), F.try_to_date(text, "yyyy-MM-dd"))

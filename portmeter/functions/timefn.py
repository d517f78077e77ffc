"""UTC calendar arithmetic on epoch seconds.

Everything here is computed from ``unix_seconds`` so that results never depend
on the session time zone: slots, UTC days, months and hours are the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD = 300  # seconds between polls; the slot width
BURST_SHARE_PER_DAY = 4320  # 5 % of 86,400 s: burst seconds granted per day of the month
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp (sub-second parts dropped)."""
    return F.unix_seconds(_col(ts))


def floor_to(ts, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` on the Unix epoch."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def slot_of(ts, period: int = PERIOD) -> Column:
    """The poll slot of a timestamp: epoch seconds floored to the period."""
    return floor_to(ts, period)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month_start(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_month_number(ts) -> Column:
    """Month number 1-12 of a timestamp in UTC."""
    return F.month(utc_date(ts))


def utc_hour(ts) -> Column:
    """Timestamp floored to its UTC hour."""
    return floor_to(ts, 3600)


def days_in_month(ts) -> Column:
    """Number of days of the UTC month of a timestamp."""
    return F.dayofmonth(F.last_day(utc_date(ts)))


def month_allowance(ts) -> Column:
    """Monthly burst budget in seconds for the UTC month of a timestamp: 5 % of its seconds."""
    return (days_in_month(ts) * F.lit(BURST_SHARE_PER_DAY)).cast("bigint")


def date_allowance(d) -> Column:
    """Monthly burst budget in seconds for the month of a date."""
    return (F.dayofmonth(F.last_day(_col(d))) * F.lit(BURST_SHARE_PER_DAY)).cast("bigint")

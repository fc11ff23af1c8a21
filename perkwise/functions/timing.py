"""Durations, ages and date parts for timestamps without a time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    day,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    to_date,
    trunc,
    weekday,
    year,
)

from perkwise.functions.columns import Expression, column

# Default reference date for ages, fixed so that results are reproducible.
AGE_DATE = date(2024, 8, 1)
DAYS_PER_YEAR = 365.25

# English weekday and month names, in calendar order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_EPOCH = date(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def local_time(moment: datetime | None) -> Column:
    """Convert a datetime to a timestamp_ntz literal; `lit` alone would use the system time zone."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def minutes_between(start: Expression, end: Expression) -> Column:
    """Return the elapsed time in fractional minutes, negative if `end` is before `start`."""
    return _elapsed(start, end, timedelta(minutes=1))


def days_between(start: Expression, end: Expression) -> Column:
    """Return the elapsed time in 24-hour days, rounded down: -22 hours gives -1."""
    return floor(_elapsed(start, end, timedelta(days=1)))


def age_in_whole_years(birth_epoch_day: Expression, as_of: date) -> Column:
    """Return the age in completed 365-day years, given a birthdate in days since the epoch."""
    return floor(((as_of - _EPOCH).days - column(birth_epoch_day)) / 365).cast("int")


def age_in_fractional_years(birth_epoch_day: Expression, as_of: date) -> Column:
    """Return the age in fractional 365.25-day years, given a birthdate in days since the epoch."""
    return ((as_of - _EPOCH).days - column(birth_epoch_day)) / DAYS_PER_YEAR


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    parts = (extract(timestamp_col) for extract in (year, month, day, hour))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp_col), "month")


def weekday_number(timestamp_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp_col) + 1


def _elapsed(start: Expression, end: Expression, unit: timedelta) -> Column:
    # timestamp_diff would convert via the session time zone and shift timestamps in a DST gap.
    microseconds = call_function("div", column(end) - column(start), lit(_MICROSECOND))
    return microseconds / (unit // _MICROSECOND)

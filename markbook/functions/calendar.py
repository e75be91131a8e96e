"""Trading calendar and reporting periods."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, dayofmonth, sequence, trunc, weekday, when

Holidays = Sequence[tuple[int, int]]

# Annual exchange holidays as (month, day). Holidays that fall on a weekend are not moved to a weekday.
HOLIDAYS: Holidays = (
    (1, 1),
    (1, 6),
    (3, 25),
    (5, 1),
    (8, 15),
    (10, 28),
    (12, 25),
    (12, 26),
)

FEED_START = date(2000, 1, 1)


class Period(NamedTuple):
    """An inclusive date range."""

    start: date
    end: date


REPORT_PERIOD = Period(date(2020, 1, 1), date(2024, 12, 31))


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def is_holiday(day: Column | str, holidays: Holidays = HOLIDAYS) -> Column:
    return (F.month(day) * 100 + dayofmonth(day)).isin(
        [100 * month + day_of_month for month, day_of_month in holidays]
    )


def is_trading_day(day: Column | str, holidays: Holidays = HOLIDAYS) -> Column:
    return ~(is_weekend(day) | is_holiday(day, holidays))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month").alias("month_start")


def date_range(start: Column, end: Column) -> Column:
    """Return the array of dates from `start` to `end` inclusive; empty if `start > end` or either is null."""
    return when(start <= end, sequence(start, end)).otherwise(array())


def trading_day_range(
    start: Column, end: Column, holidays: Holidays = HOLIDAYS
) -> Column:
    """Return the ascending array of trading days from `start` to `end` inclusive."""
    return F.filter(date_range(start, end), lambda day: is_trading_day(day, holidays))

"""Date and timestamp helpers.

Source timestamps have no time zone. These helpers never convert them through the session time zone, so
results are consistent across clusters and daylight saving transitions.
"""

from __future__ import annotations

import calendar
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    dayname,
    floor,
    hour,
    least,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    to_date,
    trunc,
    weekday,
)

from tillroll.functions.text import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """An inclusive date range of at least one day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"A period needs at least one day, not {self.first} to {self.last}"
            )

    @classmethod
    def before(cls, day: date, num_days: int) -> Period:
        """Return the period of `num_days` days ending the day before `day`."""
        return cls(day - timedelta(num_days), day - timedelta(1))

    @classmethod
    def starting(cls, day: date, num_days: int) -> Period:
        """Return the period of `num_days` days starting on `day`."""
        return cls(day, day + timedelta(num_days - 1))

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing `day`."""
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def month_to_date(cls, day: date) -> Period:
        """Return the period from the first of the month through `day`."""
        return cls(day.replace(day=1), day)

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        )

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Check whether a date or timestamp is in the period. Supports Parquet predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= lit(self.first)) & (
            timestamp < lit(self.last + timedelta(1))
        )

    def dates(self) -> Column:
        """Return the period's dates as an array column."""
        return sequence(lit(self.first), lit(self.last))


def date_or_today(spark: SparkSession, day: date | None) -> date:
    """Return `day`, defaulting to the current date in the session time zone."""
    return day or spark.sql("SELECT current_date()").first()[0]


def collect_distinct_dates(df: DataFrame, date_col: ColumnOrName) -> set[date | None]:
    """Collect a column's distinct dates to the driver, which is safe because dates have low cardinality."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def is_in_dates(date_col: ColumnOrName, dates: Collection[date | None]) -> Column:
    """Check whether a date is in `dates`. A null date matches if `dates` contains None."""
    date_col = as_column(date_col)
    return date_col.isin(sorted(filter(None, dates))) | (
        date_col.isNull() & lit(None in dates)
    )


def iso_weekday(date_col: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def weekday_label(date_col: ColumnOrName) -> Column:
    """Return the abbreviated weekday name, 'Mon' to 'Sun'."""
    return dayname(date_col)


def is_business_day(date_col: ColumnOrName) -> Column:
    """Return true for Monday through Friday. Does not account for holidays."""
    return weekday(date_col) < 5


def count_business_days(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the weekdays (Monday through Friday) between two dates, inclusive."""
    calendar_days = datediff(end_date, week_start(start_date)) + 1
    weekdays_since_monday = floor(calendar_days / 7) * 5 + least(
        pmod(calendar_days, lit(7)), lit(5)
    )
    return weekdays_since_monday - least(weekday(start_date), lit(5))


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of the given number of minutes."""
    return make_dt_interval(mins=lit(minutes))


def slot_start(timestamp: ColumnOrName, slot_minutes: int) -> Column:
    """Round a timestamp down to the start of its time slot. `slot_minutes` must be a divisor of 60."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    minute = F.minute(timestamp)
    return midnight + make_dt_interval(
        hours=hour(timestamp), mins=minute - minute % slot_minutes
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")

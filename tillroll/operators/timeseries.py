"""Daily time series and day-of-week forecasts.

Rows are aggregated to daily counts before missing dates are filled in. The unpartitioned windows in this
module therefore process one row per day, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from tillroll.functions.dates import Period


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per `date` in the period."""
    return spark.range(0, 1, 1, 1).select(explode(period.dates()).alias("date"))


def fill_calendar(daily_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Fill gaps between the first and last `date`, with zeros in `count_cols` and nulls elsewhere."""
    gap_end = coalesce(date_sub(lead("date").over(Window.orderBy("date")), 1), "date")
    exploded_df = daily_df.withColumn("_until", gap_end).withColumn(
        "_day", explode(sequence("date", "_until"))
    )
    is_observed = col("_day") == col("date")
    values = [
        when(is_observed, col(name)).alias(name)
        for name in daily_df.columns
        if name != "date"
    ]
    return exploded_df.select(col("_day").alias("date"), *values).fillna(
        0, list(count_cols)
    )


def daily_counts(
    df: DataFrame, time_col: str, period: Period | None = None
) -> DataFrame:
    """Return the row `count` for every `date` in the period, which defaults to the date range of the data."""
    predicate = period.contains(time_col) if period else col(time_col).isNotNull()
    daily_df = df.where(predicate).groupBy(to_date(time_col).alias("date")).count()
    if period is None:
        return fill_calendar(daily_df, ["count"])
    return (
        date_spine(df.sparkSession, period)
        .join(daily_df, "date", "left")
        .fillna({"count": 0})
    )


def seasonal_mean_forecast(
    df: DataFrame,
    time_col: str,
    history: Period,
    horizon: Period,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Forecast the `expected` row count per group and horizon `date` as the historical mean for that weekday.

    Days without rows count as zero. Without `group_by` there is one group, even if the input is empty.
    """
    totals_df = (
        df.where(history.contains(time_col))
        .groupBy(*group_by)
        .agg(weekday_totals(time_col, history).alias("_totals"))
    )
    horizon_df = totals_df.withColumn("date", explode(horizon.dates()))
    return horizon_df.select(
        *group_by, "date", weekday_mean("_totals", "date", history).alias("expected")
    )


def trend_forecast(
    df: DataFrame,
    time_col: str,
    history: Period,
    horizon: Period,
    group_by: Sequence[str],
) -> DataFrame:
    """Forecast each group's `expected` daily row count from a linear fit with weekday intercepts and a shared `slope`.

    With each day centered on the mean date of its weekday in the history, the least-squares intercepts
    are the weekday means and the slope is a single weighted sum. The fit therefore takes one
    aggregation, and days without rows never have to be generated.
    """
    day_offsets = [
        [(day - history.first).days for day in days]
        for days in _days_by_weekday(history)
    ]
    mean_offsets = [fmean(offsets) if offsets else 0.0 for offsets in day_offsets]
    sum_of_squares = sum(
        (offset - mean) ** 2
        for offsets, mean in zip(day_offsets, mean_offsets)
        for offset in offsets
    )
    if not sum_of_squares:
        raise ValueError("A trend needs more than a week of history")

    def center_date(day: Column) -> Column:
        return datediff(day, lit(history.first)) - lit(mean_offsets)[F.weekday(day)]

    fits_df = (
        df.where(history.contains(time_col))
        .groupBy(*group_by)
        .agg(
            weekday_totals(time_col, history).alias("_totals"),
            (F.sum(center_date(to_date(time_col))) / sum_of_squares).alias("slope"),
        )
    )
    expected = weekday_mean("_totals", "date", history) + col("slope") * center_date(
        col("date")
    )
    return fits_df.withColumn("date", explode(horizon.dates())).select(
        *group_by, "date", "slope", expected.alias("expected")
    )


def weekday_totals(time_col: str, history: Period) -> Column:
    """Aggregate the rows in the history period into an array of counts per weekday, starting with Monday."""
    weekday = when(history.contains(time_col), F.weekday(to_date(time_col)))
    return array(*(count_if(weekday == index) for index in range(7)))


def weekday_mean(totals_col: str, date_col: str, history: Period) -> Column:
    """Return the daily mean of `weekday_totals` for the weekday of `date_col`, or zero if the history lacks it."""
    sample_sizes = lit([max(len(days), 1) for days in _days_by_weekday(history)])
    return col(totals_col)[F.weekday(date_col)] / sample_sizes[F.weekday(date_col)]


def _days_by_weekday(period: Period) -> list[list[date]]:
    return [[day for day in period if day.weekday() == weekday] for weekday in range(7)]

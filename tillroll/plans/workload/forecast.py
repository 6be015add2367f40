"""Volume forecasts for events that need review.

The history ends the day before `as_of` (default: today), and the horizon starts on `as_of`. Events
are not deduplicated, and days with no events count as zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from tillroll.functions.dates import (
    Period,
    date_or_today,
    is_business_day,
    iso_weekday,
    week_start,
    weekday_label,
)
from tillroll.operators.timeseries import (
    daily_counts,
    seasonal_mean_forecast,
    trend_forecast,
)
from tillroll.plans.workload.intake import needs_review
from tillroll.settings import DAILY_GOAL, HISTORY_DAYS, HORIZON_DAYS, TREND_HISTORY_DAYS

# Fitted values within this tolerance of zero are treated as floating-point error.
_EPSILON = 1e-9


def weekday_forecast(
    events: DataFrame,
    *,
    as_of: date | None = None,
    history_days: int = HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast review volume as the rounded weekday mean. Always returns a row for every day in the horizon."""
    forecast = _weekday_means(events, as_of, history_days, horizon_days)
    return forecast.select(
        "date",
        "forecast_value",
        weekday_label("date").alias("weekday"),
        iso_weekday("date").alias("iso_dow"),
    ).orderBy("date")


def customer_weekday_forecast(
    events: DataFrame,
    *,
    as_of: date | None = None,
    history_days: int = HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return rounded and unrounded weekday forecasts for each customer with review events in the history period."""
    forecast = _weekday_means(
        events, as_of, history_days, horizon_days, by=["customer_id"]
    )
    return forecast.withColumnRenamed("expected", "expected_events")


def trend_weekday_forecast(
    events: DataFrame,
    *,
    as_of: date | None = None,
    history_days: int = TREND_HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast review volume per customer using weekday seasonality and a fitted trend to capture growth."""
    as_of = date_or_today(events.sparkSession, as_of)
    history = Period.before(as_of, history_days)
    horizon = Period.starting(as_of, horizon_days)
    fitted = trend_forecast(
        events.where(needs_review()), "created_at", history, horizon, ["customer_id"]
    )
    return fitted.select(
        "customer_id",
        "date",
        when(F.abs("slope") >= _EPSILON, col("slope"))
        .otherwise(0.0)
        .alias("slope_per_day"),
        when(col("expected") >= _EPSILON, col("expected"))
        .otherwise(0.0)
        .alias("forecast"),
    )


def staffing_plan(forecast: DataFrame, *, daily_goal: int = DAILY_GOAL) -> DataFrame:
    """Compute analysts needed per week to cover a `weekday_forecast` on business days; null if a week has none."""
    weekly_totals = forecast.groupBy(week_start("date").alias("week_start")).agg(
        F.sum("forecast_value").alias("forecast_items"),
        count_if(is_business_day("date")).cast("int").alias("business_days"),
    )
    load = try_divide("forecast_items", col("business_days") * daily_goal)
    return weekly_totals.withColumns(
        {"analyst_load": load, "analysts_needed": ceil(load)}
    ).orderBy("week_start")


def forecast_backtest(
    events: DataFrame,
    *,
    history_days: int = HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute weekday forecast errors by lead time, using every rolling origin with a full history and horizon."""
    series = daily_counts(events.where(needs_review()), "created_at")
    # This unpartitioned window processes only one row per day.
    date_window = Window.orderBy("date")
    origins = series.select(
        collect_list("count")
        .over(date_window.rowsBetween(-history_days, -1))
        .alias("history"),
        collect_list("count")
        .over(date_window.rowsBetween(0, horizon_days - 1))
        .alias("actuals"),
    ).where((size("history") == history_days) & (size("actuals") == horizon_days))

    def is_same_weekday(_: Column, index: Column) -> Column:
        return (col("lead_days") + history_days - index) % 7 == 0

    samples = F.filter("history", is_same_weekday)
    mean = aggregate(samples, lit(0.0), lambda total, count: total + count) / greatest(
        size(samples), lit(1)
    )
    actuals_by_lead = origins.select(
        "history", posexplode("actuals").alias("lead_days", "actual")
    )
    return (
        actuals_by_lead.withColumn("error", F.round(mean) - col("actual"))
        .groupBy("lead_days")
        .agg(
            F.count("*").alias("origins"),
            avg("error").alias("bias"),
            avg(F.abs("error")).alias("mae"),
            try_divide(F.sum(F.abs("error")), F.sum("actual")).alias("wape"),
        )
        .orderBy("lead_days")
    )


def _weekday_means(
    events: DataFrame,
    as_of: date | None,
    history_days: int,
    horizon_days: int,
    by: Sequence[str] = (),
) -> DataFrame:
    as_of = date_or_today(events.sparkSession, as_of)
    history = Period.before(as_of, history_days)
    horizon = Period.starting(as_of, horizon_days)
    means = seasonal_mean_forecast(
        events.where(needs_review()), "created_at", history, horizon, by
    )
    return means.withColumn("forecast_value", F.round("expected").cast("int"))

"""Workload jobs that read from an input directory or from named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.workload import backlog, forecast, intake
from tillroll.settings import EXAMPLE, Settings
from tillroll.sources.tables import Inputs, read_table


def daily_review_intake(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count incoming events and review volume per day, including days with no events."""
    return intake.daily_review_intake(read_table(spark, inputs, "review_events"))


def weekday_forecast(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Forecast incoming review volume from recent weekday means."""
    return forecast.weekday_forecast(
        read_table(spark, inputs, "review_events"),
        as_of=settings.as_of,
        history_days=settings.history_days,
        horizon_days=settings.horizon_days,
    )


def customer_weekday_forecast(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Forecast review volume per customer from recent weekday means."""
    return forecast.customer_weekday_forecast(
        read_table(spark, inputs, "review_events"),
        as_of=settings.as_of,
        history_days=settings.history_days,
        horizon_days=settings.horizon_days,
    )


def trend_weekday_forecast(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Forecast review volume per customer using a trend and weekday seasonality."""
    return forecast.trend_weekday_forecast(
        read_table(spark, inputs, "review_events"),
        as_of=settings.as_of,
        history_days=settings.trend_history_days,
        horizon_days=settings.horizon_days,
    )


def staffing_plan(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Estimate the analysts needed per week from the workload forecast."""
    return forecast.staffing_plan(
        weekday_forecast(spark, inputs, settings), daily_goal=settings.daily_goal
    )


def forecast_backtest(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Run a rolling-origin backtest of the weekday forecast and report its error by lead time."""
    events = read_table(spark, inputs, "review_events")
    return forecast.forecast_backtest(
        events, history_days=settings.history_days, horizon_days=settings.horizon_days
    )


def review_backlog_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Track the daily size and age of the backlog awaiting a first review."""
    return backlog.review_backlog_daily(read_table(spark, inputs, "review_events"))


def backlog_projection(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Project the review backlog from the weekday means of arrivals and completions."""
    return backlog.backlog_projection(
        read_table(spark, inputs, "review_events"),
        as_of=settings.as_of,
        history_days=settings.history_days,
        horizon_days=settings.horizon_days,
    )

"""Track items reviewed against the monthly goal.

The monthly goal is the daily goal times the number of weekdays in the full month. Weekend work counts
toward it, and an item counts once per reviewer regardless of the number of attempts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    dayofmonth,
    element_at,
    explode,
    last_day,
    lit,
    lower,
)

from tillroll.functions.dates import (
    Period,
    count_business_days,
    date_or_today,
    month_start,
)
from tillroll.functions.numbers import percent_to_goal
from tillroll.functions.text import ColumnOrName, as_text
from tillroll.operators.history import period_to_date_counts
from tillroll.plans.reviews.attempts import reviewer_activity
from tillroll.settings import DAILY_GOAL, Roster


def analyst_name() -> Column:
    """Return an account's display name, or null if the first or last name is null."""
    return concat("first_name", lit(" "), "last_name").alias("analyst")


def resolve_roster(accounts: DataFrame, roster: Roster) -> DataFrame:
    """Return the `user_id` and `analyst` name of every account on the roster, matching names case-insensitively."""

    def build_name_key(first: Column, last: Column) -> Column:
        return array(lower(first), lower(last))

    roster_keys = [build_name_key(lit(first), lit(last)) for first, last in roster]
    on_roster = build_name_key(col("first_name"), col("last_name")).isin(roster_keys)
    return accounts.where(on_roster).select("user_id", analyst_name())


def monthly_goal(day: ColumnOrName, daily_goal: int) -> Column:
    """Compute the goal for the month containing `day`."""
    return count_business_days(month_start(day), last_day(day)) * daily_goal


def team_activity(events: DataFrame, team: DataFrame) -> DataFrame:
    """Filter `reviewer_activity` to a resolved roster. Reviewer IDs are compared and returned as strings."""
    activity = reviewer_activity(events).withColumn(
        "reviewer_id", as_text("reviewer_id")
    )
    return activity.join(team, col("reviewer_id") == as_text("user_id"), "left_semi")


def progress_to_goal(
    team: DataFrame, counts: DataFrame, month: date, daily_goal: int
) -> DataFrame:
    """Compare each team member's `count` from `team_activity` with the monthly goal. Missing counts default to zero."""
    totals = team.join(counts, col("reviewer_id") == as_text("user_id"), "left").select(
        "user_id",
        "analyst",
        coalesce("count", lit(0)).alias("mtd_total"),
        monthly_goal(lit(month), daily_goal).alias("monthly_goal"),
    )
    return totals.withColumn(
        "percent_to_goal", percent_to_goal("mtd_total", "monthly_goal")
    )


def analyst_productivity(
    events: DataFrame,
    accounts: DataFrame,
    roster: Roster,
    *,
    as_of: date | None = None,
    daily_goal: int = DAILY_GOAL,
    point_in_time: bool = False,
) -> DataFrame:
    """Count each roster analyst's month-to-date items through `as_of`, which defaults to today.

    An item is attributed to the date of the analyst's latest attempt on it, so an attempt after `as_of`
    removes it from the count. `point_in_time` ignores such attempts and reports the count as of that date.
    """
    as_of = date_or_today(events.sparkSession, as_of)
    team = resolve_roster(accounts, roster)
    counts = period_to_date_counts(
        team_activity(events, team),
        "reviewer_id",
        "line_item_id",
        "matched_at",
        Period.month_to_date(as_of),
        point_in_time=point_in_time,
    )
    return (
        progress_to_goal(team, counts, as_of, daily_goal)
        .drop("user_id")
        .orderBy("analyst")
    )


def monthly_productivity_history(
    events: DataFrame, *, daily_goal: int = DAILY_GOAL
) -> DataFrame:
    """Count each reviewer's items per month, both as of month end and restated for later re-reviews."""
    activity = reviewer_activity(events).select(
        "reviewer_id", "line_item_id", month_start("matched_at").alias("month")
    )
    # After `distinct`, each window partition has at most one row per month, even for heavily reviewed items.
    is_latest_month = col("month") == F.max("month").over(
        Window.partitionBy("reviewer_id", "line_item_id")
    )
    return (
        activity.distinct()
        .withColumn("is_last", is_latest_month)
        .groupBy("reviewer_id", "month")
        .agg(
            count("*").alias("items_at_close"),
            count_if("is_last").alias("items_restated"),
        )
        .withColumn("monthly_goal", monthly_goal("month", daily_goal))
        .withColumn(
            "percent_to_goal", percent_to_goal("items_at_close", "monthly_goal")
        )
    )


def goal_burn_up(
    events: DataFrame, *, as_of: date | None = None, daily_goal: int = DAILY_GOAL
) -> DataFrame:
    """Compute each active reviewer's daily month-to-date progress, including days with no activity."""
    period = Period.month_to_date(date_or_today(events.sparkSession, as_of))
    first_attempts = (
        reviewer_activity(events)
        .where(period.contains("matched_at"))
        .groupBy("reviewer_id", "line_item_id")
        .agg(dayofmonth(F.min("matched_at")).alias("day"))
    )
    counts_per_day = array(*(count_if(col("day") == day.day) for day in period))
    reviewer_counts = first_attempts.groupBy("reviewer_id").agg(
        counts_per_day.alias("per_day")
    )
    daily_counts = reviewer_counts.withColumn("date", explode(period.dates())).select(
        "reviewer_id",
        "date",
        element_at("per_day", dayofmonth("date")).alias("new_items"),
    )
    progress = daily_counts.withColumns(
        {
            "mtd_total": F.sum("new_items").over(
                Window.partitionBy("reviewer_id").orderBy("date")
            ),
            "goal_to_date": count_business_days(lit(period.first), "date") * daily_goal,
        }
    )
    goal = monthly_goal(lit(period.first), daily_goal)
    return progress.withColumn("percent_to_goal", percent_to_goal("mtd_total", goal))

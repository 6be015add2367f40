"""Review jobs that read from a directory of tables or from named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import date_or_today
from tillroll.operators.classifier import load_model, save_model
from tillroll.plans.reviews import (
    accuracy,
    agreement,
    attempts,
    estimates,
    productivity,
    risk,
)
from tillroll.settings import EXAMPLE, Settings
from tillroll.sources.scratch import materialize, output_folder
from tillroll.sources.stored_table import publish
from tillroll.sources.tables import Inputs, read_table, read_tables


def flatten_attempts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flatten the nested attempt history into a table with parent keys and positions."""
    return attempts.flatten_attempts(read_table(spark, inputs, "review_events"))


def latest_match_per_document(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current match state of every document."""
    return attempts.latest_match_per_document(
        read_table(spark, inputs, "review_events")
    )


def first_manual_review(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each item's first manual review and its wait time."""
    return attempts.first_manual_review(read_table(spark, inputs, "review_events"))


def analyst_productivity(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Publish the dashboard table of month-to-date items against goal for the roster."""
    events, accounts = read_tables(spark, inputs, "review_events", "user_accounts")
    report = productivity.analyst_productivity(
        events,
        accounts,
        settings.roster,
        as_of=settings.as_of,
        daily_goal=settings.daily_goal,
    )
    return publish(report, settings.output_dir, "analyst_productivity").orderBy(
        "analyst"
    )


def monthly_productivity_history(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Report each reviewer's month-end and restated item counts against the monthly goal."""
    events = read_table(spark, inputs, "review_events")
    return productivity.monthly_productivity_history(
        events, daily_goal=settings.daily_goal
    )


def goal_burn_up(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Report each reviewer's daily progress toward this month's goal."""
    events = read_table(spark, inputs, "review_events")
    return productivity.goal_burn_up(
        events, as_of=settings.as_of, daily_goal=settings.daily_goal
    )


def missed_match_audit(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """List the items that the audited reviewer left unmatched and another reviewer later matched."""
    events = read_table(spark, inputs, "review_events")
    return accuracy.missed_match_audit(events, reviewer_id=settings.audited_reviewer)


def overturned_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the first-review product matches that another reviewer replaced."""
    return accuracy.overturned_matches(read_table(spark, inputs, "review_events"))


def reviewer_accuracy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the fraction of each reviewer's first reviews that were not misses."""
    return accuracy.reviewer_accuracy(read_table(spark, inputs, "review_events"))


def analyst_scorecard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each reviewer's throughput, accuracy and corrections in one row for coaching."""
    return accuracy.analyst_scorecard(
        *read_tables(spark, inputs, "review_events", "user_accounts")
    )


def correction_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report correction counts and delays per (original, correcting) reviewer pair."""
    return accuracy.correction_pairs(read_table(spark, inputs, "review_events"))


def auto_match_precision(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the automatic matcher's precision against manual reviews, per confidence score."""
    return agreement.auto_match_precision(read_table(spark, inputs, "review_events"))


def reviewer_reliability(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score reviewers by their agreement with the reliability-weighted consensus."""
    return agreement.reviewer_reliability(read_table(spark, inputs, "review_events"))


def approx_items_reviewed(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Store daily sketches of reviewed items and estimate monthly, team and all-time counts from them."""
    sketches = estimates.daily_item_sketches(read_table(spark, inputs, "review_events"))
    return estimates.approx_items_reviewed(
        publish(sketches, settings.output_dir, "daily_item_sketches")
    )


def approx_review_wait(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate weekly percentiles of the time to first review, per bucket."""
    return estimates.approx_review_wait(read_table(spark, inputs, "review_events"))


def audit_sample(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Draw a reproducible sample of each reviewer's items for a quality audit."""
    events = read_table(spark, inputs, "review_events")
    return estimates.audit_sample(
        events, size=settings.sample_size, seed=settings.sample_seed
    )


def missed_match_risk(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Train a missed-match model on earlier months, save it and score this month's unmatched reviews."""
    month = date_or_today(spark, settings.as_of).replace(day=1)
    events, receipts = read_tables(spark, inputs, "review_events", "receipt_lines")
    items = materialize(
        risk.unmatched_first_reviews(events, receipts), "unmatched-reviews"
    )
    model_path = output_folder(spark, settings.output_dir, "missed_match_model")
    save_model(spark, risk.train_missed_match_model(items, month), model_path)
    return risk.missed_match_risk(items, load_model(spark, model_path), month)

"""Predict which submitted rebates will be disputed or declined."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, lit, when

from tillroll.functions.numbers import parse_amount
from tillroll.functions.text import as_text, fold_or_null
from tillroll.operators.classifier import Model, train_classifier, with_probability
from tillroll.operators.joins import lookup_join
from tillroll.plans.rebates.status import (
    ACCEPTED_STATUSES,
    REFUSED_STATUSES,
    submission_lag,
)
from tillroll.plans.rebates.syncs import current_rebates
from tillroll.plans.receipts.lines import has_ocr_gap, line_key, normalized_store_name

FEATURES = (
    "supplier",
    "tenant",
    "lag",
    "lag_band",
    "has_ocr_gap",
    "doubt",
    "spend_band",
    "store",
    "source",
)


def rebate_cases(
    rebates: DataFrame, rebate_lines: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Build the features and `refused` label for each submitted rebate. The label is null while undecided.

    Receipt features take the maximum over the rebate's lines. They are pre-aggregated per line to
    avoid join fan-out when a line has many rebates and many receipt rows.
    """
    receipt_features = receipts.select(
        line_key(),
        has_ocr_gap().alias("has_ocr_gap"),
        (1 - col("product_match_confidence_score") / 100).alias("doubt"),
        (parse_amount("quantity") * parse_amount("unit_cost")).alias("spend"),
        normalized_store_name(),
        fold_or_null("source_system").alias("source"),
    )
    max_exprs = [F.max(name).alias(name) for name in receipt_features.columns[1:]]
    line_features = receipt_features.groupBy("line_key").agg(*max_exprs)
    rebate_features = (
        lookup_join(rebate_lines, line_features, "line_key", "inner")
        .groupBy("rebate_id")
        .agg(*max_exprs)
    )
    status = col("status_enum")
    lag = submission_lag()
    submitted = current_rebates(rebates).where(col("submission_date").isNotNull())
    return submitted.join(rebate_features, "rebate_id", "left").select(
        "rebate_id",
        "submission_date",
        when(status.isin(*REFUSED_STATUSES), True)
        .when(status.isin(*ACCEPTED_STATUSES), False)
        .alias("refused"),
        as_text("supplier_id").alias("supplier"),
        as_text("tenant_id").alias("tenant"),
        (asinh(lag / 14)).alias("lag"),
        _magnitude_bucket(lag).alias("lag_band"),
        "has_ocr_gap",
        "doubt",
        _magnitude_bucket(col("spend")).alias("spend_band"),
        "store",
        "source",
    )


def train_dispute_model(cases: DataFrame, cutoff: date) -> Model:
    """Train a classifier on the labelled `rebate_cases` submitted before `cutoff`."""
    return train_classifier(
        cases.where(col("submission_date") < lit(cutoff)), "refused", FEATURES
    )


def rebate_dispute_risk(cases: DataFrame, model: Model, start_date: date) -> DataFrame:
    """Score the `risk` of the `rebate_cases` submitted on or after `start_date`."""
    scored = with_probability(
        model, cases.where(col("submission_date") >= lit(start_date)), FEATURES, "risk"
    )
    return scored.select("rebate_id", "refused", "risk")


def _magnitude_bucket(value: Column) -> Column:
    """Bucket a value by sign and order of magnitude, giving a categorical feature that is robust to outliers."""
    return as_text(F.round(asinh(value)))

"""Rebate jobs that read from a directory of tables or from named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import Period, date_or_today
from tillroll.operators.classifier import load_model, save_model
from tillroll.plans.rebates import (
    claims,
    enrichment,
    increments,
    risk,
    status,
    status_history,
)
from tillroll.plans.rebates.enrichment import RebateSources
from tillroll.settings import EXAMPLE, Settings
from tillroll.sources.scratch import materialize, output_folder
from tillroll.sources.stored_table import publish
from tillroll.sources.tables import Inputs, read_table, read_tables


def enrich_rebates(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Publish the operations table: every rebate with its lines, matches, labels and links."""
    sources = RebateSources(*read_tables(spark, inputs, *RebateSources.TABLES))
    return publish(
        enrichment.enrich_rebates(sources, **settings.url_bases),
        settings.output_dir,
        "enrich_rebates",
    )


def refresh_enriched_rebates(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Incrementally refresh the operations table, recomputing only rebates affected by new syncs.

    A large backlog is processed in batches, one for each of the `sync_cutoffs`.
    """
    sources = RebateSources(*read_tables(spark, inputs, *RebateSources.TABLES))
    path = output_folder(spark, settings.output_dir, "refresh_enriched_rebates")
    for cutoff in sorted(settings.sync_cutoffs):
        increments.apply_new_syncs(sources, path, cutoff, **settings.url_bases)
    return increments.apply_new_syncs(sources, path, **settings.url_bases).read()


def rebate_status_matrix(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Publish the dashboard table of one month's rebates by status and supplier."""
    matrix = status.rebate_status_matrix(
        read_table(spark, inputs, "rebates"),
        month=settings.matrix_month,
        as_of=settings.as_of,
        supplier_labels=settings.supplier_labels,
    )
    return publish(matrix, settings.output_dir, "rebate_status_matrix").orderBy(
        "rebate_status"
    )


def supplier_status_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count current rebates by month, supplier and status, with subtotals and shares."""
    return status.supplier_status_rollup(
        *read_tables(spark, inputs, "rebates", "rebate_suppliers")
    )


def rebate_submission_lag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the days from creation to submission per supplier and month."""
    return status.rebate_submission_lag(
        *read_tables(spark, inputs, "rebates", "rebate_suppliers")
    )


def open_rebate_aging(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Report the days since submission of open rebates per supplier, so that staff can follow up."""
    tables = read_tables(spark, inputs, "rebates", "rebate_suppliers")
    return status.open_rebate_aging(*tables, as_of=settings.as_of)


def rebate_status_durations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure how long rebates stay in each status, per supplier."""
    tables = read_tables(
        spark, inputs, "rebate_status_history", "rebates", "rebate_suppliers"
    )
    return status_history.rebate_status_durations(*tables)


def rebate_pipeline_daily(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Build end-of-day snapshots of each supplier's rebate pipeline, with inflows and outflows per status."""
    end_date = date_or_today(spark, settings.pipeline_last or settings.as_of)
    tables = read_tables(spark, inputs, "rebate_status_history", "rebates")
    return status_history.rebate_pipeline_daily(
        *tables, Period(settings.pipeline_first or end_date.replace(day=1), end_date)
    )


def claims_changed_after_approval(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find claimed lines whose receipt line reference has changed since the rebate was approved."""
    tables = read_tables(
        spark,
        inputs,
        "rebate_status_history",
        "rebate_line_links",
        "supplier_line_items",
    )
    return status_history.claims_changed_after_approval(*tables)


def duplicate_rebate_claims(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find receipt lines that more than one rebate claims."""
    return claims.duplicate_rebate_claims(*_read_claims(spark, inputs))


def missing_rebates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find eligible receipt lines that no rebate claims."""
    return claims.missing_rebates(
        *_read_claims(spark, inputs, "receipt_lines", "rebate_products")
    )


def unsupported_rebate_claims(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find claims that are not supported by an eligible receipt line free of OCR gaps."""
    return claims.unsupported_rebate_claims(
        *_read_claims(spark, inputs, "receipt_lines", "rebate_products")
    )


def receipt_to_rebate_funnel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each upload week's lines at the matching, eligibility, claim and payment stages."""
    return claims.receipt_to_rebate_funnel(
        *_read_claims(spark, inputs, "receipt_lines", "rebate_products")
    )


def supplier_purchase_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Attribute purchases to suppliers and products through their rebates."""
    return claims.supplier_purchase_report(
        *_read_claims(spark, inputs, "receipt_lines", "product_catalog")
    )


def missed_match_rebate_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count, per reviewer, the rebates that claim items they failed to match."""
    return claims.missed_match_rebate_impact(
        *_read_claims(spark, inputs, "review_events")
    )


def rebate_dispute_risk(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Train the dispute model on earlier months, save it and score the rebates submitted since."""
    cutoff = date_or_today(spark, settings.as_of).replace(day=1)
    cases = materialize(
        risk.rebate_cases(*_read_claims(spark, inputs, "receipt_lines")), "rebate-cases"
    )
    path = output_folder(spark, settings.output_dir, "rebate_dispute_model")
    save_model(spark, risk.train_dispute_model(cases, cutoff), path)
    return risk.rebate_dispute_risk(cases, load_model(spark, path), cutoff)


def _read_claims(spark: SparkSession, inputs: Inputs, *further: str) -> list[DataFrame]:
    """Return the rebates and their `linked_lines`, followed by any tables named in `further`."""
    rebates, links, versions, *extra_tables = read_tables(
        spark, inputs, "rebates", "rebate_line_links", "supplier_line_items", *further
    )
    return [rebates, claims.linked_lines(links, versions), *extra_tables]

"""The seven daily reports, stored per run date."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.functions.dates import date_or_today
from tillroll.plans.catalog.candidates import build_catalog
from tillroll.plans.rebates.enrichment import RebateSources, enrich_rebates
from tillroll.plans.rebates.status import rebate_status_matrix
from tillroll.plans.receipts.ocr import ocr_gaps
from tillroll.plans.reviews.accuracy import missed_match_audit
from tillroll.plans.reviews.productivity import analyst_productivity
from tillroll.plans.workload.forecast import weekday_forecast
from tillroll.session import run_concurrently
from tillroll.settings import Settings
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.stored_table import StoredTable

# Input tables for the seven reports.
TABLES = tuple(name for name in SCHEMAS if name != "rebate_status_history")


def daily_reports(
    tables: Mapping[str, DataFrame], settings: Settings
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report. Nothing runs until a builder is called."""
    events = tables["review_events"]
    catalog = tables["product_catalog"]
    feeds = [
        tables[name]
        for name in ("scraped_products", "scrape_status", "vendor_products")
    ]
    return {
        "analyst_productivity": lambda: analyst_productivity(
            events,
            tables["user_accounts"],
            settings.roster,
            as_of=settings.as_of,
            daily_goal=settings.daily_goal,
        ),
        "build_catalog": lambda: build_catalog(*feeds, catalog, brand=settings.brand),
        "missed_match_audit": lambda: missed_match_audit(
            events, reviewer_id=settings.audited_reviewer
        ),
        "weekday_forecast": lambda: weekday_forecast(
            events,
            as_of=settings.as_of,
            history_days=settings.history_days,
            horizon_days=settings.horizon_days,
        ),
        "ocr_gaps": lambda: ocr_gaps(
            events,
            tables["receipt_lines"],
            catalog,
            tables["rebate_products"],
            line_item_url_base=settings.line_item_url_base,
        ),
        "enrich_rebates": lambda: enrich_rebates(
            RebateSources(*(tables[name] for name in RebateSources.TABLES)),
            **settings.url_bases,
        ),
        "rebate_status_matrix": lambda: rebate_status_matrix(
            tables["rebates"],
            month=settings.matrix_month,
            as_of=settings.as_of,
            supplier_labels=settings.supplier_labels,
        ),
    }


def stored_report(
    spark: SparkSession, path: str, report: str, run_date: date
) -> StoredTable:
    """Return the stored table for a report and run date."""
    return StoredTable(spark, f"{path}/{report}/{run_date}")


def refresh_reports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    path: str,
    settings: Settings,
    *,
    rebuild: bool = False,
) -> DataFrame:
    """Publish the reports missing for the run date, or all with `rebuild`, and return each report's row count.

    The reports run concurrently and are committed independently. If one fails the others still finish,
    and the next run builds only the missing reports.
    """
    run_date = date_or_today(spark, settings.as_of)

    def refresh(report: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = stored_report(spark, path, report, run_date)
        if rebuild or not table.exists():
            table.publish(build())
        return table.read().agg(
            lit(report).alias("report"),
            lit(run_date).alias("run_date"),
            count("*").alias("row_count"),
        )

    reports = daily_reports(tables, replace(settings, as_of=run_date))
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(refresh, *report) for report in reports.items())
        ),
    )

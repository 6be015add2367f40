"""Daily jobs that read their inputs from a folder or from named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillroll.plans.daily import integrity, refresh
from tillroll.settings import EXAMPLE, Settings
from tillroll.sources.scratch import output_folder
from tillroll.sources.tables import Inputs, read_tables


def refresh_reports(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Validate all inputs, then publish any of the seven daily reports that are missing for the run date."""
    tables = dict(zip(refresh.TABLES, read_tables(spark, inputs, *refresh.TABLES)))
    return refresh.refresh_reports(
        spark, tables, output_folder(spark, settings.output_dir, "reports"), settings
    )


def daily_row_counts(
    spark: SparkSession, inputs: Inputs, settings: Settings = EXAMPLE
) -> DataFrame:
    """Run `refresh_reports` and return the row count of each input table and stored report."""
    reports = refresh_reports(spark, inputs, settings)
    counts = reports.select(
        lit("report").alias("kind"), col("report").alias("name"), "row_count"
    )
    for name, table in zip(refresh.TABLES, read_tables(spark, inputs, *refresh.TABLES)):
        counts = counts.union(table.agg(lit("input"), lit(name), count("*")))
    return counts


def reference_integrity_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the null and orphaned foreign keys in the input tables."""
    tables = dict(zip(integrity.TABLES, read_tables(spark, inputs, *integrity.TABLES)))
    return integrity.reference_integrity_audit(tables)

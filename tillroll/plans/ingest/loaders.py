"""Loaders for the vendor feed, supplier line syncs and review events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_size,
    btrim,
    col,
    from_json,
    isnull,
    lit,
    to_date,
    when,
)

from tillroll.functions.dates import collect_distinct_dates
from tillroll.functions.text import is_blank
from tillroll.operators.joins import anti_join
from tillroll.plans.catalog.feeds import validate_vendor_products
from tillroll.plans.rebates.syncs import merge_supplier_lines
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.csv_files import read_csv
from tillroll.sources.quarantine import store_with_quarantine
from tillroll.sources.schemas import SCHEMAS, to_ddl
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.stored_table import StoredTable


def load_vendor_feed(
    spark: SparkSession, source: str, target: str, *, line_end: str = "\n"
) -> DataFrame:
    """Load a full CSV feed, replacing the previous one, and return its accepted and rejected rows.

    A record that does not match the schema is rejected as 'malformed'. None of its values can be trusted,
    so they are set to null, and its original text is quarantined as `raw_record`.
    """
    columns = SCHEMAS["vendor_products"]
    records = read_csv(spark, source, columns, line_end, malformed="raw_record")
    is_well_formed = isnull("raw_record")
    parsed = records.select(
        *(when(is_well_formed, col(name)).alias(name) for name in columns), "raw_record"
    )
    validated = validate_vendor_products(parsed).withColumn(
        "reject_reason",
        when(is_well_formed, col("reject_reason")).otherwise("malformed"),
    )
    raw_record = btrim("raw_record", lit("\r\n")).alias("raw_record")
    rows = validated.select(*validated.drop("raw_record").columns, raw_record)
    return store_with_quarantine(rows, col("reject_reason").isNull(), target).drop(
        "raw_record"
    )


def load_supplier_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge each new Parquet file or folder under `source`, as one batch, into the current supplier lines."""
    table = StoredTable(spark, target)
    pending_batches = [
        name for name in files.list_names(spark, source) if not table.has_applied(name)
    ]
    merge_supplier_lines(
        table,
        {name: spark.read.parquet(f"{source}/{name}") for name in pending_batches},
    )
    return table.read()


def parse_review_events(lines: DataFrame) -> DataFrame:
    """Parse JSON lines. `raw_line` is set only for lines that are malformed or have no event id."""
    columns = SCHEMAS["review_events"]
    event = from_json(
        "value",
        to_ddl({**columns, "fault": "string"}),
        {"columnNameOfCorruptRecord": "fault"},
    )
    is_invalid = col("event.fault").isNotNull() | col("event.event_id").isNull()
    parsed = lines.where(~is_blank("value")).select("value", event.alias("event"))
    return parsed.select(
        *(f"event.{name}" for name in columns),
        to_date("event.created_at").alias("created_date"),
        when(is_invalid, col("value")).alias("raw_line"),
    )


def load_review_events(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append new events from JSON files to a table partitioned by `created_date`, and return that table.

    Valid events go to `<target>/accepted` and invalid lines to `<target>/quarantine`. Only files that are new
    or modified since the last load are parsed. Event ids and invalid lines are deduplicated,
    so a load that failed before recording its files is safe to retry.
    """
    events = StoredTable(spark, f"{target}/accepted", partition_by=["created_date"])
    quarantine = StoredTable(spark, f"{target}/quarantine")
    loaded_files = StoredTable(spark, f"{target}/loaded_files")
    with scratch_scope(spark):
        source_files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(source)
            .drop("content")
        )
        new_files = source_files.join(
            loaded_files.read_or_empty(source_files), source_files.columns, "left_anti"
        )
        # Safe to collect: Spark's reader already keeps a file listing at least this large on the driver.
        paths = [files.escape_glob(file.path) for file in new_files.collect()]
        if paths or not events.exists():
            parsed = materialize(
                parse_review_events(spark.read.text(paths)), "parsed-events"
            )
            valid_events = parsed.where(col("raw_line").isNull()).drop("raw_line")
            invalid_lines = parsed.select("raw_line").dropna().distinct()
            # Rebalance to write few files per date while splitting skewed dates.
            new_events = _filter_new_events(valid_events, events).hint(
                "rebalance", "created_date"
            )
            new_invalid_lines = anti_join(
                invalid_lines, quarantine.read_or_empty(invalid_lines), "raw_line"
            )
            run_concurrently(
                spark,
                lambda: events.append(new_events),
                lambda: quarantine.append(new_invalid_lines),
            )
            loaded_files.append(new_files)
    return events.read()


def summarize_events(events: DataFrame) -> DataFrame:
    """Return one flat row per loaded event, for reconciling a load with its source."""
    return events.select(
        "event_id",
        "line_item_id",
        "created_at",
        "created_date",
        "parsed_document.origin_entity_id",
        array_size("match_attempts").alias("attempt_count"),
        array_max("match_attempts.matched_at").alias("last_matched_at"),
    )


def _filter_new_events(events: DataFrame, table: StoredTable) -> DataFrame:
    """Deduplicate events and drop those already stored. Duplicates share a date, so only those partitions are read."""
    deduplicated = events.dropDuplicates(["event_id"])
    if not table.exists():
        return deduplicated
    return deduplicated.join(
        table.read(collect_distinct_dates(events, "created_date")),
        "event_id",
        "left_anti",
    )

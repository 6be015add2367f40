"""Incrementally refresh the stored operations view.

Rebate and supplier line rows can arrive weeks after their sync time, be updated or be deleted. A ledger
therefore stores a digest of the applied rows per sync day and record. Change detection first compares daily
digest sums, then compares individual records only for the days that differ.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
    xxhash64,
)

from tillroll.functions.dates import is_in_dates
from tillroll.functions.text import lower_trim
from tillroll.operators.joins import anti_join, semi_join
from tillroll.plans.rebates.enrichment import RebateSources, enrich_rebates
from tillroll.plans.rebates.syncs import LINE_ID, current_lines
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.stored_table import StoredTable

# Each ledger entry identifies either a rebate or a line; the other ID is null.
_LEDGER_KEY = ["sync_day", "rebate_id", LINE_ID]
_DIGEST_TYPE = "decimal(38, 0)"


def apply_new_syncs(
    sources: RebateSources, path: str, cutoff: date | None = None, **url_bases: str
) -> StoredTable:
    """Refresh the `enrich_rebates` table under `path` from the current sources and return it.

    The first call does a full build. Later calls recompute only rebates with an inserted, updated or deleted
    row or linked line version. If `cutoff` is given, rows synced on or after it are deferred, and a table
    that has already applied such rows is not modified.

    Ledger digests are set to null before the table is updated and written afterwards, so the next run recomputes
    anything an interrupted run may have modified, even if the input has changed again in between.
    """
    spark = sources.rebates.sparkSession
    table = StoredTable(spark, f"{path}/result")
    ledger = StoredTable(spark, f"{path}/ledger")
    if cutoff:
        sources = _synced_before(sources, cutoff)
    source_digests = _row_digests(sources)
    if not ledger.exists():
        table.publish(enrich_rebates(sources, **url_bases))
        ledger.publish(source_digests)
        return table

    applied_digests = ledger.read()
    source_totals, applied_totals = run_concurrently(
        spark,
        lambda: _day_digests(source_digests),
        lambda: _day_digests(applied_digests),
    )
    changed_days = {day for day, _ in source_totals ^ applied_totals}
    if not changed_days or (
        cutoff and any(day and day >= cutoff for day, _ in applied_totals)
    ):
        return table

    is_changed_day = is_in_dates("sync_day", changed_days)
    changes = materialize(
        _changed_entries(
            source_digests.where(is_changed_day), applied_digests.where(is_changed_day)
        ),
        "changes",
    )
    linked_rebate_ids = sources.links.join(changes, LINE_ID, "left_semi").select(
        "rebate_id"
    )
    affected_ids = materialize(
        changes.select("rebate_id").union(linked_rebate_ids).dropna().distinct(),
        "touched",
    )
    affected_sources = _filter_sources_to_rebates(affected_ids, sources)
    deleted_ids = anti_join(affected_ids, affected_sources.rebates, "rebate_id")

    ledger.replace_keys(
        changes.withColumn("digest", lit(None).cast(_DIGEST_TYPE)), _LEDGER_KEY
    )
    table.replace_keys(
        enrich_rebates(affected_sources, **url_bases),
        ["rebate_id"],
        withdraw=deleted_ids,
    )
    ledger.replace_keys(
        changes.dropna(subset="digest"),
        _LEDGER_KEY,
        withdraw=changes.where(isnull("digest")),
    )
    return table


def _synced_before(sources: RebateSources, cutoff: date) -> RebateSources:
    """Filter out rebates and line versions synced on or after `cutoff`. Rows with a null `synced_at` are kept."""
    before_cutoff = col("synced_at").isNull() | (col("synced_at") < lit(cutoff))
    return replace(
        sources,
        rebates=sources.rebates.where(before_cutoff),
        line_versions=sources.line_versions.where(before_cutoff),
    )


def _row_digests(sources: RebateSources) -> DataFrame:
    """Return each row's ledger key and a `digest` of all its values. Digests sum to an order-independent checksum."""

    def hash_rows(df: DataFrame, id_column: str) -> DataFrame:
        columns = [df[i] for i in range(len(df.columns))]
        digest = xxhash64(*columns, *map(isnull, columns)).cast(_DIGEST_TYPE)
        return df.select(
            to_date("synced_at").alias("sync_day"), id_column, digest.alias("digest")
        )

    line_digests = hash_rows(sources.line_versions, LINE_ID)
    return hash_rows(sources.rebates, "rebate_id").unionByName(
        line_digests, allowMissingColumns=True
    )


def _day_digests(digests: DataFrame) -> set[tuple]:
    """Collect (sync day, digest sum) pairs. The sum is None if any digest for that day is null."""
    total = when(bool_and(isnotnull("digest")), F.sum("digest"))
    return set(map(tuple, digests.groupBy("sync_day").agg(total).collect()))


def _changed_entries(
    source_digests: DataFrame, applied_digests: DataFrame
) -> DataFrame:
    """Return entries that differ from the ledger with their new `digest`, which is null if no source rows remain."""
    combined = source_digests.unionByName(
        applied_digests.withColumnRenamed("digest", "applied"), allowMissingColumns=True
    )
    sums = combined.groupBy(*_LEDGER_KEY).agg(
        *(F.sum(name).alias(name) for name in ("digest", "applied"))
    )
    return sums.where(~(col("digest") == col("applied")).eqNullSafe(True)).drop(
        "applied"
    )


def _filter_sources_to_rebates(
    rebate_ids: DataFrame, sources: RebateSources
) -> RebateSources:
    """Filter the sources to the given rebates and their related links, lines and receipt rows.

    Each step's join keys are materialized so that Spark has size statistics. For a small increment it can
    then broadcast the keys and filter the large tables during the scan, avoiding a shuffle.
    """
    ids = rebate_ids.toDF("touched_id")
    join_condition = col("rebate_id") == col("touched_id")
    rebates = materialize(
        sources.rebates.join(ids, join_condition, "left_semi"), "touched-rebates"
    )
    links = materialize(
        sources.links.join(ids, join_condition, "left_semi"), "touched-links"
    )
    lines = materialize(
        current_lines(semi_join(sources.line_versions, links, LINE_ID)), "touched-lines"
    )
    guids = lines.select(lower_trim("external_line_item_guid").alias("guid"))
    claimed_receipts = semi_join(
        sources.receipts.withColumn("guid", lower_trim("line_item_guid")), guids, "guid"
    )
    receipts = materialize(claimed_receipts.drop("guid"), "touched-receipts")
    return RebateSources(rebates, links, lines, receipts, sources.suppliers)

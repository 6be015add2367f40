"""Deduplicate and upsert records that the rebate system re-exports on every change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.operators.history import latest_per_key
from tillroll.operators.joins import semi_join
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.stored_table import StoredTable

LINE_ID = "supplier_line_item_id"
VERSION_ORDER = ("synced_at", "external_line_item_guid", "external_line_item_id")


def current_rebates(rebates: DataFrame) -> DataFrame:
    """Return the latest row for each rebate."""
    return latest_per_key(
        rebates.select(*SCHEMAS["rebates"]), "rebate_id", ["synced_at"]
    )


def current_lines(versions: DataFrame) -> DataFrame:
    """Return the latest version of each supplier line, regardless of tenant."""
    return latest_per_key(versions, LINE_ID, VERSION_ORDER)


def merge_supplier_lines(table: StoredTable, batches: Mapping[str, DataFrame]) -> None:
    """Upsert named batches of line versions into a table of `current_lines`, one commit per batch.

    The latest of each line's incoming and stored versions is kept, so batch order does not matter.
    Batches applied by an earlier run are skipped.
    """
    for batch_name, versions in batches.items():
        stored_versions = semi_join(table.read_or_empty(versions), versions, LINE_ID)
        table.replace_keys(
            current_lines(versions.unionByName(stored_versions)), [LINE_ID], batch_name
        )

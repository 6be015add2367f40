"""Helpers for running jobs on small inputs with hand-calculated expected results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tests.building import table
from tests.comparing import collect_sorted
from tillroll.cli import BATCH_JOBS
from tillroll.settings import Settings


def run(
    job: str, *settings: Settings, **tables: Sequence[Mapping | tuple]
) -> list[tuple]:
    """Run a job on temp views of the inputs and return sorted rows with floats rounded to six decimal places."""
    for name, rows in tables.items():
        table(name, *rows).createOrReplaceTempView(f"worked_{name}")
    result_df = BATCH_JOBS[job](
        SparkSession.active(), {name: f"worked_{name}" for name in tables}, *settings
    )
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in collect_sorted(result_df)
    ]


def make_receipt_line(
    guid: str,
    product_id: str | None = None,
    amounts: tuple = (None, None),
    **columns: object,
) -> dict:
    """Build a `receipt_lines` row, where `amounts` is a (quantity, unit cost) pair."""
    amount_columns = dict(zip(("quantity", "unit_cost"), amounts))
    return {
        "line_item_guid": guid,
        "global_product_catalog_id": product_id,
        **amount_columns,
        **columns,
    }

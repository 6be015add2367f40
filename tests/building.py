"""Building small input tables. Every value in the tests is made up."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.schemas import SCHEMAS, to_ddl


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Rows given as tuples, or as dictionaries whose missing columns are null."""
    layout = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(layout.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(layout.names) for record in records)
    return pa.Table.from_pylist(records, layout)


def make_df(schema: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """A DataFrame with the given DDL schema."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def table(name: str, *rows: Mapping | tuple) -> DataFrame:
    """Rows of one of the input tables."""
    return make_df(to_ddl(SCHEMAS[name]), rows)


def parse_timestamp(moment: str | None) -> datetime | None:
    """A time in 2024, from text such as '01-25' or '01-25 23:59'."""
    return moment and datetime.fromisoformat(f"2024-{moment}")


def make_match_attempt(
    reviewer: int | None,
    moment: str | None,
    product: int | None = None,
    kind: str | None = "Manual",
    score: int = 0,
) -> dict:
    """An entry of `match_attempts`."""
    return {
        "matched_at": parse_timestamp(moment),
        "reviewer_id": reviewer,
        "matched_product_id": product,
        "match_type": kind,
        "top_confidence_score": score,
    }


def make_review_event(
    item: int | None, *attempts: dict | None, **columns: object
) -> dict:
    """A row of `review_events`."""
    return {
        "event_id": item or 0,
        "line_item_id": item,
        "match_attempts": list(attempts),
        **columns,
    }


@contextmanager
def configured(settings: Mapping[str, str]) -> Iterator[None]:
    """Change session settings for the length of a block."""
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def get_executed_plan(rows: DataFrame) -> str:
    """The physical plan as it stands after running it."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(rows: DataFrame) -> int:
    """The uncompressed size of all that is shuffled to compute the rows."""

    def below(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        own = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return own + sum(
            below(node.children().apply(n)) for n in range(node.children().size())
        )

    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute()
    return below(plan)

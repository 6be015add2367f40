"""Referential integrity checks for foreign keys that can make reports silently lose rows or joined attributes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, explode, lit, when
from pyspark.sql.types import ArrayType

# Maps each relation to (child table, foreign key, parent table, parent key).
RELATIONS = {
    "attempt_reviewer": (
        "review_events",
        "match_attempts.reviewer_id",
        "user_accounts",
        "user_id",
    ),
    "event_line": (
        "review_events",
        "parsed_document.origin_entity_id",
        "receipt_lines",
        "line_item_guid",
    ),
    "line_product": (
        "receipt_lines",
        "global_product_catalog_id",
        "product_catalog",
        "product_uuid",
    ),
    "rebate_product": (
        "rebate_products",
        "global_product_catalog_id",
        "product_catalog",
        "product_uuid",
    ),
    "rebate_supplier": ("rebates", "supplier_id", "rebate_suppliers", "supplier_id"),
    "link_rebate": ("rebate_line_links", "rebate_id", "rebates", "rebate_id"),
    "link_line": (
        "rebate_line_links",
        "supplier_line_item_id",
        "supplier_line_items",
        "supplier_line_item_id",
    ),
}
TABLES = sorted(
    {table for child, _, parent, _ in RELATIONS.values() for table in (child, parent)}
)


def reference_integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the child rows, null foreign keys and orphaned references for each relation."""
    audits = (
        _audit_relation(
            name,
            tables[child].select(foreign_key).toDF("key"),
            tables[parent].select(parent_key).toDF("key"),
        )
        for name, (child, foreign_key, parent, parent_key) in RELATIONS.items()
    )
    return reduce(DataFrame.union, audits)


def _audit_relation(
    relation: str, child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Union both sides and count per key. This avoids a join and shuffles a hot key only once per task."""
    if isinstance(child_keys.schema["key"].dataType, ArrayType):
        child_keys = child_keys.select(explode("key").alias("key"))
    key_counts = (
        child_keys.withColumn("is_child", lit(True))
        .union(parent_keys.withColumn("is_child", lit(False)))
        .groupBy("key")
        .agg(
            count_if("is_child").alias("children"),
            bool_and("is_child").alias("parentless"),
        )
    )
    is_orphan = col("key").isNotNull() & col("parentless")
    return key_counts.agg(
        lit(relation).alias("relation"),
        F.sum("children").alias("child_rows"),
        F.sum(when(col("key").isNull(), col("children"))).alias("null_keys"),
        F.sum(when(is_orphan, col("children"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    ).fillna(0)

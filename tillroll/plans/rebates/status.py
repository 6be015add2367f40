"""Rebate status, aging and submission lag reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    datediff,
    greatest,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.functions.dates import Period, date_or_today, month_start
from tillroll.functions.text import decode_enum
from tillroll.operators.counting import count_matrix
from tillroll.operators.joins import lookup_join
from tillroll.plans.rebates.syncs import current_rebates
from tillroll.settings import SUPPLIER_LABELS

# Rebate status codes and their labels. Code 4 has no label.
STATUS_LABELS = {
    1: "Draft",
    2: "Pending",
    3: "Supplier Disputed",
    5: "Platform Declined",
    6: "Supplier Approved",
    7: "Platform Approved",
    8: "Auto Approved",
    9: "Payment Pending",
    10: "Paid",
}
REFUSED_STATUSES = (3, 5)
ACCEPTED_STATUSES = (6, 7, 8, 9, 10)
PAID_STATUS = 10

# Rollup level names, keyed by the number of grouping columns.
_ROLLUP_LEVELS = {0: "all", 1: "month", 2: "supplier", 3: "status"}


def rebate_status() -> Column:
    """Return the dashboard status label, falling back to the code, or to 'Unknown' if the code is null."""
    return decode_enum("status_enum", STATUS_LABELS, "Unknown").alias("rebate_status")


def submission_lag() -> Column:
    """Return the calendar days from creation to submission. Bad source dates can make this negative."""
    return datediff("submission_date", "created_on")


def with_supplier_name(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add `supplier_name` by looking up `supplier_id`. Unmatched rows get null."""
    return lookup_join(
        df, suppliers.select("supplier_id", "supplier_name"), "supplier_id"
    )


def rebate_status_matrix(
    rebates: DataFrame,
    *,
    month: date | None = None,
    as_of: date | None = None,
    supplier_labels: Mapping[int, str] = SUPPLIER_LABELS,
) -> DataFrame:
    """Count rows submitted in `month` (default: the month before `as_of`) by status and supplier label.

    Rows are not deduplicated, so older versions of a rebate also count. Empty cells are null, and
    `total` excludes suppliers that have no label.
    """
    month = month or date_or_today(rebates.sparkSession, as_of).replace(
        day=1
    ) - timedelta(1)
    submitted = rebates.where(Period.month_of(month).contains("submission_date"))
    label = when(
        col("supplier_id").isin(*supplier_labels),
        decode_enum("supplier_id", supplier_labels),
    )
    labelled = submitted.select(rebate_status(), label.alias("supplier"))
    pivot_values = list(dict.fromkeys(supplier_labels.values()))
    return count_matrix(labelled, "rebate_status", "supplier", pivot_values).orderBy(
        "rebate_status"
    )


def supplier_status_rollup(rebates: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Count current rebates by submission month, supplier and status, with subtotals and shares of the parent group."""
    group_columns = ["month", "supplier_id", "rebate_status"]
    month = month_start("submission_date").alias("month")
    latest_rebates = current_rebates(rebates).select(
        month, "supplier_id", rebate_status()
    )
    depth = len(group_columns) - bit_count(grouping_id())
    counts = latest_rebates.rollup(*group_columns).agg(
        F.count("*").alias("rebate_count"), depth.alias("depth")
    )

    def build_group_key(key_depth: Column) -> Column:
        """Build a rollup group's join key from its depth and the first `key_depth` grouping columns."""
        prefix_columns = (
            when(key_depth > i, col(name)).alias(name)
            for i, name in enumerate(group_columns)
        )
        return struct(key_depth.alias("depth"), *prefix_columns).alias("parent")

    children = counts.select("*", build_group_key(greatest(col("depth") - 1, lit(0))))
    parents = counts.select(
        build_group_key(col("depth")), col("rebate_count").alias("parent_count")
    )
    return with_supplier_name(
        lookup_join(children, parents, "parent"), suppliers
    ).select(
        decode_enum("depth", _ROLLUP_LEVELS).alias("level"),
        *group_columns,
        "supplier_name",
        "rebate_count",
        (col("rebate_count") / col("parent_count")).alias("share"),
    )


def open_rebate_aging(
    rebates: DataFrame, suppliers: DataFrame, *, as_of: date | None = None
) -> DataFrame:
    """Bucket submitted rebates that are neither paid nor refused by days since submission, per supplier and status."""
    age = datediff(lit(date_or_today(rebates.sparkSession, as_of)), "submission_date")
    is_open = col("status_enum").isNull() | ~col("status_enum").isin(
        PAID_STATUS, *REFUSED_STATUSES
    )
    metrics = {
        "open_rebates": F.count("*"),
        "up_to_30_days": count_if(age <= 30),
        "from_31_to_60_days": count_if(age.between(31, 60)),
        "from_61_to_90_days": count_if(age.between(61, 90)),
        "over_90_days": count_if(age > 90),
        "oldest_days": F.max(age),
    }
    aging = (
        current_rebates(rebates)
        .where(is_open & (age >= 0))
        .groupBy("supplier_id", rebate_status())
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return with_supplier_name(aging, suppliers).select(
        "supplier_id", "supplier_name", "rebate_status", *metrics
    )


def rebate_submission_lag(rebates: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Summarize days from creation to submission for current rebates, by supplier and creation month.

    Exact percentiles are computed from a histogram with one row per lag value rather than per rebate.
    """
    group_columns = ["supplier_id", "month"]
    lag, count = col("lag"), col("count")
    non_null_count = when(lag.isNotNull(), count).otherwise(0)
    histogram = (
        current_rebates(rebates)
        .groupBy(
            "supplier_id",
            month_start("created_on").alias("month"),
            submission_lag().alias("lag"),
        )
        .count()
        .withColumns(
            {
                "reached": F.sum(non_null_count).over(
                    Window.partitionBy(*group_columns).orderBy(lag)
                ),
                "total": F.sum(non_null_count).over(Window.partitionBy(*group_columns)),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * percent, lag))

    metrics = {
        "rebate_count": F.sum(count),
        "with_lag": F.sum(non_null_count),
        "negative_lag": F.sum(when(lag < 0, count).otherwise(0)),
        "mean_days": try_divide(F.sum(lag * count), F.sum(non_null_count)),
        "median_days": percentile(50),
        "p90_days": percentile(90),
    }
    summary = histogram.groupBy(*group_columns).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return with_supplier_name(summary, suppliers).select(
        *group_columns, "supplier_name", *metrics
    )

"""Reports on the status change log: time in status, daily snapshots and claims changed after approval."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    row_number,
    struct,
    to_date,
    when,
)

from tillroll.functions.dates import Period, seconds_between
from tillroll.functions.text import fold_or_null
from tillroll.operators.history import latest_per_key, join_version_as_of
from tillroll.operators.joins import semi_join, lookup_join
from tillroll.operators.ordering import cumulative_counts
from tillroll.plans.rebates.status import (
    ACCEPTED_STATUSES,
    rebate_status,
    with_supplier_name,
)
from tillroll.plans.rebates.syncs import LINE_ID
from tillroll.sources.scratch import materialize

_GROUP_COLUMNS = ["supplier_id", "rebate_status"]
_LOG_ORDER = ["changed_at", "change_id"]
_SECONDS_PER_DAY = 86_400


def rebate_status_durations(
    history: DataFrame, rebates: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Count open and closed status intervals per supplier and status, and summarize closed durations in days.

    An interval is a run of log rows with the same status and ends when the next begins. Percentiles are exact.
    """
    intervals = materialize(
        _with_supplier(_status_intervals(history), rebates), "stays"
    )
    totals = intervals.groupBy(*_GROUP_COLUMNS).agg(
        count_distinct("rebate_id").alias("rebate_count"),
        count("days").alias("ended_stays"),
        count_if(isnull("days")).alias("open_stays"),
        avg("days").alias("mean_days"),
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("running") * 100 >= col("total") * percent, col("days")))

    grouped_durations = cumulative_counts(intervals, _GROUP_COLUMNS, "days").groupBy(
        *_GROUP_COLUMNS
    )
    percentiles = grouped_durations.agg(
        percentile(50).alias("median_days"), percentile(90).alias("p90_days")
    )
    summary = lookup_join(totals, percentiles, _GROUP_COLUMNS, match_nulls=True)
    return with_supplier_name(summary, suppliers).select(
        *_GROUP_COLUMNS, "supplier_name", *summary.drop(*_GROUP_COLUMNS).columns
    )


def rebate_pipeline_daily(
    history: DataFrame, rebates: DataFrame, period: Period
) -> DataFrame:
    """Return end-of-day rebate counts, inflows and outflows per supplier and status for each day in `period`.

    Only days on which a rebate's status changed are processed; counts are running sums of those transitions.
    Intermediate statuses within a day are ignored, and all-zero rows are dropped.
    """
    extended_period = Period(period.first - timedelta(1), period.last)
    log = _dated_log(history).withColumn(
        "date", greatest(to_date("changed_at"), lit(extended_period.first))
    )
    end_of_day = latest_per_key(
        log.where(col("date") <= period.last), ["rebate_id", "date"], _LOG_ORDER
    )
    previous_status = lag("rebate_status").over(
        Window.partitionBy("rebate_id").orderBy("date")
    )
    changes = end_of_day.withColumn("before", previous_status).where(
        ~col("before").eqNullSafe(col("rebate_status"))
    )

    def build_delta(status_column: str, moved_in: int) -> Column:
        counts = lit(moved_in).alias("moved_in"), lit(1 - moved_in).alias("moved_out")
        return struct(col(status_column).alias("rebate_status"), *counts)

    deltas_expr = inline(
        array(build_delta("rebate_status", 1), build_delta("before", 0))
    )
    deltas = (
        _with_supplier(changes, rebates)
        .select("date", "supplier_id", deltas_expr)
        .dropna(subset="rebate_status")
    )
    daily_deltas = deltas.groupBy(*_GROUP_COLUMNS, "date").agg(
        struct(F.sum("moved_in"), F.sum("moved_out")).alias("moves")
    )
    # Each group's map is bounded: it has at most one entry per day of the extended period.
    delta_maps = daily_deltas.groupBy(*_GROUP_COLUMNS).agg(
        map_from_entries(collect_list(struct("date", "moves"))).alias("diary")
    )
    date_spine = delta_maps.withColumn(
        "date", explode(extended_period.dates())
    ).withColumn("moves", col("diary")[col("date")])
    flows = date_spine.select("date", *_GROUP_COLUMNS, "moves.*").toDF(
        "date", *_GROUP_COLUMNS, "moved_in", "moved_out"
    )
    flows = flows.fillna(0, ["moved_in", "moved_out"])
    running_count = F.sum(col("moved_in") - col("moved_out")).over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy("date")
    )
    snapshots = flows.select(
        "date",
        *_GROUP_COLUMNS,
        running_count.alias("rebate_count"),
        "moved_in",
        "moved_out",
    )
    return snapshots.where(
        period.contains("date") & (col("rebate_count") + col("moved_out") > 0)
    )


def claims_changed_after_approval(
    history: DataFrame, links: DataFrame, line_versions: DataFrame
) -> DataFrame:
    """Return linked lines whose current receipt line differs from the one at the rebate's first approval.

    `change` is 'added', 'removed' or 'replaced'. Versions with a null `synced_at` are ignored.
    """
    approvals = history.where(col("status_enum").isin(*ACCEPTED_STATUSES)).groupBy(
        "rebate_id"
    )
    first_approvals = approvals.agg(F.min("changed_at").alias("approved_at")).dropna()
    distinct_links = links.select("rebate_id", LINE_ID).dropna().distinct()
    claims = materialize(
        lookup_join(distinct_links, first_approvals, "rebate_id", "inner"),
        "approved-claims",
    )
    versions = semi_join(
        line_versions.select(LINE_ID, "synced_at", "external_line_item_guid"),
        claims,
        LINE_ID,
    )
    approved_key, current_key = (
        fold_or_null(f"{version}.external_line_item_guid")
        for version in ("then", "now")
    )
    change_type = (
        when(approved_key.isNull(), "added")
        .when(current_key.isNull(), "removed")
        .otherwise("replaced")
    )
    return (
        join_version_as_of(claims, "approved_at", versions, "synced_at", LINE_ID)
        .where(~approved_key.eqNullSafe(current_key))
        .select(
            "rebate_id",
            LINE_ID,
            "approved_at",
            approved_key.alias("approved_line_key"),
            current_key.alias("current_line_key"),
            col("now.synced_at").alias("current_synced_at"),
            change_type.alias("change"),
        )
    )


def _dated_log(history: DataFrame) -> DataFrame:
    return history.dropna(subset=["rebate_id", "changed_at"]).select(
        "rebate_id", *_LOG_ORDER, rebate_status()
    )


def _with_supplier(df: DataFrame, rebates: DataFrame) -> DataFrame:
    latest_rebates = latest_per_key(
        rebates.select("rebate_id", "synced_at", "supplier_id"),
        "rebate_id",
        ["synced_at"],
    )
    return lookup_join(df, latest_rebates.drop("synced_at"), "rebate_id")


def _status_intervals(history: DataFrame) -> DataFrame:
    """Return each status interval's rebate, status and duration in `days` (null for open intervals).

    Runs of the same status are detected per day, and only runs at day boundaries are merged across days.
    Partitioning by day limits skew from rebates with very large logs.
    """
    status = col("rebate_status")
    started_at = col("changed_at")
    day_window = Window.partitionBy("rebate_id", "day").orderBy(*_LOG_ORDER)
    log = _dated_log(history).withColumn("day", to_date(started_at))
    runs = log.withColumn(
        "repeats", lag(status).over(day_window).eqNullSafe(status)
    ).where("NOT repeats")
    runs = runs.withColumns(
        {
            "number": row_number().over(day_window),
            "ended": lead(started_at).over(day_window),
        }
    )
    runs = runs.withColumn("inner", (col("number") > 1) & isnotnull("ended"))

    # Each day's second run is included only to provide the end time of the first.
    rebate_window = Window.partitionBy("rebate_id").orderBy(*_LOG_ORDER)
    is_continuation = (col("number") == 1) & lag(status).over(rebate_window).eqNullSafe(
        status
    )
    boundary_runs = (
        runs.where(~col("inner") | (col("number") == 2))
        .withColumn("repeats", is_continuation)
        .where("NOT repeats")
    )
    boundary_intervals = boundary_runs.withColumn(
        "ended", lead(started_at).over(rebate_window)
    ).where(~col("inner"))
    duration_days = seconds_between(started_at, "ended") / _SECONDS_PER_DAY
    return (
        runs.where(col("inner"))
        .union(boundary_intervals)
        .select("rebate_id", "rebate_status", duration_days.alias("days"))
    )

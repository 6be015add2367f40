"""Select records from historical data: nested attempts, versions and repeated syncs.

Rows are selected with `min` and `max` over structs. These allow map-side aggregation, so a key
with a long history shuffles only one row per task. Nulls sort first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_date,
)

from tillroll.functions.dates import Period
from tillroll.functions.text import ColumnOrName
from tillroll.operators.joins import Keys, as_key_list, lookup_join


def flatten_entries(
    df: DataFrame,
    array_col: str,
    fields: Sequence[str],
    keep_cols: Sequence[ColumnOrName],
    *,
    outer: bool = False,
) -> DataFrame:
    """Explode an array of structs into one row per entry, with `keep_cols`, its `position` and its `fields`.

    With `outer`, a null or empty array produces one row with a null position and fields. Zipping the selected
    fields instead of exploding the whole struct lets the scan prune the other nested columns.
    """
    entries = arrays_zip(
        *(col(f"{array_col}.{field}").alias(field) for field in fields)
    )
    explode = posexplode_outer if outer else posexplode
    exploded = df.select(*keep_cols, explode(entries).alias("position", "_entry"))
    return exploded.select("*", "_entry.*").drop("_entry")


def latest_per_key(df: DataFrame, keys: Keys, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by `order_by`. The remaining columns break ties, in schema order."""
    return _select_row_per_key(df, as_key_list(keys), order_by, F.max)


def earliest_per_key(df: DataFrame, keys: Keys, order_by: Sequence[str]) -> DataFrame:
    """Return the earliest row per key by `order_by`. The remaining columns break ties, in schema order."""
    return _select_row_per_key(df, as_key_list(keys), order_by, F.min)


def filter_after_first(
    df: DataFrame, keys: Keys, order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Keep rows that sort after the first row for their non-null key and satisfy `condition`.

    The first row's `order_by` values are added as the struct `first`, which the condition can
    reference. Rows that tie with the first row are excluded.
    """
    sort_key = struct(*order_by)
    first_per_key = df.groupBy(*as_key_list(keys)).agg(F.min(sort_key).alias("first"))
    return lookup_join(df, first_per_key, keys, "inner").where(
        condition & (sort_key > col("first"))
    )


def join_version_as_of(
    df: DataFrame, time_col: str, versions: DataFrame, version_time_col: str, key: str
) -> DataFrame:
    """Add the key's latest version at or before each row's timestamp (`then`) and its latest overall (`now`).

    Both are structs of the non-key version columns, which break ties in schema order. Versions with a null
    timestamp are ignored. Each row is compared with same-day versions and one version per other day, which
    avoids an all-pairs join or a full sort for a hot key.
    """
    version = struct(
        version_time_col, *versions.drop(key, version_time_col).columns
    ).alias("_version")
    dated_versions = versions.dropna(subset=version_time_col).select(
        key, col(version_time_col).alias(time_col), version
    )
    combined = df.unionByName(dated_versions, allowMissingColumns=True).withColumn(
        "_day", to_date(time_col)
    )
    key_window = Window.partitionBy(key)
    prior_days_window = key_window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_versions = combined.groupBy(key, "_day").agg(F.max("_version").alias("_last"))
    daily_versions = daily_versions.withColumns(
        {
            "_earlier": F.max("_last").over(prior_days_window),
            "now": F.max("_last").over(key_window),
        }
    )
    same_day = combined.withColumn(
        "then",
        F.max("_version").over(Window.partitionBy(key, "_day").orderBy(time_col)),
    )
    joined = lookup_join(
        same_day.where(isnull("_version")),
        daily_versions,
        [key, "_day"],
        match_nulls=True,
    )
    return joined.select(*df.columns, coalesce("then", "_earlier").alias("then"), "now")


def period_to_date_counts(
    events: DataFrame,
    actor_col: str,
    item_col: str,
    time_col: str,
    period: Period,
    *,
    point_in_time: bool = False,
) -> DataFrame:
    """Return each actor's `count` of items whose latest event by that actor is in `period`. Null counts as one item.

    An event after the period excludes the item, unless `point_in_time` is set to count as of the end of the
    period. Events before the period cannot affect the result and are filtered out before the shuffle.
    """
    time_filter = (
        period.contains(time_col)
        if point_in_time
        else col(time_col) >= lit(period.first)
    )
    latest_events = (
        events.where(time_filter)
        .groupBy(actor_col, item_col)
        .agg(F.max(time_col).alias(time_col))
    )
    return latest_events.where(period.contains(time_col)).groupBy(actor_col).count()


def _select_row_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *tie_breakers)).alias("_row")
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )

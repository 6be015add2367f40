"""Skew-friendly joins that let Spark split a hot key across many tasks.

No broadcast hints are used: Spark broadcasts a side when its measured size is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from tillroll.functions.text import ColumnOrName, is_filled

Keys = str | Sequence[str]


def as_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def repartition_by_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by key with an explicit partition count, so AQE does not coalesce small but expensive partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *as_key_list(keys),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key. Null keys match only if `match_nulls` is set.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a shuffle and no
    later step relies on the join's partitioning. A table just aggregated by the join key violates the first
    condition, and a downstream `groupBy` the second. Spark partitions a null-safe join by derived expressions
    that no aggregation shares, so this join satisfies both. Only consecutive lookups on the same key still
    depend on `spark.sql.adaptive.forceOptimizeSkewedJoin`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in as_key_list(on)}
    if not match_nulls:
        for key in key_aliases:
            lookup_df = lookup_df.where(col(key).isNotNull())
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, on: Keys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose join key occurs at least once in `other_df`."""
    return lookup_join(
        df,
        other_df.select(*as_key_list(on)).distinct(),
        on,
        "left_semi",
        match_nulls=match_nulls,
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, on: Keys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose join key does not occur in `other_df`."""
    return lookup_join(
        df,
        other_df.select(*as_key_list(on)).distinct(),
        on,
        "left_anti",
        match_nulls=match_nulls,
    )


def left_join_many(left_df: DataFrame, right_df: DataFrame, on: Keys) -> DataFrame:
    """Perform a one-to-many left join that also tolerates skew on the right side.

    Spark cannot split the right side of a left outer join, but it can split both sides of an inner join.
    The result is therefore the union of an inner join and the unmatched left rows.
    """
    unmatched_df = anti_join(left_df, right_df, on)
    return lookup_join(left_df, right_df, on, "inner").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def drop_existing(
    df: DataFrame, existing_df: DataFrame, key: str, existing_key: ColumnOrName
) -> DataFrame:
    """Drop the rows whose key is already in `existing_df`. Rows with a null or empty key are always kept."""
    return anti_join(df, _non_empty_keys(existing_df, [existing_key], key), key)


def flag_collisions(
    df: DataFrame,
    existing_df: DataFrame,
    key: str,
    existing_keys: Sequence[ColumnOrName],
    flag_col: str,
) -> DataFrame:
    """Add a boolean column indicating whether a row's key occurs in any of the `existing_keys` columns.

    The columns are unpivoted into one, which allows an equi-join instead of a nested loop join.
    """
    flags_df = (
        _non_empty_keys(existing_df, existing_keys, key)
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup_join(df, flags_df, key).fillna({flag_col: False})


def _non_empty_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    return df.select(explode(array(*keys)).alias(output_col)).where(
        is_filled(output_col)
    )

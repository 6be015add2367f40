"""Deduplication on multiple independent keys.

All functions expect a unique `ordinal` column, where lower values take priority. Two rows are duplicates if
they match on all `partition_cols` and on any of the `keys`. Null and empty keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from tillroll.functions.text import completeness_score, is_filled
from tillroll.operators.ordering import ORDINAL, with_running_total


def dedupe_multi_key(
    df: DataFrame, keys: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep rows that rank first for every one of their populated keys.

    A row outranked on any key is dropped, even if the higher-ranked row is also dropped. The top row per key is
    found by aggregation, and a row is kept if it ranks first as many times as it has populated keys.
    """
    top_per_key = (
        _explode_keys(df, keys, partition_cols)
        .groupBy(*partition_cols, "kind", "key")
        .agg(F.min(ORDINAL).alias(ORDINAL))
    )
    top_rank_counts = top_per_key.groupBy(ORDINAL).agg(count("*").alias("_wins"))
    is_top_for_all_keys = coalesce("_wins", lit(0)) == completeness_score(*keys)
    return (
        df.join(top_rank_counts, ORDINAL, "left")
        .where(is_top_for_all_keys)
        .drop("_wins")
    )


def rank_per_key(
    df: DataFrame, keys: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `<key>_rank` for each key: the 1-based rank among rows from `number_rows` that share the key value."""
    key_ranks = with_running_total(
        _explode_keys(df, keys, partition_cols),
        [*partition_cols, "kind", "key"],
        lit(1),
    )
    rank_exprs = {
        f"{key}_rank": F.max(when(col("kind") == key_index, col("running")))
        for key_index, key in enumerate(keys)
    }
    row_ranks = key_ranks.groupBy(ORDINAL).agg(
        *(rank.cast("int").alias(name) for name, rank in rank_exprs.items())
    )
    return df.join(row_ranks, ORDINAL, "left").fillna(1, list(rank_exprs))


def _explode_keys(
    df: DataFrame, keys: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one narrow row per populated key. `kind` is the key's index in `keys`."""
    exploded = df.select(
        ORDINAL, *partition_cols, posexplode(array(*keys)).alias("kind", "key")
    )
    return exploded.where(is_filled("key"))

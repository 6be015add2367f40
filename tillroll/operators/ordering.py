"""Ranks, running totals and exact quantiles within groups of any size.

A window function sorts each group in a single task. These operators use range partitioning instead, so a
large group spans many tasks, and then combine the results using one subtotal per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from tillroll.functions.text import ColumnOrName
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

ORDINAL = "ordinal"

# A chunk holds at most 2**20 consecutive rows and never spans two sort partitions.
_PARTITION_BITS = 20


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName] = ("*",),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Select `columns` and add an increasing, non-consecutive `ordinal`, ordered by `order_by` and then `ties`.

    Downstream steps compare the ordinal instead of a wide sort key. Spark samples `order_by` to find range
    boundaries, so long strings belong in `ties`, which are compared only within a partition. The result is
    materialized to keep the ordinals stable across uses, even if executors are lost.
    """
    return materialize(with_ordinal(df, order_by, columns, ties), "numbered")


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName] = ("*",),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Like `number_rows`, but not materialized, for single use. Task retries give untied rows the same ordinals."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by, *ties)
    return sorted_df.select(*columns, monotonically_increasing_id().alias(ORDINAL))


def distinct_with_ordinal(
    df: DataFrame, order_by: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add a narrow `ordinal` struct that sorts by `order_by` and then `ties`.

    This avoids a global sort: `ties` are compared only among the few rows with equal `order_by` values.
    """
    tie_window = Window.partitionBy(*order_by).orderBy(*ties)
    return df.distinct().withColumn(
        ORDINAL, struct(*order_by, row_number().over(tie_window).alias("tie"))
    )


def with_running_total(
    numbered_df: DataFrame, group_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the `running` sum of `weight` in ordinal order within each group, and the group's `total`."""
    chunk_keys = [*group_by, "_piece"]
    chunked_df = numbered_df.withColumns(
        {"_piece": shiftright(ORDINAL, _PARTITION_BITS), "_weight": weight}
    )
    group_window = Window.partitionBy(*group_by)
    subtotals_df = chunked_df.groupBy(*chunk_keys).agg(
        F.sum("_weight").alias("_subtotal")
    )
    offsets_df = subtotals_df.select(
        *chunk_keys,
        (
            F.sum("_subtotal").over(group_window.orderBy("_piece")) - col("_subtotal")
        ).alias("_offset"),
        F.sum("_subtotal").over(group_window).alias("total"),
    )
    running_df = chunked_df.withColumn(
        "running",
        F.sum("_weight").over(Window.partitionBy(*chunk_keys).orderBy(ORDINAL)),
    )
    return (
        lookup_join(running_df, offsets_df, chunk_keys, "inner", match_nulls=True)
        .withColumn("running", col("running") + col("_offset"))
        .drop("_piece", "_weight", "_offset")
    )


def cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the cumulative row count (`running`) and the group's `total` for each group and non-null value."""
    histogram_df = (
        df.where(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    return with_running_total(
        number_rows(histogram_df, [*group_by, value_col]), group_by, col("count")
    )


def exact_medians(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's non-null `count` and exact `median`, averaging the middle two values for even counts."""
    cumulative_df = cumulative_counts(df, group_by, value_col)
    twice_running = col("running") * 2
    total = col("total")
    lower = F.min(when(twice_running >= total, col(value_col)))
    upper = F.min(when(twice_running > total, col(value_col)))
    return cumulative_df.groupBy(*group_by).agg(
        F.max(total).alias("count"), ((lower + upper) / 2).alias("median")
    )


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater count.

    Only the distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    df = materialize(df, "counted")
    rank_window = Window.orderBy(desc(count_col))
    ties_df = df.groupBy(count_col).agg(count("*").alias("_ties"))
    ranks_df = ties_df.select(
        count_col, (F.sum("_ties").over(rank_window) - col("_ties") + 1).alias(rank_col)
    )
    return lookup_join(df, ranks_df, count_col)

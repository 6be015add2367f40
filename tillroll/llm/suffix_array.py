"""Distributed suffix array construction and repeat detection over multiple sequences.

The input has one row per symbol, with columns `sequence`, `position` and `symbol` (any orderable type).
Each row also represents the suffix from that position to the end of its sequence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    when,
    zip_with,
)

from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import ORDINAL, with_ordinal
from tillroll.sources.scratch import materialize

# Each window partition holds at most 2**20 adjacent suffixes.
PARTITION_BITS = 20


def rank_suffixes(symbols: DataFrame, depth: float = math.inf) -> DataFrame:
    """Replace `symbol` with a `rank` that orders the suffixes by at least their first `depth` symbols.

    Uses prefix doubling: each iteration pairs a suffix's rank with the rank of the suffix after the compared
    prefix, ranks those pairs and materializes one table. Only distinct pairs are sorted, so frequent symbols
    do not cause skew.
    """
    ranked = symbols.withColumnRenamed("symbol", "rank")
    prefix_length = 1
    rank_cols = ["rank", "next_rank"]
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    row_count = symbols.count()
    is_tied = ((col("count") > 1) & isnotnull("next_rank")).alias("tied")
    while prefix_length < depth:
        paired = ranked.withColumn(
            "next_rank", lead("rank", prefix_length).over(sequence_window)
        )
        pair_ranks = with_ordinal(
            paired.groupBy(*rank_cols).count(), rank_cols, [*rank_cols, is_tied]
        )
        reranked = lookup_join(
            paired, pair_ranks, rank_cols, "inner", match_nulls=True
        ).drop(*rank_cols)
        reranked = materialize(reranked, "ranks", expected_rows=row_count)
        ranked = reranked.drop("tied").withColumnRenamed(ORDINAL, "rank")
        prefix_length = 2 * prefix_length
        if prefix_length < depth and reranked.where("tied").isEmpty():
            break
    return ranked


def find_repeated_prefixes(
    ranked: DataFrame, piece_bits: int = PARTITION_BITS
) -> DataFrame:
    """Return (`sequence`, `position`, `length`) for each candidate prefix shared with an earlier suffix.

    Each ranked suffix must have `head` (its leading symbols or their digests) and `lengths` (the candidate
    prefix lengths). Whether a prefix is a candidate must depend only on its symbols.

    Suffixes that share a prefix are adjacent in the suffix array, forming an interval in which the longest
    common prefix (LCP) is at least that long. All but the earliest suffix in an interval are duplicates.
    Intervals can span partitions, so a small second pass compares the earliest suffix from each partition.
    """
    suffix_key = ["sequence", "position"]
    suffix_array = with_ordinal(
        ranked, ["rank", *suffix_key], [*suffix_key, "head", "lengths"]
    )
    suffix_array = materialize(
        suffix_array, "suffix-array", expected_rows=ranked.count()
    )
    suffix_array = suffix_array.withColumn("piece", shiftright(ORDINAL, piece_bits))
    partition_window = Window.partitionBy("piece").orderBy(ORDINAL)
    with_lcp = suffix_array.withColumns(
        {
            "common": _common_prefix_length(
                col("head"), lag("head").over(partition_window)
            ),
            "at_border": lag(ORDINAL).over(partition_window).isNull()
            | lead(ORDINAL).over(partition_window).isNull(),
        }
    )
    prefixes = with_lcp.withColumn("length", explode("lengths"))
    interval_start = when(coalesce("common", lit(0)) < col("length"), col(ORDINAL))
    length_window = Window.partitionBy("piece", "length").orderBy(ORDINAL)
    interval_window = Window.partitionBy("piece", "length", "interval").orderBy(
        *suffix_key
    )
    full_interval_window = interval_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = prefixes.withColumn(
        "interval", F.max(interval_start).over(length_window)
    ).withColumns(
        {
            "later": row_number().over(interval_window) > 1,
            "at_border": F.max("at_border").over(full_interval_window),
        }
    )

    prefix_window = Window.partitionBy(F.slice("head", 1, col("length"))).orderBy(
        *suffix_key
    )
    boundary_prefixes = flagged.where(col("at_border") & ~col("later"))
    boundary_prefixes = boundary_prefixes.withColumn(
        "later", row_number().over(prefix_window) > 1
    )
    return flagged.union(boundary_prefixes).where("later").select(*suffix_key, "length")


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(matches, False), False) - 1

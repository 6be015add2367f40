"""Cross-tabulation and distinct counts across many-to-many relationships."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tillroll.operators.joins import anti_join, lookup_join
from tillroll.sources.scratch import materialize


def count_matrix(
    df: DataFrame, group_col: str, pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """Count rows by `group_col`, pivoted on the given `values` of `pivot_col`, with a `total` of those counts.

    Empty cells are null. Rows with other values are not counted, but their group still appears in the output.
    """
    count_exprs = [
        F.sum(when(col(pivot_col) == value, 1)).alias(value) for value in values
    ]
    return df.groupBy(group_col).agg(
        *count_exprs, count_if(col(pivot_col).isin(*values)).alias("total")
    )


def count_linked_members(
    links: DataFrame, members: DataFrame, group_col: str, key: str
) -> DataFrame:
    """Return the `count` of distinct members with a key linked to the group, per group and `kind`.

    `links` contains distinct (group, key) pairs, and `members` contains the key, `kind` and `member`. A direct
    join would repeat every member of a hot key once per group. Instead, each member is pre-aggregated under
    its primary key (the one with the highest fan-out), and only the counts are joined to that key's groups.
    Members are expanded individually only for the additional groups reached through their other keys.
    """
    member_cols = ["kind", "member"]
    fanouts = links.groupBy(key).agg(count("*").alias("_width"))
    member_keys = materialize(
        lookup_join(members, fanouts, key, "inner").distinct(), "members"
    )
    primary_keys = member_keys.groupBy(*member_cols).agg(
        F.max(struct("_width", key))[key].alias("_widest")
    )
    primary_links = links.withColumnRenamed(key, "_widest")

    primary_counts = lookup_join(
        primary_links,
        primary_keys.groupBy("_widest", "kind").count(),
        "_widest",
        "inner",
    )
    secondary_keys = lookup_join(member_keys, primary_keys, member_cols, "inner").where(
        col(key) != col("_widest")
    )
    secondary_groups = (
        lookup_join(secondary_keys, links, key, "inner")
        .select(group_col, *member_cols, "_widest")
        .distinct()
    )
    secondary_counts = anti_join(
        secondary_groups, primary_links, [group_col, "_widest"]
    ).withColumn("count", lit(1))

    partial_counts = primary_counts.select(group_col, "kind", "count").unionByName(
        secondary_counts.select(group_col, "kind", "count")
    )
    return partial_counts.groupBy(group_col, "kind").agg(F.sum("count").alias("count"))

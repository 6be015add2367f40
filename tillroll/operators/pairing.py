"""Greedy matching of left and right members within groups, without computing their cross product."""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import product
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    shiftright,
    when,
    zip_with,
)

from tillroll.operators.history import earliest_per_key
from tillroll.operators.joins import anti_join, semi_join, lookup_join
from tillroll.operators.ordering import ORDINAL, number_rows, with_running_total
from tillroll.sources.scratch import materialize

# Pickle this module by value so executors can run the matching UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A range holds at most 2**17 groups and, excluding its last group, at most 2**18 members.
RANGE_BITS = 17


def pair_greedily(members: DataFrame, range_bits: int = RANGE_BITS) -> DataFrame:
    """Select pairs greedily in ascending cost order, skipping any that share a key with a selected pair.

    Each row of `members` has a unique `member` id, a `group` within a `family`, `is_left`, `keys` and `cost`, an
    array of integers. Any left and right member of a group form a pair with their combined keys and the
    element-wise sum of their costs. Pair costs must be unique. The caller must handle pairs with no keys. The
    result has each selected pair's `left`, `right` and `promoted`: whether a lower-cost pair shares a key with it.

    Pairs with the lowest cost for all their keys are selected using joins alone. The remaining groups are split
    into ranges once, by family and lowest pair cost, and each pass matches all ranges in parallel. A group is
    deferred if another range might claim one of its keys first. Deferred groups in the first range are merged into
    the next, so there are at most as many passes as ranges, and few if keys are not shared across families.
    """
    # Among members with identical keys on one side of a group, only the lowest-cost one can be selected.
    deduped_df = earliest_per_key(
        members, ["family", "group", "is_left", "keys"], ["cost"]
    )
    active_df = materialize(_with_cheapest_pair(deduped_df), "members")
    min_costs_df = (
        _explode_keys(active_df, "cheapest")
        .groupBy("key")
        .agg(F.min("cheapest").alias("first_claim"))
    )
    uncontested_df = materialize(
        _uncontested_pairs(active_df, min_costs_df), "unopposed"
    )
    active_df = materialize(
        _with_cheapest_pair(
            _drop_conflicting_members(active_df, uncontested_df), range_bits
        ),
        "members",
    )
    pairs_by_pass = []
    first_range = active_df.agg(F.min("range")).first()[0]
    while True:
        cogrouped = active_df.groupBy("range").cogroup(
            _threats(active_df).groupBy("range")
        )
        outcomes_df = materialize(
            cogrouped.applyInArrow(_match_range, _OUTCOMES_DDL), "pass"
        )
        pairs_by_pass.append(outcomes_df.where(isnull("waiting")))
        if outcomes_df.where(isnotnull("waiting")).isEmpty():
            break
        deferred_df = active_df.join(
            outcomes_df.select(col("waiting").alias("member")), "member", "left_semi"
        )
        first_range = (
            deferred_df.where(col("range") > first_range).agg(F.min("range")).first()[0]
            or first_range
        )
        remaining_df = _drop_conflicting_members(
            deferred_df, pairs_by_pass[-1]
        ).withColumn("range", greatest("range", lit(first_range)))
        active_df = materialize(_with_cheapest_pair(remaining_df), "members")

    pair_keys_df = lookup_join(
        _explode_keys(reduce(DataFrame.union, pairs_by_pass), "left", "right", "cost"),
        min_costs_df,
        "key",
    )
    contested_df = pair_keys_df.groupBy("left", "right").agg(
        bool_or(col("first_claim") < col("cost")).alias("promoted")
    )
    return contested_df.union(uncontested_df.select("left", "right", lit(False)))


def _explode_keys(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, explode("keys").alias("key"))


def _uncontested_pairs(members: DataFrame, min_costs_df: DataFrame) -> DataFrame:
    """Return `left`, `right` and `keys` of each group's best pair, if it has keys and the lowest cost for each."""
    member = col("member")
    is_left = col("is_left")
    best_members_df = members.where("leads").select(
        member, is_left, "cheapest", explode_outer("keys").alias("key")
    )
    pairs = lookup_join(best_members_df, min_costs_df, "key").groupBy("cheapest")
    pairs = pairs.agg(
        F.max(when(is_left, member)).alias("left"),
        F.max(when(~is_left, member)).alias("right"),
        collect_list("key").alias("keys"),
        bool_and(col("first_claim") == col("cheapest")).alias("is_first"),
    )
    return pairs.where("is_first").select("left", "right", "keys")


def _drop_conflicting_members(members: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Drop the members that share a key with any selected pair."""
    return anti_join(
        members,
        semi_join(_explode_keys(members, "member"), _explode_keys(selected_df), "key"),
        "member",
    )


def _add_costs(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _with_cheapest_pair(members: DataFrame, range_bits: int | None = None) -> DataFrame:
    """Add each member's lowest pair cost as `cheapest`, dropping members that cannot be paired.

    `leads` marks the lowest-cost member of each side. If `range_bits` is given, also assign a new `range`.
    """
    cost, is_left = col("cost"), col("is_left")
    side_costs = {"best_left": when(is_left, cost), "best_right": when(~is_left, cost)}
    min_cost_aggs = (
        F.min(side_cost).alias(name) for name, side_cost in side_costs.items()
    )
    groups_df = (
        members.groupBy("family", "group")
        .agg(*min_cost_aggs, count("*").alias("size"))
        .dropna()
    )
    group_min_cost = _add_costs(col("best_left"), col("best_right"))
    if range_bits is not None:
        cumulative_df = with_running_total(
            number_rows(groups_df, ["family", group_min_cost]), [], col("size")
        )
        member_offset = col("running") - col("size")
        groups_df = cumulative_df.select(
            *groups_df.columns, shiftright(member_offset, range_bits + 1).alias("range")
        )
    pair_cost = _add_costs(
        cost, when(is_left, col("best_right")).otherwise(col("best_left"))
    )
    paired_df = lookup_join(
        members, groups_df.drop("size"), ["family", "group"], "inner"
    )
    return paired_df.withColumns(
        {"cheapest": pair_cost, "leads": pair_cost == group_min_cost}
    ).drop(*side_costs)


def _threats(members: DataFrame) -> DataFrame:
    """For each `range` and shared `key`, return the lowest `cost` at which another range might claim the key."""
    claims_df = (
        _explode_keys(members, "range", "cheapest")
        .groupBy("key", "range")
        .agg(F.min("cheapest").alias("claim"))
    )
    key_window = Window.partitionBy("key").orderBy("claim")
    is_first = row_number().over(key_window) == 1
    competing_cost = when(is_first, lead("claim").over(key_window)).otherwise(
        F.min("claim").over(key_window)
    )
    return claims_df.select(
        col("range").alias("range"), "key", competing_cost.alias("cost")
    ).dropna()


class _Member(NamedTuple):
    cost: list[int]
    keys: list[str]
    member: int


class _Pair(NamedTuple):
    cost: list[int]
    keys: list[str]
    left: int
    right: int


_OUTCOMES_DDL = (
    "cost array<long>, keys array<string>, left long, right long, waiting long"
)
_OUTCOMES = pa.schema(
    {"cost": pa.list_(pa.int64()), "keys": pa.list_(pa.string())}
    | dict.fromkeys(("left", "right", "waiting"), pa.int64())
)


@dataclass
class _Side:
    """The members of one side of a group, in descending cost order. Keyless members can be reused."""

    keyed: list[_Member] = field(default_factory=list)
    keyless: list[_Member] = field(default_factory=list)

    def front(self, claimed_keys: set[str]) -> list[_Member]:
        while self.keyed and not claimed_keys.isdisjoint(self.keyed[-1].keys):
            self.keyed.pop()
        return self.keyed[-1:] + self.keyless[-1:]


def _next_available_pair(
    sides: tuple[_Side, _Side], claimed_keys: set[str]
) -> _Pair | None:
    """Return a group's lowest-cost keyed pair with no claimed keys, using each side's best available members."""
    pairs = product(*(side.front(claimed_keys) for side in sides))
    candidates = (
        _Pair(list(map(add, a.cost, b.cost)), a.keys + b.keys, a.member, b.member)
        for a, b in pairs
    )
    return min((pair for pair in candidates if pair.keys), default=None)


def _match_range(members: pa.Table, threats: pa.Table) -> pa.Table:
    """Match one range, returning its confirmed pairs and the members deferred to the next pass."""
    groups: dict[tuple, tuple[_Side, _Side]] = defaultdict(lambda: (_Side(), _Side()))
    columns = (
        members[name].to_pylist()
        for name in (*_Member._fields, "family", "group", "is_left")
    )
    for cost, keys, member, family, group, is_left in sorted(
        zip(*columns), reverse=True
    ):
        side = groups[family, group][not is_left]
        (side.keyed if keys else side.keyless).append(_Member(cost, keys, member))
    competing_costs = dict(zip(threats["key"].to_pylist(), threats["cost"].to_pylist()))
    return pa.Table.from_pylist(
        list(_resolve_groups(list(groups.values()), competing_costs)), _OUTCOMES
    )


def _resolve_groups(
    groups: list[tuple[_Side, _Side]], competing_costs: dict[str, list[int]]
) -> Iterator[dict]:
    """Process groups from a priority queue ordered by next pair cost, requeuing any whose cost has increased.

    A deferred group might claim any of its keys later, so higher-cost pairs with those keys are deferred too.
    """
    claimed_keys: set[str] = set()
    queue: list[tuple[list[int], int]] = [
        ([], group_index) for group_index in range(len(groups))
    ]
    while queue:
        queued_cost, group_index = heapq.heappop(queue)
        pair = _next_available_pair(groups[group_index], claimed_keys)
        if pair is None:
            continue
        if pair.cost == queued_cost:
            if any(
                competing_costs.get(key, queued_cost) < queued_cost for key in pair.keys
            ):
                for side in groups[group_index]:
                    for member in side.keyed + side.keyless[-1:]:
                        competing_costs.update(dict.fromkeys(member.keys, queued_cost))
                        yield {"waiting": member.member}
                continue
            claimed_keys.update(pair.keys)
            yield pair._asdict()
        heapq.heappush(queue, (pair.cost, group_index))

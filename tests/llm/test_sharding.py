"""Tests for Maglev lookup table balance and stability, and for shard assignment."""

import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from tests.building import get_executed_plan
from tests.comparing import collect_tuples, sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.sharding import (
    _slot_permutation,
    assign_shards,
    build_maglev_table,
    shard_names,
    write_shards,
)


def test_slots_are_assigned_round_robin_in_preference_order():
    names, expected = shard_names(5), [None] * 101
    preferences = {name: list(_slot_permutation(name, 101)) for name in names}
    assert all(sorted(slots) == list(range(101)) for slots in preferences.values())
    for name, _ in zip(cycle(names), range(101)):
        expected[[slot for slot in preferences[name] if expected[slot] is None][0]] = (
            name
        )
    assert build_maglev_table(reversed(names), 101) == expected


def test_table_is_balanced_and_adding_shard_remaps_few_other_slots():
    before = build_maglev_table(shard_names(50))
    after = build_maglev_table(shard_names(51))
    assert set(Counter(before).values()) == {1310, 1311}
    assert sum(
        old != new != "shard-00050" for old, new in zip(before, after)
    ) < 0.01 * len(before)
    assert Counter(build_maglev_table({"large": 3, "small": 1}, 101)) == {
        "large": 76,
        "small": 25,
    }


@pytest.mark.parametrize(
    "shards, size", [(["a"], 100), ([], 101), ({"a": 0}, 101), (shard_names(8), 7)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


def test_edge_case_rows_are_sharded_by_broadcast_join_and_round_trip(tmp_path):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, "a"),
                (None, "b"),
                (1, ""),
                (1, "other"),
            ]
        )
    )
    sharded_df = assign_shards(
        docs_df.withColumn("slot", lit("old")), shard_names(3), size=101
    )
    plan = get_executed_plan(sharded_df)
    lookup_table = build_maglev_table(shard_names(3), 101)
    assert "BroadcastHashJoin" in plan and not re.search(r"Python|\bExchange", plan)
    assert all(
        shard == lookup_table[slot]
        for slot, shard in collect_tuples(sharded_df.select("slot", "shard"))
    )
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert to_multiset(sharded_df.drop("slot", "shard")) == to_multiset(docs_df)
    assert to_multiset(write_shards(sharded_df, f"{tmp_path}/shards")) == to_multiset(
        sharded_df
    )
    assert write_shards(
        assign_shards(make_documents([]), ["only"], size=2), f"{tmp_path}/none"
    ).isEmpty()


def test_job_writes_all_documents_partitioned_by_shard(spark, tmp_path):
    rows = collect_tuples(
        jobs.corpus_shards(spark, sample_dir("sf0.01"), 4, str(tmp_path))
    )
    assert sorted(doc_id for doc_id, _, _ in rows) == list(range(1_000))
    assert min(Counter(shard for _, _, shard in rows).values()) > 200
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 4

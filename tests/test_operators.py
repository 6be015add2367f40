"""Tests for the generic operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import find_connected_components, edit_distance, dedupe_greedily
from tests.building import make_df
from tests.comparing import collect_tuples, collect_sorted
from tillroll.functions.dates import Period
from tillroll.operators import (
    counting,
    dedupe,
    history,
    joins,
    ordering,
    pairing,
    similarity,
    timeseries,
)
from tillroll.operators.components import cluster_by_shared_keys

KEYS = ["a", "b", "c"]


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def rivals(chance):
    """Return (id, group, a, b, c) rows, highest priority first: a long chain of key collisions, then random ones."""
    chain = [(i, "chain", f"{i // 2}", f"{(i + 1) // 2}", None) for i in range(90)]
    key_pool = [*map(str, range(25)), "", None]
    return chain + [
        (90 + i, chance.choice(["x", None]), *chance.choices(key_pool, k=3))
        for i in range(80)
    ]


def make_numbered_df(rows):
    return ordering.number_rows(
        make_df("id int, group string, a string, b string, c string", rows[::-1]),
        ["id"],
    )


def get_dedupe_keys(row):
    return {(row[1], key_index, key) for key_index, key in enumerate(row[2:]) if key}


def compute_expected_ranks(rows):
    key_counts = Counter()
    for row in rows:
        key_counts.update(get_dedupe_keys(row))
        yield row[0], *(
            key_counts[row[1], key_index, key] or 1
            for key_index, key in enumerate(row[2:])
        )


def test_ranks_per_key(rivals, many_tasks):
    ranked_df = dedupe.rank_per_key(make_numbered_df(rivals), KEYS, ["group"])
    assert collect_sorted(ranked_df.select("id", "a_rank", "b_rank", "c_rank")) == list(
        compute_expected_ranks(rivals)
    )


def test_dedupe_keeps_rows_ranked_first_on_every_key_and_is_idempotent(
    rivals, many_tasks
):
    deduped_df = dedupe.dedupe_multi_key(make_numbered_df(rivals), KEYS, ["group"])
    expected = [
        (row_id,)
        for row_id, *ranks in compute_expected_ranks(rivals)
        if max(ranks) == 1
    ]
    assert collect_sorted(deduped_df.select("id")) == expected
    assert (
        collect_sorted(
            dedupe.dedupe_multi_key(deduped_df, KEYS, ["group"]).select("id")
        )
        == expected
    )


def run_greedy_pairing(members, **options):
    schema = "member long, family string, group int, is_left boolean, keys array<string>, cost array<long>"
    return collect_sorted(pairing.pair_greedily(make_df(schema, members), **options))


def make_single_pair_groups(rows):
    """Convert each row to a group with one left and one right member."""
    left_members = [
        (row[0], "", row[0], True, list(map(str, get_dedupe_keys(row))), [row[0]])
        for row in rows
    ]
    return left_members + [(-1 - row[0], "", row[0], False, [], [0]) for row in rows]


def test_greedy_pairing_matches_sequential_scan_when_chains_span_partitions(
    rivals, many_tasks
):
    actual = [
        (left, promoted)
        for left, _, promoted in run_greedy_pairing(make_single_pair_groups(rivals))
    ]
    assert actual == dedupe_greedily((row[0], get_dedupe_keys(row)) for row in rivals)


def test_long_chain_takes_one_pass_per_range(monkeypatch):
    labels = []
    original_materialize = pairing.materialize
    monkeypatch.setattr(
        pairing,
        "materialize",
        lambda df, label: labels.append(label) or original_materialize(df, label),
    )
    chain = [(i, "chain", f"{i // 2}", f"{(i + 1) // 2}") for i in range(4_096)]
    assert [
        left
        for left, *_ in run_greedy_pairing(make_single_pair_groups(chain), range_bits=9)
    ] == list(range(0, 4_096, 2))
    assert labels.count("pass") == 4_096 // 2**9


def test_greedy_pairing_scans_only_conflicting_members_in_bounded_ranges(monkeypatch):
    scanned_dfs, original_fn = [], pairing._threats
    monkeypatch.setattr(
        pairing, "_threats", lambda df: scanned_dfs.append(df) or original_fn(df)
    )
    # In each of 20 groups, the lowest-cost of seven left members loses its key to one of 300 pairs that always win.
    members = [(n, "", n, True, [f"{n}"], [n]) for n in range(300)]
    members += [
        (n, "", n // 7, True, [f"{n if n % 7 else n // 7 - 300}"], [n])
        for n in range(2_100, 2_240)
    ]
    members += [(-1 - group, "", group, False, [], [0]) for group in range(320)]
    expected = [(n, -1 - n, False) for n in range(300)]
    expected += [(n, -1 - n // 7, False) for n in range(2_100, 2_240) if n % 7]
    assert run_greedy_pairing(members, range_bits=4) == expected
    range_sizes = [
        size for _, size in collect_tuples(scanned_dfs[0].groupBy("range").count())
    ]
    assert sum(range_sizes) == 20 * 7
    assert max(range_sizes) < 2**5 + 7


@pytest.mark.parametrize("range_bits", [2, 17])
def test_greedy_pairing_of_large_groups_matches_brute_force(chance, range_bits):
    members = []
    for member_id in range(160):
        keys = [
            f"{member_id % 2}:{key}"
            for key in chance.sample(range(45), chance.choice([0, 1, 1, 1, 2]))
        ]
        cost = [
            chance.randrange(3),
            member_id * (member_id % 2),
            member_id * (1 - member_id % 2),
        ]
        members.append(
            (member_id, "", chance.randrange(14), member_id % 2 == 0, keys, cost)
        )
    pairs = [
        (a, b)
        for a, b in product(members[::2], members[1::2])
        if a[2] == b[2] and a[4] + b[4]
    ]
    pairs.sort(key=lambda pair: np.add(pair[0][5], pair[1][5]).tolist())
    expected = dedupe_greedily(((a[0], b[0]), {*a[4], *b[4]}) for a, b in pairs)
    assert run_greedy_pairing(members, range_bits=range_bits) == sorted(
        (*pair, promoted) for pair, promoted in expected
    )


def test_connected_components_of_chains_stars_and_isolated_nodes(chance, many_tasks):
    nodes = chance.sample(range(900), 900)
    chain = [(node, key) for i, node in enumerate(nodes[:300]) for key in (i, i + 1)]
    star = [(node, -1) for node in nodes[300:600]]
    random_edges = [
        (chance.choice(nodes[600:]), chance.randrange(1000, 1200)) for _ in range(300)
    ]
    edges = chain + star + random_edges + random_edges[:20]
    nodes_df = make_df("node long", [(node,) for node in nodes])
    null_key_edges = [(node, None) for node in nodes[-5:]]
    components = defaultdict(set)
    clustered_df = cluster_by_shared_keys(
        nodes_df, make_df("node long, key int", edges + null_key_edges), "node"
    )
    for node, component in collect_tuples(clustered_df):
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_connected_components(nodes, edges))
    )


def test_exact_medians_of_groups_that_span_partitions(chance, many_tasks):
    rows = [
        (chance.choice([0, 0, 0, 0, 1, 2, None]), float(chance.randrange(150)))
        for _ in range(400)
    ]
    rows += [(3, 1.0), (4, 1.0), (4, 2.0), (4, None), (5, None)]
    values_by_group = defaultdict(list)
    for group, value in rows:
        if value is not None:
            values_by_group[group].append(value)
    medians_df = ordering.exact_medians(
        make_df("group int, value double", rows), ["group"], "value"
    )
    assert set(collect_tuples(medians_df)) == {
        (group, len(values), statistics.median(values))
        for group, values in values_by_group.items()
    }


def test_tied_counts_share_a_rank():
    ranked_df = ordering.rank_by_count(
        make_df("n long", [(5,), (9,), (5,), (1,)]), "n", "rank"
    )
    assert collect_sorted(ranked_df) == [(1, 4), (5, 2), (5, 2), (9, 1)]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_similar_sets_matches_brute_force_jaccard_across_set_sizes(chance, threshold):
    def make_variant(base):
        retained = chance.sample(base, len(base) - chance.randint(0, len(base) // 3))
        added = [
            f"x{chance.randrange(60)}"
            for _ in range(chance.randint(0, 1 + len(base) // 6))
        ]
        return tuple(sorted({*retained, *added}))

    base_sets = [
        [f"w{word}" for word in chance.sample(range(150), size)]
        for size in [*range(25), 33, 40, 60, 120]
    ]
    left, right = (
        {make_variant(base) for base in base_sets for _ in range(8)} for _ in range(2)
    )
    scores = {
        (a, b): len({*a} & {*b}) / len({*a} | {*b})
        for a, b in product(left, right)
        if a and b
    }
    input_dfs = make_df("a array<string>", [(a,) for a in left]), make_df(
        "b array<string>", [(b,) for b in right]
    )
    actual = collect_tuples(similarity.similar_sets(*input_dfs, "a", "b", threshold))
    expected = sorted(
        (a, b, score) for (a, b), score in scores.items() if score >= threshold
    )
    assert (
        expected
        and sorted((tuple(a), tuple(b), score) for a, b, score in actual) == expected
    )


def test_one_edit_pairs_among_all_short_keys():
    keys = [
        "".join(chars) for size in range(5) for chars in product("ab1", repeat=size)
    ]
    input_dfs = (make_df(f"{name} string", [(key,) for key in keys]) for name in "ab")
    expected = sorted(
        (a, b) for a, b in product(keys, keys) if edit_distance(a, b) == 1
    )
    assert collect_sorted(similarity.one_edit_pairs(*input_dfs, "a", "b")) == expected


def test_one_edit_pairs_finds_edits_at_any_position_in_long_key(chance):
    key = "".join(chance.choices("abcdef", k=192))
    variants = {
        key[:pos] + inserted + key[pos + num_deleted :]
        for pos in range(193)
        for inserted, num_deleted in (("x", 0), ("x", 1), ("", 1))
    } - {key}
    candidates_df = make_df(
        "b string", [(candidate,) for candidate in {*variants, key, "xx" + key[2:]}]
    )
    pairs_df = similarity.one_edit_pairs(
        make_df("a string", [(key,)]), candidates_df, "a", "b"
    )
    assert collect_sorted(pairs_df) == [(key, variant) for variant in sorted(variants)]


def test_count_linked_members_counts_each_member_once(chance):
    links = {
        (chance.randrange(8), chance.choice([0, 0, 1, *range(12)])) for _ in range(40)
    }
    members = [
        (
            chance.choice([0, 0, 0, *range(14)]),
            chance.randrange(2),
            chance.randrange(40),
        )
        for _ in range(150)
    ]
    linked_members = {
        (group, kind, member)
        for group, key in links
        for member_key, kind, member in members
        if member_key == key
    }
    input_dfs = make_df("g int, k int", links), make_df(
        "k int, kind int, member int", members
    )
    counts_df = counting.count_linked_members(*input_dfs, "g", "k")
    assert {
        (group, kind): count for group, kind, count in collect_tuples(counts_df)
    } == Counter(row[:2] for row in linked_members)


def test_null_join_keys_match_only_when_match_nulls_is_set():
    left_df = make_df("key int", [(1,), (2,), (None,)])
    right_df = make_df("key int, value string", [(1, "a"), (1, "b"), (None, "n")])
    assert collect_sorted(joins.left_join_many(left_df, right_df, "key")) == [
        (None, None),
        (1, "a"),
        (1, "b"),
        (2, None),
    ]
    assert collect_sorted(joins.semi_join(left_df, right_df, "key")) == [(1,)]
    assert collect_sorted(
        joins.anti_join(left_df, right_df, "key", match_nulls=True)
    ) == [(2,)]


def test_empty_keys_never_collide():
    df = make_df("key string", [("a",), ("b",), ("",), (None,)])
    existing_df = make_df("x string, y string", [("", "a"), ("a", None)])
    assert collect_sorted(joins.drop_existing(df, existing_df, "key", "x")) == [
        (None,),
        ("",),
        ("b",),
    ]
    assert collect_sorted(
        joins.flag_collisions(df, existing_df, "key", ["x", "y"], "hit").where("hit")
    ) == [("a", True)]


def test_latest_and_earliest_per_key_return_full_rows_and_sort_nulls_lowest():
    df = make_df(
        "note string, key int, time int",
        [("z", 1, None), ("a", 1, 5), (None, 1, 5), ("m", 1, 4)],
    )
    assert collect_tuples(history.latest_per_key(df, "key", ["time"])) == [("a", 1, 5)]
    assert collect_tuples(history.earliest_per_key(df, "key", ["time"])) == [
        ("z", 1, None)
    ]


def test_daily_counts_fill_gaps():
    df = make_df(
        "day date",
        [(date(2024, 1, 2),), (date(2024, 1, 4),), (date(2024, 1, 4),), (None,)],
    )
    assert [
        count for _, count in collect_sorted(timeseries.daily_counts(df, "day"))
    ] == [1, 0, 2]
    period_counts_df = timeseries.daily_counts(
        df, "day", Period.starting(date(2024, 1, 1), 3)
    )
    assert [count for _, count in collect_sorted(period_counts_df)] == [0, 1, 0]


def test_trend_forecast_matches_least_squares_fit_with_partial_weeks(chance):
    start, num_days = date(2024, 1, 3), 24
    counts = [chance.randrange(3 + day // 2) for day in range(num_days)]
    events = [
        (0, start + timedelta(day))
        for day in range(num_days)
        for _ in range(counts[day])
    ]
    df = make_df("group int, day date", events)
    design_matrix = np.array(
        [
            [day, *(day % 7 == weekday for weekday in range(7))]
            for day in range(num_days + 9)
        ],
        dtype=float,
    )
    coefficients = np.linalg.lstsq(design_matrix[:num_days], counts, rcond=None)[0]
    periods = Period.starting(start, num_days), Period.starting(
        start + timedelta(num_days), 9
    )
    forecast_df = timeseries.trend_forecast(df, "day", *periods, ["group"]).orderBy(
        "date"
    )
    assert forecast_df.toArrow()["expected"].to_pylist() == pytest.approx(
        design_matrix[num_days:] @ coefficients
    )
    assert forecast_df.agg(F.max("slope")).first()[0] == pytest.approx(coefficients[0])

"""Tests for reviewer productivity, audits, sampling and sketch-based estimates."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit, localtimestamp, struct

from tests.building import (
    parse_timestamp,
    make_match_attempt,
    make_review_event,
    make_df,
    table,
)
from tests.comparing import collect_tuples, run_duckdb_query, collect_sorted
from tillroll.plans.reviews import accuracy, agreement, estimates, jobs, productivity

ROSTER = [("Bo", "Reed"), ("ada", "STONE"), ("No", "Account")]
AS_OF = date(2024, 1, 25)


@pytest.fixture
def accounts():
    return table(
        "user_accounts", (2, "Bo", "Reed"), (1, "Ada", "Stone"), (3, "Cy", "Vale")
    )


@pytest.mark.parametrize(("point_in_time", "items"), [(False, 3), (True, 4)])
def test_item_is_counted_on_date_of_latest_attempt(accounts, point_in_time, items):
    events_df = table(
        "review_events",
        make_review_event(
            10, make_match_attempt(1, "01-03"), make_match_attempt(1, "01-10")
        ),
        make_review_event(11, make_match_attempt(1, "01-25 23:59")),
        make_review_event(
            12, make_match_attempt(1, "01-05"), make_match_attempt(1, "01-28")
        ),
        make_review_event(None, make_match_attempt(1, "01-06")),
        make_review_event(
            14, make_match_attempt(3, "01-05"), make_match_attempt(None, "01-05"), None
        ),
        make_review_event(15),
    )
    report_df = productivity.analyst_productivity(
        events_df, accounts, ROSTER, as_of=AS_OF, point_in_time=point_in_time
    )
    assert collect_tuples(report_df) == [
        ("Ada Stone", items, 17756, 0.02),
        ("Bo Reed", 0, 17756, 0.0),
    ]


def test_productivity_accepts_string_reviewer_ids_and_timestamps(accounts):
    schema = "line_item_id long, match_attempts array<struct<matched_at: string, reviewer_id: string>>"
    events_df = make_df(
        schema,
        [
            (1, [("2024-01-05 10:00:00", "1"), ("soon", "1")]),
            (2, [("2024-01-06T08:00", "guest")]),
        ],
    )
    report_df = productivity.analyst_productivity(
        events_df, accounts, ROSTER, as_of=AS_OF, daily_goal=0
    )
    assert collect_tuples(report_df) == [
        ("Ada Stone", 1, 0, None),
        ("Bo Reed", 0, 0, None),
    ]


def test_as_of_date_defaults_to_today(spark, accounts):
    attempts_col = array(
        struct(localtimestamp().alias("matched_at"), lit(2).alias("reviewer_id"))
    )
    events_df = spark.range(1).select(
        col("id").alias("line_item_id"), attempts_col.alias("match_attempts")
    )
    assert collect_tuples(
        productivity.analyst_productivity(events_df, accounts, ROSTER).select(
            "mtd_total"
        )
    ) == [(0,), (1,)]


def test_audit_lists_corrections_by_other_reviewers_newest_first():
    events_df = table(
        "review_events",
        make_review_event(
            1,
            make_match_attempt(9, "01-03", 101),
            make_match_attempt(7, "01-01"),
            make_match_attempt(8, "01-02", 100),
        ),
        make_review_event(
            2,
            make_match_attempt(None, "01-01", 100, "Automatic"),
            make_match_attempt(7, "01-04"),
            make_match_attempt(8, "01-04", 100),
        ),
        make_review_event(
            3, make_match_attempt(7, "01-01"), make_match_attempt(7, "01-02", 100)
        ),
        make_review_event(
            4, make_match_attempt(7, "01-01", 100), make_match_attempt(8, "01-02", 101)
        ),
        make_review_event(
            5,
            make_match_attempt(8, "01-01"),
            make_match_attempt(7, "01-02"),
            make_match_attempt(9, "01-09", 100),
        ),
        make_review_event(
            6,
            make_match_attempt(7, "01-01"),
            make_match_attempt(None, "01-02", 100),
            make_match_attempt(8, "01-03", 100, None),
        ),
        make_review_event(7, make_match_attempt(8, "01-01", 100)),
        make_review_event(7, make_match_attempt(7, None), event_id=70),
    )
    columns = "line_item_id", "correcting_reviewer_id"
    audit_df = accuracy.missed_match_audit(events_df, reviewer_id=7)
    assert collect_tuples(audit_df.select(*columns)) == [(2, 8), (1, 9), (1, 8), (7, 8)]
    assert collect_tuples(accuracy.missed_match_audit(events_df))[0] == (
        5,
        8,
        9,
        parse_timestamp("01-01"),
        parse_timestamp("01-09"),
        100,
    )


def test_reviewer_reliability_breaks_ties_in_later_iterations():
    events_df = table(
        "review_events",
        make_review_event(
            1,
            make_match_attempt(1, "01-01", 5),
            make_match_attempt(2, "01-02", 5),
            make_match_attempt(3, "01-03", 6),
        ),
        make_review_event(
            2, make_match_attempt(1, "01-01"), make_match_attempt(3, "01-02", 6)
        ),
        make_review_event(3, make_match_attempt(4, "01-01", 5)),
    )
    assert collect_sorted(agreement.reviewer_reliability(events_df, iterations=1))[
        0
    ] == (1, 2, 1, 1, 666)
    expected = [(1, 2, 2, 2, 750), (2, 1, 1, 1, 666), (3, 2, 2, 0, 250)]
    assert (
        collect_sorted(agreement.reviewer_reliability(events_df, iterations=2))
        == expected
    )


def test_sketches_estimate_every_group_within_five_percent(spark, data_dir):
    query = """
        SELECT reviewer_id, date_trunc('month', matched_at)::DATE AS month, count(DISTINCT line_item_id)
        FROM {{all_attempts}} WHERE reviewer_id IS NOT NULL AND matched_at IS NOT NULL AND line_item_id IS NOT NULL
        GROUP BY CUBE (reviewer_id, month)"""
    exact = collect_sorted(run_duckdb_query(data_dir, query))
    estimated = collect_sorted(jobs.approx_items_reviewed(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_wait_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT date_trunc('week', created_at)::DATE, bucket_name, list(wait ORDER BY wait)
        FROM (
            SELECT DISTINCT event_id, created_at, bucket_name,
                list_min([a.matched_at FOR a IN match_attempts IF a.match_type <> 'Automatic']) AS reviewed_at,
                (epoch_us(reviewed_at) - epoch_us(created_at)) / 1e6 AS wait
            FROM review_events
        ) WHERE wait >= 0 GROUP BY ALL"""
    waits_by_group = {
        (week, bucket): waits
        for week, bucket, waits in collect_tuples(run_duckdb_query(data_dir, query))
    }
    for week, bucket, count, *percentiles in collect_tuples(
        jobs.approx_review_wait(spark, data_dir)
    ):
        waits = waits_by_group.pop((week, bucket))
        assert count == len(waits)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                value
                in waits[
                    max(math.floor((quantile - 0.005) * count) - 1, 0) : math.ceil(
                        (quantile + 0.005) * count
                    )
                ]
            )
    assert not waits_by_group


def test_samples_have_exact_sizes_and_weights(spark, data_dir):
    query = "SELECT reviewer_id, list(DISTINCT line_item_id) FROM {{ranked_reviews}} GROUP BY 1"
    populations = {
        reviewer: items
        for reviewer, items in collect_tuples(run_duckdb_query(data_dir, query))
        if reviewer
    }
    samples = defaultdict(list)
    for reviewer, *row in collect_sorted(jobs.audit_sample(spark, data_dir)):
        samples[reviewer].append(row)
    assert samples.keys() == populations.keys()
    for reviewer, items in populations.items():
        sample_ranks, sampled_items, population_sizes, weights = zip(*samples[reviewer])
        assert sample_ranks == tuple(range(1, min(len(items), 25) + 1))
        assert len(set(sampled_items) & set(items)) == len(sample_ranks)
        assert set(population_sizes) == {len(items)} and set(weights) == {
            len(items) / len(sample_ranks)
        }


def test_samples_are_uniform_and_reproducible():
    rows = [
        make_review_event(
            item, *(make_match_attempt(reviewer, "01-01") for reviewer in range(1000))
        )
        for item in range(10)
    ]
    sample = collect_sorted(
        estimates.audit_sample(table("review_events", *rows), size=2, seed=1)
    )
    assert all(
        150 < count < 250 for count in Counter(row[2] for row in sample).values()
    )
    assert (
        collect_sorted(
            estimates.audit_sample(
                table("review_events", *rows[::-1], rows[0]), size=2, seed=1
            )
        )
        == sample
    )
    assert (
        collect_sorted(
            estimates.audit_sample(table("review_events", *rows), size=2, seed=2)
        )
        != sample
    )

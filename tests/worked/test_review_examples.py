"""Tests for review and workload jobs on synthetic events with nulls, ties and duplicates."""

from datetime import date

from tests.building import parse_timestamp, make_match_attempt, make_review_event
from tests.worked.running import run
from tillroll.settings import Settings

MISSED_MATCH_EVENT = make_review_event(
    1,
    make_match_attempt(9, "01-04", 6),
    make_match_attempt(7, "01-02"),
    make_match_attempt(8, "01-03", 5),
    created_at=parse_timestamp("01-01 23:59"),
)
REVIEW_EVENTS = [
    MISSED_MATCH_EVENT,
    MISSED_MATCH_EVENT,
    # A self-correction after an automatic attempt.
    make_review_event(
        2,
        make_match_attempt(None, "01-01", 5, "Automatic"),
        make_match_attempt(7, "01-02"),
        make_match_attempt(7, "01-03", 5),
    ),
    # Timestamp ties are broken by ascending reviewer ID.
    make_review_event(
        3, make_match_attempt(8, "01-02", 5), make_match_attempt(7, "01-02")
    ),
    # A review with a null timestamp sorts first and is overturned in a later event.
    make_review_event(4, make_match_attempt(8, None, 5)),
    make_review_event(
        4,
        make_match_attempt(9, "01-05", 6),
        make_match_attempt(7, "01-06", 5),
        event_id=40,
        created_at=parse_timestamp("01-04"),
    ),
    make_review_event(
        5, make_match_attempt(None, "01-02"), make_match_attempt(8, "01-03", 5)
    ),
    make_review_event(
        None, make_match_attempt(7, "01-02"), make_match_attempt(8, "01-03", 5)
    ),
]


def test_reviewer_accuracy():
    assert run("reviewer_accuracy", review_events=REVIEW_EVENTS) == [
        (7, 3, 2, 0.333333),
        (8, 1, 0, 1.0),
    ]


def test_first_manual_review():
    assert run("first_manual_review", review_events=REVIEW_EVENTS) == [
        (1, 7, parse_timestamp("01-02"), None, parse_timestamp("01-01 23:59"), 60.0),
        (2, 7, parse_timestamp("01-02"), None, None, None),
        (3, 7, parse_timestamp("01-02"), None, None, None),
        (4, 8, None, 5, parse_timestamp("01-04"), None),
        (5, None, parse_timestamp("01-02"), None, None, None),
    ]


def test_overturned_matches():
    assert run("overturned_matches", review_events=REVIEW_EVENTS * 2) == [
        (4, 8, None, 5, 9, parse_timestamp("01-05"), 6)
    ]


def test_correction_pairs():
    assert run("correction_pairs", review_events=REVIEW_EVENTS) == [
        (7, 8, 2, 43_200.0, 86_400.0)
    ]


def test_analyst_scorecard():
    assert run(
        "analyst_scorecard",
        review_events=REVIEW_EVENTS,
        user_accounts=[(7, "Ada", "Stone"), (8, None, "Reed")],
    ) == [
        (7, "Ada Stone", 4, 3, 2, 0, 0.333333, 1),
        (8, None, 4, 1, 0, 2, 1.0, 1),
        (9, None, 2, 0, 0, 1, None, 3),
    ]


def test_missed_match_rebate_impact():
    rows = run(
        "missed_match_rebate_impact",
        review_events=REVIEW_EVENTS,
        rebates=[(1,), (1,), (2,)],
        rebate_line_links=[(1, 10), (1, 10), (2, 10), (99, 11)],
        supplier_line_items=[
            (10, None, 3, 1, None),
            (10, None, 1, 1, parse_timestamp("01-01")),
            (11, None, 3),
        ],
    )
    assert rows == [(7, 2, 1, 2)]


def test_flatten_attempts():
    repeated_attempt_event = make_review_event(
        1,
        make_match_attempt(7, "01-02"),
        None,
        make_match_attempt(7, "01-02"),
        document_id=4,
    )
    attempt_fields = (parse_timestamp("01-02"), 7, None, "Manual", 0)
    null_fields = (None,) * 5
    assert run(
        "flatten_attempts",
        review_events=[
            repeated_attempt_event,
            repeated_attempt_event,
            make_review_event(2),
            make_review_event(3, match_attempts=None),
        ],
    ) == [
        (1, 0, 1, 4, *attempt_fields),
        (1, 1, 1, 4, *null_fields),
        (1, 2, 1, 4, *attempt_fields),
        (2, None, 2, None, *null_fields),
        (3, None, 3, None, *null_fields),
    ]


def test_latest_match_per_document():
    events = [
        make_review_event(
            1,
            make_match_attempt(7, "01-02", score=10),
            None,
            make_match_attempt(7, None),
            document_id=1,
            parsed_document=("a", "p"),
        ),
        make_review_event(
            2,
            make_match_attempt(None, "01-02", kind="Automatic", score=99),
            document_id=1,
            parsed_document=("b", "q"),
        ),
        make_review_event(3, parsed_document=("c", None)),
        make_review_event(4, None, parsed_document=("b", "z")),
    ]
    assert run("latest_match_per_document", review_events=events * 2) == [
        (None, None, None, None, "c", None),
        (1, parse_timestamp("01-02"), "Manual", 10, "a", "p"),
    ]


def test_auto_match_precision():
    def make_auto_attempt(product_id, score, matched_at="01-05"):
        return make_match_attempt(None, matched_at, product_id, "Automatic", score)

    events = [
        make_review_event(
            1,
            make_auto_attempt(4, 50, "01-01"),
            make_auto_attempt(5, 90),
            make_match_attempt(7, "01-02", 5),
        ),
        make_review_event(
            2,
            make_auto_attempt(5, 60),
            make_match_attempt(7, "01-06", 5),
            make_match_attempt(8, "01-07"),
        ),
        make_review_event(3, make_auto_attempt(5, 99), make_auto_attempt(5, 60)),
        make_review_event(
            4, make_auto_attempt(None, 90), make_match_attempt(7, "01-06")
        ),
    ]
    assert run("auto_match_precision", review_events=events * 2) == [
        (60, 1, 1, 0, 0.0, 0.5),
        (90, 1, 1, 1, 1.0, 1.0),
        (99, 1, 0, 0, None, None),
    ]


def test_monthly_productivity_history():
    events = [
        make_review_event(
            1, make_match_attempt(7, "01-31 23:59"), make_match_attempt(7, "02-01")
        )
    ]
    events += [
        make_review_event(
            None, make_match_attempt(7, "01-06"), make_match_attempt(8, None)
        )
    ]
    assert run(
        "monthly_productivity_history", Settings(daily_goal=1), review_events=events * 2
    ) == [
        (7, date(2024, 1, 1), 2, 1, 23, 8.7),
        (7, date(2024, 2, 1), 1, 1, 21, 4.76),
    ]


def test_goal_burn_up():
    events = [
        make_review_event(
            1,
            make_match_attempt(7, "01-31"),
            make_match_attempt(7, "02-02"),
            make_match_attempt(7, "02-03"),
        ),
        make_review_event(
            None, make_match_attempt(7, "02-03 23:59"), make_match_attempt(8, "02-04")
        ),
    ]
    assert run(
        "goal_burn_up",
        Settings(as_of=date(2024, 2, 3), daily_goal=1),
        review_events=events * 2,
    ) == [
        (7, date(2024, 2, 1), 0, 0, 1, 0.0),
        (7, date(2024, 2, 2), 1, 1, 2, 4.76),
        (7, date(2024, 2, 3), 1, 2, 2, 9.52),
    ]


def make_review_bucket_event(created_at, item_id=1, **columns):
    return make_review_event(
        item_id, created_at=parse_timestamp(created_at), bucket_name="Review", **columns
    )


def test_daily_review_intake():
    events = [
        make_review_bucket_event("01-05"),
        make_review_bucket_event("01-05"),
        make_review_bucket_event("01-05 23:59", None),
        make_review_bucket_event(None),
        make_review_event(2, created_at=parse_timestamp("01-07")),
    ]
    assert run("daily_review_intake", review_events=events) == [
        (date(2024, 1, 5), "Fri", 5, True, 3, 3, 1),
        (date(2024, 1, 6), "Sat", 6, False, 0, 0, 0),
        (date(2024, 1, 7), "Sun", 7, False, 1, 0, 0),
    ]


def test_customer_weekday_forecast():
    events = [make_review_bucket_event("01-01", customer_id=3)] * 2 + [
        make_review_bucket_event("01-16"),
        make_review_bucket_event("01-22", customer_id=4),
    ]
    settings = Settings(as_of=date(2024, 1, 22), horizon_days=2)
    assert run("customer_weekday_forecast", settings, review_events=events) == [
        (None, date(2024, 1, 22), 0.0, 0),
        (None, date(2024, 1, 23), 0.333333, 0),
        (3, date(2024, 1, 22), 0.666667, 1),
        (3, date(2024, 1, 23), 0.0, 0),
    ]


def test_staffing_plan():
    events = (
        [make_review_bucket_event("01-01")] * 8
        + [make_review_bucket_event("01-06")] * 2
        + [make_review_bucket_event(None)]
    )
    settings = Settings(as_of=date(2024, 1, 22), horizon_days=8, daily_goal=2)
    assert run("staffing_plan", settings, review_events=events) == [
        (date(2024, 1, 22), 4, 5, 0.4, 1),
        (date(2024, 1, 29), 3, 1, 1.5, 2),
    ]


def test_forecast_backtest():
    # Forecast origins are 22 and 23 January. Forecast vs. actual: Monday 2 vs. 1, Tuesday 0 vs. 0, Wednesday 0 vs. 3.
    events = (
        [make_review_bucket_event("01-01")] * 5
        + [
            make_review_bucket_event("01-09"),
            make_review_bucket_event("01-22"),
            make_review_bucket_event(None),
        ]
        + [make_review_bucket_event("01-24")] * 3
    )
    assert run("forecast_backtest", Settings(horizon_days=2), review_events=events) == [
        (0, 2, 0.5, 0.5, 1.0),
        (1, 2, -1.5, 1.5, 1.0),
    ]

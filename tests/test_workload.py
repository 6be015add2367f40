"""Tests for workload forecasts and the review backlog."""

from datetime import date

from tests.building import parse_timestamp, make_match_attempt, make_review_event, table
from tests.comparing import collect_tuples
from tillroll.plans.workload import backlog, forecast

THURSDAY = date(2024, 1, 25)


def queued(moment, item=1, *attempts, bucket="Review"):
    return make_review_event(
        item, *attempts, created_at=parse_timestamp(moment), bucket_name=bucket
    )


def test_forecast_repeats_historical_weekday_means():
    included_events = (
        [queued("01-08 10:00")] * 4
        + [queued("01-15"), queued("01-09")]
        + [queued("01-04")] * 3
    )
    excluded_events = [
        queued("01-03 23:59"),
        queued("01-25"),
        queued("01-10", bucket="Matched"),
        queued(None),
    ] * 9
    rows = collect_tuples(
        forecast.weekday_forecast(
            table("review_events", *included_events, *excluded_events), as_of=THURSDAY
        )
    )
    assert rows[0] == (THURSDAY, 1, "Thu", 4) and rows[-1] == (
        date(2024, 2, 23),
        0,
        "Fri",
        5,
    )
    assert [row[1] for row in rows] == ([1, 0, 0, 0, 2, 0, 0] * 5)[:30]


def test_forecast_rounds_half_up_and_zero_fills_missing_weekdays():
    events_df = table("review_events", queued("01-24"))
    for history_days in (14, 1):
        rows = collect_tuples(
            forecast.weekday_forecast(
                events_df, as_of=THURSDAY, history_days=history_days, horizon_days=7
            )
        )
        assert [row[1] for row in rows] == [0, 0, 0, 0, 0, 0, 1]


def test_projections_cover_full_horizon_with_empty_input():
    empty_df = table("review_events")
    assert forecast.weekday_forecast(empty_df).count() == 30
    assert [
        row[1:] for row in collect_tuples(backlog.backlog_projection(empty_df))
    ] == [(0, 0, 0)] * 30
    assert (
        backlog.review_backlog_daily(empty_df).isEmpty()
        and forecast.forecast_backtest(empty_df).isEmpty()
    )


def test_staffing_is_null_for_week_without_business_days():
    weekend_forecast_df = forecast.weekday_forecast(
        table("review_events"), as_of=date(2024, 1, 27), horizon_days=2
    )
    assert collect_tuples(forecast.staffing_plan(weekend_forecast_df)) == [
        (date(2024, 1, 22), 0, 0, None, None)
    ]


def test_weekly_seasonality_has_zero_trend():
    events_df = table("review_events", *map(queued, ("01-04", "01-11", "01-18")))
    rows = collect_tuples(
        forecast.trend_weekday_forecast(
            events_df, as_of=THURSDAY, history_days=21, horizon_days=2
        )
    )
    assert [row[2:] for row in rows] == [(0.0, 1.0), (0.0, 0.0)]


def test_backlog_tracks_age_and_ignores_reviews_before_item_is_queued():
    events_df = table(
        "review_events",
        queued(
            "01-02", 1, make_match_attempt(7, "01-01"), make_match_attempt(7, "01-04")
        ),
        queued("01-03", 2, make_match_attempt(7, "01-05")),
        queued("01-07", 3),
    )
    rows = [row[1:] for row in collect_tuples(backlog.review_backlog_daily(events_df))]
    assert rows == [
        (1, 0, 1, 0),
        (1, 0, 2, 1),
        (0, 1, 1, 1),
        (0, 1, 0, None),
        (0, 0, 0, None),
        (1, 0, 1, 0),
    ]


def test_projected_backlog_clamps_to_zero_then_accumulates():
    reviewed_events = [
        queued("01-01", item_id, make_match_attempt(7, "01-18"))
        for item_id in range(1, 6)
    ]
    events_df = table(
        "review_events", *reviewed_events, queued("01-19", 8), queued("01-19", 9)
    )
    rows = collect_tuples(
        backlog.backlog_projection(
            events_df, as_of=THURSDAY, history_days=7, horizon_days=3
        )
    )
    assert [row[1:] for row in rows] == [(0, 5, 0), (2, 0, 2), (0, 0, 2)]

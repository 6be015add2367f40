"""Tests for column expressions. The malformed values are synthetic test data."""

import math
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.building import parse_timestamp, make_df
from tests.comparing import collect_tuples
from tillroll.functions import dates, hashing, numbers, text
from tillroll.functions.dates import Period


def evaluate(function, values, data_type="string"):
    df = make_df(f"value {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("value", function("value"))))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.normalize_identifier,
            {" Ab-1 é": "ab1", "--": "", None: None, "\N{KELVIN SIGN}9": "k9"},
        ),
        (text.normalize_digits, {"0-44 4": "0444", "N/A": "", None: "", "٤2": "2"}),
        (text.is_blank, {None: True, "": True, "  ": True, "\t": False, "--": False}),
        (text.is_filled, {None: False, "": False, " ": True}),
        (text.fold_or_null, {" ÉA ": "éa", " ": None, None: None, "\tA": "\ta"}),
        (text.words, {"Oak, 2m OAK é": ["2m", "oak"], "--": [], None: []}),
        (
            numbers.parse_amount,
            {
                ".50": 0.5,
                " -1 ": -1,
                "+2.": 2,
                "1e3": None,
                "4,50": None,
                "1\n": None,
                ".": None,
            },
        ),
        (
            numbers.any_zero,
            {
                "0": True,
                "\t-.00 ": True,
                "0E-10": True,
                "0d": False,
                "$0": False,
                None: False,
            },
        ),
    ],
)
def test_text_functions(function, expected):
    assert evaluate(function, expected) == expected


def test_parse_amount_normalizes_negative_zero():
    assert math.copysign(1, evaluate(numbers.parse_amount, ["-0.0"])["-0.0"]) == 1


def test_any_zero_supports_numeric_columns():
    assert evaluate(numbers.any_zero, [0.0, 1e-30], "double") == {
        0.0: True,
        1e-30: False,
    }


def test_decode_enum_casts_unmapped_codes_to_string():
    decoded = evaluate(
        lambda code: text.decode_enum(code, {1: "Draft"}, "Unknown"),
        [1, 4, None],
        "int",
    )
    assert decoded == {1: "Draft", 4: "4", None: "Unknown"}


def test_deep_link_returns_null_for_null_id():
    assert evaluate(lambda value: text.deep_link("x/", value), [7, None], "int") == {
        7: "x/7",
        None: None,
    }


def test_percent_to_goal_rounds_half_up():
    df = make_df("actual long, goal long", [(201, 20000), (None, 5), (3, 0), (9, 4)])
    assert collect_tuples(df.select(numbers.percent_to_goal("actual", "goal"))) == [
        (1.01,),
        (0.0,),
        (None,),
        (225.0,),
    ]


def test_count_business_days_matches_brute_force():
    week = Period.starting(date(2024, 2, 19), 7)
    periods = [
        Period.starting(start_date, num_days)
        for start_date in week
        for num_days in range(1, 17)
    ]
    df = make_df(
        "first date, last date", [(period.first, period.last) for period in periods]
    )
    expected = [(sum(day.weekday() < 5 for day in period),) for period in periods]
    assert (
        collect_tuples(df.select(dates.count_business_days("first", "last")))
        == expected
    )


def test_timestamps_in_dst_gap_are_preserved():
    df = make_df(
        "start timestamp_ntz, end timestamp_ntz",
        [(parse_timestamp("03-10 01:45"), parse_timestamp("03-10 02:45:00.000001"))],
    )
    result_df = df.select(
        dates.slot_start("end", 30),
        dates.seconds_between("start", "end"),
        dates.week_start("end"),
    )
    assert collect_tuples(result_df) == [
        (parse_timestamp("03-10 02:30"), 3600.000001, date(2024, 3, 4))
    ]


def test_rejects_empty_period():
    with pytest.raises(ValueError):
        Period.before(date(2024, 1, 1), 0)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries():
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("-", "ab"),
        ("", "ab"),
    ]
    ids = collect_tuples(
        make_df("a string, b string", pairs).select(
            hashing.as_uuid(hashing.fingerprint("a", col("b")))
        )
    )
    assert len(set(ids)) == len(pairs)
    assert {uuid.UUID(value).version for (value,) in ids} == {5}

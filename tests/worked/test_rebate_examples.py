"""Tests for rebate jobs on synthetic claims with nulls, ties and duplicates."""

from datetime import date

from tests.building import parse_timestamp, make_match_attempt, make_review_event
from tests.worked.running import make_receipt_line, run
from tillroll.settings import Settings

JANUARY = date(2024, 1, 1)


def make_rebate(
    rebate_id, supplier_id, status_code, created=None, submitted=None, synced="03-01"
):
    return (
        rebate_id,
        supplier_id,
        status_code,
        None,
        *(day and parse_timestamp(day).date() for day in (created, submitted)),
        parse_timestamp(synced),
    )


CLAIM_TABLES = {
    "rebates": [
        (1, 1, 2),
        make_rebate(1, 1, 10),
        make_rebate(2, 1, 2),
        make_rebate(3, None, None),
        make_rebate(4, 2, 3),
    ],
    "rebate_line_links": [
        (1, 10),
        (1, 10),
        (2, 11),
        (3, 12),
        (3, 14),
        (4, 14),
        (99, 13),
        (2, None),
    ],
    "supplier_line_items": [
        (10, "c", None, 1, parse_timestamp("01-01")),
        (10, " A ", None, 1, parse_timestamp("01-02")),
        (11, "a"),
        (12, None),
        (12, "b"),
        (13, "c"),
        (14, "gone"),
    ],
    "receipt_lines": [
        *[
            make_receipt_line(
                "a",
                "p",
                ("2", " 1.5 "),
                uploaded_at=parse_timestamp("01-07 23:59"),
                customer_id=5,
            )
        ]
        * 2,
        make_receipt_line(
            "A", "p", ("1", "$4"), uploaded_at=parse_timestamp("01-08"), customer_id=5
        ),
        make_receipt_line("b", "q", ("-1", "3"), uploaded_at=parse_timestamp("01-01")),
        make_receipt_line("c", "p", ("1", "2"), uploaded_at=parse_timestamp("01-03")),
        make_receipt_line(" C", "p", ("n/a", " .00")),
        make_receipt_line("d"),
        make_receipt_line(" ", "p"),
    ],
    "rebate_products": [
        (1, "p", [(1, "Active"), (1, "Active")]),
        (2, "q", [(2, "active"), None]),
    ],
}


def test_missing_rebates():
    assert run("missing_rebates", **CLAIM_TABLES) == [
        ("c", "p", parse_timestamp("01-03"), True)
    ]


def test_receipt_to_rebate_funnel():
    assert run("receipt_to_rebate_funnel", **CLAIM_TABLES) == [
        (None, 1, 0, 0, 0, 0),
        (JANUARY, 3, 3, 2, 1, 1),
    ]


def test_supplier_purchase_report():
    assert run(
        "supplier_purchase_report",
        **CLAIM_TABLES,
        product_catalog=[("p", None, None, None, "Pine")],
    ) == [
        (None, "q", None, 1, 0, 0, 0.0),
        (1, "p", "Pine", 2, 1, 1, 3.0),
    ]


def test_duplicate_rebate_claims():
    assert run("duplicate_rebate_claims", **CLAIM_TABLES) == [
        ("a", 2, 2, 1, 2),
        ("gone", 2, 1, 3, 4),
    ]


def test_unsupported_rebate_claims():
    assert run("unsupported_rebate_claims", **CLAIM_TABLES) == [
        (3, None, "Unknown", 12, "b", "not_eligible"),
        (3, None, "Unknown", 14, "gone", "no_receipt"),
    ]


def test_reference_integrity_audit():
    events = [
        make_review_event(
            1,
            make_match_attempt(7, None),
            make_match_attempt(8, None),
            None,
            parsed_document=("B", None),
        )
    ] * 2
    reference_tables = {
        "user_accounts": [(7,)],
        "product_catalog": [("p",)],
        "rebate_suppliers": [(1, "One")],
    }
    assert run(
        "reference_integrity_audit",
        **CLAIM_TABLES,
        **reference_tables,
        review_events=events,
    ) == [
        ("attempt_reviewer", 6, 2, 2, 1),
        ("event_line", 2, 0, 2, 1),
        ("line_product", 8, 1, 1, 1),
        ("link_line", 8, 1, 0, 0),
        ("link_rebate", 8, 0, 1, 1),
        ("rebate_product", 2, 0, 1, 1),
        ("rebate_supplier", 5, 1, 1, 1),
    ]


SUBMITTED_REBATE_TABLES = {
    "rebates": [
        make_rebate(1, 1, 1, "01-01", "01-01"),
        *[make_rebate(1, 1, 2, "01-01", "01-01")] * 2,
        make_rebate(2, 1, 2, "01-05", "01-02"),
        make_rebate(3, 1, 10, "01-01", "01-31"),
        make_rebate(4, None, None, "01-01"),
    ],
    "rebate_suppliers": [(1, "One")],
}


def test_open_rebate_aging():
    rows = run(
        "open_rebate_aging", Settings(as_of=date(2024, 3, 2)), **SUBMITTED_REBATE_TABLES
    )
    assert rows == [(1, "One", "Pending", 2, 0, 1, 1, 0, 61)]


def test_rebate_submission_lag():
    assert run("rebate_submission_lag", **SUBMITTED_REBATE_TABLES) == [
        (None, JANUARY, None, 1, 0, 0, None, None, None),
        (1, JANUARY, "One", 3, 3, 1, 9.0, 0, 30),
    ]


def test_supplier_status_rollup():
    assert run("supplier_status_rollup", **SUBMITTED_REBATE_TABLES) == [
        ("all", None, None, None, None, 4, 1.0),
        ("month", None, None, None, None, 1, 0.25),
        ("month", JANUARY, None, None, None, 3, 0.75),
        ("status", None, None, "Unknown", None, 1, 1.0),
        ("status", JANUARY, 1, "Paid", "One", 1, 0.333333),
        ("status", JANUARY, 1, "Pending", "One", 2, 0.666667),
        ("supplier", None, None, None, None, 1, 1.0),
        ("supplier", JANUARY, 1, None, "One", 3, 1.0),
    ]


STATUS_HISTORY_TABLES = {
    "rebate_status_history": [
        (9, 1, 1, parse_timestamp("01-01")),
        (2, 1, 1, parse_timestamp("01-02")),
        *[(3, 1, 2, parse_timestamp("01-02 12:00"))] * 2,
        (4, 1, 1, parse_timestamp("01-02 12:00")),
        (5, 1, 6, parse_timestamp("01-03")),
        (6, 1, 10, None),
        (7, 2, None, parse_timestamp("01-04")),
        (8, None, 6, parse_timestamp("01-01")),
    ],
    "rebates": [make_rebate(1, 2, 6, synced=None), make_rebate(1, 1, 6)],
}


def test_rebate_status_durations():
    assert run(
        "rebate_status_durations",
        **STATUS_HISTORY_TABLES,
        rebate_suppliers=[(1, "One")],
    ) == [
        (None, "Unknown", None, 1, 0, 1, None, None, None),
        (1, "Draft", "One", 1, 2, 0, 1.0, 0.5, 1.5),
        (1, "Pending", "One", 1, 1, 0, 0.0, 0.0, 0.0),
        (1, "Supplier Approved", "One", 1, 0, 1, None, None, None),
    ]


def test_rebate_pipeline_daily():
    settings = Settings(pipeline_first=date(2024, 1, 2), pipeline_last=date(2024, 1, 4))
    assert run("rebate_pipeline_daily", settings, **STATUS_HISTORY_TABLES) == [
        (date(2024, 1, 2), 1, "Draft", 1, 0, 0),
        (date(2024, 1, 3), 1, "Draft", 0, 0, 1),
        (date(2024, 1, 3), 1, "Supplier Approved", 1, 1, 0),
        (date(2024, 1, 4), None, "Unknown", 1, 1, 0),
        (date(2024, 1, 4), 1, "Supplier Approved", 1, 0, 0),
    ]


def test_claims_changed_after_approval():
    versions_by_line_id = {
        10: [("a", "01-03"), ("b", "01-03 00:01")],
        11: [("a", "01-01"), ("b", "01-04"), (" A", "01-05")],
        12: [("a", None), ("b", "01-04")],
        13: [("a", "01-02"), ("z", "01-02"), (" ", "01-04")],
    }
    lines = [
        (line_id, guid, None, 1, parse_timestamp(synced_at))
        for line_id, versions in versions_by_line_id.items()
        for guid, synced_at in versions
    ]
    links = [(1, line_id) for line_id in [*versions_by_line_id, 10, 99, None]] + [
        (2, 10)
    ]
    assert run(
        "claims_changed_after_approval",
        **STATUS_HISTORY_TABLES,
        rebate_line_links=links,
        supplier_line_items=lines * 2,
    ) == [
        (
            1,
            10,
            parse_timestamp("01-03"),
            "a",
            "b",
            parse_timestamp("01-03 00:01"),
            "replaced",
        ),
        (1, 12, parse_timestamp("01-03"), None, "b", parse_timestamp("01-04"), "added"),
        (
            1,
            13,
            parse_timestamp("01-03"),
            "z",
            None,
            parse_timestamp("01-04"),
            "removed",
        ),
    ]


def test_receipt_line_timeline():
    rows = run(
        "receipt_line_timeline",
        receipt_lines=[
            make_receipt_line(
                "A",
                uploaded_at=parse_timestamp("01-01"),
                customer_id=5,
                source_system="app",
            )
        ]
        * 2,
        review_events=[
            make_review_event(
                1,
                make_match_attempt(7, None, 4),
                None,
                created_at=parse_timestamp("01-01"),
                parsed_document=(" a", None),
            ),
            make_review_event(2, parsed_document=("unknown", None)),
        ],
        supplier_line_items=[
            (10, "a", None, 1, parse_timestamp("01-02")),
            (11, "a"),
            (11, "b", None, 1, parse_timestamp("01-02")),
        ],
        rebate_line_links=[(2, 10), (2, 10), (1, 11)],
        **STATUS_HISTORY_TABLES,
    )
    assert rows == [
        ("a", 1, "uploaded", parse_timestamp("01-01"), 5, "app", None),
        ("a", 2, "queued", parse_timestamp("01-01"), 1, None, None),
        ("a", 3, "claimed", parse_timestamp("01-02"), 10, None, None),
        ("a", 4, "status", parse_timestamp("01-04"), 2, "Unknown", None),
        ("a", 5, "attempt", None, 7, "Manual", 4),
    ]

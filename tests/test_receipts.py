"""Tests for OCR gap detection and repair hints. The misread amounts are synthetic."""

from tests.building import make_match_attempt, make_review_event, table
from tests.comparing import collect_sorted
from tillroll.plans.receipts import ocr

HIGH_CONFIDENCE_ATTEMPT = make_match_attempt(None, "01-02", kind="Automatic", score=100)


def test_ocr_gaps_require_high_confidence_latest_match_active_term_and_zero_amount():
    cases = {
        "plain": (
            "active",
            "0",
            "5",
            [HIGH_CONFIDENCE_ATTEMPT, make_match_attempt(7, "01-01")],
        ),
        "two terms": ("twice", None, "0.00", [HIGH_CONFIDENCE_ATTEMPT]),
        "unreadable": ("active", "n/a", None, [HIGH_CONFIDENCE_ATTEMPT]),
        "overridden": (
            "active",
            "0",
            "5",
            [HIGH_CONFIDENCE_ATTEMPT, make_match_attempt(7, "01-03")],
        ),
        "unsure": (
            "active",
            "0",
            "5",
            [make_match_attempt(None, "01-02", kind="Automatic", score=99)],
        ),
        "untried": ("active", "0", "5", []),
        "expired": ("expired", "0", "5", [HIGH_CONFIDENCE_ATTEMPT]),
    }
    events = [
        make_review_event(
            item_id, *attempts, document_id=item_id, parsed_document=(guid, product)
        )
        for item_id, (guid, (product, _, _, attempts)) in enumerate(cases.items())
    ]
    lines = [
        {"line_item_guid": guid, "quantity": case[1], "unit_cost": case[2]}
        for guid, case in cases.items()
    ]
    rebate_products = [
        (1, "active", [(1, "Active")]),
        (2, "twice", [(1, "Active")] * 2),
        (3, "expired", [(1, "Expired")]),
    ]
    gaps_df = ocr.ocr_gaps(
        table("review_events", *events),
        table("receipt_lines", *lines),
        table("product_catalog", {"product_uuid": "active", "upc": "123"}),
        table("rebate_products", *rebate_products),
        line_item_url_base="tool/",
    )
    assert collect_sorted(gaps_df.select("line_item_url", "upc")) == [
        ("tool/plain", "123"),
        *[("tool/two terms", None)] * 2,
    ]


def test_repair_hints_prefer_same_store_and_fall_back_to_product_level():
    columns = (
        "line_item_guid",
        "global_product_catalog_id",
        "ocr_vendor_name",
        "unit_cost",
    )
    priced_rows = [
        ("e1", "p", "Yard", "2"),
        ("e1", "p", "Yard", "2"),
        ("e2", "p", " YARD", "5"),
        ("e3", "p", None, "90"),
    ]
    gap_rows = [
        ("a", "p", "yard", "0"),
        ("b", "p", "Shed", ".0"),
        ("c", "p", " ", "0"),
        ("d", "q", "Yard", "0"),
    ]
    hints_df = ocr.ocr_gap_repair_hints(
        table(
            "receipt_lines",
            *(dict(zip(columns, row)) for row in priced_rows + gap_rows)
        )
    )
    expected = [
        ("store", 2, 3.5),
        ("product", 3, 5.0),
        ("product", 3, 5.0),
        ("none", 0, None),
    ]
    assert [row[3:] for row in collect_sorted(hints_df)] == expected

"""Tests for receipt jobs on rows with nulls, ties and duplicates. OCR errors in names and amounts are synthetic."""

from tests.worked.running import make_receipt_line, run
from tillroll.settings import Settings


def test_validate_receipt_amounts():
    amounts = [
        (".00", "$4"),
        ("2 ea", None),
        (" -1 ", " "),
        ("-1", "+2."),
        ("-1", "+2."),
    ]
    assert run(
        "validate_receipt_amounts",
        receipt_lines=[make_receipt_line("g", None, pair) for pair in amounts],
    ) == [
        ("g", None, None, "unreadable"),
        ("g", -1.0, None, "missing"),
        ("g", 0.0, None, "zero"),
        *[("g", -1.0, 2.0, "ok")] * 2,
    ]


def test_ocr_gap_rates():
    zero_amounts_line = make_receipt_line(
        "a",
        None,
        ("0", "0"),
        ocr_vendor_name="Yard",
        product_match_confidence_score=100,
    )
    lines = [
        zero_amounts_line,
        zero_amounts_line,
        make_receipt_line("b", None, ("1", "n/a"), ocr_vendor_name=" YARD"),
        make_receipt_line("c", ocr_vendor_name=" "),
    ]
    assert run("ocr_gap_rates", receipt_lines=lines) == [
        (None, None, 1, 0, 0, 0, 0, 0.0),
        ("yard", None, 2, 1, 1, 1, 1, 0.5),
    ]


def test_store_name_spellings():
    spelling_counts = {
        "Tool Box 12": 95,
        "t00lbox 12": 5,
        "tool bx 12": 10,
        "tol bx 12": 1,
        "tool box 13": 1,
        "tool boy 12": 11,
    }
    lines = [
        make_receipt_line(f"g{i}", ocr_vendor_name=name)
        for name, count in spelling_counts.items()
        for i in range(count)
    ]
    assert run(
        "store_name_spellings",
        receipt_lines=[*lines, *lines[:3], make_receipt_line("x", ocr_vendor_name=" ")],
    ) == [
        ("t00lbox 12", "tool box 12", 5, 111),
        ("tol bx 12", "tool box 12", 1, 111),
        ("tool box 12", "tool box 12", 95, 111),
        ("tool box 13", "tool box 13", 1, 1),
        ("tool boy 12", "tool boy 12", 11, 11),
        ("tool bx 12", "tool box 12", 10, 111),
    ]


def test_gap_rates_and_repair_hints_can_merge_store_spellings():
    lines = [
        make_receipt_line(guid, "p", ("1", cost), ocr_vendor_name="Depot")
        for guid, cost in (("a", "2"), ("b", "4"))
    ]
    lines += [
        make_receipt_line("c", "p", ("1", "0"), ocr_vendor_name="Dep0t"),
        make_receipt_line("d", "p", ("1", "50")),
    ]
    merge_settings = Settings(merge_store_spellings=True)
    assert run("ocr_gap_repair_hints", receipt_lines=lines) == [
        ("c", "p", "dep0t", "product", 3, 4.0)
    ]
    assert run("ocr_gap_repair_hints", merge_settings, receipt_lines=lines) == [
        ("c", "p", "depot", "store", 2, 3.0)
    ]
    rates = run("ocr_gap_rates", merge_settings, receipt_lines=lines)
    assert [row[:3] for row in rates] == [(None, None, 1), ("depot", None, 3)]


def test_unit_cost_outliers():
    costs = [
        ("a", "p", "2"),
        ("b", "p", "2"),
        ("c", "p", "40"),
        ("d", "p", "0"),
        ("e", "q", "1"),
        ("f", "q", "900"),
    ]
    lines = [
        make_receipt_line(guid, product_id, ("1", cost))
        for guid, product_id, cost in [*costs, ("g", None, "999")]
    ]
    assert run("unit_cost_outliers", receipt_lines=lines + lines[2:3] * 3) == [
        ("c", "p", 40.0, 3, 2.0)
    ]


def test_unmatched_line_recovery():
    lines = [
        make_receipt_line("a", sku="AB-1"),
        make_receipt_line("a", sku="ab1"),
        make_receipt_line("b", sku="4 4"),
        make_receipt_line("c", sku="044"),
    ]
    lines += [make_receipt_line("d", "p1", sku="ab1"), make_receipt_line("e", sku="--")]
    catalog_rows = [("p1", "ab1", "AB 1", "--", None, "44"), ("p2", None, "44")]
    rows = run(
        "unmatched_line_recovery", receipt_lines=lines, product_catalog=catalog_rows
    )
    assert rows == [("a", "ab1", 1, "p1"), ("b", "44", 2, None)]


def test_brand_onboarding_priority():
    vendor_products = [
        ("A", "s1", "1"),
        ("a", "S-2", "2"),
        ("B", "s2", "3"),
        ("C", "s2", "4"),
    ]
    vendor_products += [("D", "s1", "9"), (None, "s1", "5")]
    lines = [make_receipt_line("a", sku="s1", customer_id=5)] * 2 + [
        make_receipt_line("b", sku="s2"),
        make_receipt_line("c", "p", sku="s2"),
    ]
    rows = run(
        "brand_onboarding_priority",
        vendor_products=[
            (1, None, brand, None, sku, upc) for brand, sku, upc in vendor_products * 2
        ],
        receipt_lines=lines,
        product_catalog=[{"product_uuid": "p", "upc": "9"}],
    )
    assert rows == [("a", 2, 1, 2, 1), ("b", 1, 0, 1, 2), ("c", 1, 0, 1, 2)]


def test_approx_frequent_unmatched():
    titles = ["Nails"] * 397 + ["glue", " GLUE", "rare", " ", None]
    lines = [make_receipt_line("g", line_item_title=title) for title in titles] + [
        make_receipt_line("g", "p", line_item_title="rare")
    ]
    assert run("approx_frequent_unmatched", receipt_lines=lines) == [
        ("glue", 2, 400),
        ("nails", 397, 400),
    ]


def test_approx_title_matches():
    lines = [
        make_receipt_line("g", line_item_title=title)
        for title in ("SHELF, red oak oak", "SHELF, red oak oak", "--", None)
    ]
    product_names = {
        "p1": "Red Oak Shelf",
        "p2": "red oak shelf 2m",
        "p3": "red oak",
        "p4": "--",
    }
    catalog_rows = [
        (product_id, None, None, None, name)
        for product_id, name in product_names.items()
    ]
    rows = run(
        "approx_title_matches", receipt_lines=lines, product_catalog=catalog_rows
    )
    assert rows == [
        ("SHELF, red oak oak", "p1", 1.0),
        ("SHELF, red oak oak", "p2", 0.75),
    ]

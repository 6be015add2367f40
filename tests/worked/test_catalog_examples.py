"""Tests for feed and catalog reports on synthetic products with nulls, ties and duplicates."""

from tests.worked.running import run

CATALOG_ROWS = [
    ("p1", "AB-12", "ab 12", None, None, "4-44"),
    ("p2", None, "ab13", "Ab12", None, "444"),
    ("p3", "--", ""),
]
VENDOR_ROWS = [
    *[(1, "1", "ACME", "t", "s", "444", "d", "u", "[]")] * 2,
    (2, "2", "Acme", " ", " ", "0444", "", None, None),
    (3, "01", None, None, "s", "N/A", None, None, None),
    (4, "3", None, None, None, None, None, None, None),
]


def test_validate_scraped_products():
    scraped_rows = [(1, None, "--", None, "u", None, "S-1", "0-1")] * 2
    scraped_rows += [(2, None, " ", None, "u"), (3, None, "M", None, "v"), ()]
    status_rows = [
        ("u", "Failed"),
        ("u", "Success"),
        ("u", "Success"),
        ("v", "success"),
    ]
    assert run(
        "validate_scraped_products",
        scraped_products=scraped_rows,
        scrape_status=status_rows,
    ) == [
        (None, None, "no_status", None, None, ""),
        *[(1, "u", "ok", "", "s1", "01")] * 2,
        (2, "u", "no_model", "", None, ""),
        (3, "v", "not_successful", "m", None, ""),
    ]


def test_dedupe_vendor_feed():
    vendor_rows = [
        *[(5, None, "Acme", "a", "s1", "11", "long text")] * 2,
        (5, None, "Acme", "b", "s9", "1-1", "long text"),
        (1, None, "ACME", "c", "S 9", "22", "short"),
        (2, None, None, None, "s1", "N/A"),
        (3, None, None, None, None, "N/A"),
    ]
    assert run("dedupe_vendor_feed", vendor_products=vendor_rows) == [
        (2, None, "N/A", "s1", None, 0),
        (3, None, "N/A", None, None, 0),
        (5, "acme", "11", "s1", "a", 2),
    ]


def test_new_vendor_products():
    assert run(
        "new_vendor_products",
        vendor_products=VENDOR_ROWS + VENDOR_ROWS[-1:],
        product_catalog=CATALOG_ROWS,
    ) == [
        (2, "Acme", " ", "0444", "0444"),
        (3, None, None, "N/A", ""),
        *[(4, None, None, None, "")] * 2,
    ]


def test_brand_feed_quality():
    assert run(
        "brand_feed_quality", vendor_products=VENDOR_ROWS, product_catalog=CATALOG_ROWS
    ) == [
        (None, 2, 1, 0, 0.0, 0, 0),
        ("acme", 2, 1, 1, 2.5, 2, 1),
    ]


def test_scrape_vendor_reconciliation():
    scraped_rows = [
        (1, "acme"),
        (1, "acme"),
        (1, "other"),
        (2, " acme"),
        (3, None),
        (4, "acme"),
        (None, "acme"),
    ]
    assert run(
        "scrape_vendor_reconciliation",
        scraped_products=scraped_rows,
        vendor_products=VENDOR_ROWS,
    ) == [
        ("01", 0, 1, "vendor_only"),
        ("1", 2, 1, "agreed"),
        ("2", 1, 1, "brand_spacing"),
        ("3", 1, 1, "brand_conflict"),
        ("4", 1, 0, "scrape_only"),
    ]


def test_catalog_duplicate_identifiers():
    rows = run(
        "catalog_duplicate_identifiers",
        product_catalog=[*CATALOG_ROWS, ("p4", "--", None, None, None, "0444")],
    )
    assert rows == [("model", "ab12", 2, "p1", "p2"), ("upc", "444", 2, "p1", "p2")]


def test_model_collision_report():
    scraped_rows = [
        (1, None, "ab12"),
        (1, None, "AB 12"),
        (None, None, "zz"),
        (2, None, "--"),
    ]
    assert run(
        "model_collision_report",
        scraped_products=scraped_rows,
        product_catalog=CATALOG_ROWS,
    ) == [
        (None, "zz", False, False, False, 0, None),
        (1, "ab12", True, True, True, 2, "p1"),
    ]


def test_near_model_collisions():
    scraped_rows = [
        (1, None, model)
        for model in ("AB-1", "ab1", "xb13", "ab123", "ab12", "ba12", "--", None)
    ]
    assert run(
        "near_model_collisions",
        scraped_products=scraped_rows,
        product_catalog=CATALOG_ROWS,
    ) == [
        ("ab1", 2, "ab12", 2),
        ("ab123", 2, "ab12", 2),
        ("xb13", 1, "ab13", 1),
    ]


def test_catalog_candidate_outcomes_and_promotion():
    candidates = [
        ("M1", "11"),
        ("M2", "1-1"),
        ("m-2", "22"),
        ("--", "444"),
        ("AB13", "N/A"),
    ]
    input_tables = {
        "scraped_products": [
            (i, "Acme", model, None, "u") for i, (model, _) in enumerate(candidates)
        ]
        * 2,
        "scrape_status": [("u", "Success")],
        "vendor_products": [
            (i, str(i), "ACME", None, "s", upc) for i, (_, upc) in enumerate(candidates)
        ]
        * 2,
    }
    assert run(
        "catalog_candidate_outcomes", **input_tables, product_catalog=CATALOG_ROWS
    ) == [
        ("acme", 0, 0, "M1", "11", 0, 1, 1, 1, 1, "new"),
        ("acme", 1, 1, "M2", "1-1", 0, 2, 1, 1, 1, "duplicate"),
        ("acme", 2, 2, "m-2", "22", 0, 1, 2, 1, 1, "duplicate"),
        ("acme", 3, 3, "--", "444", 0, 1, 1, 1, 1, "upc_in_catalog"),
        ("acme", 4, 4, "AB13", "N/A", 0, 1, 1, 1, 1, "flagged"),
    ]
    promoted_by_id = {
        row[1]: row[-1] for row in run("dedupe_with_promotion", **input_tables)
    }
    assert promoted_by_id == {0: False, 2: True, 3: False, 4: False}

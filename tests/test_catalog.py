"""Tests for building, exporting, merging and clustering the product catalog."""

import csv
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, split

from tests.brute_force import find_connected_components, dedupe_greedily
from tests.building import table
from tests.comparing import collect_tuples, run_duckdb_query, collect_sorted
from tillroll.plans.catalog import jobs, resolution, upload
from tillroll.plans.catalog.candidates import build_catalog, dedupe_with_promotion
from tillroll.plans.catalog.resolution import resolve_products
from tillroll.settings import EXAMPLE


def make_feed_tables(pages, offers):
    """Build scrape, status and vendor tables from partial rows, defaulting to successful scrapes and a store SKU."""
    return (
        table(
            "scraped_products",
            *({"brand": "Acme", "product_url": "u", **page} for page in pages),
        ),
        table("scrape_status", ("u", "Success"), ("u", "Success")),
        table(
            "vendor_products",
            *({"brand_name": "ACME", "store_sku": "s", **offer} for offer in offers),
        ),
    )


@pytest.fixture
def inputs():
    """Return feed tables built from (score, UPC, model) candidates and a catalog with UPC 333, UPC 444 and SKU m7."""
    candidates = [
        (3, "111", "M1"),
        (2, "1-11", "M2"),
        (1, "222", "m-2"),
        (3, "N/A", "M4"),
        (3, "N/A", "M5"),
        (3, "333", "M6"),
        (2, "555", "M6"),
        (3, "0444", "M-7"),
    ]
    pages = [
        {"product_id": i, "model": model} for i, (_, _, model) in enumerate(candidates)
    ]
    offers = [
        {"vendor_product_id": i, "external_product_id": str(i), "upc": upc}
        | dict.fromkeys(["title", "product_url", "image_urls"][:score], "x")
        for i, (score, upc, _) in enumerate(candidates)
    ]
    catalog_rows = [
        {"product_uuid": "a", "upc": "3-33"},
        {"product_uuid": "b", "upc": "444", "manufacturer_sku": "m 7"},
    ]
    return *make_feed_tables(pages * 2, offers * 2), table(
        "product_catalog", *catalog_rows
    )


@pytest.mark.parametrize("id_mode", ["stable", "random"])
def test_build_keeps_only_new_candidates_ranked_first_on_every_key(inputs, id_mode):
    rows = build_catalog(*inputs, brand="aCME", id_mode=id_mode).collect()
    actual = [
        (
            row.manufacturer_model_number,
            row.upc,
            row.model_matches_identifier_in_catalog,
        )
        for row in rows
    ]
    assert actual == [
        ("M-7", "0444", True),
        ("M1", "111", False),
        ("M4", "N/A", False),
        ("M5", "N/A", False),
    ]
    assert len({row.uuid for row in rows}) == 4


def test_build_accepts_image_urls_as_array(inputs):
    scrape_df, status_df, vendor_df, catalog_df = inputs
    result_df = build_catalog(
        scrape_df,
        status_df,
        vendor_df.withColumn("image_urls", split("image_urls", ",")),
        catalog_df,
    )
    assert collect_tuples(result_df.select("image_urls")) == [("[x]",)] * 4


def test_skewed_listing_is_deduplicated_without_cartesian_product():
    pages = [{"product_id": 1, "model": f"M{i}"} for i in range(20_000)]
    pages += [{"product_id": 1, "model": "~~"}, {"product_id": 1, "model": "~~~"}]
    offers = [
        {"vendor_product_id": i, "external_product_id": "1", "upc": f"{i}"}
        for i in range(20_000)
    ]
    offers += [{"vendor_product_id": 99_999, "external_product_id": "1", "upc": "N/A"}]
    result_df = build_catalog(
        *make_feed_tables(pages, offers), table("product_catalog")
    )
    assert collect_tuples(result_df.select("manufacturer_sku", "upc")) == [
        ("M0", "0"),
        ("~~", "N/A"),
        ("~~~", "N/A"),
    ]


def test_promotion_matches_rows_one_to_one_in_skewed_listing():
    pages = [{"product_id": 1, "model": f"M{i:05d}"} for i in range(20_000)]
    offers = [
        {"vendor_product_id": i, "external_product_id": "1", "upc": f"{i}"}
        for i in range(20_000)
    ]
    actual = collect_sorted(
        dedupe_with_promotion(*make_feed_tables(pages, offers)).select(
            "vendor_product_id", "model", "promoted"
        )
    )
    assert actual == [(i, f"M{i:05d}", i > 0) for i in range(20_000)]


def test_skewed_listings_with_ties_match_all_pairs_ranking(many_tasks):
    rng = random.Random(3)
    codes = [*map(str, range(40)), "--", "~"]
    pages = {
        (rng.randrange(4), rng.choice(codes), rng.choice(["", "a", "b", "ab"]))
        for _ in range(70)
    }
    offers = {
        tuple(map(rng.choice, (range(3), "0123", ["", "t"], codes))) for _ in range(70)
    }
    tables = make_feed_tables(
        [dict(zip(("product_id", "model", "description"), page)) for page in pages] * 2,
        [
            dict(
                zip(("vendor_product_id", "external_product_id", "title", "upc"), offer)
            )
            for offer in offers
        ]
        * 2,
    )
    pairs = [
        (page, offer) for page in pages for offer in offers if str(page[0]) == offer[1]
    ]
    pairs.sort(
        key=lambda pair: (
            -bool(pair[0][2]) - bool(pair[1][2]),
            -len(pair[0][2]),
            pair[1][0],
            pair,
        )
    )
    expected = dedupe_greedily(
        (
            (page[1], offer[3]),
            {key for key in enumerate([page[1], offer[3]]) if key[1].isdigit()},
        )
        for page, offer in pairs
    )
    deduped_df = dedupe_with_promotion(*tables).select("model", "upc", "promoted")
    assert collect_sorted(deduped_df) == sorted(
        (*row, is_promoted) for row, is_promoted in expected
    )
    catalog_df = build_catalog(*tables, table("product_catalog")).select(
        "manufacturer_sku", "upc"
    )
    assert collect_sorted(catalog_df) == sorted(
        row for row, is_promoted in expected if not is_promoted
    )


def test_upload_writes_one_sorted_file_per_brand_and_overwrites_on_rerun(
    spark, inputs, tmp_path
):
    catalog_df = build_catalog(*inputs)
    brands = ["a/b", "a b", "A B", "é", "è", "", ".."]
    upload.write_upload(
        catalog_df.withColumn("brand", explode(lit(brands))), str(tmp_path)
    )
    files = list(Path(upload.upload_folder(spark, str(tmp_path))).glob("*/*.csv"))
    assert len(files) == len({file.parent for file in files}) == 6
    for file in files:
        with file.open(encoding="utf-8", newline="") as stream:
            rows = list(csv.DictReader(stream))
        assert list(rows[0]) == list(upload.UPLOAD_COLUMNS)
        assert rows == sorted(
            rows, key=lambda row: (row["brand"], row["manufacturer_model_number"])
        )
    assert upload.read_upload(spark, str(tmp_path)).count() == 28

    upload.write_upload(catalog_df, str(tmp_path), split_large_brands=True)
    assert collect_sorted(upload.read_upload(spark, str(tmp_path))) == collect_sorted(
        catalog_df
    )


def test_upload_merge_is_idempotent(spark, inputs, tmp_path):
    for name, df in zip(
        ["scraped_products", "scrape_status", "vendor_products", "product_catalog"],
        inputs,
    ):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    settings = replace(EXAMPLE, brand="Acme", output_dir=f"{tmp_path}/out")
    merged_df = jobs.merge_catalog_upload(spark, str(tmp_path), settings)
    assert merged_df.where("is_new AND upc = 'N/A'").count() == 2
    assert collect_sorted(
        jobs.merge_catalog_upload(spark, str(tmp_path), settings)
    ) == collect_sorted(merged_df)


def test_promotion_matches_greedy_deduplication_in_rank_order(spark, data_dir):
    query = """
        SELECT page.brand_key, page.product_id, offer.vendor_product_id, page.model, offer.upc,
            [offer.upc_key, page.model_key, page.sku_key, page.gtin_key]
        FROM {{ranked_candidates}} ORDER BY place"""
    candidates = [
        (tuple(row), {(row[0], kind, key) for kind, key in enumerate(keys) if key})
        for *row, keys in collect_tuples(run_duckdb_query(data_dir, query))
    ]
    expected = [(*row, is_promoted) for row, is_promoted in dedupe_greedily(candidates)]
    assert Counter(
        collect_tuples(jobs.dedupe_with_promotion(spark, data_dir))
    ) == Counter(expected)


def test_listing_clusters_match_connected_components(spark, data_dir):
    query = """
        SELECT page.brand_key, product_id, [model_key, page.sku_key, gtin_key, upc_key]
        FROM {{keyed_scrape}} page LEFT JOIN {{keyed_vendor_feed}} offer
            ON offer.brand_key = page.brand_key AND external_product_id = product_id::VARCHAR
        WHERE page.brand_key IS NOT NULL AND product_id IS NOT NULL"""
    rows = collect_tuples(run_duckdb_query(data_dir, query))
    listing_keys = [
        (row[:2], (row[0], kind, key))
        for row in rows
        for kind, key in enumerate(row[2])
        if key
    ]
    components = find_connected_components([row[:2] for row in rows], listing_keys)
    expected = sorted(
        (*listing, min(component)[1], len(component))
        for component in components
        for listing in component
    )
    assert collect_sorted(jobs.product_identity_clusters(spark, data_dir)) == expected


def test_consolidation_maps_each_cluster_to_most_complete_product(spark, data_dir):
    products = collect_tuples(run_duckdb_query(data_dir, "FROM product_catalog"))
    missing_counts = {row[0]: sum(not value for value in row) for row in products}
    product_keys = collect_tuples(
        run_duckdb_query(
            data_dir,
            "SELECT product_uuid, kind || ':' || key FROM {{catalog_identifiers}}",
        )
    )
    line_count_query = "SELECT global_product_catalog_id, count(DISTINCT line_item_guid) FROM receipt_lines GROUP BY 1"
    line_counts = dict(collect_tuples(run_duckdb_query(data_dir, line_count_query)))
    expected = []
    for component in find_connected_components(missing_counts, product_keys):
        survivor = min(component, key=lambda uuid: (missing_counts[uuid], uuid))
        expected += [
            (
                uuid,
                survivor,
                len(component),
                0 if uuid == survivor else line_counts.get(uuid, 0),
            )
            for uuid in component
        ]
    assert collect_sorted(jobs.consolidate_catalog(spark, data_dir)) == sorted(expected)


def test_resolution_requires_two_matching_attributes():
    # Synthetic products with intentional typos and reused identifiers.
    scrape_df = table(
        "scraped_products",
        (
            1,
            "Acme",
            "AB-1234",
            "Acme Red Oak Shelf",
            None,
            None,
            "5555-1",
            "0012345678",
        ),
        (2, "Acme", "AB-1243", "Red Oak Shelf", None, None, None, "N/A"),
        (
            3,
            "Acme",
            "AB-1234",
            "Acme Steel Garden Hose",
            None,
            "Twenty metres",
            None,
            "0000",
        ),
        (
            4,
            "Acme",
            "ZZ-9000",
            "Steel Garden Hose",
            None,
            "twenty metres ",
            None,
            "0000",
        ),
        (5, "Acme", "QQ-1000", "Plain Box", None, None, None, None),
        (6, "Acme", "RR-7777", "Plain Box", None, None, None, None),
    )
    vendor_df = table(
        "vendor_products",
        (10, "01.0", "Acme", None, "55551", None),
        (11, None, "ACME", "Shelf, red oak", None, None),
        (12, None, "Acme", "Plain Box", "N/A", None),
    )
    catalog_df = table(
        "product_catalog",
        ("c", None, None, None, "Acme Red Oak Shelf, New", "1234-5678"),
    )
    resolved = {
        row[1]: row[2:]
        for row in collect_tuples(resolve_products(scrape_df, vendor_df, catalog_df))
    }
    assert resolved == {
        **dict.fromkeys(["1", "2", "10", "11", "c"], ("catalog:c", 5, "c")),
        **dict.fromkeys(["3", "4"], ("scrape:3", 2, None)),
        "5": ("scrape:5", 1, None),
        "6": ("scrape:6", 1, None),
        "12": ("vendor:12", 1, None),
    }


@pytest.mark.parametrize("other_codes", [True, False])
def test_size_variants_with_consecutive_skus_are_not_merged(other_codes):
    # Synthetic screws, each with a vendor row whose only product identifier is the SKU.
    sizes = range(200)
    pages = [
        (
            size,
            "Acme",
            f"WS-{size}" * other_codes,
            "Wood Screw",
            None,
            f"Zinc plated screw of {size} mm length",
        )
        + (f"{7000 + size}", f"{4100 + size}" * other_codes)
        for size in sizes
    ]
    offers = [(size, None, "Acme", "Wood Screw", f"{7000 + size}") for size in sizes]
    sources = (
        table("scraped_products", *pages),
        table("vendor_products", *offers),
        table("product_catalog"),
    )
    assert {row[1:4] for row in collect_tuples(resolve_products(*sources))} == {
        (f"{n}", f"scrape:{n}", 2) for n in sizes
    }


def test_similar_descriptions_match_unless_two_identifiers_conflict():
    # Synthetic products with intentionally short and mistyped identifiers.
    description = "Braided steel garden hose with brass fittings for outdoor taps"
    pages = [
        (1, "Acme", "X90", "Hose", None, description),
        (2, "Acme", "PRO-MAX", "Hose", None, f"New! {description.upper()}"),
        (3, "Acme", "K7", "Hose", None, "Clear tubing for aquarium pumps"),
        (4, "Acme", "R-100", "Reel", None, description, "5001", "811"),
        (5, "Acme", "T-555", "Reel", None, description, "5002", "977"),
        (6, "Acme", "x-90", "Long Hose"),
    ]
    resolved_df = resolve_products(
        table("scraped_products", *pages),
        table("vendor_products"),
        table("product_catalog"),
    )
    assert [row[2] for row in collect_sorted(resolved_df)] == [
        f"scrape:{product_id}" for product_id in (1, 1, 3, 4, 5, 1)
    ]


def test_shared_model_and_placeholder_sku_require_rare_identifier_to_match():
    # Synthetic screws sharing a model and SKU. Each has a catalog row with its barcode and model but a different name.
    pages = [
        (
            size,
            "Acme",
            "WS",
            f"Wood Screw {size % 2}",
            None,
            None,
            "1",
            f"{4100 + size}",
        )
        for size in range(100)
    ]
    catalog_rows = [
        (f"{size}", "WS", None, None, "Fastener", f"{4100 + size}")
        for size in range(100)
    ]
    sources = (
        table("scraped_products", *pages),
        table("vendor_products"),
        table("product_catalog", *catalog_rows),
    )
    resolved = collect_tuples(resolve_products(*sources))
    assert {row[1:4] for row in resolved} == {
        (f"{n}", f"catalog:{n}", 2) for n in range(100)
    }


def test_unrelated_rows_do_not_affect_resolution():
    # Synthetic families of 30 screws and 3 bolts, each sharing a model and SKU, plus one lamp with 20 titles.
    pages = [
        (n, "Acme", "WS", f"Wood Screw {n % 2}", None, None, "1", f"{4100 + n}")
        for n in range(30)
    ]
    pages += [
        (n, "Acme", "HB", "Hex Bolt", None, None, "2", f"{5200 + n}")
        for n in range(30, 33)
    ]
    pages += [
        (n, "Acme", "L9", f"Desk Lamp t{n}", None, None, None, "778899")
        for n in range(40, 60)
    ]
    unrelated = [(n, "Acme", f"U{n}", f"Thing{n}") for n in range(1000, 3000)]
    for rows in (pages, pages + unrelated):
        sources = (
            table("scraped_products", *rows),
            table("vendor_products"),
            table("product_catalog"),
        )
        resolved = {
            int(row[1]): row[2] for row in collect_tuples(resolve_products(*sources))
        }
        assert resolved == {n: f"scrape:{40 if 40 <= n < 60 else n}" for n, *_ in rows}


def test_redundant_match_keys_are_materialized_as_one_row_per_record(monkeypatch):
    materialized = {}
    original_materialize = resolution.materialize
    monkeypatch.setattr(
        resolution,
        "materialize",
        lambda df, name: materialized.setdefault(name, original_materialize(df, name)),
    )
    # Synthetic hoses whose offers repeat the page's three identifiers and append a word to its name.
    name = "Braided Steel Garden Hose With Brass Fittings"
    pages = [
        (n, "Acme", None, f"{name} h{n}", None, None, f"S{n}", f"{4100 + n}")
        for n in range(1, 51)
    ]
    offers = [
        (n, f"{n}", "Acme", f"{name} h{n}, New", f"S{n}", f"{4100 + n}")
        for n in range(1, 51)
    ]
    sources = (
        table("scraped_products", *pages),
        table("vendor_products", *offers),
        table("product_catalog"),
    )
    resolved = collect_tuples(resolve_products(*sources))
    assert {row[1:4] for row in resolved} == {
        (f"{n}", f"scrape:{n}", 2) for n in range(1, 51)
    }
    assert materialized["match-keys"].count() == len(resolved)


def test_records_sharing_identifier_are_resolved_together_across_tasks():
    # Synthetic listings: one lamp with 1,500 titles, and 1,500 rows for two bolts that differ only by barcode.
    pages = [
        (n, "Acme", None, f"Desk Lamp t{n}", None, None, None, "778899")
        for n in range(1000, 2500)
    ]
    pages += [
        (n, "Acme", "HB", None, None, None, "2", "5200" if n == 4499 else "9177")
        for n in range(3000, 4500)
    ]
    resolved_df = resolve_products(
        table("scraped_products", *pages),
        table("vendor_products"),
        table("product_catalog"),
    )
    cluster_sizes = Counter(row[2] for row in collect_tuples(resolved_df))
    assert cluster_sizes == {"scrape:1000": 1500, "scrape:3000": 1499, "scrape:4499": 1}


def test_only_compatible_clusters_make_fuzzy_match_ambiguous():
    # Synthetic product families, each sharing a name and description, with intentionally mistyped models.
    description = "Braided steel garden hose with brass fittings for outdoor taps"
    pages = [
        (1, "Acme", "GH-1234", "Hose", None, description, None, "111222"),
        (2, "Acme", "GH-1243", "Hose", None, description, "5001", None),
        (3, "Acme", "ZZ-9", "Hose", None, description, "7788", "987654"),
        # The mistyped model fuzzy-matches two reels that conflict with each other.
        (4, "Acme", "R-101", "Reel", None, description, None, "333444"),
        (5, "Acme", "R-102", "Reel", None, description, None, "565656"),
        (6, "Acme", "R-10X", "Reel", None, description, "6002", None),
        # Only the description links these rows, and the third conflicts with the other two.
        (7, "Acme", "AAA", "Tap", None, description, None, "121212"),
        (8, "Acme", "BBB", "Tap", None, description, "8003", None),
        (9, "Acme", "CCC", "Tap", None, description, "4455", "909090"),
    ]
    resolved_df = resolve_products(
        table("scraped_products", *pages),
        table("vendor_products"),
        table("product_catalog"),
    )
    assert [row[2] for row in collect_sorted(resolved_df)] == [
        f"scrape:{product_id}" for product_id in (1, 1, 3, 4, 5, 6, 7, 7, 9)
    ]

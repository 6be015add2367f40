"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when

from tests.brute_force import pairwise_auc
from tests.building import (
    parse_timestamp,
    make_match_attempt,
    configured,
    make_review_event,
    make_df,
    measure_shuffle_bytes,
    table,
)
from tests.comparing import collect_tuples, run_duckdb_query, collect_sorted, sample_dir
from tillroll.operators.classifier import train_classifier, with_probability
from tillroll.plans.catalog import jobs as catalog_jobs
from tillroll.plans.catalog.linkage import learned_feed_linkage
from tillroll.plans.rebates.claims import linked_lines
from tillroll.plans.rebates.jobs import rebate_dispute_risk
from tillroll.plans.rebates.risk import FEATURES, rebate_cases
from tillroll.plans.reviews import risk
from tillroll.plans.reviews.jobs import missed_match_risk
from tillroll.sources.tables import read_tables

UNMATCHED_REVIEWS_SQL = """
    SELECT line_item_id, reviewer_id, corrected_product_id IS NOT NULL
    FROM {{ranked_reviews}} LEFT JOIN {{first_corrections}} USING (line_item_id)
    WHERE place = 1 AND reviewer_id IS NOT NULL AND matched_product_id IS NULL AND matched_at >= '2025-10-01'"""
SUBMITTED_REBATES_SQL = """
    SELECT rebate_id, CASE WHEN status_enum IN (3, 5) THEN true WHEN status_enum BETWEEN 6 AND 10 THEN false END
    FROM {{current_rebates}} WHERE submission_date >= '2025-10-01'"""


@pytest.mark.parametrize(
    ("job", "cases", "least_accuracy"),
    [
        (missed_match_risk, UNMATCHED_REVIEWS_SQL, 0.75),
        (rebate_dispute_risk, SUBMITTED_REBATES_SQL, 0.7),
    ],
    ids=["misses", "disputes"],
)
def test_risk_models_score_every_case_and_meet_holdout_auc(
    spark, messy_dir, job, cases, least_accuracy
):
    for input_dir in (messy_dir, sample_dir("sf0.1")):
        scored = collect_sorted(job(spark, input_dir))
        assert [row[:-1] for row in scored] == collect_sorted(
            run_duckdb_query(input_dir, cases)
        )
        assert all(0 <= row[-1] <= 1 for row in scored)
    assert pairwise_auc([row[-2:] for row in scored]) >= least_accuracy


def test_attempts_after_cutoff_or_first_review_do_not_leak_into_risk_score():
    def score_items(*later_attempts):
        events_df = table(
            "review_events",
            *(
                make_review_event(
                    item_id, make_match_attempt(item_id % 2, day), *later_attempts
                )
                for item_id, day in enumerate(days)
            ),
        )
        items_df = risk.unmatched_first_reviews(events_df, table("receipt_lines"))
        return collect_sorted(
            risk.missed_match_risk(
                items_df, risk.train_missed_match_model(items_df, cutoff), cutoff
            )
        )

    days = ["01-05", "01-06", "01-07", "02-02"]
    cutoff = date(2024, 2, 1)
    ((_, _, missed_before, risk_before),) = score_items()
    ((_, _, missed_after, risk_after),) = score_items(
        make_match_attempt(9, "02-10", 5),
        make_match_attempt(None, "02-11", 5, "Automatic", 90),
    )
    assert (missed_before, missed_after) == (False, True)
    assert risk_after == pytest.approx(risk_before)


def test_rebate_features_do_not_depend_on_own_later_syncs():
    def compute_features(*syncs):
        rows = [
            (
                1,
                2,
                code,
                3,
                date(2024, 1, 1),
                date(2024, 2, 1),
                parse_timestamp(synced_at),
            )
            for code, synced_at in syncs
        ]
        linked_df = linked_lines(
            table("rebate_line_links", (1, 5)), table("supplier_line_items", (5, "g"))
        )
        receipts_df = table("receipt_lines", {"line_item_guid": "G", "quantity": "0"})
        return collect_tuples(
            rebate_cases(table("rebates", *rows), linked_df, receipts_df).select(
                *FEATURES
            )
        )

    assert compute_features((2, "02-01")) == compute_features(
        (2, "02-01"), (3, "02-09"), (3, "02-09")
    )


def test_classifier_trained_on_empty_data_predicts_probability_of_one_half():
    model = train_classifier(
        make_df("colour string, label boolean", []), "label", ["colour"]
    )
    assert collect_tuples(
        with_probability(model, make_df("colour string", [("red",)]), ["colour"], "p")
    ) == [("red", 0.5)]


def test_linkage_recovers_known_links_from_content(spark):
    input_dir = sample_dir("sf0.01")
    query = """
        SELECT vendor_product_id, min(product_id)
        FROM vendor_products LEFT JOIN scraped_products ON product_id::VARCHAR = external_product_id GROUP BY 1"""
    links = collect_sorted(catalog_jobs.learned_feed_linkage(spark, input_dir))
    assert [row[:2] for row in links] == collect_sorted(
        run_duckdb_query(input_dir, query)
    )
    assert all((predicted is None) == (score is None) for *_, predicted, score in links)
    hits = [known == predicted for _, known, predicted, _ in links if known]
    assert sum(hits) / len(hits) >= 0.85


def test_linkage_finds_correct_listing_when_all_records_share_a_sku():
    # Synthetic feeds in which the records share a placeholder SKU and every tenth external ID is malformed.
    ids = range(1000, 1300)
    listings = [
        (n, "Acme", None, f"Shelf n{n}", None, None, "SKU-1", f"0{n}") for n in ids
    ]
    offers = [
        (n, f"{n}" if n % 10 else f"{n}.0", "ACME", f"n{n} shelf", "SKU-1", f"{n}")
        for n in ids
    ]
    scraped_df = table("scraped_products", *listings, (None, "Acme"))
    links = collect_sorted(
        learned_feed_linkage(
            scraped_df, table("vendor_products", *offers, offers[0], (1,))
        )
    )
    assert links[0] == (1, None, None, None)
    assert [row[1:3] for row in links[1:]] == [(n if n % 10 else None, n) for n in ids]


@pytest.mark.parametrize(
    ("per_name", "vocabulary"), [(3, 3_000), (100, 3_000), (300, 40)]
)
def test_description_disambiguates_duplicate_names_regardless_of_id_order(
    per_name, vocabulary
):
    # Synthetic feeds with consecutive SKUs. Each vendor SKU has a wrong last digit or is fully corrupted.
    corrupted_skus = [f"S{n // 10}x" if n % 2 else "QQQQQQ" for n in range(300)]
    rng = random.Random(per_name)
    descriptions = [
        " ".join(f"w{word:04d}" for word in rng.sample(range(vocabulary), 8))
        for _ in range(300)
    ]

    def predict_ids(ids):
        listings = [
            (
                ids[n],
                "Acme",
                None,
                f"Shelf n{n // per_name}",
                None,
                descriptions[n],
                f"S{n}",
            )
            for n in range(300)
        ]
        offers = [
            (
                n,
                f"{ids[n]}",
                "Acme",
                listings[n][3],
                corrupted_skus[n],
                None,
                descriptions[n][6:],
            )
            for n in range(300)
        ]
        links_df = learned_feed_linkage(
            table("scraped_products", *listings), table("vendor_products", *offers)
        )
        return [predicted for _, _, predicted, _ in collect_sorted(links_df)]

    for ids in (list(range(300)), rng.sample(range(300), 300)):
        assert predict_ids(ids) == ids


def test_description_disambiguates_size_variants_with_same_truncated_name():
    # Synthetic feeds with deliberately corrupted SKUs. Each screw has unique tokens. Bolts differ only in their
    # combination of common tokens, and their vendor descriptions are mostly marketing boilerplate.
    def make_unique_text(n):
        return " ".join(f"w{n}x{word}" for word in range(8))

    def make_options_text(n):
        return " ".join(f"option{bit}is{n >> bit & 1}" for bit in range(6))

    shelf_ids = range(200)
    screw_ids = range(200, 212)
    bolt_ids = range(256, 320)
    boilerplate = " ".join(f"talk{word}" for word in range(20))
    listings = [
        (n, "Acme", None, f"Shelf{n}", None, make_unique_text(n), f"S{n}")
        for n in shelf_ids
    ]
    listings += [
        (n, "Acme", None, f"Wood Screw {n}mm", None, make_unique_text(n), f"S{n}")
        for n in screw_ids
    ]
    listings += [
        (n, "Acme", None, f"Hex Bolt {n}mm", None, make_options_text(n), f"S{n}")
        for n in bolt_ids
    ]
    offers = [
        (n, f"{n}", "Acme", f"Shelf{n}", "QQQQQQ", None, make_unique_text(n))
        for n in shelf_ids
    ]
    offers += [
        (
            n,
            None,
            "Acme",
            "Wood Screw",
            "QQQQQQ",
            None,
            make_unique_text(n).partition(" ")[2],
        )
        for n in screw_ids
    ]
    offers += [
        (
            n,
            f"{n}",
            "Acme",
            "Hex Bolt",
            "QQQQQQ",
            None,
            f"{make_options_text(n)} {boilerplate}",
        )
        for n in bolt_ids
    ]
    links_df = learned_feed_linkage(
        table("scraped_products", *listings), table("vendor_products", *offers)
    )
    assert [predicted for _, _, predicted, _ in collect_sorted(links_df)] == [
        *shelf_ids,
        *screw_ids,
        *bolt_ids,
    ]


def test_descriptions_are_shuffled_per_record_not_per_pair(monkeypatch):
    shuffle_bytes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        shuffle_bytes.append(measure_shuffle_bytes(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    # Synthetic feeds with long descriptions. Each offer is compared with 40 listings of the same name.
    descriptions = [f"w{n:04d}" * 400 for n in range(1_600)]
    listings = [
        (n, "Acme", None, f"Shelf{n // 40}", None, text)
        for n, text in enumerate(descriptions)
    ]
    offers = [
        (n, f"{n}", "Acme", f"Shelf{n // 40}", None, None, text)
        for n, text in enumerate(descriptions)
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        links_df = learned_feed_linkage(
            table("scraped_products", *listings), table("vendor_products", *offers)
        )
    assert [predicted for _, _, predicted, _ in collect_sorted(links_df)] == list(
        range(1_600)
    )
    text_bytes = sum(map(len, descriptions))
    assert 2 * text_bytes < sum(shuffle_bytes) < 40 * text_bytes


def test_own_external_id_does_not_leak_into_product_prediction(spark):
    scraped_df, vendor_df = read_tables(
        spark, sample_dir("sf0.001"), "scraped_products", "vendor_products"
    )
    before = (
        learned_feed_linkage(scraped_df, vendor_df)
        .dropna()
        .orderBy("vendor_product_id")
        .first()
    )
    is_target = col("vendor_product_id") == before.vendor_product_id
    masked_df = vendor_df.withColumn(
        "external_product_id", when(~is_target, col("external_product_id"))
    )
    after = learned_feed_linkage(scraped_df, masked_df).where(is_target).first()
    assert (after.known_product_id, after.predicted_product_id) == (
        None,
        before.predicted_product_id,
    )
    assert after.score == pytest.approx(before.score)


def test_entity_resolution_matches_offers_to_listings_without_external_ids(
    spark, tmp_path
):
    input_dir = sample_dir("sf0.01")
    for name in ("scraped_products", "product_catalog"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{input_dir}/{name}.parquet")
    (vendor_df,) = read_tables(spark, input_dir, "vendor_products")
    vendor_df.withColumn("external_product_id", lit("")).write.parquet(
        f"{tmp_path}/vendor_products.parquet"
    )
    rows = collect_tuples(catalog_jobs.resolve_products_fuzzy(spark, str(tmp_path)))
    cluster_by_record = {row[:2]: row[2] for row in rows}
    links_query = """
        SELECT DISTINCT vendor_product_id::VARCHAR, external_product_id
        FROM vendor_products SEMI JOIN scraped_products ON product_id::VARCHAR = external_product_id"""
    hits = [
        cluster_by_record["vendor", offer_id] == cluster_by_record["scrape", listing_id]
        for offer_id, listing_id in collect_tuples(
            run_duckdb_query(input_dir, links_query)
        )
    ]
    assert len(cluster_by_record) == len(rows)
    assert sum(hits) / len(hits) >= 0.95
    assert max(row[3] for row in rows) <= 12

    # Ignoring suffixes, each sample product has a unique name, so names serve as ground truth for precision.
    names_query = """
        SELECT product_id::VARCHAR, mode(regexp_replace(product_name, '(, New| ®)$', ''))
        FROM scraped_products GROUP BY 1"""
    cluster_names = [
        (cluster_by_record["scrape", listing_id], name)
        for listing_id, name in collect_tuples(run_duckdb_query(input_dir, names_query))
        if listing_id and name
    ]
    correct_pairs, predicted_pairs = (
        sum(n * (n - 1) for n in Counter(keys).values())
        for keys in (cluster_names, [key for key, _ in cluster_names])
    )
    assert correct_pairs / predicted_pairs >= 0.98

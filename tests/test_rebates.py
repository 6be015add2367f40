"""Tests for the enriched rebate view, its incremental refresh, and the status matrix."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.building import parse_timestamp, table
from tests.comparing import (
    collect_tuples,
    assert_same_table,
    run_duckdb_query,
    collect_sorted,
)
from tillroll.plans.plain_sql import load_sql
from tillroll.plans.rebates import enrichment, increments, jobs, status
from tillroll.settings import EXAMPLE


@pytest.fixture
def sources():
    return enrichment.RebateSources(
        table(
            "rebates",
            (1, 1, 10),
            (2, 9, 4, None, date(2024, 1, 10), date(2024, 1, 8)),
            (3, None, None),
        ),
        table("rebate_line_links", (1, 100), (3, 300), (3, None)),
        table(
            "supplier_line_items",
            (100, " AB ", 5, 1, parse_timestamp("01-20")),
            (100, "old", 4, 1, parse_timestamp("01-01")),
        ),
        table(
            "receipt_lines",
            {"line_item_guid": "ab", "sku": "S1"},
            {"line_item_guid": "old", "sku": "S0"},
        ),
        table("rebate_suppliers", (1, "One")),
    )


def test_enrichment_preserves_unmatched_rebates(sources):
    enriched_df = enrichment.enrich_rebates(
        sources, line_item_url_base="line/", rebate_url_base="rebate/"
    )
    columns = (
        "rebate_url",
        "line_item_url",
        "rebate_status_label",
        "supplier_name",
        "sku",
        enriched_df.columns[-1],
    )
    assert collect_sorted(enriched_df.select(*columns)) == [
        ("rebate/1", "line/ AB ", "Paid", "One", "S1", None),
        ("rebate/2", None, "4", None, None, -2),
        ("rebate/3", None, None, None, None, None),
        ("rebate/3", None, None, None, None, None),
    ]


def test_extra_rebate_columns_pass_through(sources):
    extended_df = sources.rebates.withColumns(
        {"guid": lit("own"), "net.amount": lit(3)}
    )
    enriched_df = enrichment.enrich_rebates(replace(sources, rebates=extended_df))
    assert enriched_df.columns[:9] == extended_df.columns
    assert {row[7:9] for row in collect_tuples(enriched_df)} == {("own", 3)}


def test_late_arriving_sync_rewrites_only_affected_rebates(spark, sources, tmp_path):
    newer_rebate_df = table(
        "rebates", {"rebate_id": 4, "synced_at": parse_timestamp("03-01")}
    )
    full_sources = replace(sources, rebates=sources.rebates.union(newer_rebate_df))
    partial_sources = replace(
        full_sources,
        line_versions=full_sources.line_versions.where(
            "external_line_item_guid = 'old'"
        ),
    )
    stored_table = increments.apply_new_syncs(partial_sources, str(tmp_path))
    assert collect_tuples(stored_table.read().where("rebate_id = 1").select("sku")) == [
        ("S0",)
    ]

    for _ in range(2):
        stored_table = increments.apply_new_syncs(full_sources, str(tmp_path))
    _, change_set = stored_table.versions.live
    assert collect_tuples(
        spark.read.parquet(stored_table.versions.path_of(change_set)).select(
            "rebate_id", "sku"
        )
    ) == [(1, "S1")]
    assert collect_sorted(stored_table.read()) == collect_sorted(
        enrichment.enrich_rebates(full_sources)
    )


def test_same_day_syncs_are_compared_by_content_and_only_changed_rebates_are_rewritten(
    spark, sources, tmp_path
):
    def refresh_and_get_written_ids():
        rows = [
            (rebate_id, 1, code, None, None, None, parse_timestamp("02-01 09:00"))
            for rebate_id, code in statuses.items()
        ]
        current_sources = replace(sources, rebates=table("rebates", *rows))
        stored_table = increments.apply_new_syncs(current_sources, str(tmp_path))
        assert collect_sorted(stored_table.read()) == collect_sorted(
            enrichment.enrich_rebates(current_sources)
        )
        last_write_df = spark.read.parquet(
            stored_table.versions.path_of(stored_table.versions.newest())
        )
        return {row.rebate_id for row in last_write_df.collect()}

    statuses = dict.fromkeys(range(500), 2)
    assert len(refresh_and_get_written_ids()) == 500
    statuses[500] = 2
    assert refresh_and_get_written_ids() == {500}
    statuses[7] = 10
    assert refresh_and_get_written_ids() == {7}
    statuses[8] = statuses.pop(7)
    assert refresh_and_get_written_ids() == {7, 8}


def test_source_change_reverted_after_interrupted_refresh_is_reverted_in_table(
    sources, tmp_path, monkeypatch
):
    def fail_after_result_write(stored_table, *args, **kwargs):
        original_replace_keys(stored_table, *args, **kwargs)
        if stored_table.versions.path.endswith("result"):
            raise InterruptedError

    original_replace_keys = increments.StoredTable.replace_keys
    increments.apply_new_syncs(sources, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(increments.StoredTable, "replace_keys", fail_after_result_write)
        increments.apply_new_syncs(
            replace(sources, rebates=table("rebates", (1, 1, 2), (9,))), str(tmp_path)
        )
    stored_table = increments.apply_new_syncs(sources, str(tmp_path))
    assert collect_sorted(stored_table.read()) == collect_sorted(
        enrichment.enrich_rebates(sources)
    )


def test_interrupted_refresh_resumes_from_missing_increment(
    spark, messy_dir, tmp_path, monkeypatch
):
    settings = replace(EXAMPLE, output_dir=str(tmp_path))
    original_enrich = enrichment.enrich_rebates
    calls = []

    def fail_on_third_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        return original_enrich(*args, **kwargs)

    monkeypatch.setattr(increments, "enrich_rebates", fail_on_third_call)
    with pytest.raises(InterruptedError):
        jobs.refresh_enriched_rebates(spark, messy_dir, settings)
    resumed_df = jobs.refresh_enriched_rebates(spark, messy_dir, settings)
    assert_same_table(
        resumed_df, run_duckdb_query(messy_dir, load_sql("enrich_rebates"))
    )
    assert len(calls) == 4


def test_status_matrix_leaves_empty_cells_null_and_totals_only_labelled_suppliers():
    cases = [
        (1, 1, 1),
        (1, 1, 30),
        (1, 2, 15),
        (1, 11, 15),
        (4, 2, 15),
        (None, 1, 15),
        (10, None, 15),
    ]
    rows = [
        (0, supplier_id, code, None, None, date(2025, 9, day))
        for code, supplier_id, day in cases
    ]
    rebates_df = table("rebates", *rows, (0, 1, 2, None, None, date(2025, 10, 1)))
    matrix_df = status.rebate_status_matrix(
        rebates_df, month=date(2025, 9, 9), supplier_labels={1: "A Co.", 2: "11"}
    )
    assert matrix_df.columns == ["rebate_status", "A Co.", "11", "total"]
    expected = [
        ("4", None, 1, 1),
        ("Draft", 2, 1, 3),
        ("Paid", None, None, 0),
        ("Unknown", 1, None, 1),
    ]
    assert collect_tuples(matrix_df) == expected

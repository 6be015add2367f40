"""Tests for file ingestion. The malformed records are synthetic."""

import json
from datetime import date

from tests.building import parse_timestamp, table
from tests.comparing import collect_tuples, collect_sorted
from tillroll.plans.ingest import loaders
from tillroll.sources.quarantine import read_accepted, read_quarantine
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.stored_table import StoredTable


def test_events_are_deduplicated_and_malformed_lines_are_quarantined(spark, tmp_path):
    source = tmp_path / "in"
    target = f"{tmp_path}/out"
    source.mkdir()
    attempts = [None, {"matched_at": "2024-03-10T02:30:00.000001", "reviewer_id": 7}]
    valid_line = json.dumps(
        {"event_id": 1, "created_at": "2024-03-10T02:15:00", "match_attempts": attempts}
    )
    malformed = [
        '{"event_id": 9',
        '{"event_id": 8, "created_at": "soon"}',
        '{"line_item_id": 3}',
    ]
    (source / "a.json").write_text(
        "\n".join([valid_line, valid_line, '{"event_id": 2}', "", *malformed])
    )
    loaders.load_review_events(spark, str(source), target)

    (source / "b.json").write_text(
        valid_line + '\n{"event_id": 3, "match_attempts": []}'
    )
    events_df = loaders.load_review_events(spark, str(source), target)
    assert collect_sorted(loaders.summarize_events(events_df)) == [
        (
            1,
            None,
            parse_timestamp("03-10 02:15"),
            date(2024, 3, 10),
            None,
            2,
            parse_timestamp("03-10 02:30:00.000001"),
        ),
        (2, None, None, None, None, None, None),
        (3, None, None, None, None, 0, None),
    ]
    assert events_df.where("event_id = 1").first().match_attempts[0] is None
    assert any("created_date=2024-03-10" in file for file in events_df.inputFiles())
    assert collect_sorted(StoredTable(spark, f"{target}/quarantine").read()) == [
        (line,) for line in sorted(malformed)
    ]


def test_vendor_rows_without_identifiers_are_quarantined(spark, tmp_path):
    header = ",".join(SCHEMAS["vendor_products"])
    lines = [
        header,
        '1,007, Acme ,"a ""b""",S-1,0-42,"x\ny","",',
        "2,,,,S,,,,",
        "3,,,, ,1,,,",
    ]
    (tmp_path / "feed.csv").write_bytes("\r\n".join(lines).encode())
    loaders.load_vendor_feed(
        spark, f"{tmp_path}/feed.csv", f"{tmp_path}/out", line_end="\r\n"
    )
    accepted = collect_tuples(read_accepted(spark, f"{tmp_path}/out"))
    assert accepted == [
        (
            1,
            "007",
            " Acme ",
            'a "b"',
            "S-1",
            "0-42",
            "x\ny",
            "",
            None,
            "042",
            "s1",
            None,
            None,
        )
    ]
    rejected_df = read_quarantine(spark, f"{tmp_path}/out").select(
        "vendor_product_id", "reject_reason"
    )
    assert collect_sorted(rejected_df) == [(2, "no_upc"), (3, "no_sku")]


def test_malformed_vendor_records_are_quarantined_with_raw_text(spark, tmp_path):
    malformed = [
        "V-17,1,Acme,Shelf,S1,42,,,",
        "18,1,Acme,Shelf, oak,S1,42,,,",
        '19,1,"two\nlines",Shelf,S1,42',
    ]
    (tmp_path / "feed.csv").write_text(
        "\n".join([",".join(SCHEMAS["vendor_products"]), *malformed, "20,,,,S,1,,,"])
    )
    assert (
        loaders.load_vendor_feed(
            spark, f"{tmp_path}/feed.csv", f"{tmp_path}/out"
        ).count()
        == 4
    )
    assert collect_tuples(
        read_accepted(spark, f"{tmp_path}/out").select("vendor_product_id")
    ) == [(20,)]
    rejected_df = read_quarantine(spark, f"{tmp_path}/out").select(
        "raw_record", "upc", "reject_reason"
    )
    assert collect_sorted(rejected_df) == [
        (record, None, "malformed") for record in sorted(malformed)
    ]


def test_incremental_load_parses_only_new_and_changed_files(
    spark, tmp_path, monkeypatch
):
    def write_and_load(**contents):
        for name, content in contents.items():
            (tmp_path / "in" / f"{name} [1].json").write_text(content)
        parsed_counts.clear()
        events_df = loaders.load_review_events(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
        return sum(parsed_counts), events_df.count()

    parsed_counts = []
    original_parse = loaders.parse_review_events
    monkeypatch.setattr(
        loaders,
        "parse_review_events",
        lambda df: parsed_counts.append(df.count()) or original_parse(df),
    )
    (tmp_path / "in").mkdir()
    assert write_and_load() == (0, 0)
    assert write_and_load(a='{"event_id": 1}', b='{"event_id": 2}') == (2, 2)
    assert write_and_load() == (0, 2)
    assert write_and_load(
        b='{"event_id": 2}\n{"event_id": 3}', c='{"event_id": 4}'
    ) == (3, 4)


def test_late_arriving_version_does_not_overwrite_newer_line_item(spark, tmp_path):
    def load_batch(name, *versions):
        table("supplier_line_items", *versions).write.parquet(f"{tmp_path}/in/{name}")
        return collect_sorted(
            loaders.load_supplier_lines(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        )

    latest = (1, None, 5, 2, parse_timestamp("01-09"))
    undated = (2, "z", 1, 1, None)
    dated = (2, "a", None, 3, parse_timestamp("01-01"))
    assert load_batch("monday", latest, undated, undated) == [latest, undated]
    assert load_batch("tuesday", (1, "old", 4, 1, parse_timestamp("01-02")), dated) == [
        latest,
        dated,
    ]
    assert len(StoredTable(spark, f"{tmp_path}/out").versions.live) == 2

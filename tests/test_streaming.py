"""Tests for late data, restarts and crash recovery in streaming jobs."""

from dataclasses import replace
from datetime import date, timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.building import parse_timestamp, make_match_attempt, make_review_event, table
from tests.comparing import collect_sorted
from tillroll.settings import EXAMPLE
from tillroll.sources.versions import VersionedFolder
from tillroll.streaming.batches import result_table
from tillroll.streaming.jobs import STREAM_JOBS, start_job


@pytest.fixture(params=["before", "after"])
def deliver(request, spark, tmp_path, monkeypatch):
    """Provide a function that appends input files, restarts a job and returns its sorted result.

    The second call injects a crash just before or just after the result is committed, then restarts
    the job so that Spark replays a partially or fully persisted batch.
    """
    settings = replace(
        EXAMPLE,
        as_of=date(2024, 1, 9),
        roster=[("Ada", "Stone")],
        output_dir=f"{tmp_path}/out",
    )
    original_commit = VersionedFolder.commit
    batches = []

    def commit_with_crash(folder, *args):
        is_result = folder.path.endswith("/result")
        if not is_result or request.param == "after":
            original_commit(folder, *args)
        if is_result:
            raise InterruptedError("made-up crash")

    def run_batch(job, **tables):
        batches.append(tables)
        for name, rows in tables.items():
            table(name, *rows).write.mode("append").parquet(
                f"{tmp_path}/{name}.parquet"
            )
        if len(batches) == 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(VersionedFolder, "commit", commit_with_crash)
                start_job(spark, job, str(tmp_path), settings).awaitTermination()
        start_job(spark, job, str(tmp_path), settings).awaitTermination()
        (result_dir,) = (tmp_path / "out").rglob("result")
        return collect_sorted(result_table(spark, str(result_dir.parent)).read())

    return run_batch


def test_productivity_counts_distinct_items_in_month(deliver):
    initial_events = [
        make_review_event(1, make_match_attempt(1, "01-05")),
        make_review_event(None, make_match_attempt(1, "01-06")),
        make_review_event(2, make_match_attempt(1, "02-01")),
    ]
    rows = deliver(
        "live_productivity",
        review_events=initial_events,
        user_accounts=[(1, "Ada", "Stone")],
    )
    assert rows == [(1, "Ada Stone", 2, 17756, 0.01)]
    rows = deliver(
        "live_productivity",
        review_events=[
            *initial_events,
            make_review_event(3, make_match_attempt(1, "01-01")),
        ],
    )
    assert rows == [(1, "Ada Stone", 3, 17756, 0.02)]


def test_intake_counts_late_events_and_ignores_duplicates(deliver):
    old_event = make_review_event(
        1, created_at=parse_timestamp("01-01 09:59"), bucket_name="Review"
    )
    new_event = make_review_event(2, created_at=parse_timestamp("03-01"))
    deliver("stream_review_intake", review_events=[old_event, new_event])
    rows = deliver(
        "stream_review_intake",
        review_events=[old_event, {**old_event, "event_id": 3}, make_review_event(4)],
    )
    assert rows == [
        (parse_timestamp("01-01 09:00"), "Review", 2, 2),
        (parse_timestamp("03-01"), None, 1, 0),
    ]


def test_rebate_status_applies_newer_updates_and_ignores_stale_ones(deliver):
    def make_rebate_update(rebate_id, status_code, synced_at):
        return {
            "rebate_id": rebate_id,
            "supplier_id": 1,
            "status_enum": status_code,
            "synced_at": parse_timestamp(synced_at),
        }

    rows = deliver(
        "stream_rebate_status",
        rebates=[make_rebate_update(1, 2, "01-05"), make_rebate_update(2, 10, "01-05")],
    )
    assert rows == [(1, "Paid", 1), (1, "Pending", 1)]
    assert deliver(
        "stream_rebate_status",
        rebates=[make_rebate_update(1, 10, "01-06"), make_rebate_update(2, 1, "01-01")],
    ) == [(1, "Paid", 2)]


def test_out_of_order_review_adds_or_retracts_missed_match(deliver):
    missed_event = make_review_event(
        1, make_match_attempt(7, "01-02"), make_match_attempt(8, "01-03", 5)
    )
    matched_event = make_review_event(
        2,
        make_match_attempt(7, "01-02", 5),
        make_match_attempt(7, "01-03", 5),
        make_match_attempt(8, "01-04", 6),
        make_match_attempt(9, "01-05", 6),
    )
    assert deliver(
        "stream_missed_matches", review_events=[missed_event, matched_event]
    ) == [(1, 7, parse_timestamp("01-02"), 8, parse_timestamp("01-03"), 5)]
    late_events = [
        make_review_event(1, make_match_attempt(9, "01-01", 5), event_id=3),
        make_review_event(2, make_match_attempt(7, "01-01"), event_id=4),
    ]
    assert deliver("stream_missed_matches", review_events=late_events) == [
        (2, 7, parse_timestamp("01-01"), 8, parse_timestamp("01-04"), 6)
    ]


def test_newer_attempt_removes_document_from_worklist(deliver):
    def make_document_event(document_id, attempt):
        return make_review_event(
            document_id, attempt, document_id=document_id, parsed_document=("g", "p")
        )

    high_confidence_attempt = make_match_attempt(
        None, "01-02", kind="Automatic", score=100
    )
    rows = deliver(
        "stream_ocr_gaps",
        review_events=[
            make_document_event(1, high_confidence_attempt),
            make_document_event(2, high_confidence_attempt),
        ],
        receipt_lines=[{"line_item_guid": "g", "quantity": "0"}] * 2,
        rebate_products=[(1, "p", [(1, "Active"), (2, "Active")])],
    )
    assert [row[0] for row in rows] == [1, 2]
    next_events = [
        make_document_event(1, make_match_attempt(7, "01-03")),
        make_document_event(2, make_match_attempt(7, "01-01")),
    ]
    assert deliver("stream_ocr_gaps", review_events=next_events) == rows[1:]


def test_uploads_match_events_regardless_of_arrival_order(deliver):
    def make_upload(guid):
        return {"line_item_guid": guid, "uploaded_at": parse_timestamp("01-01 23:30")}

    def make_queued_event(guid, created_at):
        return make_review_event(
            1, created_at=parse_timestamp(created_at), parsed_document=(guid, None)
        )

    early_events = [
        make_queued_event("b", "01-02 00:30"),
        make_queued_event("c", "01-01 23:29"),
        make_queued_event("c", "01-02 00:31"),
    ]
    rows = deliver(
        "stream_unqueued_lines",
        receipt_lines=[make_upload(" A")],
        review_events=early_events,
    )
    assert rows == [
        ("a", parse_timestamp("01-01 23:30"), parse_timestamp("01-02 00:30"))
    ]
    late_events = [make_queued_event("a", "01-01 23:30")]
    rows = deliver(
        "stream_unqueued_lines",
        receipt_lines=[*map(make_upload, "abc")],
        review_events=late_events,
    )
    assert [row[0] for row in rows] == ["c"]


def test_late_review_merges_two_sessions(deliver):
    initial_events = [
        make_review_event(1, make_match_attempt(7, "01-01 09:00")),
        make_review_event(
            2,
            make_match_attempt(7, "01-01 10:00"),
            make_match_attempt(7, "01-01 10:30:01"),
        ),
    ]
    assert len(deliver("stream_review_sessions", review_events=initial_events)) == 3
    assert deliver(
        "stream_review_sessions",
        review_events=[
            make_review_event(1, make_match_attempt(7, "01-01 09:30"), event_id=3)
        ],
    ) == [
        (7, parse_timestamp("01-01 09:00"), parse_timestamp("01-01 10:00"), 2),
        (7, parse_timestamp("01-01 10:30:01"), parse_timestamp("01-01 10:30:01"), 1),
    ]


def test_session_extends_across_midnight_in_both_directions(deliver):
    initial_events = [
        make_review_event(1, make_match_attempt(7, "01-01 23:50")),
        make_review_event(2, make_match_attempt(8, "01-04 00:10")),
    ]
    deliver("stream_review_sessions", review_events=initial_events)
    next_events = [
        make_review_event(
            3,
            make_match_attempt(7, "01-02 00:20"),
            make_match_attempt(8, "01-03 23:40"),
        )
    ]
    assert deliver("stream_review_sessions", review_events=next_events) == [
        (7, parse_timestamp("01-01 23:50"), parse_timestamp("01-02 00:20"), 2),
        (8, parse_timestamp("01-03 23:40"), parse_timestamp("01-04 00:10"), 2),
    ]


@pytest.mark.parametrize(
    "job",
    [
        "stream_rebate_status",
        "stream_missed_matches",
        "stream_unqueued_lines",
        "stream_review_sessions",
    ],
)
def test_single_row_batch_scan_size_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, job
):
    def make_record(table_name, record_id):
        timestamp = parse_timestamp("01-01 12:00") + timedelta(
            days=record_id // 10, minutes=record_id % 10
        )
        attempts = [
            {**attempt, "matched_at": timestamp}
            for attempt in (make_match_attempt(7, None), make_match_attempt(8, None, 5))
        ]
        return {
            "rebates": {
                "rebate_id": record_id,
                "status_enum": 2,
                "synced_at": timestamp,
            },
            "receipt_lines": {
                "line_item_guid": f"g{record_id}",
                "uploaded_at": timestamp,
            },
            "review_events": make_review_event(
                record_id,
                *attempts,
                created_at=timestamp,
                parsed_document=(f"other{record_id}", None),
            ),
        }[table_name]

    def run_and_count_rows_read(record_ids):
        """Run a batch and return the total row count of the stored and intermediate tables it opens."""
        for name in STREAM_JOBS[job].followed:
            table(name, *(make_record(name, n) for n in record_ids)).write.mode(
                "append"
            ).parquet(f"{tmp_path}/{name}.parquet")
        row_counts.clear()
        start_job(
            spark, job, str(tmp_path), replace(EXAMPLE, output_dir=f"{tmp_path}/out")
        ).awaitTermination()
        return sum(row_counts)

    def read_parquet_and_count(reader, *paths):
        df = original_parquet(reader, *paths)
        row_counts.extend(
            pq.read_metadata(unquote(urlparse(file).path)).num_rows
            for file in df.inputFiles()
        )
        return df

    row_counts = []
    original_parquet = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_and_count)
    run_and_count_rows_read(range(30))
    baseline_count = run_and_count_rows_read([1_000])
    run_and_count_rows_read(range(30, 300))
    assert 0 < run_and_count_rows_read([2_000]) <= baseline_count

"""Tests for the daily report refresh and the CLI."""

import json
import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_tuples, assert_same_table, run_duckdb_query
from tillroll.cli import main
from tillroll.plans.daily import jobs, refresh
from tillroll.plans.plain_sql import load_sql
from tillroll.settings import EXAMPLE, Settings
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.tables import InputError, read_table


def test_missing_inputs_are_reported_before_writing_output(messy_dir, tmp_path, capsys):
    invalid_dir = shutil.copytree(
        messy_dir, tmp_path / "in", ignore=shutil.ignore_patterns("scrape_status*")
    )
    pq.write_table(
        pq.read_table(f"{messy_dir}/rebates.parquet").drop_columns("tenant_id"),
        invalid_dir / "rebates.parquet",
    )
    assert (
        main(
            [
                "run",
                "refresh_reports",
                "--input",
                str(invalid_dir),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    message = capsys.readouterr().err
    assert (
        "scrape_status is missing" in message
        and "rebates lacks the columns tenant_id" in message
    )
    assert not (tmp_path / "out").exists()


def test_missing_nested_field_is_reported(spark, messy_dir, tmp_path):
    events_df = read_table(spark, messy_dir, "review_events")
    document_col = events_df.parsed_document.dropFields("origin_entity_id")
    events_df.withColumn("parsed_document", document_col).write.parquet(
        f"{tmp_path}/review_events.parquet"
    )
    with pytest.raises(InputError, match="parsed_document.origin_entity_id"):
        read_table(spark, str(tmp_path), "review_events")


def test_cli_reads_named_tables_regardless_of_column_order(
    spark, messy_dir, tmp_path, capsys
):
    for name in refresh.TABLES:
        df = read_table(spark, messy_dir, name)
        df.select(df.columns[::-1]).createOrReplaceGlobalTempView(f"named_{name}")
    command = [
        "run",
        "refresh_reports",
        "--as-of",
        "2025-10-23",
        "--output",
        f"{tmp_path}/out",
    ]
    command += [f"--table={name}=global_temp.named_{name}" for name in refresh.TABLES]
    assert main([*command, "--table=rebates=nowhere.rebates"]) == 1
    assert (
        "nowhere.rebates" in capsys.readouterr().err and not (tmp_path / "out").exists()
    )

    assert main(command) == 0
    report_table = refresh.stored_report(
        spark, f"{tmp_path}/out/reports", "enrich_rebates", date(2025, 10, 23)
    )
    assert_same_table(
        report_table.read(), run_duckdb_query(messy_dir, load_sql("enrich_rebates"))
    )


def test_streaming_rejects_single_file_source(messy_dir, tmp_path, capsys):
    assert (
        main(
            [
                "stream",
                "stream_review_intake",
                "--input",
                messy_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "must be a folder" in capsys.readouterr().err


def test_restart_writes_only_missing_report(spark, messy_dir, tmp_path, monkeypatch):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    settings = replace(EXAMPLE, output_dir=str(tmp_path))
    reports_dir = f"{tmp_path}/reports"
    refresh.stored_report(spark, reports_dir, "ocr_gaps", date(2025, 10, 22)).publish(
        spark.range(3)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "ocr_gaps", raise_interrupted)
        jobs.refresh_reports(spark, messy_dir, settings)
    paths_before = set(tmp_path.rglob("*"))

    summary = collect_tuples(jobs.refresh_reports(spark, messy_dir, settings))
    paths_after = set(tmp_path.rglob("*"))
    assert paths_before < paths_after and all(
        "ocr_gaps/2025-10-23" in str(path) for path in paths_after - paths_before
    )
    assert len(summary) == 7
    for report_name, run_date, _ in summary:
        report_table = refresh.stored_report(spark, reports_dir, report_name, run_date)
        assert_same_table(
            report_table.read(), run_duckdb_query(messy_dir, load_sql(report_name))
        )


def test_job_reads_parameters_from_settings_file(spark, messy_dir, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {"as_of": "2025-01-01", "horizon_days": 2, "supplier_labels": {"1": "One"}}
        )
    )
    options = [
        "--settings",
        str(settings_path),
        "--as-of",
        "2025-10-02",
        "--result",
        str(tmp_path / "forecast"),
    ]
    assert main(["run", "weekday_forecast", "--input", messy_dir, *options]) == 0
    dates_df = StoredTable(spark, str(tmp_path / "forecast")).read().select("date")
    assert sorted(collect_tuples(dates_df)) == [
        (date(2025, 10, 2),),
        (date(2025, 10, 3),),
    ]


def test_rejects_unknown_setting():
    with pytest.raises(ValueError, match="dayly_goal"):
        Settings.from_json({"dayly_goal": 5})


def test_cli_lists_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert {line.split()[0] for line in lines} == {"run", "stream", "load"}
    assert all(line.endswith(".") for line in lines)

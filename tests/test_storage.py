"""Tests for stored tables, CSV I/O and scratch storage."""

import random
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.building import make_df
from tests.comparing import collect_tuples, collect_sorted
from tillroll.sources import files, quarantine, scratch
from tillroll.sources.csv_files import read_csv, write_csv, write_sorted_csv_files
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.versions import VersionedFolder


def rows(*pairs):
    return make_df("key int, value string", pairs)


def test_replace_keys_upserts_and_deletes_all_rows_per_key(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path)).publish(
        rows((1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "n"))
    )
    stored_table.replace_keys(
        rows((1, "x"), (None, "y"), (4, "d")),
        ["key"],
        withdraw=rows((2, None), (1, None)),
    )
    stored_table.replace_keys(rows((4, "e"), (4, "e")), ["key"]).append(rows((1, "z")))
    expected = [(None, "y"), (1, "x"), (1, "z"), (3, "c"), (4, "e"), (4, "e")]
    assert collect_sorted(StoredTable(spark, str(tmp_path)).read()) == expected
    with pytest.raises(ValueError, match="other key columns"):
        stored_table.replace_keys(rows(), ["value"])


def test_batch_append_is_idempotent_after_compaction(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), compact_after=2)
    for key in range(3):
        stored_table.append(rows((key, "a")), f"day/{key}")
    reopened_table = StoredTable(spark, str(tmp_path)).append(rows((0, "a")), "day/0")
    assert collect_sorted(reopened_table.read()) == [(0, "a"), (1, "a"), (2, "a")]
    assert len(reopened_table.versions.live) == 1
    assert [
        Path(folder).exists() for folder in reopened_table.versions.superseded()
    ] == [True] * 3


def test_compacts_small_deltas_without_rewriting_base_table(spark, tmp_path):
    rng = random.Random(1)
    expected = [(key, str(rng.random())) for key in range(5_000)]
    stored_table = StoredTable(spark, str(tmp_path), compact_after=3).publish(
        rows(*expected)
    )
    (base_version,) = stored_table.versions.live
    for step in range(12):
        new_row, deleted_key = (rng.randrange(4), str(step)), rng.randrange(4)
        if step % 3:
            stored_table.replace_keys(
                rows(new_row), ["key"], withdraw=rows((deleted_key, None))
            )
            expected = [
                row for row in expected if row[0] not in (new_row[0], deleted_key)
            ]
        else:
            stored_table.append(rows(new_row))
        expected.append(new_row)
        assert collect_sorted(stored_table.read()) == sorted(expected)
    assert (
        stored_table.versions.live[0] == base_version
        and len(stored_table.versions.live) <= 3
    )


def test_opening_versioned_folder_reads_only_one_commit(spark, tmp_path, monkeypatch):
    read_calls = []
    original_read_text = files.read_text
    monkeypatch.setattr(
        files,
        "read_text",
        lambda *args: read_calls.append(args) or original_read_text(*args),
    )
    for batch_id in range(40):
        VersionedFolder(spark, str(tmp_path)).commit(
            lambda folder: None, "append", f"batch-{batch_id}"
        )
    folder = VersionedFolder(spark, str(tmp_path))
    assert len(read_calls) == len(folder.live) == 40
    assert [
        batch_id
        for batch_id in range(42)
        if not folder.has_applied(f"batch-{batch_id}")
    ] == [40, 41]


def test_read_prunes_date_partitions(spark, tmp_path):
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3), None]
    stored_table = StoredTable(spark, str(tmp_path), partition_by=["day"])
    stored_table.publish(make_df("key int, day date", enumerate(days)))
    assert collect_sorted(
        stored_table.read({days[0], days[2], None, date(2030, 1, 1)})
    ) == [(0, days[0]), (2, days[2]), (3, None)]
    assert (
        len(stored_table.read({days[1]}).inputFiles()) == 1
        and stored_table.read(set()).isEmpty()
    )


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path)).publish(rows((1, "a")))
    failing_df = spark.range(2).select(
        col("id").alias("key"), raise_error("stopped").cast("string").alias("value")
    )
    with pytest.raises(Exception, match="stopped"):
        stored_table.publish(failing_df, "second")
    reopened_table = StoredTable(spark, str(tmp_path))
    assert collect_sorted(reopened_table.read()) == [(1, "a")]
    assert collect_sorted(reopened_table.publish(rows((2, "b")), "second").read()) == [
        (2, "b")
    ]


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    stale_writer = StoredTable(spark, str(tmp_path))
    StoredTable(spark, str(tmp_path)).publish(rows((1, "a")), "fast")
    with pytest.raises(RuntimeError, match="Another run"):
        stale_writer.publish(rows((2, "b")), "slow")


def test_reads_accepted_and_quarantined_rows_separately(spark, tmp_path):
    stored_df = quarantine.store_with_quarantine(
        rows((1, "a"), (2, "b"), (None, "c")), col("key") == 1, str(tmp_path)
    )
    assert stored_df.count() == 3
    assert collect_sorted(quarantine.read_accepted(spark, str(tmp_path))) == [(1, "a")]
    assert collect_sorted(quarantine.read_quarantine(spark, str(tmp_path))) == [
        (None, "c"),
        (2, "b"),
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, many_tasks):
    # These synthetic strings are designed to trigger CSV parser edge cases.
    tokens = ['"', "\\", ",", "\n", "\r", " ", "\t", "#", "0", "防", "\ufeff"]
    values = [
        None,
        "null",
        "x" * 40_000,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(tokens, repeat=length)
        ),
    ]
    source_df = make_df(
        "a string, b string, c string", [(value, value, value) for value in values]
    )
    write_csv(source_df, str(tmp_path / "files"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "files"), dict(source_df.dtypes))
    ) == collect_sorted(source_df)
    write_sorted_csv_files(
        source_df.withColumn("folder", lit("all")),
        str(tmp_path / "sorted"),
        "folder",
        ["a"],
    )
    (csv_path,) = tmp_path.glob("sorted/*/*.csv")
    assert collect_tuples(
        read_csv(spark, str(csv_path), dict(source_df.dtypes))
    ) == collect_sorted(source_df)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(rows((1, "a")), "outer")
    with scratch.scratch_scope(spark):
        inner_file, *_ = scratch.materialize(rows((2, "b")), "inner").inputFiles()
        assert scratch.shared_folder(spark).removeprefix("file:") in inner_file
    assert not Path(inner_file.removeprefix("file:")).exists()
    assert outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_spark)

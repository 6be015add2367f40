"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

_SMALLEST_FILE_ROWS = 2**12
_LARGEST_FILE_ROWS = 2**22

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_scope.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, table_name: str) -> str:
    """Return a table's output path under `output_dir`, or a new scratch path if `output_dir` is unset."""
    return (
        f"{output_dir}/{table_name}"
        if output_dir
        else scratch_folder(spark, table_name)
    )


def materialize(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    *,
    expected_rows: int | None = None,
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back with `reader` (default: its own session).

    This truncates the lineage and snapshots the data for reuse. Unlike a checkpoint, the Parquet copy supports
    column pruning and gives the planner accurate size statistics. Each task writes one file; for narrow rows
    spread over many tasks, pass `expected_rows` to avoid small files at the cost of an extra shuffle.
    """
    if expected_rows is not None:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        min_files, max_files = (
            expected_rows // size + 1
            for size in (_LARGEST_FILE_ROWS, _SMALLEST_FILE_ROWS)
        )
        rows = rows.repartition(max(min_files, min(max_files, parallelism)))
    spark = reader or rows.sparkSession
    scratch_dir = scratch_folder(spark, label)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    DataFrames built inside the block must be consumed inside it.
    """
    scratch_dir = scratch_folder(spark, "run")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = files.locate(spark, scratch_dir)
        fs.delete(hadoop_path, True)

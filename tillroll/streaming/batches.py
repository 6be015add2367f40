"""Read input files as streams and apply their micro-batches to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import files
from tillroll.sources.schemas import SCHEMAS, to_ddl
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.tables import InputError


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream an input table with its declared schema. Files beyond `files_per_batch` are deferred to later batches."""
    if not files.is_folder(spark, path):
        raise InputError(
            f"table {table} must be a folder of files to be streamed, but {path} is not"
        )
    reader = spark.readStream.format(file_format).schema(to_ddl(SCHEMAS[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).load(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives. Requires update output mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a burst of redeliveries
    does not skew one task. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.where("_is_new").drop("_is_new")


def result_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the result table in a job's `target` directory."""
    return StoredTable(spark, f"{target}/result")


def start(
    stream: DataFrame,
    mode: str,
    process_batch: Callable[[DataFrame, str], object],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's DataFrame and name.

    The query triggers every `interval` or, if none is given, processes all available input and stops.
    After a failure, Spark replays the last batch under the same name, which stored tables use as an idempotency key.
    Each batch is materialized first, so `process_batch` can reuse it without re-running stateful operators
    and can join it with adaptive query execution (AQE), which stateful streams disable.
    """
    spark = stream.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(
                materialize(batch_df, "batch", reader=spark), f"batch-{batch_id}"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(materialize_and_process)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{target}/checkpoint").start()

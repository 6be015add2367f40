"""Route valid rows to an accepted table and invalid rows to quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll.sources.stored_table import StoredTable

_TABLE_COLUMN = "table"
_ACCEPTED = "accepted"
_QUARANTINE = "quarantine"


def store_with_quarantine(df: DataFrame, is_valid: Column, path: str) -> DataFrame:
    """Publish valid rows to the accepted table, quarantine the rest, and return all stored rows.

    Both are partitions written in a single pass and a single commit, so they are always consistent.
    """
    routed = df.withColumn(
        _TABLE_COLUMN, when(is_valid, _ACCEPTED).otherwise(_QUARANTINE)
    )
    return (
        StoredTable(df.sparkSession, path, partition_by=[_TABLE_COLUMN])
        .publish(routed)
        .read()
        .drop(_TABLE_COLUMN)
    )


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the accepted rows from the latest commit at `path`."""
    return _read_partition(spark, path, _ACCEPTED)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined rows from the latest commit at `path`."""
    return _read_partition(spark, path, _QUARANTINE)


def _read_partition(spark: SparkSession, path: str, partition: str) -> DataFrame:
    return (
        StoredTable(spark, path)
        .read()
        .where(col(_TABLE_COLUMN) == partition)
        .drop(_TABLE_COLUMN)
    )

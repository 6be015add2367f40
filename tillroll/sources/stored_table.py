"""Versioned Parquet tables that support overwrite, append and upsert."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.types import StructType

from tillroll.operators.joins import lookup_join
from tillroll.sources import files
from tillroll.sources.scratch import output_folder
from tillroll.sources.versions import FULL, VERSION_COLUMN, Version, VersionedFolder

_APPEND = "append"
_CHANGES = "changes"
# Tombstone flag: null for an inserted row, false for an upserted row, true for a deleted key.
_WITHDRAWN = "_withdrawn"
# Spark's placeholder for a null value in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A merge-on-read table with atomic writes whose cost is proportional to the rows changed.

    Writes with a batch ID are idempotent: a batch that has already been applied is skipped. Once there are
    more than `compact_after` live versions, the newer ones are compacted. A version is rewritten only with
    at least as much newer data, which keeps write amplification logarithmic. An instance reads a snapshot
    of the table from when it was opened, plus its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        compact_after: int = 32,
    ) -> None:
        self.versions = VersionedFolder(spark, path)
        self._partition_by = partition_by
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return bool(self.versions.live)

    def has_applied(self, batch: str) -> bool:
        """Return whether the batch has already been committed."""
        return self.versions.has_applied(batch)

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read the current rows. For a date-partitioned table, pass `dates` to list and read only those partitions."""
        return (
            self._merge(self.versions.live, dates)
            .where(~col(_WITHDRAWN).eqNullSafe(True))
            .drop(_WITHDRAWN)
        )

    def read_or_empty(
        self, template_df: DataFrame, dates: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `template_df` before the first write."""
        return self.read(dates) if self.exists() else template_df.where(lit(False))

    def publish(self, df: DataFrame, batch: str | None = None) -> StoredTable:
        """Overwrite the table."""
        self._write(df, FULL, batch)
        return self

    def append(self, df: DataFrame, batch: str | None = None) -> StoredTable:
        """Append rows to the table."""
        self._write(df, _APPEND, batch)
        return self

    def replace_keys(
        self,
        df: DataFrame,
        keys: Sequence[str],
        batch: str | None = None,
        withdraw: DataFrame | None = None,
    ) -> StoredTable:
        """Upsert by key: delete all stored rows whose key appears in `df` or `withdraw`, then insert `df`.

        Every upsert to a table must use the same key columns, which must include its partition columns.
        """
        if not self.exists():
            return self.publish(df, batch)
        if any(version.keys not in ([], list(keys)) for version in self.versions.live):
            raise ValueError(
                f"{self.versions.path} is updated by other key columns than {list(keys)}"
            )
        df = df.withColumn(_WITHDRAWN, lit(False))
        if withdraw is not None:
            tombstones = withdraw.select(*keys, lit(True).alias(_WITHDRAWN))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._write(df, _CHANGES, batch, keys)
        return self

    def compact(self) -> StoredTable:
        """Rewrite the current rows as a single full version to minimize read cost."""
        return self.publish(self.read().hint("rebalance", *self._partition_by))

    def _merge(
        self, versions: Sequence[Version], dates: Collection[date | None] | None = None
    ) -> DataFrame:
        """Merge the given versions, keeping the rows and tombstones that a later one does not supersede."""
        df = self._scan(versions, dates)
        change_sets = [version for version in versions if version.kind == _CHANGES]
        if change_sets:
            keys = change_sets[-1].keys
            changes = self._scan(change_sets, dates).where(isnotnull(_WITHDRAWN))
            latest_versions = changes.groupBy(*keys).agg(
                F.max(VERSION_COLUMN).alias("_changed_in")
            )
            df = lookup_join(df, latest_versions, keys, match_nulls=True)
            df = df.where(
                col(VERSION_COLUMN) >= coalesce("_changed_in", VERSION_COLUMN)
            ).drop("_changed_in")
        return df.drop(VERSION_COLUMN)

    def _scan(
        self, versions: Sequence[Version], dates: Collection[date | None] | None
    ) -> DataFrame:
        spark, paths = self.versions.spark, list(map(self.versions.path_of, versions))
        if dates is not None:
            partition_values = ",".join(str(day or _NULL_PARTITION) for day in dates)
            pattern = f"{self._partition_by[0]}={{{partition_values}}}"
            paths = [
                path
                for version_dir in paths
                for path in files.glob_paths(spark, version_dir, pattern)
            ]
        schema = StructType.fromJson(json.loads(self.versions.newest().schema))
        read_schema = schema.add(_WITHDRAWN, "boolean").add(VERSION_COLUMN, "string")
        df = (
            spark.read.schema(read_schema)
            .option("basePath", self.versions.path)
            .parquet(*paths)
        )
        return df.select(*(f"`{name}`" for name in read_schema.names))

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch: str | None,
        keys: Sequence[str] = (),
        n_merged: int = 0,
    ) -> None:
        if self.versions.has_applied(batch):
            return
        writer = df.write.partitionBy(*self._partition_by)
        self.versions.commit(
            writer.parquet,
            kind,
            batch,
            df.drop(_WITHDRAWN).schema.json(),
            keys,
            n_merged,
        )
        if len(self.versions.live) > self._compact_after:
            self._merge_newer_versions()

    def _merge_newer_versions(self) -> None:
        live_versions = self.versions.live
        sizes = [
            files.size_in_bytes(self.versions.spark, self.versions.path_of(version))
            for version in live_versions
        ]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(live_versions) - 2,
        )
        if start == 0:
            self.compact()
            return
        keys = max(version.keys for version in live_versions[start:])
        merged = self._merge(live_versions[start:]).hint(
            "rebalance", *self._partition_by
        )
        self._write(
            merged,
            _CHANGES if keys else _APPEND,
            None,
            keys,
            len(live_versions) - start,
        )


def publish(df: DataFrame, output_dir: str | None, table_name: str) -> DataFrame:
    """Overwrite a job's output table with `df` and read the stored rows back."""
    spark = df.sparkSession
    return (
        StoredTable(spark, output_folder(spark, output_dir, table_name))
        .publish(df)
        .read()
    )

"""Atomic commits on plain file systems.

Every write goes to a new directory, which becomes visible only once a small commit file references it. A failed
run therefore leaves readers on the previous version. Nothing is overwritten or deleted, so concurrent
readers are unaffected; `superseded` lists the paths that a retention job may remove.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tillroll.sources import files

FULL = "full"
VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class Version:
    """A committed write. A `FULL` version supersedes all earlier versions; other kinds are incremental."""

    folder: str
    kind: str
    batch: str | None
    schema: str | None
    keys: list[str]


class VersionedFolder:
    """A directory of numbered versions that supports one writer at a time.

    Each commit file lists all live versions, so only the latest commit is read on open. A commit can record
    the name of its source batch, which lets a restarted job skip batches that it has already applied.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._commits = self._count_commits()
        commit_json = (
            files.read_text(spark, f"{path}/_commits/{self._commits - 1:09d}")
            if self._commits
            else "[]"
        )
        self.live = [Version(**version) for version in json.loads(commit_json)]

    def has_applied(self, batch: str | None) -> bool:
        """Return whether the named batch has already been committed."""
        if not batch or not self.live:
            return False
        return batch == self.newest().batch or files.exists(
            self.spark, f"{self.path}/_batches/{_batch_marker_name(batch)}"
        )

    def commit(
        self,
        write: Callable[[str], None],
        kind: str = FULL,
        batch: str | None = None,
        schema: str | None = None,
        keys: Sequence[str] = (),
        num_replaced: int = 0,
    ) -> None:
        """Call `write` with a new version path, then commit that version, replacing the last `num_replaced` ones."""
        commit_id = f"{self._commits:09d}"
        version = Version(
            f"{VERSION_COLUMN}=v{commit_id}-{uuid.uuid4().hex[:8]}",
            kind,
            batch,
            schema,
            list(keys),
        )
        write(self.path_of(version))
        # Write the previous batch's marker just before its commit stops being the latest.
        if self.live and self.newest().batch:
            files.touch(
                self.spark,
                f"{self.path}/_batches/{_batch_marker_name(self.newest().batch)}",
            )
        live = [
            *self.live[: 0 if kind == FULL else len(self.live) - num_replaced],
            version,
        ]
        try:
            files.create_text(
                self.spark,
                f"{self.path}/_commits",
                commit_id,
                json.dumps(list(map(asdict, live))),
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another run has written to {self.path} in the meantime"
            ) from error
        self.live, self._commits = live, self._commits + 1

    def newest(self) -> Version:
        """Return the latest committed version."""
        if not self.live:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return self.live[-1]

    def path_of(self, version: Version) -> str:
        """Return the full path of a version's directory."""
        return f"{self.path}/{version.folder}"

    def superseded(self) -> list[str]:
        """Return paths that no new reader needs: superseded versions and failed writes preceding the latest version."""
        live_dirs = {version.folder for version in self.live}
        dirs = files.list_names(self.spark, self.path, prefix=VERSION_COLUMN)
        return [
            f"{self.path}/{name}"
            for name in dirs
            if name not in live_dirs and name < max(live_dirs, default="")
        ]

    def _count_commits(self) -> int:
        """Count commits by exponential search. Commit IDs are contiguous, so no directory listing is needed."""

        def is_missing(commit_id: int) -> bool:
            return not files.exists(self.spark, f"{self.path}/_commits/{commit_id:09d}")

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )


def _batch_marker_name(batch: str) -> str:
    return hashlib.sha256(batch.encode()).hexdigest()

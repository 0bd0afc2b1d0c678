"""Versioned outputs with atomic commits, so an interrupted job never corrupts earlier results.

Each write goes to a new directory, ``<output>/<version>-<attempt>-<kind>``, and becomes visible
only once its commit marker exists. A rerun replaces the output by committing a higher version.
Streams use batch IDs as versions, so a replayed batch is a new attempt at the same version and
supersedes the previous attempt. Each output must have a single writer.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cotaste.sources import filesystem
from cotaste.workspace import mark_materialized

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(\d+)-(full|delta)(?:-from-(\d+))?")


class Commit(NamedTuple):
    """A directory containing a full snapshot or a delta from ``first_version`` to ``version``."""

    version: int
    attempt: int
    first_version: int
    is_full: bool
    path: str


class Output:
    """A directory of committed versions in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: dict[str, int] = {}

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists (earlier than ``before``, if given)."""
        return next(self._newest_first(before), None) is not None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new output."""
        return next((commit.version + 1 for commit in self._newest_first()), 0)

    def current_folder(self) -> str:
        """Return the directory of the latest committed version."""
        self._require()
        return next(self._newest_first()).path

    def commit(
        self,
        write_fn: Callable[[str], None],
        version: int | None = None,
        full: bool = True,
        first_version: int | None = None,
    ) -> str:
        """Write a new directory with ``write_fn``, mark it as committed, and return its path.

        A full snapshot supersedes all earlier versions. A delta adds to them, superseding only
        those from ``first_version`` onward, if given.
        """
        version = self.next_version() if version is None else version
        attempts = [
            candidate.attempt for candidate in self._folders(f"{version:08d}-*")
        ]
        kind = "full" if full else "delta"
        kind += "" if first_version is None else f"-from-{first_version}"
        commit_dir = f"{self.path}/{version:08d}-{max(attempts, default=0) + 1}-{kind}"
        write_fn(commit_dir)
        filesystem.touch(self.spark, f"{commit_dir}/{_COMMIT_MARKER}")
        self._written[commit_dir] = version
        return commit_dir

    def _remove_own_versions(self, before: int) -> None:
        """Delete this instance's commits older than version ``before``, unless needed to replay it."""
        live_dirs = {commit.path for commit in self._live_commits(before)}
        for commit_dir, version in list(self._written.items()):
            if version < before and commit_dir not in live_dirs:
                filesystem.remove(self.spark, commit_dir)
                del self._written[commit_dir]

    def _folders(self, pattern: str = "*") -> list[Commit]:
        names = filesystem.list_names(self.spark, f"{self.path}/{pattern}")
        candidates = []
        for match in filter(None, map(_COMMIT_FOLDER_PATTERN.fullmatch, names)):
            version, attempt, kind, first_version = match.groups(default=match[1])
            numeric_fields = map(int, (version, attempt, first_version))
            candidates.append(
                Commit(*numeric_fields, kind == "full", f"{self.path}/{match[0]}")
            )
        return candidates

    def _newest_first(self, before: int | None = None) -> Iterator[Commit]:
        """Yield the last committed attempt of each live version, back to the latest snapshot."""
        for candidate in sorted(self._folders(), reverse=True):
            if before is not None and candidate.version >= before:
                continue
            if filesystem.exists(self.spark, f"{candidate.path}/{_COMMIT_MARKER}"):
                yield candidate
                if candidate.is_full:
                    return
                before = candidate.first_version

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the latest full snapshot and subsequent deltas, oldest first."""
        return list(self._newest_first(before))[::-1]

    def _require(self, before: int | None = None) -> None:
        if not self.exists(before):
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")


class Table(Output):
    """A versioned Parquet table that supports overwrite and append."""

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        commit_dir = self.commit(df.write.parquet, version)
        return mark_materialized(self.spark.read.schema(df.schema).parquet(commit_dir))

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        commit_dir = self.commit(df.write.parquet, version, full=False)
        return mark_materialized(self.spark.read.schema(df.schema).parquet(commit_dir))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before`` if given."""
        self._require(before)
        commit_dirs = [commit.path for commit in self._live_commits(before)]
        return mark_materialized(self.spark.read.parquet(*commit_dirs))

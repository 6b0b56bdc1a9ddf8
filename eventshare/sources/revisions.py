"""Immutable revision folders and a commit log that make writes safe to interrupt and retry.

Overwriting a folder deletes before it renames, so a crash in between loses data. A job also cannot
overwrite its own input. Every write therefore goes to a new numbered folder, which becomes visible
only once a commit references it::

    root/revision=000001-archive/file_day=2020-05-01/...
    root/revision=000002-feed/file_day=2020-05-01/...      replaces only this partition
    root/_commits/000001
    root/_commits/000002

Each commit lists all live folders, so readers need only the latest commit, never a full directory
listing. A root supports one writer at a time and any number of readers.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count
from posixpath import dirname
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from eventshare.sources.files import HadoopFileSystem

# Keep replaced folders for this many commits (a day of 15-minute batches) for in-flight readers.
RETAINED_COMMITS = 96

_COMPACTION_RATIO = 3


class PartitionFolder(NamedTuple):
    """One partition of a revision, with its size in bytes."""

    path: str
    label: str
    partition: str
    size: int


@dataclass
class Commit:
    """A snapshot of the live ``folders``, oldest first, with writer metadata in ``notes``."""

    number: int = 0
    folders: list[PartitionFolder] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def partitions(self) -> dict[str, list[PartitionFolder]]:
        """Group the live folders by partition, oldest first."""
        folders_by_partition: dict[str, list[PartitionFolder]] = {}
        for folder in self.folders:
            folders_by_partition.setdefault(folder.partition, []).append(folder)
        return folders_by_partition

    def replace(
        self, old: Iterable[PartitionFolder], new: Iterable[PartitionFolder]
    ) -> None:
        """Remove ``old`` from the live folders and append ``new``."""
        old = set(old)
        self.folders = [*(folder for folder in self.folders if folder not in old), *new]


def due_for_compaction(folders: list[PartitionFolder]) -> list[PartitionFolder]:
    """Select a partition's folders for size-tiered compaction.

    Find the oldest folder whose successors total at least ``_COMPACTION_RATIO`` times its size, and
    return it with those successors. Rewriting only these keeps both the folder count and write
    amplification logarithmic in the partition's size.
    """
    newer_bytes = sum(folder.size for folder in folders)
    for index, folder in enumerate(folders):
        newer_bytes -= folder.size
        if newer_bytes >= _COMPACTION_RATIO * folder.size:
            return folders[index:]
    return []


class RevisionStore:
    """Manages the revisions under a root folder, which need not exist yet.

    A writer deletes its own replaced folders after the retention period. Folders from earlier runs
    are only reported by :meth:`superseded`, not deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._newest_seen = 0
        self._own: dict[str, set[str]] = {}
        self._replaced: deque[set[str]] = deque()

    def current(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        while self.files.exists(self._commit_path(self._newest_seen + 1)):
            step = 1
            while self.files.exists(self._commit_path(self._newest_seen + 2 * step)):
                step *= 2
            self._newest_seen += step
        if not self._newest_seen:
            return Commit()
        manifest = json.loads(
            self.files.first_line(self._commit_path(self._newest_seen))
        )
        folders = [
            PartitionFolder(self.root + path, *rest)
            for path, *rest in manifest["folders"]
        ]
        return Commit(self._newest_seen, folders, manifest["notes"])

    @contextmanager
    def add(self, label: str) -> Iterator[tuple[str, Commit]]:
        """Yield a new revision path and a pending commit, published only if the block succeeds."""
        commit = self.current()
        commit.number += 1
        paths_before = {folder.path for folder in commit.folders}
        base_path = f"{self.root}/revision={commit.number:06d}-{label}"
        candidates = (
            f"{base_path}-retry{attempt}" if attempt else base_path
            for attempt in count()
        )
        path = next(
            candidate for candidate in candidates if not self.files.exists(candidate)
        )
        yield path, commit

        folders = [
            (full_path.removeprefix(self.root), *rest)
            for full_path, *rest in commit.folders
        ]
        manifest_json = json.dumps({"folders": folders, "notes": commit.notes})
        self.files.publish(self._commit_path(commit.number), manifest_json.encode())
        paths_after = {folder.path for folder in commit.folders}
        self._retire(
            path,
            written=paths_after - paths_before,
            replaced=paths_before - paths_after,
        )

    def written_to(self, path: str, label: str) -> list[PartitionFolder]:
        """List the partition or table folders written under ``path``."""
        names = (
            child_path.rpartition("/")[2]
            for child_path in self.files.glob(f"{path}/[!_.]*")
        )
        return [
            PartitionFolder(
                f"{path}/{name}",
                label,
                name.split("=")[-1],
                self.files.size(f"{path}/{name}"),
            )
            for name in names
        ]

    def superseded(self) -> list[str]:
        """List folders that were replaced or never committed, for a retention job to delete."""
        commit = self.current()
        live_paths = {folder.path for folder in commit.folders}
        existing_paths = self.files.glob(f"{self.root}/revision=*/[!_.]*")
        path_parts = (existing_path.split("/")[-2:] for existing_path in existing_paths)
        paths = (
            f"{self.root}/{revision}/{name}"
            for revision, name in path_parts
            if int(revision.removeprefix("revision=").partition("-")[0])
            <= commit.number
        )
        return [path for path in paths if path not in live_paths]

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:06d}"

    def _retire(self, revision: str, written: set[str], replaced: set[str]) -> None:
        if written:
            self._own[revision] = written
        else:
            self.files.discard(revision)
        self._replaced.append({path for path in replaced if dirname(path) in self._own})
        if len(self._replaced) > RETAINED_COMMITS:
            for path in self._replaced.popleft():
                self._own[dirname(path)].remove(path)
                if self._own[dirname(path)]:
                    self.files.discard(path)
                else:
                    del self._own[dirname(path)]
                    self.files.discard(dirname(path))

"""Copy-on-write table versioning backed by a commit log.

An in-place overwrite deletes the old files before the new ones are ready, so a failure midway loses data.
Instead, each write goes to a new ``version=`` directory and becomes visible only once a commit file lists it
as active. Superseded directories remain until they are manually removed.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from marketloom.sources import storage

VERSION = "version"
COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class Snapshot:
    """Table state as of commit ``number``: the active ``folders`` under ``root`` and the number of ``buckets``."""

    spark: SparkSession
    root: str
    number: int
    folders: list[str]
    buckets: int = 1

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Snapshot":
        """Load the latest snapshot. Commit numbers are contiguous, so exponential search finds it in a few lookups."""

        def is_missing(commit_number: int) -> bool:
            return not storage.exists(spark, _commit_path(root, commit_number))

        if not storage.is_folder(spark, root) or is_missing(1):
            return cls(spark, root, 0, [])
        commit_number = 1
        while not is_missing(2 * commit_number):
            commit_number *= 2
        commit_number += bisect_left(
            range(commit_number + 1, 2 * commit_number), True, key=is_missing
        )
        manifest = json.loads(
            storage.read_text(spark, _commit_path(root, commit_number))
        )
        return cls(spark, root, commit_number, manifest["folders"], manifest["buckets"])

    @property
    def paths(self) -> list[str]:
        return [f"{self.root}/{folder}" for folder in self.folders]

    @property
    def partitions(self) -> list[str]:
        """The partition path of each directory without its version prefix, such as ``year=2025/bucket=3``."""
        return [folder.partition("/")[2] for folder in self.folders]

    def within(self, partitions: set[str]) -> "Snapshot":
        """Return a copy of the snapshot restricted to the given partitions."""
        folders = [
            folder
            for folder, partition in zip(self.folders, self.partitions)
            if partition in partitions
        ]
        return replace(self, folders=folders)

    def appended_folders(self, min_folders: int) -> list[str]:
        """Return all but the oldest directory of each partition with at least ``min_folders`` directories."""
        by_partition = {}
        for folder, partition in zip(self.folders, self.partitions):
            by_partition.setdefault(partition, []).append(folder)
        return [
            folder
            for folders in by_partition.values()
            if len(folders) >= min_folders
            for folder in folders[1:]
        ]

    def partition_folders(self, folder: str) -> list[str]:
        """Recursively list the ``bucket=`` directories under ``folder``."""
        if folder.rpartition("/")[2].startswith("bucket="):
            return [folder]
        names = [
            name
            for name in storage.list_names(self.spark, f"{self.root}/{folder}")
            if "=" in name
        ]
        return [
            path
            for name in names
            for path in self.partition_folders(f"{folder}/{name}")
        ]

    def superseded_paths(self) -> list[str]:
        """List the partition directories that were replaced or never committed."""
        versions = [
            name
            for name in storage.list_names(self.spark, self.root)
            if name.startswith(f"{VERSION}=")
        ]
        all_folders = {
            folder for version in versions for folder in self.partition_folders(version)
        }
        return (
            [
                f"{self.root}/{folder}"
                for folder in sorted(all_folders - set(self.folders))
            ]
            if self.number
            else []
        )

    def commit(self, folders: list[str]) -> None:
        """Commit ``folders`` as the active set. Raises ``FileExistsError`` if another writer committed first."""
        manifest_json = json.dumps({"folders": folders, "buckets": self.buckets})
        storage.create_text_file(
            self.spark, _commit_path(self.root, self.number + 1), manifest_json
        )


def _commit_path(root: str, commit_number: int) -> str:
    return f"{root}/{COMMITS_DIR}/{commit_number:012}.json"


def new_version_name() -> str:
    """Generate a unique ``version=`` directory name for a new write."""
    return f"{VERSION}={storage.generate_unique_name()}"

"""A small key-value store with optimistic concurrency control, stored as numbered JSON files. The latest is current."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from farehouse.errors import ConcurrentModification
from farehouse.sources import files

Entries = dict[str, dict]


class VersionLog:
    """A folder of numbered version files. Each update writes the next version, which only one job can create."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known: int | None = None

    def current(self) -> Entries:
        """Return the entries of the latest version."""
        return self._read(self._latest())

    def update(self, updates: Entries, expected: Mapping[str, dict | None]) -> None:
        """Apply the updates atomically, or raise ``ConcurrentModification`` if an ``expected`` entry has changed."""
        while updates:
            version = self._latest()
            entries = self._read(version)
            if conflicting_keys := [
                key for key, entry in expected.items() if entries.get(key) != entry
            ]:
                raise ConcurrentModification(
                    f"{', '.join(conflicting_keys)} changed while this job ran; see {self._file(version)}"
                )
            next_version_path = self._file(version + 1)
            if files.write_text_atomically(
                self._spark, next_version_path, json.dumps(entries | updates, indent=1)
            ):
                return
            if not files.exists(self._spark, next_version_path):
                raise OSError(f"could not write {next_version_path}")

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def _read(self, version: int) -> Entries:
        return (
            json.loads(files.read_text(self._spark, self._file(version)))
            if version
            else {}
        )

    def _latest(self) -> int:
        version = self._known
        if version is None:
            names = files.children(self._spark, self._folder)
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while files.exists(self._spark, self._file(version + 1)):
            version += 1
        self._known = version
        return version

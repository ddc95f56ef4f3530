"""Manifest-based tracking of a table's current snapshot.

Parquet files are immutable. Spark writes new files to a version directory, and a small manifest lists
the active directories. Renaming the manifest into place commits the write atomically, so a failed write
leaves the previous snapshot intact, and a read planned before a write still finds its files.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Iterable, Sequence
from threading import Lock
from typing import NamedTuple

from haulhouse.sources.files import Folder

PARTITION_COLUMN = "part"

# How long superseded directories are retained for reads that were already planned.
GRACE_SECONDS = 3_600

# Run ID included in the paths this process writes. The process only ever deletes paths with this ID.
_THIS_RUN = uuid.uuid4().hex[:12]


class Segment(NamedTuple):
    """The output of one write to one partition. Keyed tables also record the row count and min/max key (as strings)."""

    partition: str
    version: str
    rows: int | None = None
    lowest: str | None = None
    highest: str | None = None
    null_keys: int = 0

    @property
    def name(self) -> str:
        """The segment's path relative to the table directory."""
        return f"{self.version}/{PARTITION_COLUMN}={self.partition}"


class TableSnapshot:
    """The current segments of the table in ``folder``."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._lists = folder / "_contents"
        self._expiring: deque[tuple[float, Folder]] = deque()
        self._lock = Lock()

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return self._latest() is not None

    def read(self) -> list[Segment]:
        """Return the current segments, or an empty list if no snapshot has been committed."""
        return self._listed_in(self._latest())

    @staticmethod
    def new_version() -> str:
        """Generate a unique version directory name for the next write."""
        return f"v-{_THIS_RUN}-{uuid.uuid4().hex[:12]}"

    def publish(self, segments: Sequence[Segment]) -> None:
        """Commit ``segments`` as the current snapshot with a single rename."""
        with self._lock:
            latest_manifest = self._latest()
            sequence_number = (
                int(latest_manifest.partition("-")[0]) + 1 if latest_manifest else 1
            )
            temp_manifest = self._lists / f"{self.new_version()}.draft"
            temp_manifest.write_text(json.dumps(segments))
            temp_manifest.move_to(
                self._lists / f"{sequence_number:012}-{_THIS_RUN}.json"
            )
            superseded_versions = {
                segment.version for segment in self._listed_in(latest_manifest)
            } - {segment.version for segment in segments}
            self._expire(
                [self._folder / name for name in superseded_versions]
                + ([self._lists / latest_manifest] if latest_manifest else [])
            )

    def superseded(self) -> list[str]:
        """List unreferenced version directories. Those from earlier runs are left for a retention job to delete."""
        active_versions = {segment.version for segment in self.read()}
        unreferenced_versions = [
            name
            for name in self._folder.names()
            if name.startswith("v-") and name not in active_versions
        ]
        return [(self._folder / name).path for name in sorted(unreferenced_versions)]

    def _latest(self) -> str | None:
        return self._lists.last_name("*.json")

    def _listed_in(self, name: str | None) -> list[Segment]:
        return (
            [
                Segment(*fields)
                for fields in json.loads((self._lists / name).read_text())
            ]
            if name
            else []
        )

    def _expire(self, superseded_paths: Iterable[Folder]) -> None:
        """Delete this run's superseded files after the grace period, as a stream can keep producing them for months."""
        now = time.monotonic()
        self._expiring.extend(
            (now, entry)
            for entry in superseded_paths
            if _THIS_RUN in entry.path.rpartition("/")[2]
        )
        while self._expiring and now - self._expiring[0][0] >= GRACE_SECONDS:
            self._expiring.popleft()[1].remove()

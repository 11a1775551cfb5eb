"""Persistent manifest of a table's verified partitions, from which any catalog can be rebuilt."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from tillroll.sources.storage import Storage

_MANIFEST_FILE = "partitions.json"


@dataclass(frozen=True)
class PartitionManifest:
    """Maps each verified batch to the verified version of its partition folder.

    Each update is committed as a new numbered folder with a single rename, so all batches in a load are marked
    as verified atomically.
    """

    storage: Storage
    path: str

    def read(self) -> dict[str, str] | None:
        """Return the partition versions by batch ID, or ``None`` if no manifest has been written."""
        latest = self._latest()
        return (
            json.loads(self.storage.read_line(f"{self.path}/{latest}/{_MANIFEST_FILE}"))
            if latest
            else None
        )

    def write(self, versions: Mapping[str, str]) -> None:
        with self.storage.staging(self.path) as staging:
            self.storage.write_line(
                f"{staging}/record/{_MANIFEST_FILE}",
                json.dumps(versions, sort_keys=True),
            )
            self.storage.move(f"{staging}/record", f"{self.path}/{self._latest() + 1}")

    def _latest(self) -> int:
        return max(map(int, self.storage.subfolders(self.path)), default=0)

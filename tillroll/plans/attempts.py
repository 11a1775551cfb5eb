"""Registry maintenance: track batch status during a run and upsert external status updates."""

import logging
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillroll.operators.batches import materialise_locally
from tillroll.operators.registry import (
    FAILED,
    NO_ERROR,
    RUNNING,
    STILL_RUNNING,
    SUCCESS,
    get_latest_updates,
)
from tillroll.schema import REGISTRY
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import create_small_df

log = logging.getLogger(__name__)


def upsert_registry(lake: Lake, updates: DataFrame) -> DataFrame:
    """Upsert each batch's update with the highest ``update_no``, and return the stored registry."""
    lake.registry.write(get_latest_updates(updates))
    return lake.registry.read()


@dataclass
class _RegistryEntry:
    """A registry row."""

    batch_id: str
    input_path: str
    start_time: str
    end_time: str = STILL_RUNNING
    input_records: int = 0
    clean_records: int = 0
    rejected_records: int = 0
    status: str = RUNNING
    error_message: str = NO_ERROR

    def end(self, status: str, message: str) -> None:
        self.status, self.error_message, self.end_time = status, message, _now()
        if status == FAILED:
            log.error("Batch %s failed: %s", self.batch_id, message)


class AttemptTracker:
    """Tracks the registry rows of one run's batches, which start as RUNNING and end as FAILED or SUCCESS."""

    def __init__(self, lake: Lake, accepted_files: DataFrame) -> None:
        self._lake = lake
        # The common path of a batch's min and max file paths is also the common path of all its files.
        path_bounds = (
            accepted_files.groupBy("batch_id")
            .agg(F.min("file_path"), F.max("file_path"))
            .collect()
        )
        self._entries = {
            batch: _RegistryEntry(batch, posixpath.commonpath(paths), _now())
            for batch, *paths in path_bounds
        }

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Record the start of a stage for the running batches, and mark them FAILED if it raises."""
        log.info(
            "%s: %s",
            name,
            ", ".join(sorted(entry.batch_id for entry in self._running())),
        )
        for entry in self._running():
            entry.error_message = f"{name} started"
        self._save()
        try:
            yield
        except Exception as error:
            summary = str(error).strip().partition("\n")[0]
            for entry in self._running():
                entry.end(FAILED, f"{name} failed: {type(error).__name__}: {summary}")
            self._save()
            raise

    def note_counts(self, counts: Row) -> None:
        entry = self._entries[counts.batch_id]
        entry.input_records = counts.input_records
        entry.clean_records = counts.clean_records
        entry.rejected_records = counts.rejected_records

    def fail(self, batch_id: str, message: str) -> None:
        self._entries[batch_id].end(FAILED, message)

    def succeed(self) -> None:
        """Mark every batch that is still running as SUCCESS and save the registry."""
        for entry in self._running():
            entry.end(SUCCESS, NO_ERROR)
        self._save()

    def failed(self) -> list[str]:
        return [
            batch for batch, entry in self._entries.items() if entry.status == FAILED
        ]

    def clean_counts(self) -> dict[str, int]:
        """Return the clean record count of each batch that is still running."""
        return {entry.batch_id: entry.clean_records for entry in self._running()}

    def hoped_for_registry(self) -> DataFrame:
        """Return the registry as if the run had succeeded, so each of its batches can be training data for the next."""
        other_batches = self._lake.registry.read().filter(
            ~F.col("batch_id").isin(*self._entries)
        )
        success_rows = [
            astuple(replace(entry, status=SUCCESS)) for entry in self._running()
        ]
        return materialise_locally(
            other_batches.union(
                create_small_df(self._lake.spark, success_rows, REGISTRY)
            )
        )

    def _running(self) -> list[_RegistryEntry]:
        return [entry for entry in self._entries.values() if entry.status == RUNNING]

    def _save(self) -> None:
        self._lake.registry.write(
            create_small_df(
                self._lake.spark, map(astuple, self._entries.values()), REGISTRY
            )
        )


def _now() -> str:
    return f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC"

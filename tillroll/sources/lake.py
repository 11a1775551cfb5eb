"""The data lake layout: all of a deployment's data under one root on a shared file system."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.operators.batches import collect_batch_ids
from tillroll.operators.registry import filter_successful
from tillroll.sources.batch_folders import BatchPartitionStore, escape_batch_id
from tillroll.sources.catalog import CatalogTable, derive_table_name
from tillroll.sources.change_log import SnapshotLog, UpsertLog
from tillroll.sources.partition_record import PartitionManifest
from tillroll.sources.storage import Storage

log = logging.getLogger(__name__)

LANDING_FOLDER = "raw"
CLEAN_FOLDER = "clean"
REPORTS_FOLDER = "reports"


@dataclass(frozen=True)
class ReportType:
    """One of the four report types. A report is considered published once its text file exists."""

    name: str
    text_file: str
    main_csv: str


WEEKLY = ReportType("weekly", "weekly_summary.txt", "product_summary.csv")
RECOMMENDATIONS = ReportType(
    "recommendations", "recommendations.txt", "recommendations.csv"
)
EVALUATION = ReportType("evaluation", "evaluation.txt", "evaluation.csv")
HISTORICAL = ReportType("historical", "historical_summary.txt", "weekly_trend.csv")
BATCH_REPORTS = (WEEKLY, RECOMMENDATIONS, EVALUATION)
REPORTS = (*BATCH_REPORTS, HISTORICAL)


class Lake:
    """The datasets under ``root``. Each is created on first write and supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, table_name: str | None = None
    ) -> None:
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = root = self.storage.qualified(root).rstrip("/")
        self.landing_zone = f"{root}/{LANDING_FOLDER}"
        self.clean = BatchPartitionStore(
            spark, f"{root}/{CLEAN_FOLDER}", schema.TRANSACTIONS
        )
        self.quarantines = {
            kind: BatchPartitionStore(spark, f"{root}/reject/{kind}", schema.QUARANTINE)
            for kind in schema.REJECT_KINDS
        }
        self.removed = UpsertLog(
            spark,
            f"{root}/reject/removed",
            schema.REMOVED_ROWS,
            keys=schema.REMOVED_ROWS.names[:-1],
        )
        self.registry = UpsertLog(
            spark, f"{root}/registry", schema.REGISTRY, keys=["batch_id"], fold_every=1
        )
        self.ledger = UpsertLog(
            spark, f"{root}/ledger", schema.LEDGER, keys=["file_path"]
        )
        self.rules = BatchPartitionStore(spark, f"{root}/rules", schema.RULES)
        self.digests = BatchPartitionStore(
            spark, f"{root}/history/digests", schema.DIGESTS
        )
        self.id_counts = SnapshotLog(
            spark, f"{root}/history/id_counts", schema.ID_COUNTS
        )
        self.sketches = UpsertLog(
            spark, f"{root}/sketches", schema.SKETCHES, keys=["batch_id"], fold_every=1
        )
        self.trend = SnapshotLog(spark, f"{root}/trend", schema.TREND)
        self.table = CatalogTable(table_name or derive_table_name(root), self.clean)
        self._record = PartitionManifest(self.storage, f"{root}/partitions")
        self._verified: dict[str, str] | None = None

    def open_table(self) -> CatalogTable:
        """Return the transactions table, syncing it with storage via `reopen` on first use."""
        if self._verified is None:
            self.reopen()
        return self.table

    def reopen(self) -> list[str]:
        """Sync the table's partitions to the verified batches in storage. Returns the batches whose data is missing.

        An overwrite interrupted before verification is rolled back: the new folder, if present, is moved aside
        and the verified one is restored. This operation is idempotent.
        """
        manifest = self._record.read()
        if manifest is None:
            self._record.write(manifest := self._versions(self._finished_batches()))
        missing_batches = [
            batch
            for batch, version in manifest.items()
            if not self._restore(batch, version)
        ]
        self._verified = manifest
        self.table.create()
        self.table.unregister(set(self.table.partitions()) - set(manifest))
        self._drop_lost(missing_batches)
        self.table.add({batch: self.clean.folder(batch) for batch in self._verified})
        return missing_batches

    def drop_orphans(self) -> list[str]:
        """Drop partitions whose folder is missing and return their batch ids. Does not register untracked folders."""
        missing_batches = self.reopen() if self._verified is None else []
        orphans = set(self.table.partitions()) - set(self.clean.batches())
        self._drop_lost(orphans)
        return sorted(orphans.union(missing_batches))

    def verified(self) -> Mapping[str, str]:
        """Map each batch in the table to its version, which changes whenever the batch is overwritten."""
        self.open_table()
        return self._verified

    def admit(self, batch_ids: Collection[str]) -> None:
        """Mark the batches' current clean folders as verified and register them as table partitions."""
        self._save({**self.verified(), **self._versions(batch_ids)})
        self.table.add({batch: self.clean.folder(batch) for batch in batch_ids})

    def transactions(self) -> DataFrame:
        """Read all rows of the transactions table."""
        return self.open_table().read()

    def withdraw(self, batch_ids: Collection[str]) -> None:
        """Permanently remove batches from the table and move their clean folders aside."""
        self._forget(batch_ids)
        for batch in batch_ids:
            self.storage.set_aside(self.clean.folder(batch))

    def quarantined(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Return the union of both quarantine datasets, labelled by ``reject_kind``."""
        quarantine_dfs = (
            store.read(batch_ids).withColumn("reject_kind", F.lit(kind))
            for kind, store in self.quarantines.items()
        )
        return reduce(DataFrame.union, quarantine_dfs)

    def report_folder(self, report: ReportType, batch_id: str | None = None) -> str:
        """Return the folder for a report type, or its subfolder for the given batch."""
        folder = f"{self.root}/{REPORTS_FOLDER}/{report.name}"
        return folder if batch_id is None else f"{folder}/{escape_batch_id(batch_id)}"

    def _versions(self, batch_ids: Collection[str]) -> dict[str, str]:
        return {
            batch: self.storage.first_part(self.clean.folder(batch))
            for batch in batch_ids
        }

    def _finished_batches(self) -> set[str]:
        """Return successful batches that have a clean folder. These count as verified if no manifest exists yet."""
        stored_batches = set(self.clean.batches())
        return stored_batches and stored_batches.intersection(
            collect_batch_ids(filter_successful(self.registry.read()))
        )

    def _restore(self, batch: str, version: str) -> bool:
        """Restore the batch's folder to the given version if needed. Returns whether that version still exists."""

        def matches_version(folder: str) -> bool:
            return self.storage.exists(f"{folder}/{version}") and bool(
                version or not self.storage.first_part(folder)
            )

        folder = self.clean.folder(batch)
        if matches_version(folder):
            return True
        if backup := next(
            filter(matches_version, self.storage.earlier_versions(folder)), None
        ):
            log.warning(
                "The replacement of batch %s was not finished; its verified rows are restored",
                batch,
            )
            self.storage.publish(backup, folder)
        return backup is not None

    def _drop_lost(self, batch_ids: Collection[str]) -> None:
        for batch in sorted(batch_ids):
            log.warning("The data of batch %s is gone; its partition is dropped", batch)
        self._forget(batch_ids)

    def _forget(self, batch_ids: Collection[str]) -> None:
        self._save(
            {
                batch: version
                for batch, version in self.verified().items()
                if batch not in batch_ids
            }
        )
        self.table.unregister(batch_ids)

    def _save(self, versions: dict[str, str]) -> None:
        if versions != self._verified:
            self._record.write(versions)
            self._verified = versions

"""Datasets partitioned by batch, where each partition is always overwritten in full."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.scratch import create_small_df
from tillroll.sources.storage import Storage

_PARTITION_PREFIX = "batch_id="


def escape_batch_id(batch_id: str) -> str:
    """Escape a batch id for use as a single path component. Well-formed ids are unchanged."""
    if not batch_id:
        raise ValueError("An empty batch id cannot name a folder")
    return re.sub(
        r"^_|[^\w\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", batch_id
    )


def parse_batch_id(partition: str) -> str:
    """Extract the batch id from a partition name such as ``batch_id=2026-W05``."""
    return unquote(partition.removeprefix(_PARTITION_PREFIX))


def list_partition_folders(storage: Storage, path: str) -> dict[str, str]:
    """Map each batch id to its folder under a path partitioned by ``batch_id``."""
    return {
        parse_batch_id(name): f"{path}/{name}"
        for name in storage.subfolders(path)
        if name.startswith(_PARTITION_PREFIX)
    }


@dataclass(frozen=True)
class BatchPartitionStore:
    """A dataset stored under ``<path>/batch_id=<id>/``, so any Spark reader can use partition pruning."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def folder(self, batch_id: str) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{escape_batch_id(batch_id)}"

    def batches(self) -> list[str]:
        """List the batches that have a partition folder, including empty ones."""
        return list(list_partition_folders(Storage(self.spark, self.path), self.path))

    def read(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given batches (all by default) without listing the files of other partitions."""
        folders = [
            self.folder(batch)
            for batch in self.batches()
            if batch_ids is None or batch in batch_ids
        ]
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.options(basePath=self.path, **self.options)
        return reader.load(folders, self.file_format, self.schema).select(
            *self.schema.names
        )

    def replace(self, rows: DataFrame, batch_ids: Collection[str] = ()) -> list[str]:
        """Overwrite every partition present in ``rows``, and truncate any others in ``batch_ids``.

        Nothing is overwritten until all rows are staged. Returns the ids of the overwritten batches.
        """
        storage = Storage(self.spark, self.path)
        with storage.staging(self.path) as staging:
            writer = rows.select(*self.schema.names).write.partitionBy("batch_id")
            writer.save(f"{staging}/rows", self.file_format, **self.options)
            return self.take_over(f"{staging}/rows", batch_ids)

    def take_over(
        self, staging_path: str, batch_ids: Collection[str] = ()
    ) -> list[str]:
        """Like `replace`, but move batch partitions that are already staged into place."""
        storage = Storage(self.spark, self.path)
        staged = list_partition_folders(storage, staging_path)
        for batch in set(batch_ids) - set(staged):
            staged[batch] = f"{staging_path}/_empty/{escape_batch_id(batch)}"
            storage.make_folder(staged[batch])
        for batch, folder in staged.items():
            storage.publish(folder, self.folder(batch))
        return sorted(staged)

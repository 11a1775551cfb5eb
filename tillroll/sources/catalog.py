"""Expose batch folders in the catalog as an external table with one partition per loaded batch."""

import hashlib
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.settings import SettingError
from tillroll.sources.batch_folders import BatchPartitionStore, parse_batch_id
from tillroll.sources.storage import Storage


def derive_table_name(path: str) -> str:
    """Derive a unique table name from the path, for deployments that do not configure one."""
    return f"transactions_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class CatalogTable:
    """An external table over batch folders. Partition changes are metadata-only."""

    name: str
    folders: BatchPartitionStore

    def __post_init__(self) -> None:
        if not re.fullmatch(r"(\w+\.)?\w+", self.name, re.ASCII):
            raise SettingError(
                f"{self.name!r} is not a table name; expected [database.]table"
            )

    def create(self) -> bool:
        """Create the table and its database if missing. Returns whether the table was created."""
        store = self.folders
        catalog = self.folders.spark.catalog
        if catalog.tableExists(self.name):
            return False
        database = self.name.rpartition(".")[0]
        if database:
            self._sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        Storage(store.spark, store.path).make_folder(store.path)
        options = {**store.options, "path": store.path}
        self._sql(
            f"CREATE TABLE {self.name} ({store.schema.toDDL()}) USING {store.file_format} "
            f"OPTIONS ({', '.join(f'`{option}` = ?' for option in options)}) PARTITIONED BY (batch_id)",
            *options.values(),
        )
        return True

    def read(self) -> DataFrame:
        """Read the table, first refreshing Spark's cached file listing in case a folder was replaced."""
        self.folders.spark.catalog.refreshTable(self.name)
        return self.folders.spark.table(self.name)

    def partitions(self) -> list[str]:
        return sorted(
            parse_batch_id(row.partition)
            for row in self._sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def add(self, locations: Mapping[str, str]) -> None:
        """Add a partition at the given location for each batch that does not have one yet."""
        if new_batches := sorted(set(locations) - set(self.partitions())):
            clauses = " ".join(
                ["PARTITION (batch_id = ?) LOCATION ?"] * len(new_batches)
            )
            values = [
                value for batch in new_batches for value in (batch, locations[batch])
            ]
            self._sql(f"ALTER TABLE {self.name} ADD {clauses}", *values)

    def register(self, batch_ids: Collection[str]) -> None:
        """Register the batch folders as partitions, updating the location of any that already exist."""
        existing_batches = set(self.partitions()).intersection(batch_ids)
        for batch in existing_batches:
            statement = (
                f"ALTER TABLE {self.name} PARTITION (batch_id = ?) SET LOCATION ?"
            )
            self._sql(statement, batch, self.folders.folder(batch))
        self.add({batch: self.folders.folder(batch) for batch in batch_ids})
        self.folders.spark.catalog.refreshTable(self.name)

    def unregister(self, batch_ids: Collection[str]) -> None:
        """Drop the batches' partitions from the table without deleting their files."""
        if not batch_ids:
            return
        if self.folders.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise SettingError(
                f"{self.name} is not an external table; dropping partitions would delete data"
            )
        clauses = ", ".join(["PARTITION (batch_id = ?)"] * len(batch_ids))
        self._sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}", *batch_ids)

    def _sql(self, statement: str, *values: str) -> DataFrame:
        """Run SQL, binding each ``?`` by name because Spark misorders large numbers of positional markers in DDL."""
        params = {f"value_{index}": value for index, value in enumerate(values)}
        return self.folders.spark.sql(
            statement.replace("?", ":{}").format(*params), params
        )

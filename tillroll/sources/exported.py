"""Read a deployment exported as Parquet tables: ``<folder>/<table>.parquet``, each a file or a folder of part files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schema
from tillroll.operators.landing import Landing
from tillroll.sources.inventory import Inventory
from tillroll.sources.lake import LANDING_FOLDER
from tillroll.sources.storage import Storage

# Approximate number of bytes read per micro-batch when streaming an exported table.
_BYTES_PER_MICRO_BATCH = 64 * 1024**3


@dataclass(frozen=True)
class ExportedTables:
    """Reader for the tables in ``folder``. Paths in the data refer to the store's original location, ``root``."""

    spark: SparkSession
    folder: str
    root: str = "/lake"

    def transactions(self, stream: bool = False) -> DataFrame:
        """Read the transactions loaded by earlier runs."""
        return self._read("loaded_transactions", schema.TRANSACTIONS, stream)

    def quarantined(self) -> DataFrame:
        """Read the rows quarantined by earlier runs."""
        return self._read("quarantined_rows", schema.QUARANTINE_EXPORT)

    def raw_rows(self, stream: bool = False) -> DataFrame:
        """Read raw rows that were delivered already split into fields."""
        raw_df = self._read("raw_transactions", schema.RAW_ROWS, stream)
        return raw_df.withColumn("source_file", F.lit(None).cast("string"))

    def landing(self) -> Landing:
        """Read the pending files in the landing zone."""
        files_df = self._read("landing_files", schema.LANDING_FILES)
        return Landing(files_df, self.landing_lines(), f"{self.root}/{LANDING_FOLDER}")

    def landing_lines(self, stream: bool = False) -> DataFrame:
        """Read the text lines of the landing files."""
        return self._read("landing_lines", schema.LANDING_LINES, stream)

    def registry(self) -> DataFrame:
        """Read the batch registry."""
        return self._read("batch_registry", schema.REGISTRY)

    def registry_updates(self, stream: bool = False) -> DataFrame:
        """Read state changes that have not been applied to the registry yet."""
        return self._read("registry_updates", schema.REGISTRY_UPDATES, stream)

    def partitions(self) -> DataFrame:
        """Read the catalog's partition metadata for the transactions table."""
        return self._read("table_partitions", schema.TABLE_PARTITIONS)

    def inventory(self) -> Inventory:
        """Build an inventory of clean folders and reports from the exported file listing."""
        return Inventory.from_listing(
            self._read("stored_paths", schema.STORED_PATHS), self.root
        )

    def _read(
        self, table: str, table_schema: StructType, stream: bool = False
    ) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        if not stream:
            return self.spark.read.schema(table_schema).parquet(path)
        if not Storage(self.spark, path).is_folder(path):
            # The streaming file source needs a folder or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{table}}}.parquet"
        reader = self.spark.readStream.schema(table_schema).option(
            "maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH
        )
        return reader.parquet(path)

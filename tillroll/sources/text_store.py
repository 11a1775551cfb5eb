"""Readers for deployments that store data as plain tab-delimited text, without quoting or escaping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.schema import (
    RAW_COLUMNS,
    FIELDS,
    QUARANTINE_EXPORT,
    REGISTRY,
    TRANSACTIONS,
)


@dataclass(frozen=True)
class TextStore:
    """Reads ``<root>/clean/<batch_id>/``, ``<root>/reject/<batch_id>/<reject_kind>/`` and a registry file.

    Only the registry has a header. An empty field is read as an empty string, or as null in a numeric column.
    """

    spark: SparkSession
    root: str
    registry_file: str

    def transactions(self) -> DataFrame:
        """Read the clean rows of all batches."""
        data_cols = _parse_fields([TRANSACTIONS[name] for name in FIELDS])
        return self._lines_under("clean").select(
            *data_cols, _folder(1).alias("batch_id")
        )

    def quarantined(self) -> DataFrame:
        """Read the rejected rows of all batches."""
        partition_cols = _folder(2).alias("batch_id"), _folder(1).alias("reject_kind")
        return self._lines_under("reject").select(
            *partition_cols,
            *_parse_fields([QUARANTINE_EXPORT[name] for name in RAW_COLUMNS]),
        )

    def registry(self) -> DataFrame:
        """Read the batch registry."""
        df = self.spark.read.text(self.registry_file).select(
            *_parse_fields(REGISTRY.fields)
        )
        return df.filter(~F.col("batch_id").isin("", "batch_id"))

    def _lines_under(self, folder: str) -> DataFrame:
        return self.spark.read.text(f"{self.root}/{folder}", recursiveFileLookup=True)


def _parse_fields(fields: Sequence[StructField]) -> list[Column]:
    values = F.split("value", "\t")
    return [
        F.get(values, index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(fields)
    ]


def _folder(levels_up: int) -> Column:
    """Extract the name of the folder ``levels_up`` levels above the row's source file."""
    return F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-1 - levels_up))

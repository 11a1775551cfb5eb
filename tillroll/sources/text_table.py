"""Store the transactions table as tab-delimited text, for tools that cannot read Parquet."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import TEXT_FIELDS, TRANSACTIONS
from tillroll.sources.batch_folders import BatchPartitionStore
from tillroll.sources.catalog import CatalogTable, derive_table_name
from tillroll.sources.storage import Storage

# Nulls are written as \N and empty strings as "".
_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Escape these characters as \uXXXX so that each record is one line with 15 tabs, files stay splittable and no
# string is parsed as null. The backslash must come first: it is escaped before the others and unescaped after them.
_ESCAPES = {char: rf"\u{ord(char):04X}" for char in "\\\t\n\r\x00\N{BYTE ORDER MARK}"}


def write_text_table(
    transactions: DataFrame, path: str, table_name: str | None = None
) -> str:
    """Write one text partition per batch, register a catalog table over them and return its name."""
    spark = transactions.sparkSession
    store = BatchPartitionStore(
        spark, Storage(spark, path).qualified(path), TRANSACTIONS, "csv", _OPTIONS
    )
    written_batches = store.replace(_transform_text_columns(transactions, _escape_text))
    table = CatalogTable(table_name or derive_table_name(store.path), store)
    table.register(store.batches() if table.create() else written_batches)
    return table.name


def read_text_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read and unescape a text table, returning exactly the rows passed to `write_text_table`."""
    return _transform_text_columns(spark.table(table_name), _unescape_text)


def _transform_text_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(F.col(name)) for name in TEXT_FIELDS})


def _escape_text(text: Column) -> Column:
    return F.when(
        text.rlike(f"[{''.join(_ESCAPES.values())}]"),
        _apply_replacements(text, _ESCAPES),
    ).otherwise(text)


def _unescape_text(text: Column) -> Column:
    unescape_map = {escape: char for char, escape in reversed(_ESCAPES.items())}
    return F.when(
        text.contains("\\"), _apply_replacements(text, unescape_map)
    ).otherwise(text)


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text

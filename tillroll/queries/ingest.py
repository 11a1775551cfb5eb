"""Ingestion queries that validate, load and clean landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, landing
from tillroll.operators.batches import distinct_batch_ids
from tillroll.plans.cleaning import clean_files, clean_rows, require_balanced
from tillroll.plans.intake import ingest_files
from tillroll.queries.workspace import create_lake
from tillroll.schema import RAW_COLUMNS, DUPLICATE_KIND, FIELDS, INVALID_KIND
from tillroll.sources.exported import ExportedTables


def landing_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch ID parsed from each landing file's path, or the reason parsing failed."""
    return landing.identify_batches(ExportedTables(spark, data_dir).landing().files)


def landing_file_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's path, length and header."""
    return landing.run_preflight(ExportedTables(spark, data_dir).landing())


def landing_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every record from the accepted files as 16 raw string fields.

    To load CSV files or folders by path, read them with `tillroll.sources.landed_files.read_landing`.
    """
    records = landing.load_records(ExportedTables(spark, data_dir).landing())
    return records.select(
        "file_id", F.col("row_no").alias("line_no"), "batch_id", *FIELDS
    )


def landing_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files and return each file's outcome (rejected, skipped or cleaned) and row counts by route.

    The ``process`` command maintains the same ledger for files and folders given by path.
    """
    lake = create_lake(spark)
    tables = ExportedTables(spark, data_dir)
    lake.registry.write(tables.registry())
    return ingest_files(lake, tables.landing())


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the landing files and return the stored clean rows."""
    lake = create_lake(spark)
    landing_data = ExportedTables(spark, data_dir).landing()
    require_balanced(
        clean_files(lake, landing_data.lines, landing.accepted_files(landing_data))
    )
    return lake.clean.read().select("batch_id", *FIELDS)


def normalise_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header rows, trim values and strip quotes from numeric fields."""
    return cleaning.normalise(ExportedTables(spark, data_dir).raw_rows()).select(
        "row_no", "batch_id", *RAW_COLUMNS
    )


def route_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw row as clean, invalid or duplicate, and identify the row retained by deduplication."""
    routed_df = cleaning.assign_routes(_assess_raw_rows(spark, data_dir))
    return routed_df.select(
        "row_no", "batch_id", "route", "completeness", "kept_row_no"
    )


def accepted_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete valid row for each transaction, cast to the table schema."""
    return cleaning.cast_to_schema(
        cleaning.deduplicate_valid_rows(_assess_raw_rows(spark, data_dir))
    )


def invalid_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail validation and return the stored rows."""
    invalid_df = _assess_raw_rows(spark, data_dir).filter(~F.col("valid"))
    return _round_trip_quarantine(
        INVALID_KIND, invalid_df, ExportedTables(spark, data_dir).raw_rows()
    )


def duplicate_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the valid raw rows dropped by deduplication and return the stored rows."""
    duplicates = cleaning.filter_by_route(
        cleaning.assign_routes(_assess_raw_rows(spark, data_dir)), cleaning.DUPLICATE
    )
    return _round_trip_quarantine(
        DUPLICATE_KIND, duplicates, ExportedTables(spark, data_dir).raw_rows()
    )


def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw rows and reconcile input and stored output counts per batch."""
    return clean_rows(create_lake(spark), ExportedTables(spark, data_dir).raw_rows())


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows rejected by each validation rule, per batch."""
    return cleaning.count_rejection_reasons(
        cleaning.normalise(ExportedTables(spark, data_dir).raw_rows())
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates whose values differ from the retained row."""
    return cleaning.find_conflicting_duplicates(
        ExportedTables(spark, data_dir).raw_rows()
    )


def _assess_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_quality_columns(
        cleaning.normalise(ExportedTables(spark, data_dir).raw_rows())
    )


def _round_trip_quarantine(
    reject_kind: str, rejected_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    quarantine = create_lake(raw_df.sparkSession).quarantines[reject_kind]
    quarantine.replace(rejected_df, distinct_batch_ids(raw_df))
    return quarantine.read().select("row_no", "batch_id", *RAW_COLUMNS)

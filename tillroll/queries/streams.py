"""Streaming queries that each run until all available data in an exported table is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.landing import accepted_files
from tillroll.operators.registry import latest_successful_batch
from tillroll.operators.rules import train_rules
from tillroll.sources.exported import ExportedTables
from tillroll.sources.scratch import new_scratch_path
from tillroll.streaming.cleaning import (
    DeduplicationJob,
    InvalidRowQuarantineJob,
    LandingIngestJob,
)
from tillroll.streaming.rules import AssociationRulesJob, OrderRecommendationsJob
from tillroll.streaming.totals import (
    DailyCategorySalesJob,
    RegistryStateJob,
    WeeklyMetricsJob,
)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of landing file lines. Return each batch's stored record counts by route and its sales."""
    export = ExportedTables(spark, data_dir)
    job = LandingIngestJob(
        spark,
        new_scratch_path(spark, "landing-ingest"),
        accepted_files(export.landing()),
    )
    job.catch_up(export.landing_lines(stream=True))
    return job.accounts()


def stream_best_row_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw row stream, keeping the most complete row for each transaction."""
    job = DeduplicationJob(spark, new_scratch_path(spark, "best-rows"))
    return job.catch_up(ExportedTables(spark, data_dir).raw_rows(stream=True))


def stream_invalid_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows from the raw row stream with their rejection reasons."""
    job = InvalidRowQuarantineJob(spark, new_scratch_path(spark, "invalid-rows"))
    quarantined = job.catch_up(ExportedTables(spark, data_dir).raw_rows(stream=True))
    return quarantined.select("row_no", "batch_id", "transaction_id", "reasons")


def stream_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction stream into order counts, customer counts, units and sales per batch."""
    job = WeeklyMetricsJob(spark, new_scratch_path(spark, "weekly-figures"))
    return job.catch_up(ExportedTables(spark, data_dir).transactions(stream=True))


def stream_daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction stream into sales by sale date and category."""
    job = DailyCategorySalesJob(spark, new_scratch_path(spark, "daily-sales"))
    return job.catch_up(ExportedTables(spark, data_dir).transactions(stream=True))


def stream_registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each batch's latest state and failure count from the registry update stream."""
    job = RegistryStateJob(spark, new_scratch_path(spark, "registry-state"))
    return job.catch_up(ExportedTables(spark, data_dir).registry_updates(stream=True))


def stream_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each batch's association rules from the transaction stream."""
    job = AssociationRulesJob(spark, new_scratch_path(spark, "live-rules"))
    return job.catch_up(ExportedTables(spark, data_dir).transactions(stream=True))


def stream_order_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a product for each valid row in the raw row stream, using the latest successful batch's rules."""
    export = ExportedTables(spark, data_dir)
    train_batch = latest_successful_batch(export.registry())
    rules = train_rules(export.transactions().filter(F.col("batch_id") == train_batch))
    job = OrderRecommendationsJob(
        spark, new_scratch_path(spark, "suggestions"), rules, train_batch
    )
    return job.catch_up(export.raw_rows(stream=True)).drop("batch_id")

"""Queries for the weekly and historical sales reports and their components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers, history, sales
from tillroll.operators.registry import latest_successful_batch
from tillroll.operators.sketches import order_value_quantiles
from tillroll.plans.derived import refresh_sketches
from tillroll.plans.reporting import historical_results, weekly_results
from tillroll.queries.workspace import (
    create_lake,
    create_reporter,
    resolve_output_folder,
)
from tillroll.reports import historical, weekly
from tillroll.sources.exported import ExportedTables
from tillroll.sources.report_folders import publish_batch_reports, publish_report
from tillroll.sources.scratch import materialise


def weekly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every batch's weekly report, and return the sales overview."""
    return create_reporter(spark, data_dir, output_dir).weekly()


def category_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return each batch's sales per category."""
    return _export_summary(spark, data_dir, weekly.CATEGORIES, output_dir)


def product_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return each batch's sales per product."""
    return _export_summary(spark, data_dir, weekly.PRODUCTS, output_dir)


def payment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return each batch's sales per payment method."""
    return _export_summary(spark, data_dir, weekly.PAYMENTS, output_dir)


def order_status_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return each batch's sales per fulfilment status."""
    return _export_summary(spark, data_dir, weekly.STATUSES, output_dir)


def customer_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return each batch's sales per customer and city."""
    return _export_summary(spark, data_dir, weekly.CUSTOMERS, output_dir)


def single_batch_top_products(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Return a batch's top 20 products by sales, reading only that batch. Defaults to the latest successful batch."""
    export = ExportedTables(spark, data_dir)
    target_batch = batch_id or latest_successful_batch(export.registry())
    return sales.top_products(
        export.transactions().filter(F.col("batch_id") == target_batch)
    )


def top_customers_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's top 10 customers by sales."""
    return sales.top_customers(ExportedTables(spark, data_dir).transactions())


def weekly_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each batch's weekly text report as numbered lines."""
    export = ExportedTables(spark, data_dir)
    overview, summaries = weekly_results(export.transactions())
    return weekly.render_weekly_text(
        overview, summaries, export.registry(), export.quarantined()
    ).numbered()


def weekly_report_table_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the numbered lines of each batch's product and customer tables."""
    lines = weekly.render_unbounded_tables(
        ExportedTables(spark, data_dir).transactions()
    ).numbered()
    files = {"tables.txt": lines.select("batch_id", "line_text")}
    publish_batch_reports(
        spark, resolve_output_folder(spark, output_dir, "weekly-tables"), files
    )
    return lines


def historical_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the historical report, and return the weekly trend with week-over-week growth."""
    return create_reporter(spark, data_dir, output_dir).historical()


def historical_category_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return weekly units and sales per category."""
    trend = materialise(
        history.category_trend(ExportedTables(spark, data_dir).transactions())
    )
    files = {historical.CATEGORY_TREND_FILE: historical.category_trend_csv(trend)}
    publish_report(
        spark, resolve_output_folder(spark, output_dir, "category-trend"), files
    )
    return trend


def historical_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of totals across all batches."""
    return history.historical_totals(ExportedTables(spark, data_dir).transactions())


def historical_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the historical text report as numbered lines."""
    return historical.historical_text(
        *historical_results(ExportedTables(spark, data_dir).transactions())
    ).numbered()


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-batch sketches and use them to estimate weekly and cumulative distinct ID counts."""
    return refresh_sketches(
        create_lake(spark), ExportedTables(spark, data_dir).transactions()
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of order value per batch."""
    return order_value_quantiles(ExportedTables(spark, data_dir).transactions())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and sales for customer cohorts grouped by week of first purchase."""
    return customers.cohort_retention(ExportedTables(spark, data_dir).transactions())


def _export_summary(
    spark: SparkSession, data_dir: str, spec: weekly.SummarySpec, output_dir: str | None
) -> DataFrame:
    transactions = ExportedTables(spark, data_dir).transactions()
    summary = materialise(
        spec.complete(spec.compute(transactions), sales.batch_sales(transactions))
    )
    publish_batch_reports(
        spark,
        resolve_output_folder(spark, output_dir, "summary"),
        {spec.file_name: spec.csv(summary)},
    )
    return summary

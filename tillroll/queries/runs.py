"""Queries for the weekly pipeline run, the transactions table and the batch registry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import registry
from tillroll.operators.accounting import compare_loads, with_table_totals
from tillroll.operators.batches import (
    materialise_locally,
    collect_batch_ids,
    filter_batches,
    count_rows_per_batch,
    with_row_count,
)
from tillroll.operators.landing import accepted_files
from tillroll.operators.partitioning import rebalance_for_write
from tillroll.plans import migration, repair, weekly_run
from tillroll.plans.attempts import upsert_registry
from tillroll.plans.derived import build_trend, refresh_trend
from tillroll.plans.loading import (
    load_batches,
    register_batches,
    sync_partitions,
    write_batches,
)
from tillroll.queries.ingest import accepted_typed_rows
from tillroll.queries.workspace import create_lake, create_reporter
from tillroll.schema import FIELDS
from tillroll.session import run_concurrently
from tillroll.sources.exported import ExportedTables
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import new_scratch_path, create_small_df
from tillroll.sources.text_table import read_text_table, write_text_table


def process_weekly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported deployment and run the weekly pipeline. Return one row per landed batch."""
    lake = create_lake(spark)
    export = ExportedTables(spark, data_dir)
    migration.import_deployment(lake, export)
    return weekly_run.process_batches(
        lake, export.landing(), inventory=export.inventory()
    )


def resume_interrupted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported deployment and retry its RUNNING and FAILED batches."""
    lake = create_lake(spark)
    export = ExportedTables(spark, data_dir)
    migration.import_deployment(lake, export)
    return weekly_run.resume_batches(lake, export.landing())


def rebuild_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing reports for the exported deployment's completed batches."""
    return weekly_run.rebuild_missing_reports(
        create_reporter(spark, data_dir), ExportedTables(spark, data_dir).inventory()
    )


def load_batch_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported table and load the cleaned batches. Return one row per batch in the resulting table."""
    lake = create_lake(spark)
    migration.import_transactions(lake, ExportedTables(spark, data_dir).transactions())
    counts_before = materialise_locally(
        count_rows_per_batch(lake.transactions(), "rows_before")
    )
    loaded_batches = load_batches(lake, accepted_typed_rows(spark, data_dir))
    return materialise_locally(
        compare_loads(counts_before, lake.transactions(), loaded_batches)
    )


def reopen_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load by leaving the last batch unverified, then reopen the table under a new name.

    Return one row per batch with its state (``kept``, ``loaded`` or ``unverified``) and its totals in the reopened table.
    """
    lake = create_lake(spark)
    migration.import_transactions(lake, ExportedTables(spark, data_dir).transactions())
    states = dict.fromkeys(lake.verified(), "kept")
    written_counts = write_batches(lake, accepted_typed_rows(spark, data_dir))
    unverified_batch = max(written_counts, default=None)
    register_batches(
        lake,
        {
            batch_id: count
            for batch_id, count in written_counts.items()
            if batch_id != unverified_batch
        },
    )
    states.update(
        {
            batch_id: "unverified" if batch_id == unverified_batch else "loaded"
            for batch_id in written_counts
        }
    )
    reopened = Lake(spark, lake.root, f"{lake.table.name}_reopened").transactions()
    return materialise_locally(
        with_table_totals(
            create_small_df(spark, states.items(), "batch_id string, state string"),
            reopened,
        )
    )


def deduplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported table, deduplicate it by transaction ID and return the stored result."""
    lake = create_lake(spark)
    migration.import_transactions(lake, ExportedTables(spark, data_dir).transactions())
    repair.deduplicate_history(lake)
    return lake.transactions().select("batch_id", *FIELDS)


def sync_table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the exported catalog's orphaned partitions, then count rows per partition with a full scan."""
    lake = create_lake(spark)
    export = ExportedTables(spark, data_dir)
    folders = export.inventory().clean_folders
    lake.clean.replace(
        rebalance_for_write(filter_batches(export.transactions(), folders)), folders
    )
    migration.import_partitions(lake, collect_batch_ids(export.partitions()))
    outcome = F.when(
        F.col("batch_id").isin(*sync_partitions(lake)), "dropped"
    ).otherwise("kept")
    partitions = export.partitions().select("batch_id", outcome.alias("outcome"))
    return materialise_locally(
        with_row_count(partitions, lake.transactions(), "readable_rows")
    )


def incremental_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exported table's trend, load the cleaned batches and refresh the trend from those batches only."""
    lake = create_lake(spark)
    _, loaded_batches = run_concurrently(
        spark,
        partial(build_trend, lake, ExportedTables(spark, data_dir).transactions()),
        partial(load_batches, lake, accepted_typed_rows(spark, data_dir)),
    )
    return refresh_trend(lake, loaded_batches)


def text_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions to a tab-delimited text table and read them back."""
    table = write_text_table(
        ExportedTables(spark, data_dir).transactions(),
        new_scratch_path(spark, "text-table"),
    )
    return read_text_table(spark, table)


def batch_status_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every registered batch with its status, record counts and last processing time."""
    return registry.list_batch_statuses(ExportedTables(spark, data_dir).registry())


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending updates into the registry and return the stored result."""
    lake = create_lake(spark)
    export = ExportedTables(spark, data_dir)
    lake.registry.write(export.registry())
    return upsert_registry(lake, export.registry_updates())


def batch_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restart action (process, retry, skip or inconsistent) for each registered or landed batch."""
    export = ExportedTables(spark, data_dir)
    accepted = accepted_files(export.landing())
    return registry.build_restart_plan(
        accepted, export.registry(), export.inventory().clean_folders
    )


def prior_successful_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered batch's prior successful batch, used for training, and the successful batch count."""
    return registry.history_state(ExportedTables(spark, data_dir).registry())

"""Queries on the batch registry, which holds one row per batch with its status, record counts and last run."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.batch_ids import is_batch_id
from tillroll.operators.batches import batch_order_window, count_rows_per_batch
from tillroll.schema import REGISTRY

RUNNING = "RUNNING"
FAILED = "FAILED"
SUCCESS = "SUCCESS"
NOT_FOUND = "NOT_FOUND"
PROCESS = "process"
RETRY = "retry"
SKIP = "skip"
INCONSISTENT = "inconsistent"

# Placeholders for the end time of a running batch and the error message of a successful one.
STILL_RUNNING, NO_ERROR = "-", "NONE"


def list_batch_statuses(registry: DataFrame) -> DataFrame:
    """Return the status, record counts and last processed time of every batch."""
    last_processed = F.coalesce(F.nullif("end_time", F.lit("")), "start_time")
    return registry.select(
        "batch_id",
        "status",
        "input_records",
        "clean_records",
        "rejected_records",
        F.substring(last_processed, 1, len("YYYY-MM-DD HH:MM:SS")).alias(
            "last_processed"
        ),
        "input_path",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each batch's update with the highest ``update_no`` as a registry row."""
    latest = F.max_by(F.struct(*REGISTRY.names), "update_no")
    return updates.groupBy("batch_id").agg(latest.alias("latest")).select("latest.*")


def filter_successful(registry: DataFrame) -> DataFrame:
    """Return the registry rows of batches that completed successfully."""
    return registry.filter(F.col("status") == SUCCESS)


def filter_interrupted(registry: DataFrame) -> DataFrame:
    """Return the registry rows of batches whose last run failed or never finished."""
    return registry.filter(F.col("status").isin(RUNNING, FAILED))


def is_training_eligible() -> Column:
    """Return a predicate for registry rows whose batch can be used to train rules for later batches."""
    return (F.col("status") == SUCCESS) & is_batch_id(F.col("batch_id"))


def latest_successful_batch(registry: DataFrame) -> str | None:
    """Return the latest batch id that satisfies `is_training_eligible`, or None."""
    return registry.filter(is_training_eligible()).agg(F.max("batch_id")).first()[0]


def with_prior_batch(
    per_batch: DataFrame, registry: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the latest successful batch before each batch, or null if there is none."""
    training_batches = registry.filter(is_training_eligible()).select(
        "batch_id", F.col("batch_id").alias(output_col)
    )
    timeline = per_batch.withColumn("asked", F.lit(True)).join(
        training_batches, "batch_id", "full"
    )
    preceding_window = batch_order_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        timeline.withColumn(output_col, F.max(output_col).over(preceding_window))
        .filter("asked")
        .drop("asked")
    )


def history_state(registry: DataFrame) -> DataFrame:
    """Return each batch's ``prior_batch`` and whether there is enough history for trends and a holdout."""
    preceding_window = batch_order_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = batch_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    success_count = F.col("successful_batches")
    available_label = F.format_string("Available (%d Batches)", success_count)
    return registry.select(
        "batch_id",
        F.max(F.when(is_training_eligible(), F.col("batch_id")))
        .over(preceding_window)
        .alias("prior_batch"),
        F.count_if(F.col("status") == SUCCESS)
        .over(full_window)
        .alias("successful_batches"),
    ).withColumns(
        {
            "history_state": F.when(success_count > 1, available_label).otherwise(
                "Baseline / First Batch"
            ),
            "evaluation_type": F.when(success_count > 1, "Temporal Holdout").otherwise(
                "Baseline / Warm-up"
            ),
        }
    )


def build_restart_plan(
    accepted_files: DataFrame, registry: DataFrame, clean_folders: Collection[str]
) -> DataFrame:
    """Determine the ``action`` for every registered or newly landed batch.

    A successful batch is never cleaned again. If its clean folder is missing, it is marked ``inconsistent``
    and left for manual investigation.
    """
    status = F.coalesce(F.nullif("status", F.lit("")), F.lit(NOT_FOUND))
    has_folder = F.col("batch_id").isin(*clean_folders)
    action = (
        F.when(status == SUCCESS, F.when(has_folder, SKIP).otherwise(INCONSISTENT))
        .when(status.isin(RUNNING, FAILED), RETRY)
        .otherwise(PROCESS)
    )
    all_batches = count_rows_per_batch(accepted_files, "accepted_files").join(
        registry, "batch_id", "full"
    )
    return all_batches.select(
        "batch_id",
        F.coalesce("accepted_files", F.lit(0)).alias("accepted_files"),
        status.alias("registry_status"),
        has_folder.alias("clean_folder_exists"),
        action.alias("action"),
    )

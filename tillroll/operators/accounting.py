"""Reconcile record counts across the input, stored outputs and registry to verify that no records were lost."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum, percent_of
from tillroll.operators.batches import (
    count_rows_per_batch,
    broadcast_join_on_batch,
    with_row_count,
)
from tillroll.operators.registry import STILL_RUNNING
from tillroll.schema import DUPLICATE_KIND, INVALID_KIND

BALANCED = "ok"
ZERO_CLEAN = "zero_clean"
UNBALANCED = "accounting_failure"


def reconcile_record_counts(
    input_counts: DataFrame, clean: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return the clean, rejected and unaccounted record counts and a ``verdict`` per batch in ``input_counts``."""
    counts = _with_quarantine_counts(
        with_row_count(input_counts, clean, "clean_records"), quarantined
    )
    rejected_count = F.col("invalid_records") + F.col("duplicate_records")
    unaccounted_count = F.col("input_records") - F.col("clean_records") - rejected_count
    verdict = F.when(unaccounted_count != 0, UNBALANCED).when(
        F.col("clean_records") == 0, ZERO_CLEAN
    )
    return counts.select(
        "batch_id",
        "input_records",
        "clean_records",
        "invalid_records",
        "duplicate_records",
        rejected_count.alias("rejected_records"),
        unaccounted_count.alias("unaccounted"),
        percent_of(F.col("clean_records"), F.col("input_records")).alias("clean_pct"),
        verdict.otherwise(BALANCED).alias("verdict"),
    )


def compare_loads(
    counts_before: DataFrame, transactions: DataFrame, loaded_batch_ids: Collection[str]
) -> DataFrame:
    """Return totals for each batch now in the table, and whether the load ``added``, ``replaced`` or ``kept`` it."""
    batch_totals = transactions.groupBy("batch_id").agg(
        F.count("*").alias("rows_after"),
        F.sum("quantity").alias("quantity"),
        money_sum().alias("sales"),
    )
    load_result = F.when(~F.col("batch_id").isin(*loaded_batch_ids), "kept").when(
        F.col("rows_before") > 0, "replaced"
    )
    return broadcast_join_on_batch(batch_totals, counts_before, "left").select(
        "batch_id",
        load_result.otherwise("added").alias("load_result"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "rows_after",
        "quantity",
        "sales",
    )


def with_table_totals(batches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add each batch's ``table_rows``, ``orders`` and ``sales``, defaulting to 0 for batches with no rows."""
    batch_totals = transactions.groupBy("batch_id").agg(
        F.count("*").alias("table_rows"),
        F.count_distinct("order_id").alias("orders"),
        money_sum().alias("sales"),
    )
    return broadcast_join_on_batch(batches, batch_totals, "left").fillna(
        0, batch_totals.columns[1:]
    )


def reconcile_load(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare the table's row count with the registry's clean record count for every batch found in either."""
    expected_counts = registry.select(
        "batch_id", "status", F.col("clean_records").alias("expected_rows")
    )
    difference = F.col("table_rows") - F.col("expected_rows")
    verdict = F.when(F.col("expected_rows").isNull(), "unregistered").when(
        difference == 0, "match"
    )
    return (
        expected_counts.join(
            count_rows_per_batch(transactions, "table_rows"), "batch_id", "full"
        )
        .fillna(0, ["table_rows"])
        .withColumns(
            {"difference": difference, "verdict": verdict.otherwise("mismatch")}
        )
    )


def quality_audit(
    overview: DataFrame, registry: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return data quality metrics for each batch in a sales overview.

    Counts missing from the registry fall back to table counts, so that old and unregistered batches can
    still be reported on.
    """
    batch_counts = broadcast_join_on_batch(overview, registry, "left").fillna(
        0, ["input_records", "clean_records", "rejected_records"]
    )
    clean_count = _nonzero_or_default("clean_records", F.col("total_records"))
    input_count = _nonzero_or_default(
        "input_records", clean_count + F.col("rejected_records")
    )
    end_time = F.when(~F.col("end_time").isin("", STILL_RUNNING), F.col("end_time"))
    return _with_excluded_counts(batch_counts, quarantined).select(
        "batch_id",
        input_count.alias("input_records"),
        clean_count.alias("clean_records"),
        "invalid_records",
        "duplicate_records",
        (F.col("invalid_records") + F.col("duplicate_records")).alias("total_excluded"),
        percent_of(clean_count, input_count).alias("clean_pct"),
        F.col("duplicate_tx_count").alias("in_table_duplicates"),
        F.coalesce(end_time, "start_time").alias("processed_at"),
    )


def run_final_checks(
    registry: DataFrame, overview: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return PASS or FAIL for the ``accounting`` and ``table_validation`` checks on each registry row."""
    table_counts = overview.select(
        "batch_id",
        F.col("total_records").alias("table_rows"),
        "distinct_transactions",
        "distinct_orders",
    )
    counts = broadcast_join_on_batch(
        _with_excluded_counts(registry, quarantined), table_counts, "left"
    ).fillna(0)
    clean_count = F.col("clean_records")
    is_balanced = clean_count + F.col("invalid_records") + F.col(
        "duplicate_records"
    ) == F.col("input_records")
    is_loaded_once = (F.col("table_rows") == clean_count) & (
        F.col("distinct_transactions") == clean_count
    )
    return counts.select(
        "batch_id",
        "input_records",
        "clean_records",
        "invalid_records",
        "duplicate_records",
        _pass_or_fail(is_balanced).alias("accounting"),
        "table_rows",
        "distinct_transactions",
        "distinct_orders",
        _pass_or_fail(is_loaded_once).alias("table_validation"),
    )


def _with_quarantine_counts(batches: DataFrame, quarantined: DataFrame) -> DataFrame:
    counts = quarantined.groupBy("batch_id").agg(
        F.count_if(F.col("reject_kind") == INVALID_KIND).alias("invalid_records"),
        F.count_if(F.col("reject_kind") == DUPLICATE_KIND).alias("duplicate_records"),
    )
    return broadcast_join_on_batch(batches, counts, "left").fillna(
        0, ["invalid_records", "duplicate_records"]
    )


def _with_excluded_counts(batch_counts: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Add quarantine counts. If a batch has no quarantined rows left, treat all its recorded rejects as invalid."""
    is_quarantine_empty = (F.col("invalid_records") == 0) & (
        F.col("duplicate_records") == 0
    )
    invalid_count = F.when(is_quarantine_empty, F.col("rejected_records")).otherwise(
        F.col("invalid_records")
    )
    return _with_quarantine_counts(batch_counts, quarantined).withColumn(
        "invalid_records", invalid_count
    )


def _nonzero_or_default(count_col: str, fallback: Column) -> Column:
    return F.when(F.col(count_col) == 0, fallback).otherwise(F.col(count_col))


def _pass_or_fail(condition: Column) -> Column:
    return F.when(condition, "PASS").otherwise("FAIL")

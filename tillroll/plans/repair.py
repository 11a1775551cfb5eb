"""Repair a transactions table that fails the duplicate check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.batches import filter_batches, broadcast_join_on_batch
from tillroll.operators.lookups import materialise_with_size, allow_skew_join
from tillroll.operators.partitioning import hash_prefixed_keys, rebalance_for_write
from tillroll.operators.quality import find_duplicate_ids
from tillroll.plans.cleaning import AccountingError
from tillroll.plans.loading import row_counts
from tillroll.schema import FIELDS, TRANSACTIONS
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import materialise, create_small_df


def deduplicate_history(lake: Lake) -> dict[str, int]:
    """Deduplicate by transaction id across all batches, and return the number of rows removed per rewritten batch.

    Keeps the row with the fewest nulls in age and rating, breaking ties by earliest batch, then lowest field values.
    The other rows are first archived in ``lake.removed`` under their source batch's version. The rewritten batches
    are then marked verified together, so an interrupted repair restarts from the same table and writes the same rows.
    """
    lake.reopen()
    transactions = lake.transactions()
    duplicate_ids = materialise_with_size(find_duplicate_ids(transactions))
    if duplicate_ids.is_empty:
        return {}
    flagged_rows = materialise(
        _flag_rows_to_keep(
            transactions.join(duplicate_ids.lookup(), "transaction_id", "left_semi")
        )
    )
    versions = create_small_df(
        lake.spark, lake.verified().items(), "batch_id string, removed_from string"
    )
    removed_rows = flagged_rows.withColumn(
        "copies", F.col("copies") - F.col("wins").cast("long")
    ).filter(F.col("copies") > 0)
    lake.removed.write(broadcast_join_on_batch(removed_rows, versions))

    archived_rows = lake.removed.read().join(F.broadcast(versions), versions.columns)
    removed_counts = dict(archived_rows.groupBy("batch_id").sum("copies").collect())
    affected_rows = filter_batches(transactions, removed_counts)
    counts_before = row_counts(affected_rows)
    unique_rows = affected_rows.join(
        duplicate_ids.lookup(), "transaction_id", "left_anti"
    )
    retained_rows = filter_batches(flagged_rows.filter("wins"), removed_counts).select(
        *transactions.columns
    )
    lake.clean.replace(
        rebalance_for_write(unique_rows.unionByName(retained_rows)), removed_counts
    )

    counts_after = row_counts(lake.clean.read(removed_counts))
    mismatched_batches = sorted(
        batch
        for batch, removed in removed_counts.items()
        if counts_before[batch] != counts_after.get(batch, 0) + removed
    )
    if mismatched_batches or not find_duplicate_ids(lake.transactions()).isEmpty():
        lake.reopen()
        error_message = (
            f"Rows do not add up in {', '.join(mismatched_batches)}"
            if mismatched_batches
            else "Ids still repeat"
        )
        raise AccountingError(f"{error_message}; the repair is undone")
    lake.admit(removed_counts)
    return removed_counts


def _flag_rows_to_keep(duplicates: DataFrame) -> DataFrame:
    """Return each distinct row with its number of ``copies`` and a ``wins`` flag on the row to keep per transaction."""
    distinct_rows = materialise(
        duplicates.groupBy(*TRANSACTIONS.names).agg(F.count("*").alias("copies"))
    )
    null_count = F.isnull("customer_age").cast("int") + F.isnull("rating").cast("int")
    sort_key = F.struct(null_count.alias("gaps"), "batch_id", *FIELDS)
    min_sort_keys = (
        distinct_rows.groupBy(hash_prefixed_keys("transaction_id"))
        .agg(F.min(sort_key).alias("best"))
        .drop("key_hash")
    )
    should_keep = (sort_key == F.col("best")).alias("wins")
    return distinct_rows.join(allow_skew_join(min_sort_keys), "transaction_id").select(
        *distinct_rows.columns, should_keep
    )

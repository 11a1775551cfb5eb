"""Data-quality checks over the stored transactions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date, iso_week
from tillroll.functions.numbers import exact_sum, money_sum
from tillroll.operators.lookups import as_lookup
from tillroll.schema import DUPLICATE_KIND

DUPLICATE_CHECK = "duplicate_transactions"

# Maps each breakdown in the validation suite to its grouping column.
_BREAKDOWN_COLUMNS = {
    "batch": "batch_id",
    "category": "category",
    "status": "order_status",
}

# Maps each attribute that should have one value per entity to that entity's key column.
_ATTRIBUTE_ENTITY_KEYS = {
    "product_name": "product_id",
    "category": "product_id",
    "city": "customer_id",
}


def run_validation_suite(transactions: DataFrame) -> DataFrame:
    """Run and union five checks: ``overview``, ``batch``, ``category``, ``status``, ``duplicate_transactions``.

    The last check counts transaction IDs that appear in more than one row, and should be 0.
    """
    overview = transactions.agg(
        F.lit("overview").alias("check_name"),
        F.lit(None).cast("string").alias("group_value"),
        F.count("*").alias("records"),
        F.sum("quantity").alias("quantity"),
        money_sum().alias("sales"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
    )
    duplicates = find_duplicate_ids(transactions).agg(
        F.lit(DUPLICATE_CHECK).alias("check_name"), F.count("*").alias("records")
    )
    checks = [overview, _compute_breakdowns(transactions), duplicates]
    return reduce(
        lambda acc, check: acc.unionByName(check, allowMissingColumns=True), checks
    )


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Each ``transaction_id`` that is on more than one row."""
    return (
        transactions.groupBy("transaction_id")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Summarise each duplicated transaction ID, including whether it repeats within or across batches."""
    duplicates = transactions.join(
        as_lookup(find_duplicate_ids(transactions)), "transaction_id", "left_semi"
    )
    occurrences = F.count("*")
    batch_count = F.count_distinct("batch_id")
    duplicate_type = (
        F.when(batch_count == 1, "within_batch")
        .when(batch_count == occurrences, "across_batches")
        .otherwise("both")
    )
    return duplicates.groupBy("transaction_id").agg(
        occurrences.alias("occurrences"),
        batch_count.alias("batch_count"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        money_sum().alias("sales"),
        duplicate_type.alias("repeat_kind"),
    )


def find_quarantine_orphans(
    quarantined: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find transactions that were quarantined as duplicates but have no retained row in the same batch.

    ``other_batch`` is the latest batch that does contain the transaction, if any.
    """
    duplicate_counts = (
        quarantined.filter(
            (F.col("reject_kind") == DUPLICATE_KIND) & (F.col("transaction_id") != "")
        )
        .groupBy("batch_id", "transaction_id")
        .agg(F.count("*").alias("quarantined_copies"))
    )
    transaction_batches = (
        transactions.join(
            as_lookup(duplicate_counts.select("transaction_id")),
            "transaction_id",
            "left_semi",
        )
        .groupBy("transaction_id")
        .agg(F.collect_set("batch_id").alias("held_in"))
    )
    return (
        duplicate_counts.join(transaction_batches, "transaction_id", "left")
        .filter(
            F.col("held_in").isNull() | ~F.array_contains("held_in", F.col("batch_id"))
        )
        .select(
            "batch_id",
            "transaction_id",
            "quarantined_copies",
            F.array_max("held_in").alias("other_batch"),
        )
    )


def summarise_sale_timing(transactions: DataFrame) -> DataFrame:
    """Total records and sales per batch and sale week, with a ``timing`` of on time, late, future or bad date."""
    daily_totals = transactions.groupBy("batch_id", "transaction_date").agg(
        F.count("*").alias("records"), exact_sum().alias("amount")
    )
    sale_week = F.col("sale_week")
    batch_id = F.col("batch_id")
    timing = (
        F.when(sale_week.isNull(), "bad_date")
        .when(sale_week < batch_id, "late")
        .when(sale_week > batch_id, "future")
    )
    return (
        daily_totals.groupBy(
            "batch_id",
            iso_week(parse_date(F.col("transaction_date"))).alias("sale_week"),
        )
        .agg(F.sum("records").alias("records"), money_sum("amount").alias("sales"))
        .select(
            "batch_id",
            "sale_week",
            timing.otherwise("on_time").alias("timing"),
            "records",
            "sales",
        )
    )


def find_inconsistent_attributes(transactions: DataFrame) -> DataFrame:
    """Find conflicting product names, product categories and customer cities, with the most frequent value of each."""
    attribute_structs = (
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(entity_key).alias("entity_id"),
            F.col(attribute).alias("value"),
        )
        for attribute, entity_key in _ATTRIBUTE_ENTITY_KEYS.items()
    )
    value_counts = (
        transactions.select(F.inline(F.array(*attribute_structs)))
        .groupBy("attribute", "entity_id", "value")
        .agg(F.count("*").alias("rows"))
    )
    frequency_sort_key = F.struct(-F.col("rows"), F.col("value").isNull(), "value")
    return (
        value_counts.groupBy("attribute", "entity_id")
        .agg(
            F.count("*").alias("value_count"),
            F.min(frequency_sort_key)["value"].alias("usual_value"),
            F.max("rows").alias("usual_rows"),
            (F.sum("rows") - F.max("rows")).alias("other_rows"),
        )
        .filter(F.col("value_count") > 1)
    )


def _compute_breakdowns(transactions: DataFrame) -> DataFrame:
    """Compute all breakdowns in one scan: pre-aggregate by all their columns, then roll up the small result."""
    subtotals = transactions.groupBy(*_BREAKDOWN_COLUMNS.values()).agg(
        F.count("*").alias("records"), exact_sum().alias("amount")
    )
    group_structs = (
        F.struct(F.lit(check).alias("check_name"), F.col(column).alias("group_value"))
        for check, column in _BREAKDOWN_COLUMNS.items()
    )
    return (
        subtotals.select(F.inline(F.array(*group_structs)), "records", "amount")
        .groupBy("check_name", "group_value")
        .agg(
            F.sum("records").alias("records"),
            F.when(F.col("check_name") != "status", money_sum("amount")).alias("sales"),
        )
    )

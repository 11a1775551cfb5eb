"""Normalise raw rows and classify them as clean, invalid or duplicate.

Raw rows have ``batch_id``, their source position (``source_file``, ``row_no``) and the 16 fields as strings. The steps
are `normalise`, `with_quality_columns` and `assign_routes`; the first two are stateless and also work on streams.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import (
    parse_double,
    matches_word,
    clean_numeric_text,
    clean_text,
    parse_int,
)
from tillroll.functions.validity import (
    count_populated_optional_fields,
    is_valid,
    rejection_reasons,
)
from tillroll.operators.lookups import as_lookup
from tillroll.operators.partitioning import hash_prefixed_keys
from tillroll.operators.ranking import top_per_group
from tillroll.schema import (
    RAW_COLUMN_BY_FIELD,
    RAW_COLUMNS,
    DOUBLE,
    FIELD_TYPES,
    FIELDS,
    INT,
    NUMERIC_FIELDS,
    SOURCE_POSITION_COLUMNS,
    TEXT_FIELDS,
)
from tillroll.sources.scratch import materialise

CLEAN = "clean"
INVALID = "invalid"
DUPLICATE = "duplicate"

# Deduplication is per batch: a transaction delivered in two different weeks is kept in both.
TRANSACTION_KEY = ["batch_id", "transaction_id"]

_NUMBER_PARSERS = {INT: parse_int, DOUBLE: parse_double}


def is_header(first_cell: Column, second_cell: Column) -> Column:
    """Check whether a row is a header. Two cells are needed because ``order_id`` is itself a valid order id."""
    return matches_word(first_cell, FIELDS[0]) & matches_word(second_cell, FIELDS[1])


def pushdown_barrier(columns: Iterable[Column]) -> Column:
    """Project columns through a generator so that predicate pushdown cannot re-evaluate them in later filters."""
    return F.inline(F.array(F.struct(*columns)))


def count_input(raw_df: DataFrame) -> DataFrame:
    """Count the non-header rows per batch as ``input_records``, without cleaning them."""
    is_header_row = is_header(F.col("order_id"), F.col("transaction_id"))
    return raw_df.groupBy("batch_id").agg(
        F.count_if(~is_header_row).alias("input_records")
    )


def normalise(raw_df: DataFrame) -> DataFrame:
    """Drop header rows and normalise the 16 fields to trimmed, non-null strings, with numeric values unquoted."""
    records = raw_df.filter(~is_header(F.col("order_id"), F.col("transaction_id")))
    # Use two projections: a single one generates a method too large to JIT-compile, which runs at a third of the speed.
    for fields, clean_fn in (
        (TEXT_FIELDS, clean_text),
        (NUMERIC_FIELDS, clean_numeric_text),
    ):
        cleaned_columns = pushdown_barrier(
            clean_fn(records[name]).alias(RAW_COLUMN_BY_FIELD[name]) for name in fields
        )
        records = records.select(
            *(name for name in records.columns if name not in fields), cleaned_columns
        )
    return records


def with_quality_columns(normalised_df: DataFrame) -> DataFrame:
    """Add the ``valid`` and ``completeness`` columns."""
    return normalised_df.withColumns(
        {"valid": is_valid(), "completeness": count_populated_optional_fields()}
    )


def dedup_priority() -> Column:
    """Return the deduplication sort key: highest ``completeness`` first, then earliest source position."""
    return F.struct((-F.col("completeness")).alias("gaps"), *SOURCE_POSITION_COLUMNS)


def assign_routes(quality_df: DataFrame) -> DataFrame:
    """Add each row's ``route`` and, for valid rows, the ``kept_row_no`` of its transaction.

    A window per transaction would send all rows with a placeholder id to one task. Instead, the rows to keep
    are chosen by an aggregation with a map-side combine, and only transactions with duplicates are joined
    back. As long as those are few enough to broadcast, the wide rows are never shuffled.
    """
    duplicated_transactions = (
        quality_df.groupBy(hash_prefixed_keys(*TRANSACTION_KEY))
        .agg(
            F.min(F.when(F.col("valid"), dedup_priority())).alias("winner"),
            F.count_if("valid").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(*TRANSACTION_KEY, "winner")
    )
    route = (
        F.when(~F.col("valid"), INVALID)
        .when(F.col("winner") != dedup_priority(), DUPLICATE)
        .otherwise(CLEAN)
    )
    kept_row_no = F.when(F.col("valid"), F.coalesce("winner.row_no", "row_no"))
    return (
        quality_df.join(as_lookup(duplicated_transactions), TRANSACTION_KEY, "left")
        .withColumns({"route": route, "kept_row_no": kept_row_no})
        .drop("winner")
    )


def filter_by_route(routed_df: DataFrame, route: str) -> DataFrame:
    """Return the rows assigned to the given route: clean, invalid or duplicate."""
    return routed_df.filter(F.col("route") == route)


def deduplicate_valid_rows(quality_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows in a single pass, keeping those that `assign_routes` would mark as clean."""
    return top_per_group(
        quality_df.filter("valid"), TRANSACTION_KEY, [dedup_priority()], 1, "rank"
    ).drop("rank")


def numbers() -> dict[str, Column]:
    """Return expressions that parse each numeric field from its raw column. Malformed values become null."""
    return {
        name: _NUMBER_PARSERS[FIELD_TYPES[name]](F.col(RAW_COLUMN_BY_FIELD[name]))
        for name in NUMERIC_FIELDS
    }


def cast_to_schema(valid_df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``batch_id``, ``leading_columns`` and the 16 typed fields. A malformed age or rating becomes null."""
    return valid_df.withColumns(numbers()).select("batch_id", *leading_columns, *FIELDS)


def prepare_for_storage(routed_df: DataFrame) -> DataFrame:
    """Project all routes to one schema with source positions. Numbers are typed in clean rows and raw in the rest."""
    is_clean = F.col("route") == CLEAN
    typed_columns = (
        F.when(is_clean, value).alias(name) for name, value in numbers().items()
    )
    raw_columns = (
        F.when(~is_clean, F.col(RAW_COLUMN_BY_FIELD[name])).alias(
            RAW_COLUMN_BY_FIELD[name]
        )
        for name in NUMERIC_FIELDS
    )
    return routed_df.select(
        *TEXT_FIELDS,
        *typed_columns,
        *raw_columns,
        *SOURCE_POSITION_COLUMNS,
        "route",
        "batch_id",
    )


def with_rejection_reasons(normalised_df: DataFrame) -> DataFrame:
    """Return the invalid rows, each with all of its rejection ``reasons``."""
    return normalised_df.filter(~is_valid()).withColumn("reasons", rejection_reasons())


def count_rejection_reasons(normalised_df: DataFrame) -> DataFrame:
    """Per batch and reason, count failing rows and rows failing only for that reason, and find the first row number."""
    return (
        with_rejection_reasons(normalised_df)
        .select(
            "batch_id", "row_no", "reasons", F.explode_outer("reasons").alias("reason")
        )
        .groupBy("batch_id", "reason")
        .agg(
            F.count("*").alias("failing_rows"),
            F.count_if(F.size("reasons") == 1).alias("sole_reason_rows"),
            F.min("row_no").alias("first_row_no"),
        )
    )


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return duplicates that differ from the row kept by deduplication, with their ``differing_columns``.

    A scan of the id column finds duplicated transactions first, so that only their rows need cleaning.
    """
    keyed_df = raw_df.withColumn("sent_id", clean_text(F.col("transaction_id")))
    duplicate_keys = (
        keyed_df.groupBy("batch_id", "sent_id").count().filter(F.col("count") > 1)
    )
    duplicates_df = keyed_df.join(
        as_lookup(duplicate_keys), ["batch_id", "sent_id"], "left_semi"
    ).drop("sent_id")
    valid_df = materialise(
        with_quality_columns(normalise(duplicates_df)).filter("valid")
    )
    retained_df = valid_df.groupBy(*TRANSACTION_KEY).agg(
        F.min_by(F.struct("row_no", *RAW_COLUMNS), dedup_priority()).alias("kept")
    )
    differences = (
        F.when(F.col(raw_column) != F.col(f"kept.{raw_column}"), name)
        for name, raw_column in RAW_COLUMN_BY_FIELD.items()
    )
    return (
        valid_df.join(as_lookup(retained_df), TRANSACTION_KEY)
        .select(
            "row_no",
            *TRANSACTION_KEY,
            F.col("kept.row_no").alias("kept_row_no"),
            F.array_compact(F.array(*differences)).alias("differing_columns"),
        )
        .filter(F.size("differing_columns") > 0)
    )

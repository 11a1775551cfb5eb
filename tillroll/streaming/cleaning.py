"""Streaming data cleaning, using the same rules as the batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from tillroll.functions.cells import parse_double
from tillroll.functions.numbers import money_sum
from tillroll.functions.validity import count_populated_optional_fields
from tillroll.operators import cleaning
from tillroll.operators.batches import distinct_batch_ids, filter_batches
from tillroll.operators.cleaning import CLEAN, DUPLICATE, INVALID, TRANSACTION_KEY
from tillroll.operators.landing import raw_rows
from tillroll.operators.lookups import materialise_with_size
from tillroll.operators.partitioning import hash_prefixed_keys
from tillroll.schema import (
    RAW_COLUMNS,
    FIELD_TYPES,
    LONG,
    SOURCE_POSITION_COLUMNS,
    QUARANTINE,
    TEXT,
    columns,
)
from tillroll.sources.change_log import UpsertLog, build_key_range_filter
from tillroll.sources.scratch import materialise
from tillroll.streaming.job import AppendJob, StreamJob, UpsertJob


class InvalidRowQuarantineJob(AppendJob):
    """Quarantines each invalid row in a raw stream, with its field values and rejection ``reasons``."""

    schema = StructType([*columns(reasons=ArrayType(TEXT)), *QUARANTINE])

    def _transform(self, df: DataFrame) -> DataFrame:
        return cleaning.with_rejection_reasons(cleaning.normalise(df))


class DeduplicationJob(UpsertJob):
    """Deduplicates a raw stream, keeping each transaction's most complete valid row regardless of arrival order."""

    schema = columns(batch_id=TEXT, row_no=LONG, **FIELD_TYPES)
    keys = TRANSACTION_KEY
    partition_by = ("batch_id",)

    def _aggregate(self, df: DataFrame) -> DataFrame:
        best_row = F.min_by(
            F.struct("batch_id", "row_no", *RAW_COLUMNS), cleaning.dedup_priority()
        )
        valid_df = cleaning.with_quality_columns(cleaning.normalise(df)).filter("valid")
        deduplicated_df = valid_df.groupBy(hash_prefixed_keys(*self.keys)).agg(
            best_row.alias("best")
        )
        return cleaning.cast_to_schema(deduplicated_df.select("best.*"), "row_no")


class LandingIngestJob(StreamJob):
    """Ingests every record from a stream of landing file lines, partitioned by current ``route`` and batch.

    Each micro-batch is routed together with the existing clean rows for the same transactions, and only changes
    are upserted. Inserting a higher-priority row and marking the previous one as a duplicate is thus one atomic commit.
    """

    def __init__(self, spark: SparkSession, path: str, accepted: DataFrame) -> None:
        super().__init__(spark, path)
        self._accepted = accepted
        self._ledger = UpsertLog(
            spark,
            f"{self.path}/table",
            StructType([*QUARANTINE, *columns(route=TEXT)]),
            partition_by=["route", "batch_id"],
            keys=["batch_id", *SOURCE_POSITION_COLUMNS],
            sort_by=["transaction_id"],
            tidy=True,
        )

    def read(self) -> DataFrame:
        return self._ledger.read()

    def clean_rows(self) -> DataFrame:
        """Return the clean rows, cast to the transactions table schema."""
        return cleaning.cast_to_schema(cleaning.filter_by_route(self.read(), CLEAN))

    def accounts(self) -> DataFrame:
        """Return each batch's record counts by route and the total sales of its clean records."""
        amount = F.when(
            F.col("route") == CLEAN, parse_double(F.col("total_amount_str"))
        ).otherwise(0.0)
        route_counts = (
            F.count_if(F.col("route") == route).alias(f"{route}_records")
            for route in (CLEAN, INVALID, DUPLICATE)
        )
        return (
            self.read()
            .withColumn("amount", amount)
            .groupBy("batch_id")
            .agg(
                F.count("*").alias("input_records"),
                *route_counts,
                money_sum("amount").alias("sales"),
            )
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        quality_df = cleaning.with_quality_columns(
            cleaning.normalise(raw_rows(df, materialise_with_size(self._accepted)))
        )
        return quality_df.drop("file_id").writeStream.foreachBatch(self._route)

    def _route(self, micro_batch_df: DataFrame, version: int) -> None:
        incoming_df = materialise(micro_batch_df)
        candidates_df = incoming_df.withColumn("is_new", F.lit(True))
        if version > 0:
            # The history also includes clean rows that were later superseded. These are just marked as duplicates again.
            clean_history_df = cleaning.filter_by_route(
                filter_batches(
                    self._ledger.history(version), distinct_batch_ids(incoming_df)
                ),
                CLEAN,
            )
            incoming_keys = materialise_with_size(
                incoming_df.filter("valid").select(*TRANSACTION_KEY).distinct()
            )
            in_range_df = clean_history_df.filter(
                build_key_range_filter(incoming_keys.rows, "transaction_id")
            )
            existing_df = materialise(
                in_range_df.join(
                    incoming_keys.lookup(), TRANSACTION_KEY, "left_semi"
                ).drop("route")
            )
            routing_cols = {
                "valid": F.lit(True),
                "completeness": count_populated_optional_fields(),
                "is_new": F.lit(False),
            }
            candidates_df = candidates_df.unionByName(
                existing_df.withColumns(routing_cols)
            )
        changed_df = cleaning.assign_routes(candidates_df).filter(
            F.col("is_new") | (F.col("route") != CLEAN)
        )
        self._ledger.write(changed_df, version)

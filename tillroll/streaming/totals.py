"""Running aggregations over streams of clean transactions and registry updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillroll.functions.dates import parse_date
from tillroll.functions.numbers import money_sum
from tillroll.operators.partitioning import deduplicate_locally
from tillroll.operators.registry import FAILED
from tillroll.operators.sales import average_order_value
from tillroll.schema import DOUBLE, LONG, TEXT, columns
from tillroll.streaming.job import UpsertJob


class WeeklyMetricsJob(UpsertJob):
    """Aggregates orders, customers, units and sales per batch, matching the historical report.

    Streaming does not support exact distinct counts, and collecting a set of IDs per batch would put a whole week
    into one state row. Instead, each ID is deduplicated under its own state key, and only its first occurrence is counted.
    """

    schema = columns(
        batch_id=TEXT,
        orders=LONG,
        customers=LONG,
        quantity=LONG,
        sales=DOUBLE,
        avg_order_value=DOUBLE,
    )
    keys = ("batch_id",)

    def _aggregate(self, df: DataFrame) -> DataFrame:
        ids_df = df.unpivot("batch_id", ["order_id", "customer_id"], "kind", "id")
        distinct_ids_df = deduplicate_locally(ids_df).dropDuplicates()
        amounts_df = df.select("batch_id", "quantity", "total_amount")
        order_count = F.count_if(F.col("kind") == "order_id")
        return (
            distinct_ids_df.unionByName(amounts_df, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                order_count.alias("orders"),
                F.count_if(F.col("kind") == "customer_id").alias("customers"),
                F.sum("quantity").alias("quantity"),
                money_sum().alias("sales"),
                average_order_value(order_count).alias("avg_order_value"),
            )
        )


class DailyCategorySalesJob(UpsertJob):
    """Aggregates sales by date and category. Late rows update their sale date; invalid dates are grouped under null."""

    schema = columns(
        sale_date=DateType(),
        category=TEXT,
        transaction_count=LONG,
        quantity=LONG,
        sales=DOUBLE,
    )
    keys = ("sale_date", "category")

    def _aggregate(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            parse_date(F.col("transaction_date")).alias("sale_date"), "category"
        ).agg(
            F.count("*").alias("transaction_count"),
            F.sum("quantity").alias("quantity"),
            money_sum().alias("sales"),
        )


class RegistryStateJob(UpsertJob):
    """Tracks each batch's latest state and its counts of ``updates`` and ``failures``."""

    schema = columns(
        batch_id=TEXT,
        last_update_no=LONG,
        status=TEXT,
        input_records=LONG,
        clean_records=LONG,
        rejected_records=LONG,
        error_message=TEXT,
        updates=LONG,
        failures=LONG,
    )
    keys = ("batch_id",)

    def _aggregate(self, df: DataFrame) -> DataFrame:
        state = F.struct(
            "status",
            "input_records",
            "clean_records",
            "rejected_records",
            "error_message",
        )
        return (
            df.dropDuplicates(["update_no"])
            .groupBy(*self.keys)
            .agg(
                F.max("update_no").alias("last_update_no"),
                F.max_by(state, "update_no").alias("state"),
                F.count("*").alias("updates"),
                F.count_if(F.col("status") == FAILED).alias("failures"),
            )
            .select("*", "state.*")
        )

"""Distributed per-group prefix sums for heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.lookups import prevent_broadcast
from tillroll.sources.scratch import materialise


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` within each group. The group key must not be null.

    Rows are range-partitioned by group and sort order. Each result is the prefix sum within the row's partition plus
    the totals of preceding partitions, so a task only sees one partition of a group or its partition totals.
    Range boundaries are sampled, so the partitioned rows are materialised to keep both parts of the sum consistent.
    """
    partitioned = materialise(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "stretch", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(group_col, "stretch").agg(
        F.sum(value_col).alias("total")
    )
    running_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("stretch")
    )
    offsets = totals.select(
        group_col, "stretch", (running_total - F.col("total")).alias("stretch_start")
    )
    window = (
        Window.partitionBy(group_col, "stretch")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(prevent_broadcast(offsets), [group_col, "stretch"])
        .withColumn(
            output_col,
            F.col("stretch_start") + F.sum(value_col).over(window) - F.col(value_col),
        )
        .drop("stretch", "stretch_start")
    )


def with_row_number(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, computed as a prefix sum of ones."""
    return with_prefix_sum(
        df.withColumn(output_col, F.lit(1)),
        group_col,
        order_cols,
        output_col,
        output_col,
    )

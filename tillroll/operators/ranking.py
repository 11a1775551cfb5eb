"""Ranking and row numbering within large or skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.lookups import as_lookup
from tillroll.operators.partitioning import hash_prefixed_keys
from tillroll.sources.scratch import materialise


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``output_col``.

    Spark also applies the ``row_number`` filter before the shuffle, so each task emits at most ``limit``
    rows per group, regardless of skew.
    """
    rank = F.row_number().over(
        Window.partitionBy(hash_prefixed_keys(*group_cols)).orderBy(*order_by)
    )
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= limit)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Assign 1-based row numbers per group without moving each group to one partition, as a window would.

    Intended for a small number of groups, such as batches. Rows are sorted globally and stay in that order,
    retaining only ``group_cols``, which must not be null, and the ``keep`` columns. Sorted data has at most one
    contiguous run of rows per partition plus one per group, so the per-run offsets are safe to broadcast.
    """
    sorted_df = df.orderBy(*group_cols, *order_by).select(
        *group_cols, *keep, F.spark_partition_id().alias("stretch")
    )
    return number_sorted_rows(sorted_df, group_cols, output_col, F.broadcast)


def number_sorted_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    prepare_lookup: Callable[[DataFrame], DataFrame] = as_lookup,
) -> DataFrame:
    """Assign 1-based row numbers per group to an already sorted DataFrame.

    The ``stretch`` column identifies a run of a group's consecutive rows within one partition, and must increase
    in row order. A row's number is its position in its run plus the total length of the group's earlier runs.
    Positions are materialised so that a task retry cannot assign them differently.
    """
    indexed_df = materialise(df.withColumn("position", F.monotonically_increasing_id()))
    run_stats = indexed_df.groupBy(*group_cols, "stretch").agg(
        F.count("*").alias("length"), F.max("position").alias("last_position")
    )
    last_row_number = F.sum("length").over(
        Window.partitionBy(*group_cols).orderBy("stretch")
    )
    offsets = run_stats.select(
        *group_cols,
        "stretch",
        (last_row_number - F.col("last_position")).alias("shift")
    )
    return (
        indexed_df.join(prepare_lookup(offsets), [*group_cols, "stretch"])
        .withColumn(output_col, F.col("position") + F.col("shift"))
        .drop("stretch", "position", "shift")
    )

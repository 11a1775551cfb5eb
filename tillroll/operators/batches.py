"""Helpers for DataFrames with one row per batch.

There are at most 100 batch ids per year, regardless of data volume. These DataFrames are therefore safe to
broadcast, collect or sort in an unpartitioned window without checking their size first.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.sources.scratch import create_small_df


def batch_order_window(batch_column: str = "batch_id") -> WindowSpec:
    """Return an unpartitioned window over a one-row-per-batch DataFrame, oldest batch first."""
    return Window.orderBy(batch_column)


def distinct_batch_ids(df: DataFrame) -> list[str]:
    """Return the distinct batch ids in ``df``, oldest first."""
    return sorted(row.batch_id for row in df.select("batch_id").distinct().collect())


def collect_batch_ids(per_batch_df: DataFrame) -> list[str]:
    """Return the sorted batch ids of a one-row-per-batch DataFrame, avoiding the shuffle in `distinct_batch_ids`."""
    return sorted(row.batch_id for row in per_batch_df.select("batch_id").collect())


def create_batch_df(spark: SparkSession, batch_ids: Collection[str]) -> DataFrame:
    """Create a DataFrame with a ``batch_id`` column holding the given ids, deduplicated and sorted."""
    return create_small_df(
        spark, [(batch_id,) for batch_id in sorted(set(batch_ids))], "batch_id string"
    )


def materialise_locally(per_batch_df: DataFrame) -> DataFrame:
    """Snapshot a one-row-per-batch DataFrame on the driver so it is cheap to reuse and unaffected by source changes."""
    return create_small_df(
        per_batch_df.sparkSession, per_batch_df.collect(), per_batch_df.schema
    )


def filter_batches(df: DataFrame, batch_ids: Collection[str] | None) -> DataFrame:
    """Filter to the given batches, or keep all rows if ``None``. The literal filter enables partition pruning."""
    return df if batch_ids is None else df.filter(F.col("batch_id").isin(*batch_ids))


def broadcast_join_on_batch(
    df: DataFrame, per_batch_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a one-row-per-batch DataFrame to ``df``, avoiding a shuffle and skew from peak weeks."""
    return df.join(F.broadcast(per_batch_df), "batch_id", how)


def count_rows_per_batch(df: DataFrame, count_column: str) -> DataFrame:
    """Return the row count of each ``batch_id`` as ``count_column``."""
    return df.groupBy("batch_id").agg(F.count("*").alias(count_column))


def with_row_count(
    per_batch_df: DataFrame, df: DataFrame, count_column: str
) -> DataFrame:
    """Add ``count_column`` with each batch's row count in ``df``, or 0 if it has no rows."""
    return broadcast_join_on_batch(
        per_batch_df, count_rows_per_batch(df, count_column), "left"
    ).fillna(0, [count_column])

"""Partitioning helpers for cases where Spark's defaults perform poorly. None of them change query results."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.settings import SHUFFLE_PARTITIONS

_MIN_ROWS_PER_TASK = 50_000


def repartition_for_workload(
    df: DataFrame, estimated_rows: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` ahead of a step that outputs about ``estimated_rows`` rows.

    AQE coalesces partitions by input size, which would leave that step with too few tasks.
    """
    num_partitions = min(
        estimated_rows // _MIN_ROWS_PER_TASK + 1, SHUFFLE_PARTITIONS.of(df.sparkSession)
    )
    return df.repartition(num_partitions, *keys)


def range_partition_by_count(
    df: DataFrame, row_count: int, *order_by: Column | str
) -> DataFrame:
    """Range-partition by ``order_by``, deriving the partition count from ``row_count`` unless the input is small.

    AQE sizes partitions by bytes, so the better the data compresses, the more rows each task would have to sort.
    """
    num_partitions = min(
        row_count // _MIN_ROWS_PER_TASK + 1, SHUFFLE_PARTITIONS.of(df.sparkSession)
    )
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions > 1
        else df.repartitionByRange(*order_by)
    )


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prepend a ``key_hash`` column to ``keys`` to speed up sort-based aggregation without changing the groups.

    Sorting is fast when keys differ in their first eight bytes, but IDs of the same kind usually share that prefix.
    """
    return [F.xxhash64(*keys).alias("key_hash"), *keys]


def join_with_hash_prefix(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join with a hash prefix for faster sorting (see `hash_prefixed_keys`). Key types must match."""
    key_aliases = {key: f"other_{key}" for key in keys}
    hash_condition = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    key_conditions = (
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    ).drop(*key_aliases.values())


def rebalance_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance by ``partition_cols`` and batch to avoid writing small files. Large batches are split by size."""
    return df.hint("rebalance", *partition_cols, "batch_id")


def needs_rebalance(materialised_df: DataFrame) -> bool:
    """Return whether a write partitioned by batch would create far more files without `rebalance_for_write`.

    Rows already in batch order produce at most one file per partition plus one per batch. Only ``batch_id`` is read.
    """
    output_files = materialised_df.select(
        "batch_id", F.spark_partition_id().alias("part")
    ).distinct()
    max_files_if_sorted = F.count_distinct("part") + F.count_distinct("batch_id")
    return output_files.agg(F.count("*") > 2 * max_files_if_sorted).first()[0]


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow record batch (a few thousand rows), without a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation, so it would send every row of a hot key to one task.
    """

    def deduplicate_batches(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())

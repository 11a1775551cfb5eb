"""Helpers for preparing the lookup side of a join whose larger side may be skewed.

Broadcasting the lookup avoids shuffling the larger side. Otherwise both sides are reshuffled, which is the
only plan shape in which adaptive query execution (AQE) splits a hot key across tasks.
"""

from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import add
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillroll.settings import BROADCAST_LIMIT_BYTES, SHUFFLE_PARTITIONS
from tillroll.sources.scratch import materialise

_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class SizedFrame:
    """A materialised DataFrame with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_empty(self) -> bool:
        return self.count == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_LIMIT_BYTES.of(self.rows.sparkSession)

    def reshaped(self, rows: DataFrame) -> Self:
        """Reuse the count and size estimate for a derived DataFrame that is no larger than this one."""
        return replace(self, rows=rows)

    def lookup(self) -> DataFrame:
        """Return the rows as the right side of a join: broadcast if within the limit, otherwise shuffled."""
        return (
            F.broadcast(self.rows)
            if self.fits_broadcast
            else prevent_broadcast(self.rows)
        )


def materialise_with_size(rows: DataFrame) -> SizedFrame:
    """Materialise the rows and estimate their size in the same pass."""
    return split_and_measure(rows, F.lit(True))[0]


def split_and_measure(
    rows: DataFrame, condition: Column
) -> tuple[SizedFrame, DataFrame]:
    """Materialise the rows and return those matching ``condition``, sized in the same pass, and the remainder."""
    observation = Observation()
    metrics = F.count_if(condition).alias("count"), F.sum(
        F.when(condition, _estimate_row_bytes(rows))
    ).alias("size")
    materialised_df = materialise(rows.observe(observation, *metrics))
    stats = observation.get
    return SizedFrame(
        materialised_df.filter(condition), stats["count"], stats["size"] or 0
    ), materialised_df.filter(~condition)


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialise and size a DataFrame used only as the right side of a join. See `SizedFrame.lookup`."""
    return materialise_with_size(rows).lookup()


def broadcast_top_rows(materialised_df: DataFrame, weight_col: str) -> DataFrame:
    """Broadcast the rows with the highest positive ``weight_col`` values, up to the broadcast size limit.

    This enables a fast path for the most frequent keys. The caller still needs a fallback for all other keys.
    """
    weight_bucket = F.floor(F.log2(weight_col))
    bucket_sizes = dict(
        sorted(
            materialised_df.groupBy(weight_bucket)
            .agg(F.sum(_estimate_row_bytes(materialised_df)))
            .collect(),
            reverse=True,
        )
    )
    limit = BROADCAST_LIMIT_BYTES.of(materialised_df.sparkSession)
    top_buckets = [
        bucket
        for bucket, total_bytes in zip(
            bucket_sizes, accumulate(bucket_sizes.values()), strict=True
        )
        if total_bytes <= limit
    ]
    return F.broadcast(materialised_df.filter(weight_bucket.isin(*top_buckets)))


def allow_skew_join(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate as the right side of a join on its grouping key, when the left is shuffled anyway.

    AQE measures the size at runtime. It cannot split skewed partitions while the join reuses the aggregate's
    output partitioning, so the coalesce discards that partitioning.
    """
    return aggregate.coalesce(SHUFFLE_PARTITIONS.of(aggregate.sparkSession))


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent broadcasting a DataFrame that grows with the input. Spark underestimates its size after an explode."""
    return rows.hint("merge")


def _estimate_row_bytes(rows: DataFrame) -> Column:
    return reduce(
        add,
        (
            _estimate_value_bytes(rows[field.name], field.dataType)
            for field in rows.schema
        ),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)) + _BYTES_PER_VALUE
    base_bytes = F.lit(_BYTES_PER_VALUE)
    if isinstance(data_type, StructType):
        return reduce(
            add,
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        total_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
        return F.coalesce(total_bytes, base_bytes)
    return base_bytes

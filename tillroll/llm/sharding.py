"""Pack documents into shards using best-fit decreasing, keeping identical texts in the same shard.

Best fit is sequential, so groups of identical texts are split into bounded partitions (``lane``) that are packed in
parallel. Groups that are tiny relative to a shard are first packed into bundles (``parcel``), each then treated as one
item. A partition therefore always holds many shards' worth of data, so its one partially filled shard wastes little.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bin_packing import best_fit, best_fit_into_bins
from tillroll.llm.frames import enrich_with_occurrence_index, text_bytes, text_digest
from tillroll.llm.interim import Materialiser, interim_tables
from tillroll.llm.prefix_sums import with_prefix_sum, with_row_number
from tillroll.operators.lookups import prevent_broadcast, allow_skew_join
from tillroll.settings import SettingError

# Items per task when packing bundles and fixed-capacity shards, respectively.
_PARCEL_LANE_ITEMS = 4096
_SHARD_LANE_ITEMS = 262_144

_PARCELS_PER_SHARD = 1024
_SHARDS_PER_LANE = 16
_BIN_BITS = 32


def pack_shards(docs: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack documents with ``doc_id`` and ``text`` columns into shards of at most ``capacity`` bytes.

    Adds ``size`` (the text's UTF-8 bytes plus one for a separator) and the contiguous, zero-based ``shard`` and
    ``slot``. Identical texts always share a shard, so a group exceeding the capacity gets its own oversized shard.
    Null text is treated as empty. Ties in group size are broken by digest for determinism. Slots are ordered by ID,
    nulls first, and each duplicate row gets its own slot. Empty input returns no rows.
    """
    if capacity < 1:
        raise SettingError(f"capacity must be at least 1, not {capacity}")

    def assign_shards(
        items: DataFrame, item_count: int, materialise: Materialiser
    ) -> DataFrame:
        packed = materialise(
            _pack_partitions(
                items,
                _hash_partition_id(item_count, _SHARD_LANE_ITEMS),
                lambda _, sizes: best_fit(sizes, capacity),
            )
        )
        bin_counts = packed.groupBy("lane").agg((F.max("bin") + 1).alias("bins"))
        shard_offsets = bin_counts.select(
            "lane",
            (F.sum("bins").over(Window.orderBy("lane")) - F.col("bins")).alias("first"),
        )
        return packed.join(shard_offsets, "lane").select(
            "item", (F.col("first") + F.col("bin")).alias("shard")
        )

    return _assign_shards_and_slots(docs, lambda _: capacity, assign_shards)


def balance_shards(docs: DataFrame, shard_count: int) -> DataFrame:
    """Like `pack_shards`, but balance shard sizes by using a capacity that just fits ``shard_count`` shards.

    A group larger than the average shard size gets its own shard, and the other groups fill the remaining shards.
    With only a few groups per shard, trailing shards may be empty.
    """
    if shard_count < 1:
        raise SettingError(f"shard_count must be at least 1, not {shard_count}")

    def assign_shards(items: DataFrame, _: int, materialise: Materialiser) -> DataFrame:
        if shard_count <= _SHARDS_PER_LANE:
            return materialise(
                _fill_partition_shards(items, F.lit(0), range(shard_count))
            )
        return materialise(_balance_across_partitions(items, shard_count, materialise))

    return _assign_shards_and_slots(
        docs, lambda total_bytes: total_bytes // shard_count, assign_shards
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to a ``shard=N`` Parquet partition in a new folder, with files and rows ordered by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _assign_shards_and_slots(
    docs: DataFrame,
    get_capacity: Callable[[int], int],
    assign_shards: Callable[[DataFrame, int, Materialiser], DataFrame],
) -> DataFrame:
    doc_key = F.struct("doc_id", text_digest().alias("item"))
    size = (F.length(text_bytes()) + 1).cast("long")
    with interim_tables(docs.sparkSession) as materialise:
        key_counts = materialise(
            docs.select(doc_key.alias("key"), size.alias("size"))
            .groupBy("key", "size")
            .count()
        )
        total_bytes = (
            key_counts.agg(F.sum(F.col("size") * F.col("count"))).first()[0] or 0
        )
        bundle_capacity = max(get_capacity(total_bytes) // _PARCELS_PER_SHARD, 1)

        def pack_recursively(items: DataFrame) -> DataFrame:
            """Assign items to shards. Terminates because all but one bundle per partition are over half full."""
            item_count = items.count()
            if item_count <= max(
                _PARCEL_LANE_ITEMS, 4 * total_bytes // bundle_capacity
            ):
                return assign_shards(items, item_count, materialise)
            packed = _pack_partitions(
                items,
                _hash_partition_id(item_count, _PARCEL_LANE_ITEMS),
                lambda _, sizes: best_fit(sizes, bundle_capacity),
            )
            packed = materialise(
                packed.withColumn(
                    "parcel", F.shiftleft("lane", _BIN_BITS) + F.col("bin")
                )
            )
            bundles = packed.groupBy(F.col("parcel").alias("item")).agg(
                F.sum("size").alias("size")
            )
            bundle_shards = pack_recursively(bundles).withColumnRenamed(
                "item", "parcel"
            )
            return packed.join(prevent_broadcast(bundle_shards), "parcel").select(
                "item", "shard"
            )

        key_counts = key_counts.withColumn("item", F.col("key.item"))
        shards = pack_recursively(
            materialise(
                key_counts.groupBy("item").agg(
                    F.sum(F.col("size") * F.col("count")).alias("size")
                )
            )
        )
        slots = with_prefix_sum(
            key_counts.join(prevent_broadcast(allow_skew_join(shards)), "item"),
            "shard",
            ["key"],
            "count",
            "slot",
        )

    def build_output_columns(
        assignment: Column, occurrence_index: Column
    ) -> dict[str, Column]:
        return {
            "size": assignment.size,
            "shard": assignment.shard.cast("int"),
            "slot": assignment.slot + occurrence_index,
        }

    return enrich_with_occurrence_index(
        docs,
        doc_key,
        slots.select("key", "size", "shard", "slot"),
        build_output_columns,
    )


def _balance_across_partitions(
    items: DataFrame, shard_count: int, materialise: Materialiser
) -> DataFrame:
    """Assign items to shards when the shards span multiple partitions.

    An item gets its own shard if it exceeds the average shard size after excluding larger items. The rest are
    distributed over the remaining shards by descending size in snake order, so all partitions get roughly the same
    number of bytes per shard.
    """
    with_sort_keys = items.withColumns({"line": F.lit(0), "smallness": -F.col("size")})
    order_by = ["smallness", "item"]
    prefix_sums = materialise(
        with_prefix_sum(with_sort_keys, "line", order_by, "size", "before")
    )
    ranked = materialise(with_row_number(prefix_sums, "line", order_by, "rank"))
    total_bytes = ranked.agg(F.sum("size")).first()[0] or 0
    is_oversized = F.col("size").cast("decimal(19)") * (
        shard_count - F.col("rank")
    ) > total_bytes - F.col("before")
    oversized = ranked.filter(is_oversized).select("item", F.col("rank").alias("shard"))
    remaining_shards = range(oversized.count(), shard_count)
    cycle_position = (F.col("rank") - remaining_shards.start) % (
        2 * len(remaining_shards)
    )
    partition_id = F.floor(
        F.least(cycle_position, 2 * len(remaining_shards) - 1 - cycle_position)
        / _SHARDS_PER_LANE
    )
    return oversized.union(
        _fill_partition_shards(
            ranked.filter(~is_oversized).select("item", "size", "rank"),
            partition_id,
            remaining_shards,
        )
    )


def _fill_partition_shards(
    items: DataFrame, partition_id: Column, shards: range
) -> DataFrame:
    """Assign items to shards by packing each partition into its own subrange of ``shards``."""

    def assign_bins(partition_index: int, sizes: list[int]) -> list[int]:
        return best_fit_into_bins(
            sizes,
            min(_SHARDS_PER_LANE, len(shards) - partition_index * _SHARDS_PER_LANE),
        )

    shard = shards.start + F.col("lane") * _SHARDS_PER_LANE + F.col("bin")
    return _pack_partitions(items, partition_id, assign_bins).select(
        "item", shard.alias("shard")
    )


def _hash_partition_id(item_count: int, items_per_partition: int) -> Column:
    return F.pmod(
        F.xxhash64("item"), F.lit(max(math.ceil(item_count / items_per_partition), 1))
    )


def _pack_partitions(
    items: DataFrame,
    partition_id: Column,
    assign_bins: Callable[[int, list[int]], list[int]],
) -> DataFrame:
    """Add ``lane`` (the partition ID) and ``bin``, calling ``assign_bins`` on each partition's sizes, largest first."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        sorted_items = partition.sort_by(
            [("size", "descending"), ("item", "ascending")]
        )
        bins = assign_bins(
            sorted_items["lane"][0].as_py(), sorted_items["size"].to_pylist()
        )
        return sorted_items.append_column("bin", pa.array(bins, pa.int64()))

    partitioned = items.withColumn("lane", partition_id)
    return partitioned.groupBy("lane").applyInArrow(
        pack_partition, partitioned.schema.toNullable().add("bin", "long")
    )

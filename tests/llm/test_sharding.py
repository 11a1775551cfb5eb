"""Test bin packing against a linear-scan reference and verify sharding invariants."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df
from tillroll.llm import queries
from tillroll.llm.bin_packing import best_fit, best_fit_into_bins
from tillroll.llm.sharding import balance_shards, pack_shards, write_shards
from tillroll.sources.scratch import create_small_df

SIZES = st.lists(st.integers(1, 60), max_size=80).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def brute_force_best_fit(sizes, capacity):
    free_space, assignments = [], []
    for size in sizes:
        _, bin_index = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (bin_index == len(free_space))
        free_space[bin_index] -= size
        assignments.append(bin_index)
    return assignments


def validate_and_get_shard_sizes(sharded_df):
    """Assert that slots are contiguous and identical texts share a shard, then return shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for text, size, shard, slot in sharded_df.select(
        "text", "size", "shard", "slot"
    ).collect():
        assert size == len((text or "").encode()) + 1
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
        shard_sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


def generate_variable_length_texts(count):
    rng = random.Random(count)
    return [f"{i}é" + "x" * rng.randint(0, 200) for i in range(count)]


@given(SIZES, st.integers(1, 100))
@settings(deadline=None)
def test_best_fit_matches_brute_force(sizes, capacity):
    assert best_fit(sizes, capacity) == brute_force_best_fit(sizes, capacity)


@given(SIZES, st.integers(1, 9))
@settings(deadline=None)
def test_best_fit_into_bins_keeps_max_load_near_average(sizes, n_bins):
    loads = [0] * n_bins
    for size, bin_index in zip(sizes, best_fit_into_bins(sizes, n_bins), strict=True):
        loads[bin_index] += size
    assert max(loads) <= sum(sizes) / n_bins + max(sizes, default=0)


def test_fixed_capacity_uses_fewest_shards_and_only_oversized_group_overflows(spark):
    sizes = sorted(
        validate_and_get_shard_sizes(
            pack_shards(
                make_documents_df(
                    spark, generate_variable_length_texts(500) + ["copy"] * 900
                ),
                4000,
            )
        )
    )
    assert sizes.pop() == 4500
    assert max(sizes) <= 4000
    assert len(sizes) == -(-sum(sizes) // 4000)


@pytest.mark.parametrize(
    ("count", "shards", "spread"), [(700, 8, 1.01), (20_000, 3, 1.01), (8000, 20, 1.01)]
)
def test_shards_are_balanced_with_and_without_bucketing_and_partitioning(
    spark, count, shards, spread
):
    sizes = validate_and_get_shard_sizes(
        balance_shards(
            make_documents_df(
                spark, generate_variable_length_texts(count) + ["copy"] * 50
            ),
            shards,
        )
    )
    assert len(sizes) == shards
    assert max(sizes) < spread * min(sizes)


def test_skewed_group_leaves_other_shards_balanced(spark):
    *other_sizes, largest_size = sorted(
        validate_and_get_shard_sizes(
            balance_shards(
                make_documents_df(
                    spark, generate_variable_length_texts(600) + ["h" * 99] * 300
                ),
                8,
            )
        )
    )
    assert (largest_size, len(other_sizes)) == (30_000, 7)
    assert max(other_sizes) < 1.01 * min(other_sizes)


def test_large_groups_are_distributed_evenly_across_partitions(spark):
    texts = ["h" * 99] * 20 + [f"{i:099}" for i in range(49)]
    assert sorted(
        validate_and_get_shard_sizes(
            balance_shards(make_documents_df(spark, texts), 50)
        )
    ) == [100] * 49 + [2000]


@pytest.mark.parametrize(("texts", "sizes"), [([], []), (["abc", None, ""], [4, 2])])
def test_partitioned_packing_handles_fewer_groups_than_shards(spark, texts, sizes):
    assert (
        validate_and_get_shard_sizes(
            balance_shards(make_documents_df(spark, texts), 40)
        )
        == sizes
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = [
        (i % 40, text, None)
        for i, text in enumerate(generate_variable_length_texts(40) * 2 + [None, ""])
    ]
    write_shards(
        balance_shards(create_small_df(spark, rows, DOCUMENTS_SCHEMA), 3),
        str(tmp_path / "shards"),
    )
    written_rows = []
    for shard_dir in tmp_path.glob("shards/shard=*"):
        shard_rows = [
            row
            for part_file in sorted(shard_dir.glob("part-*"))
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += [
            (row["doc_id"], row["text"], row["source"]) for row in shard_rows
        ]
    assert Counter(written_rows) == Counter(rows)


def test_sample_produces_eight_balanced_shards(spark, sample_dir):
    sizes = dict(
        queries.shard_assignment(spark, sample_dir)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.01 * min(sizes.values())

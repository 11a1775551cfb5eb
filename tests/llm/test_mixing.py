"""Test per-source targets against an iterative reference implementation, and check the sampling guarantees."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, split_words
from tests.support import override_conf, values
from tillroll.llm import queries
from tillroll.llm.mixing import (
    mix_sources,
    weights_by_source,
    plan_mix,
    round_robin_weights,
)
from tillroll.llm.prefix_sums import with_prefix_sum
from tillroll.sources.scratch import create_small_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_targets(sizes, weights, volume, max_epochs):
    targets, budget = {}, volume * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        allocations = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, budget = targets | capped, budget - sum(capped.values())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["Z", "a", "hot", "é", None], [1, 6, 12, 3, 4], k=600)
    base_rows = [
        (doc_id, generate_text(doc_id, int(rng.paretovariate(1.5) * 8)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_rows,
        *[base_rows[0]] * 5,
        (600, None, "b"),
        (601, "one\u00a0word\vtwo", "a"),
    ]


def test_targets_are_redistributed_and_met_within_one_document(spark, rows):
    with override_conf(spark, NO_COALESCE_CONF):
        plan_rows = plan_mix(
            create_small_df(spark, rows, DOCUMENTS_SCHEMA),
            round_robin_weights([5, 2, 1]),
            1.5,
        ).collect()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row.size == len(split_words(row.text))
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes, {"Z": 5, "a": 2, "b": 1, "hot": 5, "é": 2, None: 1}, 1.5, 2
    )
    assert any(0 < targets[source] < 2 * sizes[source] for source in sizes)
    for source, source_rows in rows_by_source.items():
        sampling_rate = targets[source] / max(sizes[source], 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_computes_targets_for_thousands_of_sources_across_partitions(strained):
    rng = random.Random(2)
    sizes = {f"host{i}": int(rng.paretovariate(1.2)) for i in range(3000)}
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    docs = create_small_df(
        strained,
        [(doc_id, "w " * sizes[source], source) for doc_id, source in enumerate(sizes)],
        DOCUMENTS_SCHEMA,
    )
    with override_conf(strained, NO_COALESCE_CONF):
        targets = dict(
            values(
                plan_mix(docs, round_robin_weights([5, 2, 1]), 1.5), "source", "target"
            )
        )
    assert targets == pytest.approx(compute_expected_targets(sizes, weights, 1.5, 2))


def test_mix_depends_on_seed_but_not_partitioning(spark, strained, rows):
    def collect_mix(session, seed):
        docs = create_small_df(session, rows, DOCUMENTS_SCHEMA)
        return Counter(
            mix_sources(
                docs, weights_by_source({"hot": 1, None: 0.5}), 0.7, seed=seed
            ).collect()
        )

    baseline = collect_mix(spark, 1)
    with override_conf(strained, NO_COALESCE_CONF):
        assert collect_mix(strained, 1) == baseline
    assert collect_mix(spark, 2) != baseline
    assert set(baseline) <= set(rows)
    assert {row.source for row in baseline} == {"hot", None}


def test_copies_equal_max_epochs_when_volume_exceeds_caps(spark):
    docs = create_small_df(spark, [(1, "a b", "x"), (2, "c", "y")], DOCUMENTS_SCHEMA)
    assert values(
        plan_mix(docs, F.sqrt("source_size"), volume=10, max_epochs=3), "copies"
    ) == [(3,), (3,)]


def test_prefix_sums_span_partitions_of_skewed_group(spark):
    numbers_df = spark.range(1000).withColumn("rare", F.col("id") % 100 == 0)
    with override_conf(spark, NO_COALESCE_CONF):
        result_rows = with_prefix_sum(
            numbers_df, "rare", ["id"], "id", "before"
        ).collect()
    assert all(
        row.before == sum(n for n in range(row.id) if (n % 100 == 0) == row.rare)
        for row in result_rows
    )


def test_sample_mix_meets_target_volume_without_python_udfs(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    input_size, sampled_size = plan_df.agg(F.sum("size"), F.sum("taken")).first()
    assert sampled_size == pytest.approx(1.5 * input_size, rel=0.02)
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()

"""Tests for the query plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import baskets, override_conf, make_df, values
from tillroll.operators import cleaning, sales
from tillroll.operators.lookups import as_lookup, materialise_with_size, allow_skew_join
from tillroll.operators.ranking import number_rows
from tillroll.schema import REGISTRY
from tillroll.settings import BROADCAST_LIMIT_BYTES
from tillroll.sources.exported import ExportedTables

# Lower the AQE skew thresholds so that a few thousand rows count as a hot key.
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df, mode="simple"):
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def with_hot_key(df, column):
    return df.withColumn(
        column, F.when(F.xxhash64("*") % 3 == 0, "0").otherwise(F.col(column))
    ).repartition(6)


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of):
    names = materialise_with_size(
        spark.range(100).withColumn("name", F.repeat(F.lit("é"), 500))
    )
    assert names.count == 100
    assert 100_000 <= names.size <= 110_000
    for limit, expected_join in (
        (names.size, "BroadcastHashJoin"),
        (names.size - 1, "SortMergeJoin"),
    ):
        with override_conf(spark, {BROADCAST_LIMIT_BYTES.key: str(limit)}):
            assert expected_join in plan_of(
                spark.range(1000).join(names.lookup(), "id")
            )


@pytest.mark.parametrize("as_right_side", [as_lookup, allow_skew_join])
def test_skew_join_splits_hot_key_when_aggregate_is_too_large_to_broadcast(
    strained, plan_of, as_right_side
):
    skewed_df = with_hot_key(
        strained.range(30_000).withColumn("key", F.col("id").cast("string")), "key"
    )
    with override_conf(strained, SMALL_PARTITIONS):
        assert "skew=true" in plan_of(
            skewed_df.join(as_right_side(skewed_df.groupBy("key").count()), "key")
        )


def test_duplicate_placeholder_ids_are_routed_with_skew_join(
    strained, sample_dir, plan_of
):
    single_batch_df = (
        ExportedTables(strained, sample_dir)
        .raw_rows()
        .withColumn("batch_id", F.lit("2026-W01"))
    )
    skewed_df = with_hot_key(single_batch_df, "transaction_id")
    with override_conf(strained, SMALL_PARTITIONS):
        plan = plan_of(
            cleaning.assign_routes(
                cleaning.with_quality_columns(cleaning.normalise(skewed_df))
            )
        )
    assert "skew=true" in plan
    assert "Window" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        sales.top_customers(ExportedTables(spark, sample_dir).transactions())
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_row_numbering_spreads_large_group_across_partitions(spark):
    df = spark.range(5000).select(
        F.least(F.col("id") % 50, F.lit(1)).alias("group"), "id"
    )
    with override_conf(
        spark,
        SMALL_PARTITIONS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        numbered_df = number_rows(
            df, ["group"], [F.desc("id")], "number", keep=["id"]
        ).filter("group = 1")
        assert numbered_df.select(F.spark_partition_id()).distinct().count() >= 7
    expected_ids = [value for value in reversed(range(5000)) if value % 50]
    assert values(numbered_df, "number", "id") == list(enumerate(expected_ids, 1))


def test_payment_summary_prunes_unused_columns(spark, sample_dir, capsys):
    sales.payment_summary(ExportedTables(spark, sample_dir).transactions()).explain(
        "formatted"
    )
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == {
        "batch_id",
        "payment_method",
        "total_amount",
    }

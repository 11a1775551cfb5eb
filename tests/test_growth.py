"""Tests for the optimisations that keep product-pair jobs from scaling superlinearly with input size."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_export
from tests.support import (
    baskets,
    override_conf,
    make_df,
    make_registry_row,
    make_sale,
    values,
    write_parquet,
)
from tillroll.models.recommender import Recommender
from tillroll.operators.baskets import (
    WEEKLY_CUSTOMERS,
    WEEKLY_ORDERS_BY_NAME,
    count_baskets,
)
from tillroll.operators.customers import follow_up_purchases
from tillroll.operators.evaluation import Holdout
from tillroll.operators.rules import (
    basket_profile,
    train_named_rules,
    recommend_to_customers,
    train_rules,
)
from tillroll.queries.runs import process_weekly_batches
from tillroll.schema import REGISTRY, TRANSACTIONS
from tillroll.settings import (
    BROADCAST_LIMIT_BYTES,
    MAX_REGULAR_BASKET_LINES,
    RuleThresholds,
)
from tillroll.sources.inventory import ReportInstance, read_published_metrics
from tillroll.sources.lake import WEEKLY
from tillroll.sources.scratch import materialise, create_small_df
from tillroll.streaming.rules import AssociationRulesJob

WEEKS = "2026-W01", "2026-W02", "2026-W03"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


class MaterialisedFrame(NamedTuple):
    source: DataFrame
    rows: DataFrame
    frees_shuffles: bool


@pytest.fixture
def stored(spark, monkeypatch):
    """Record every DataFrame checkpointed during the test."""
    checkpoints, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(source_df):
        cleanup_enabled = source_df.sparkSession.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
        checkpoints.append(
            entry := MaterialisedFrame(
                source_df, original_checkpoint(source_df), cleanup_enabled
            )
        )
        return entry.rows

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpoints


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_shuffle_rows(df):
    """Execute the DataFrame and return the row count of its largest shuffle."""
    return get_max_shuffle_metric(df, "shuffleRecordsWritten")


def get_max_shuffle_metric(df, metric):
    def get_subtree_max(node):
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return max(
            [
                node_value,
                *(
                    get_subtree_max(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    with override_conf(df.sparkSession, AQE_DISABLED_CONF):
        replanned_df = df.select("*")
        replanned_df.collect()
        return get_subtree_max(replanned_df._jdf.queryExecution().executedPlan())


def make_large_orders(batch_id=WEEKS[0]):
    """Build five disjoint 20-product orders, one per customer: 100 lines, 950 pairs and 1,900 rules."""
    lines = baskets(
        *([f"p{order}-{i}" for i in range(20)] for order in range(5)), batch_id=batch_id
    )
    return [line | {"customer_id": line["order_id"]} for line in lines]


def generate_random_sales(count=300):
    rng = random.Random(count)
    customers = rng.choices(
        ["guest", *(f"c{i}" for i in range(40))], [15, *[1] * 40], k=count
    )
    products = rng.choices("abcdefghijklmnop", range(16, 0, -1), k=count)
    return [
        make_sale(
            batch_id=rng.choice(WEEKS),
            order_id=customer,
            customer_id=customer,
            product_id=product,
            product_name=product.upper(),
        )
        for customer, product in zip(customers, products, strict=True)
    ]


def make_sales_with_varying_names():
    """Build 200 orders of three products: one renamed in every order, one sold only once, and one constant."""
    names = [None, "", "0", "=", *(f"variant {i}" for i in range(196))]
    return [
        make_sale(
            order_id=f"o{i}",
            product_id=product,
            product_name=product_name,
            batch_id=WEEKS[0],
        )
        for i, name in enumerate(names)
        for product, product_name in (
            ("renamed", name),
            (f"p{i}", f"a rare long name {i}"),
            ("always", "Always"),
        )
    ]


def collect_materialised_names(checkpoints):
    pair_dfs = [
        entry.rows for entry in checkpoints if {"a", "b"} <= set(entry.rows.columns)
    ]
    return " ".join(
        str(names)
        for df in pair_dfs
        for names in df.select("a.product_name", "b.product_name").collect()
    )


def make_rules_df(spark, rules):
    schema = (
        "batch_id string, product_a_id string, product_b_id string, confidence double"
    )
    return create_small_df(spark, [(WEEKS[0], *rule) for rule in rules], schema)


def make_holdout(spark, transactions_df):
    return Holdout(
        transactions_df, make_df(spark, map(make_registry_row, WEEKS), REGISTRY)
    )


def test_published_metrics_cast_only_order_count_lines(lake, monkeypatch):
    plans, df_class = [], type(lake.spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_executed_plan(df)) or original_collect(df),
    )
    text = "REPORT\nOrders   : 12\nOrders per customer : 3\nOrders : 99"
    lake.storage.write_line(
        f"{lake.report_folder(WEEKLY, 'week 1+')}/{WEEKLY.text_file}/part-0.txt", text
    )
    assert values(
        read_published_metrics(lake, [ReportInstance(WEEKLY, "week 1+")])
    ) == [("weekly", "week 1+", 12)]
    assert re.search(r"Filter .*CASE WHEN RLIKE", plans[0])


def test_recommendations_do_not_shuffle_one_row_per_candidate(spark):
    rules_df = materialise(train_rules(make_df(spark, make_large_orders())))
    purchases = [
        make_sale(customer_id=f"c{i}", product_id=f"p0-{i % 20}") for i in range(500)
    ]
    assert (
        get_max_shuffle_rows(
            recommend_to_customers(rules_df, make_df(spark, purchases))
        )
        <= rules_df.count()
    )


def test_recommendation_shuffle_size_does_not_grow_with_rules_per_product(spark):
    purchases_df = make_df(
        spark, [make_sale(customer_id=f"c{i}", product_id="a") for i in range(500)]
    )

    def get_shuffle_size(rule_count):
        rules_df = make_rules_df(
            spark, [("a", f"b{i}", 0.5) for i in range(rule_count)]
        )
        return get_max_shuffle_metric(
            recommend_to_customers(rules_df, purchases_df), "dataSize"
        )

    assert get_shuffle_size(200) == get_shuffle_size(5)


def test_recommendations_exclude_purchased_products_and_handle_edge_cases(
    spark, strained
):
    rules = [
        ("a", "b", 0.9),
        ("a", "c", 0.8),
        ("a", "e", 0.5),
        ("a", "d", 0.5),
        ("b", "d", 0.5),
        ("", "a", 0.2),
    ]
    purchased = {
        "deep": "abc",
        "twice": "bb",
        "all": "abcde",
        None: [None, "b"],
        "": [""],
        "none": [None],
    }
    lines = [
        make_sale(customer_id=customer, product_id=product)
        for customer, products in purchased.items()
        for product in products
    ]
    lines.append(make_sale(batch_id=None, product_id="a"))
    for session in (spark, strained):
        rules_df, purchases_df = make_rules_df(session, rules), make_df(session, lines)
        assert Counter(
            row[1:]
            for row in values(recommend_to_customers(rules_df, purchases_df, limit=2))
        ) == {
            ("deep", 1, "d", 0.5, "a"): 1,
            ("deep", 2, "e", 0.5, "a"): 1,
            ("twice", 1, "d", 0.5, "b"): 1,
            (None, 1, "d", 0.5, "b"): 1,
            ("", 1, "a", 0.2, ""): 1,
        }
    assert recommend_to_customers(rules_df, purchases_df, limit=0).isEmpty()
    assert recommend_to_customers(rules_df, make_df(strained, [])).isEmpty()


def test_candidate_pruning_preserves_top_recommendations(strained):
    lines = [
        line | {"customer_id": None} if line["customer_id"] == "guest" else line
        for line in generate_random_sales()
    ]
    rules_df = materialise(train_rules(make_df(strained, lines)))
    ranked_rules = sorted(
        (-rule.confidence, rule.product_b_id, rule.product_a_id, rule.batch_id)
        for rule in rules_df.collect()
    )
    purchased, expected = defaultdict(set), []
    for line in lines:
        purchased[line["batch_id"], line["customer_id"]].add(line["product_id"])
    for (week, customer), products in purchased.items():
        best_by_product = {}
        for neg_confidence, b, a, batch in ranked_rules:
            if batch == week and a in products and b not in products:
                best_by_product.setdefault(b, (b, -neg_confidence, a))
        expected += [
            (week, customer, rank, *candidate)
            for rank, candidate in enumerate(list(best_by_product.values())[:2], 1)
        ]
    assert Counter(
        values(recommend_to_customers(rules_df, make_df(strained, lines), limit=2))
    ) == Counter(expected)


def test_threshold_sweep_pre_aggregates_rules_with_equal_counts(spark):
    sweep_df = make_holdout(
        spark, make_df(spark, make_large_orders() + make_large_orders(WEEKS[1]))
    ).sweep([1, 2], [50])
    assert re.search(
        r"HashAggregate\(keys=\[pair_count#\w+, orders_a#\w+\]",
        get_executed_plan(sweep_df),
    )
    assert values(sweep_df) == [
        (1, 50, 1900, 1900, 1900, 100.0),
        (2, 50, 0, 0, 0, None),
    ]


def test_stream_trains_on_backlog_without_reading_append_log(
    spark, tmp_path, monkeypatch
):
    write_parquet(tmp_path / "source/0.parquet", generate_random_sales(), TRANSACTIONS)
    job = AssociationRulesJob(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch:
        patch.delattr("tillroll.sources.change_log.AppendLog.read")
        job.start(
            spark.readStream.schema(TRANSACTIONS).parquet(str(tmp_path / "source"))
        ).awaitTermination()
    assert values(job.read()) == values(
        train_rules(make_df(spark, generate_random_sales()))
    )


def test_infrequent_follow_up_pairs_are_not_materialised(spark, stored):
    assert follow_up_purchases(
        make_df(spark, make_large_orders() + make_large_orders(WEEKS[1]))
    ).isEmpty()
    assert max(entry.rows.count() for entry in stored) <= 100


@pytest.mark.parametrize("thresholds", [RuleThresholds(1, 0.0), RuleThresholds(5, 0.3)])
def test_follow_up_counts_are_exact_for_short_and_long_histories(spark, thresholds):
    purchases = {
        (line["customer_id"], line["product_id"], line["batch_id"])
        for line in generate_random_sales()
    }
    buyer_counts = Counter(
        product for _, product in {purchase[:2] for purchase in purchases}
    )
    follow_ups = {
        (x[0], x[1], y[1])
        for x, y in permutations(purchases, 2)
        if x[0] == y[0] and x[2] < y[2]
    }
    with override_conf(spark, {MAX_REGULAR_BASKET_LINES.key: "5"}):
        actual = values(
            follow_up_purchases(make_df(spark, generate_random_sales()), thresholds)
        )
    assert actual == sorted(
        (a, b, count, buyer_counts[a], count / buyer_counts[a])
        for (a, b), count in Counter(follow_up[1:] for follow_up in follow_ups).items()
        if a != b
        and count >= thresholds.min_pair_count
        and count / buyer_counts[a] >= thresholds.min_confidence
    )


def test_short_histories_get_same_recommendations_without_shuffling_one_row_per_rank(
    spark,
):
    lines = [
        make_sale(customer_id=f"c{i // 2}", product_id=f"p{i * i % 59}")
        for i in range(400)
    ]
    recommender = Recommender.fit(make_df(spark, lines))
    assert get_max_shuffle_rows(recommender.recommend()) <= len(lines)
    with override_conf(spark, {MAX_REGULAR_BASKET_LINES.key: "0"}):
        long_history_result = values(recommender.recommend())
    assert values(recommender.recommend()) == long_history_result


def test_weekly_run_enables_shuffle_cleanup_for_pairs_and_rules(
    spark, stored, tmp_path
):
    process_weekly_batches(spark, write_export(tmp_path, generate_edge_case_tables()))
    assert {
        entry.frees_shuffles for entry in stored if "pair_count" in entry.rows.columns
    } == {True}


def test_single_bulk_order_does_not_materialise_all_rules(spark, stored):
    lines = make_large_orders() + [
        make_sale(order_id="long", product_id=f"p{i % 2}-0") for i in range(300)
    ]
    assert values(
        basket_profile(make_df(spark, lines)), "total_orders", "rule_count"
    ) == [(6, 1902)]
    assert sum(entry.rows.count() for entry in stored) < 1900


def test_holdout_instances_for_regular_orders_are_not_shuffled(spark):
    repeat_orders = [
        line | {"order_id": f"{line['order_id']}-{i}"}
        for line in make_large_orders(WEEKS[1])
        for i in range(3)
    ]
    instances_df = make_holdout(
        spark, make_df(spark, make_large_orders() + repeat_orders)
    ).instances()
    assert values(instances_df.groupBy("is_hit").count()) == [(True, 5700)]
    assert get_max_shuffle_rows(instances_df) <= 400


def test_guest_account_is_counted_without_reaggregating_all_pairs(spark):
    rules_df = materialise(train_rules(make_df(spark, make_large_orders())))
    lines = make_large_orders() + [
        make_sale(customer_id="guest", product_id=f"p0-{i % 2}") for i in range(300)
    ]
    hits_df = count_baskets(make_df(spark, lines), WEEKLY_CUSTOMERS).with_pair_count(
        rules_df, "hits"
    )
    assert values(hits_df.groupBy("hits").count()) == [(1, 1898), (2, 2)]
    assert "sum(pair_count" not in get_executed_plan(hits_df)


def test_common_names_are_not_copied_into_every_pair(spark):
    common_name = "a long name " * 5
    rare_names = [None, "", "0", "1", "=", "=0", "é" * 3]
    lines = [line | {"product_name": common_name} for line in generate_random_sales()]
    lines += [
        make_sale(order_id="rare", product_id=product, product_name=name)
        for name in rare_names
        for product in "ab"
    ]
    expected = values(train_named_rules(make_df(spark, lines)))
    with override_conf(spark, {BROADCAST_LIMIT_BYTES.key: "200"}):
        counts = count_baskets(make_df(spark, lines), WEEKLY_ORDERS_BY_NAME)
        assert counts.pairs.filter(
            F.col("a.product_name").contains(common_name)
        ).isEmpty()
        assert values(counts.rules(RuleThresholds())) == expected


def test_low_confidence_best_seller_rules_are_filtered_before_shuffle(spark):
    orders = [["best seller", f"p{i}"] for i in range(200)]
    transactions_df = make_df(
        spark, baskets(*orders) + baskets(*orders, batch_id=WEEKS[1])
    )
    with override_conf(spark, {BROADCAST_LIMIT_BYTES.key: "200"}):
        summary_df = make_holdout(spark, transactions_df).summary()
        assert values(summary_df, "rules_evaluated", "hits") == [(0, 0), (200, 200)]
        assert get_max_shuffle_rows(summary_df) <= 402


def test_most_common_product_name_is_encoded_as_empty_string_in_pairs(spark):
    with override_conf(spark, {BROADCAST_LIMIT_BYTES.key: "10000"}):
        counts = count_baskets(
            make_df(spark, make_large_orders()), WEEKLY_ORDERS_BY_NAME
        )
    assert set(values(counts.pairs, "a.product_name", "b.product_name")) == {("", "")}
    assert values(counts.rules(RuleThresholds())) == values(
        train_named_rules(make_df(spark, make_large_orders()))
    )


def test_basket_profile_distinguishes_names_without_copying_rare_names_into_pairs(
    spark, stored
):
    with override_conf(spark, {BROADCAST_LIMIT_BYTES.key: "200"}):
        profile_df = basket_profile(
            make_df(spark, make_sales_with_varying_names()), RuleThresholds(1, 0.0)
        )
        assert values(profile_df, "total_products", "rule_count") == [(202, 1200)]
    assert collect_materialised_names(stored)
    assert "a rare long name" not in collect_materialised_names(stored)


def test_customer_evaluation_skips_semi_join_for_large_rule_sets(spark, stored):
    with override_conf(spark, {BROADCAST_LIMIT_BYTES.key: "200"}):
        scores_df = make_holdout(
            spark, make_df(spark, make_large_orders() + make_large_orders(WEEKS[1]))
        ).by_customer()
        assert values(
            scores_df, "rules_evaluated", "recommendations_tested", "hits"
        ) == [(0, 0, 0), (1900, 1900, 1900)]
    assert not any("LeftSemi" in get_executed_plan(entry.source) for entry in stored)
    assert [
        entry.rows.count() for entry in stored if "product_b_id" in entry.rows.columns
    ] == [1900]


def test_rules_are_grouped_by_antecedent_before_order_lookup(spark):
    lines = make_large_orders() + make_large_orders(WEEKS[1])
    with override_conf(spark, {BROADCAST_LIMIT_BYTES.key: "200"}):
        summary_df = make_holdout(spark, make_df(spark, lines)).summary()
        assert re.search(
            r"HashAggregate\(keys=\[batch_id#\w+, product_a_id#\w+\]",
            get_executed_plan(summary_df),
        )
        assert values(
            summary_df, "rules_evaluated", "recommendations_tested", "hits"
        ) == [(0, 0, 0), (1900, 1900, 1900)]
        lines += [
            make_sale(order_id="long", product_id=f"p0-{i % 2}", batch_id=WEEKS[1])
            for i in range(300)
        ]
        summary_df = make_holdout(spark, make_df(spark, lines)).summary()
        assert values(summary_df, "recommendations_tested", "hits") == [
            (0, 0),
            (1938, 1902),
        ]

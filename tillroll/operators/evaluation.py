"""Temporal holdout evaluation: train rules on earlier batches and test them on a later batch's purchases.

For a rule A -> B, every basket containing A is a test, and a hit if it also contains B. `BasketCounts`
already provides both counts, so scoring never needs a row per rule and basket.
"""

from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import safe_ratio, rounded_ratio
from tillroll.operators.baskets import (
    WEEKLY_CUSTOMERS,
    BasketCounts,
    count_baskets,
    meets_thresholds,
    split_large_baskets,
)
from tillroll.operators.batches import (
    create_batch_df,
    distinct_batch_ids,
    materialise_locally,
    collect_batch_ids,
    filter_batches,
    broadcast_join_on_batch,
)
from tillroll.operators.lookups import (
    as_lookup,
    materialise_with_size,
    prevent_broadcast,
)
from tillroll.operators.partitioning import hash_prefixed_keys, join_with_hash_prefix
from tillroll.operators.registry import is_training_eligible, with_prior_batch
from tillroll.operators.rules import train_rules
from tillroll.settings import DEFAULT_THRESHOLDS, RuleThresholds
from tillroll.sources.scratch import materialise, create_small_df

METHOD = "Temporal Holdout"

# Values of status_note: three reasons for a missing hit rate, and success.
NO_TRAINING_BATCH = "Insufficient historical training data"
NO_RULES = "Zero recommendation rules met threshold in historical training batch"
NO_RULES_TESTED = (
    "Historical rule antecedents were not purchased in holdout batch orders"
)
COMPLETED = "Evaluation completed"

_COUNT_COLUMNS = ["rules_evaluated", "recommendations_tested", "hits"]
_RULE_KEY = ["batch_id", "product_a_id", "product_b_id"]


class Holdout:
    """Evaluates each batch against the rules trained on the latest successful batch before it.

    By default, every batch in the table is evaluated. If ``batch_ids`` is given, only those batches and their
    training batches are read.
    """

    def __init__(
        self,
        transactions: DataFrame,
        registry: DataFrame,
        batch_ids: Collection[str] | None = None,
    ) -> None:
        spark = registry.sparkSession
        eval_batches = (
            transactions.select("batch_id").distinct()
            if batch_ids is None
            else create_batch_df(spark, batch_ids)
        )
        self._plan = materialise_locally(
            with_prior_batch(eval_batches, registry, "train_batch")
        )
        if batch_ids is not None:
            transactions = filter_batches(
                transactions,
                {
                    batch_id
                    for row in self._plan.collect()
                    for batch_id in row
                    if batch_id
                },
            )
        self._transactions = transactions

    def training_batches(self) -> set[str]:
        """Return the IDs of the batches used to train the rules."""
        return {row.train_batch for row in self._plan.collect() if row.train_batch}

    def summary(self, thresholds: RuleThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        """Return counts and hit rate per evaluation batch, with a ``status_note`` explaining any missing rate."""
        order_counts = count_baskets(self._transactions)
        rules = filter_batches(order_counts.rules(thresholds), self.training_batches())
        return self.summary_of(materialise(rules.select(*_RULE_KEY)), order_counts)

    def summary_of(self, rules: DataFrame, order_counts: BasketCounts) -> DataFrame:
        """Build `summary` from materialised training rules and precomputed counts for the evaluation batches."""
        status_note = (
            F.when(F.col("train_batch").isNull(), NO_TRAINING_BATCH)
            .when(F.col("rules_evaluated") == 0, NO_RULES)
            .when(F.col("recommendations_tested") == 0, NO_RULES_TESTED)
            .otherwise(COMPLETED)
        )
        return self._per_batch(rules, order_counts).select(
            F.lit(METHOD).alias("evaluation_method"),
            "train_batch",
            "eval_batch",
            *_COUNT_COLUMNS,
            "hit_rate_pct",
            status_note.alias("status_note"),
        )

    def by_customer(self, thresholds: RuleThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        """Return the `summary` counts using one basket per customer and week, so hits can span orders.

        If the rules fit in a broadcast, products that appear in no rule are filtered out first. With a larger rule
        set, the filter would remove little and reshuffle all purchases on every pass.
        """
        train_df = filter_batches(self._transactions, self.training_batches())
        rules = materialise_with_size(
            train_rules(train_df, thresholds).select(*_RULE_KEY)
        )
        purchases = self._transactions
        if rules.fits_broadcast:
            product_id = F.explode(F.array("product_a_id", "product_b_id")).alias(
                "product_id"
            )
            rule_products = as_lookup(
                self._assigned(rules.rows).select("batch_id", product_id).distinct()
            )
            purchases = purchases.join(
                rule_products, ["batch_id", "product_id"], "left_semi"
            )
        return self._per_batch(rules.rows, count_baskets(purchases, WEEKLY_CUSTOMERS))

    def by_rule(self, thresholds: RuleThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        """Return one row per evaluation batch and rule, including untested rules."""
        return self._scores(thresholds).select(
            F.col("batch_id").alias("eval_batch"),
            "train_batch",
            "product_a_id",
            "product_b_id",
            F.col("confidence").alias("train_confidence"),
            "tested",
            "hits",
            safe_ratio(F.col("hits") * 100, F.col("tested")).alias("hit_rate_pct"),
        )

    def instances(self, thresholds: RuleThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        """Return the individual tests: one row per rule and order containing its antecedent, with ``is_hit``.

        Regular-sized orders carry their product array through the rule join, so their test rows are never shuffled.
        """
        rules = self._assigned(train_rules(self._transactions, thresholds))
        rule_lookup = as_lookup(
            rules.select("batch_id", "train_batch", "product_a_id", "product_b_id")
        )
        order_key = ["batch_id", "order_id"]
        antecedent_key = ["batch_id", "product_a_id"]
        regular_lines, bulk_lines = split_large_baskets(
            self._transactions.select(*order_key, "product_id"), order_key
        )
        regular_antecedents = (
            regular_lines.groupBy(hash_prefixed_keys(*order_key))
            .agg(F.collect_set("product_id").alias("products"))
            .select(*order_key, "products", F.explode("products").alias("product_a_id"))
        )
        in_same_order = F.isnotnull("order_id") & F.array_contains(
            "products", F.col("product_b_id")
        )
        regular_tests = (
            join_with_hash_prefix(regular_antecedents, rule_lookup, antecedent_key)
            .withColumn("held", in_same_order)
            .drop("products")
        )
        bulk_antecedents, bulk_consequents = (
            bulk_lines.distinct().withColumnRenamed("product_id", f"product_{side}_id")
            for side in "ab"
        )
        bulk_tests = join_with_hash_prefix(
            bulk_antecedents, rule_lookup, antecedent_key
        ).join(
            prevent_broadcast(bulk_consequents.withColumn("held", F.lit(True))),
            bulk_consequents.columns,
            "left",
        )
        return regular_tests.unionByName(bulk_tests).select(
            F.col("batch_id").alias("eval_batch"),
            "train_batch",
            "order_id",
            "product_a_id",
            "product_b_id",
            F.coalesce("held", F.lit(False)).alias("is_hit"),
        )

    def sweep(
        self,
        pair_counts: Sequence[int] = (1, 2, 5),
        confidence_pcts: Sequence[int] = (5, 10, 25, 50),
    ) -> DataFrame:
        """Return the counts across all evaluation batches for every combination of the two thresholds.

        Rules are mined and scored once at the lowest thresholds, then counted in every grid cell they satisfy.
        Rules with equal counts satisfy the same cells, so they are aggregated before expanding over the grid.
        """
        grid = {
            (count, pct): RuleThresholds(count, pct / 100)
            for count, pct in product(pair_counts, confidence_pcts)
        }
        threshold_checks = (
            meets_thresholds(F.col("pair_count"), F.col("orders_a"), thresholds)
            for thresholds in grid.values()
        )
        totals = (
            self._scores(grid[min(grid)])
            .groupBy("pair_count", "orders_a")
            .agg(*_count_aggregates())
            .select(
                *_COUNT_COLUMNS,
                F.posexplode(F.array(*threshold_checks)).alias("cell", "passes"),
            )
            .filter("passes")
            .groupBy("cell")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        grid_df = create_small_df(
            totals.sparkSession,
            [(index, *values) for index, values in enumerate(grid)],
            "cell int, min_pair_count int, min_confidence_pct int",
        )
        return _with_hit_rate(grid_df.join(totals, "cell", "left").drop("cell"))

    def _assigned(self, rules: DataFrame) -> DataFrame:
        """Join rules to their evaluation batches, moving the original ``batch_id`` to ``train_batch``."""
        return rules.withColumnRenamed("batch_id", "train_batch").join(
            F.broadcast(self._plan), "train_batch"
        )

    def _scores(self, thresholds: RuleThresholds) -> DataFrame:
        order_counts = count_baskets(self._transactions)
        return self._tested(order_counts.rules(thresholds), order_counts)

    def _tested(self, rules: DataFrame, basket_counts: BasketCounts) -> DataFrame:
        test_counts = basket_counts.with_baskets(
            self._assigned(rules), F.col("product_a_id"), "tested"
        )
        return basket_counts.with_pair_count(test_counts, "hits")

    def _per_batch(self, rules: DataFrame, basket_counts: BasketCounts) -> DataFrame:
        """Compute per-batch totals of `_tested` for materialised rules, looking up test counts once per antecedent."""
        eval_rules = self._assigned(rules)
        antecedents = eval_rules.groupBy("batch_id", "product_a_id").agg(
            F.count("*").alias("rules")
        )
        test_counts = (
            basket_counts.with_baskets(antecedents, F.col("product_a_id"), "tested")
            .groupBy("batch_id")
            .agg(
                F.sum("rules").alias("rules_evaluated"),
                F.sum(F.col("rules") * F.col("tested")).alias("recommendations_tested"),
            )
        )
        hit_counts = (
            basket_counts.holders_of(eval_rules)
            .groupBy("batch_id")
            .agg(F.sum("pair_count").alias("hits"))
        )
        counts = broadcast_join_on_batch(
            broadcast_join_on_batch(self._plan, test_counts, "left"), hit_counts, "left"
        )
        return _with_hit_rate(counts.withColumnRenamed("batch_id", "eval_batch"))


def evaluate_cumulative_holdout(
    transactions: DataFrame,
    registry: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate each batch against rules trained on all earlier successful batches (an expanding window).

    Each batch is counted once and the training counts are running sums of those counts, which avoids mining
    the full history again for each additional week.
    """
    train_batch_ids = set(collect_batch_ids(registry.filter(is_training_eligible())))
    batch_ids = distinct_batch_ids(transactions)
    steps = create_small_df(
        transactions.sparkSession,
        [
            (batch_id, step, batch_id in train_batch_ids)
            for step, batch_id in enumerate(batch_ids)
        ],
        "batch_id string, step int, trains boolean",
    )
    counts = count_baskets(transactions)
    # A pair that meets the confidence threshold across several batches must meet it in at least one of them.
    candidate_rules = counts.rules(RuleThresholds(1, thresholds.min_confidence)).drop(
        "batch_id"
    )

    def build_spans(
        batch_counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> DataFrame:
        return _training_spans(
            broadcast_join_on_batch(batch_counts, steps),
            keys,
            count_col,
            len(batch_ids) - 1,
        )

    antecedents = as_lookup(
        _explode_steps(
            build_spans(counts.products.rows, ["product_id"], "baskets")
        ).select(
            "product_id",
            "step",
            F.col("trained").alias("orders_a"),
            F.col("observed").alias("tested"),
        )
    )

    def filter_by_thresholds(pairs: DataFrame) -> DataFrame:
        is_rule = meets_thresholds(F.col("trained"), F.col("orders_a"), thresholds)
        return pairs.join(antecedents, ["product_id", "step"]).filter(is_rule)

    grouped_spans = (
        build_spans(counts.pairs_exact_for(candidate_rules), ["a", "b"], "pair_count")
        .withColumn("product_id", F.explode(F.array("a", "b")))
        .groupBy("product_id", "first_step", "last_step", "trained")
        .agg(F.count("*").alias("pairs"), F.sum("at_last_step").alias("at_last_step"))
    )
    # Confidence never increases within a span, so only explode spans that meet the thresholds at their first step.
    qualifying_spans = filter_by_thresholds(
        grouped_spans.withColumn("step", F.col("first_step"))
    ).select(*grouped_spans.columns)
    totals = (
        filter_by_thresholds(_explode_steps(qualifying_spans))
        .groupBy("step")
        .agg(
            F.sum("pairs").alias("rules_evaluated"),
            F.sum(F.col("pairs") * F.col("tested")).alias("recommendations_tested"),
            F.sum("observed").alias("hits"),
        )
    )
    train_orders = _explode_steps(build_spans(counts.totals, [], "baskets")).select(
        "step", "trained"
    )
    return _with_hit_rate(
        steps.join(train_orders, "step", "left").join(totals, "step", "left")
    ).select(
        F.col("batch_id").alias("eval_batch"),
        F.coalesce("trained", F.lit(0)).alias("train_orders"),
        *_COUNT_COLUMNS,
        "hit_rate_pct",
    )


def _training_spans(
    counts: DataFrame, keys: Sequence[str], count_col: str, final_step: int
) -> DataFrame:
    """Convert each key's per-step counts into spans of steps with a constant cumulative ``trained`` count.

    A span starts after one occurrence of the key and ends at the next, whose count is stored in ``at_last_step``.
    """
    window = Window.partitionBy(*keys).orderBy("step")
    return counts.select(
        *keys,
        (F.col("step") + 1).alias("first_step"),
        F.lead("step", 1, final_step).over(window).alias("last_step"),
        F.sum(F.when(F.col("trains"), F.col(count_col))).over(window).alias("trained"),
        F.lead(count_col, 1, 0).over(window).alias("at_last_step"),
    ).filter((F.col("trained") > 0) & (F.col("first_step") <= final_step))


def _explode_steps(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``step``, with the count ``observed`` in that step's batch."""
    observed = F.when(
        F.col("step") == F.col("last_step"), F.col("at_last_step")
    ).otherwise(0)
    return spans.withColumn(
        "step", F.explode(F.sequence("first_step", "last_step"))
    ).withColumn("observed", observed)


def _count_aggregates() -> list[Column]:
    return [
        expr.alias(name)
        for expr, name in zip(
            [F.count("*"), F.sum("tested"), F.sum("hits")], _COUNT_COLUMNS
        )
    ]


def _with_hit_rate(counts: DataFrame) -> DataFrame:
    hit_rate = rounded_ratio(F.col("hits") * 100, F.col("recommendations_tested"), 2)
    return counts.fillna(0, _COUNT_COLUMNS).withColumn("hit_rate_pct", hit_rate)

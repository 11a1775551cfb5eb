"""Recommend the most popular products in each customer's preference group, excluding past purchases.

Customers are never scored against the full catalogue. Products are ranked once per preference group, and a
customer who has bought n products always has their top ten unpurchased products within the first n + 10.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import safe_ratio
from tillroll.models.tastes import NUM_PREFERENCE_GROUPS, assign_preference_groups
from tillroll.operators.lookups import (
    SizedFrame,
    as_lookup,
    materialise_with_size,
    prevent_broadcast,
)
from tillroll.operators.partitioning import hash_prefixed_keys, repartition_for_workload
from tillroll.operators.ranking import number_rows, top_per_group
from tillroll.settings import MAX_REGULAR_BASKET_LINES
from tillroll.sources.scratch import materialise

# Sentinel group for the baseline. It has no members, so its ranking reduces to global popularity.
_NO_PREFERENCE_GROUP = -1

# Weight of a buyer outside the group, used to rank products for which the group has little data.
_OUT_OF_GROUP_WEIGHT = 1 / NUM_PREFERENCE_GROUPS

# Chunk size: the maximum number of a customer's candidate ranks that one row is exploded into.
_STRIDE = 4096

_PURCHASE_KEY = ["customer_id", "product_id"]


@dataclass(frozen=True)
class Recommender:
    """A fitted recommender: purchase history, customer preference groups and a full product ranking per group."""

    purchases: DataFrame
    popularity: SizedFrame
    customers: SizedFrame
    rankings: SizedFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit on order lines, ignoring quantities, statuses and repeat purchases."""
        popularity = materialise_with_size(
            train_df.groupBy("product_id").agg(
                F.count_distinct("customer_id").alias("buyers")
            )
        )
        purchases = (
            train_df.select(*_PURCHASE_KEY)
            .distinct()
            .join(popularity.lookup(), "product_id")
        )
        # Co-locate each customer's rows for map-side aggregation. Range partitioning still splits very large histories.
        purchases = materialise(purchases.repartitionByRange(*_PURCHASE_KEY))
        customers = materialise_with_size(assign_preference_groups(purchases))
        return cls(
            purchases,
            popularity,
            customers,
            materialise_with_size(
                _rank_products_by_group(purchases, popularity, customers)
            ),
        )

    def recommend(self, limit: int = 10) -> DataFrame:
        """Return up to ``limit`` top-ranked unpurchased products per customer, with rank and ``score``."""
        recommendations = self._lists(self.customers.rows, limit)
        return recommendations.select(
            "customer_id", "recommendation_rank", "product_id", "score"
        )

    def hit_rate_on(self, test_df: DataFrame, limit: int = 10) -> DataFrame:
        """Return one row comparing the model's hit rate with that of the popularity baseline.

        A hit is a customer who bought a recommended product. Only known customers who bought a known product
        for the first time are evaluated.
        """
        new_purchases = materialise_with_size(
            test_df.select(*_PURCHASE_KEY)
            .distinct()
            .join(prevent_broadcast(self.purchases), _PURCHASE_KEY, "left_anti")
            .join(self.popularity.lookup(), "product_id", "left_semi")
        )
        test_customers = self.customers.rows.join(
            new_purchases.rows.select("customer_id").distinct(), "customer_id"
        )
        with_baseline = test_customers.withColumn(
            "taste_group",
            F.explode(F.array("taste_group", F.lit(_NO_PREFERENCE_GROUP))),
        )
        outcomes = (
            self._lists(with_baseline, limit)
            .join(
                new_purchases.lookup().withColumn("found", F.lit(True)),
                _PURCHASE_KEY,
                "left",
            )
            .groupBy(
                "customer_id",
                (F.col("taste_group") != _NO_PREFERENCE_GROUP).alias("learned"),
            )
            .agg(F.bool_or("found").alias("hit"))
        )
        num_customers = F.count_if("learned")
        hits = {
            "model": F.count_if(F.col("learned") & F.col("hit")),
            "baseline": F.count_if(~F.col("learned") & F.col("hit")),
        }
        return outcomes.agg(
            num_customers.alias("testable_customers"),
            *(count.alias(f"{name}_hits") for name, count in hits.items()),
            *(
                safe_ratio(count * 100, num_customers).alias(f"{name}_hit_rate_pct")
                for name, count in hits.items()
            ),
        )

    def _lists(self, customers: DataFrame, limit: int) -> DataFrame:
        history_threshold = MAX_REGULAR_BASKET_LINES.of(customers.sparkSession)
        has_short_history = F.col("purchases") <= history_threshold
        short_history_recs = self._picked_in_place(
            customers.filter(has_short_history), history_threshold + limit, limit
        )
        return short_history_recs.unionByName(
            self._walked(customers.filter(~has_short_history), limit).select(
                *short_history_recs.columns
            )
        )

    def _picked_in_place(
        self, customers: DataFrame, max_rank: int, limit: int
    ) -> DataFrame:
        """Build recommendations for customers who need only the top ``max_rank`` products, few enough to broadcast."""
        top_products = (
            self.rankings.rows.filter(F.col("place") <= max_rank)
            .groupBy("taste_group")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("place", "product_id", "score"))
                ).alias("head")
            )
        )
        long_history_ids = self.customers.rows.filter(
            F.col("purchases") + limit > max_rank
        ).select("customer_id")
        histories = (
            self.purchases.join(as_lookup(long_history_ids), "customer_id", "left_anti")
            .groupBy(hash_prefixed_keys("customer_id"))
            .agg(F.collect_list("product_id").alias("bought"))
        )
        candidates = F.slice("head", 1, (F.col("purchases") + limit).cast("int"))
        unpurchased = F.filter(
            candidates,
            lambda entry: ~F.array_contains("bought", entry["product_id"]).eqNullSafe(
                True
            ),
        )
        rank = (F.col("at") + 1).alias("recommendation_rank")
        return (
            customers.join(prevent_broadcast(histories), "customer_id", "left")
            .join(F.broadcast(top_products), "taste_group")
            .select(
                "customer_id",
                "taste_group",
                F.posexplode(F.slice(unpurchased, 1, limit)).alias("at", "entry"),
            )
            .select(
                "customer_id", "taste_group", "entry.product_id", "entry.score", rank
            )
        )

    def _walked(self, customers: DataFrame, limit: int) -> DataFrame:
        """Build recommendations for purchase histories of any length by exploding to one row per candidate rank."""
        max_rank = F.col("purchases") + limit
        chunk_end = F.least(F.col("start") + _STRIDE - 1, max_rank)
        chunks = customers.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_STRIDE)))
        )
        candidates = (
            repartition_for_workload(
                chunks, self.customers.count * 2 * limit, "customer_id", "start"
            )
            .select(
                "customer_id",
                "taste_group",
                F.explode(F.sequence("start", chunk_end)).alias("place"),
            )
            .join(self.rankings.lookup(), ["taste_group", "place"])
            .join(prevent_broadcast(self.purchases), _PURCHASE_KEY, "left_anti")
        )
        return top_per_group(
            candidates,
            ["customer_id", "taste_group"],
            ["place"],
            limit,
            "recommendation_rank",
        )


def _rank_products_by_group(
    purchases: DataFrame, popularity: SizedFrame, customers: SizedFrame
) -> DataFrame:
    """Return the weighted buyer count (``score``) and one-based rank (``place``) of each product in each group."""
    in_group_scores = purchases.join(customers.lookup(), "customer_id").select(
        "taste_group", "product_id", F.lit(1 - _OUT_OF_GROUP_WEIGHT).alias("score")
    )
    global_scores = popularity.rows.select(
        F.explode(
            F.sequence(F.lit(_NO_PREFERENCE_GROUP), F.lit(NUM_PREFERENCE_GROUPS - 1))
        ).alias("taste_group"),
        "product_id",
        (F.col("buyers") * _OUT_OF_GROUP_WEIGHT).alias("score"),
    )
    scores = (
        in_group_scores.union(global_scores)
        .groupBy("taste_group", "product_id")
        .agg(F.sum("score").alias("score"))
    )
    return number_rows(
        scores,
        ["taste_group"],
        [F.desc("score"), "product_id"],
        "place",
        ["product_id", "score"],
    )

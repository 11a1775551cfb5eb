"""Exact product co-occurrence counts for baskets of any size.

A basket of k items has O(k^2) pairs, so baskets are handled in two ways:

* A *regular* basket has a bounded number of lines. It is collected into an array and exploded into pairs,
  which takes one shuffle and scales linearly with the data.
* A *bulk* basket, such as a placeholder order id or the guest account, is never collected into a single array.
  It stays one row per item and is only checked for candidate pairs. See `BasketCounts.rules`.

An item is a product id or, when counting by name, a struct of id and name. Within this module a pair's items
are the columns ``a`` and ``b``. When there are many pairs, names are encoded until the rules have been computed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.abbreviations import DictionaryEncoder, encode_as_tags
from tillroll.operators.lookups import (
    SizedFrame,
    as_lookup,
    broadcast_top_rows,
    materialise_with_size,
    split_and_measure,
    prevent_broadcast,
)
from tillroll.operators.partitioning import (
    hash_prefixed_keys,
    join_with_hash_prefix,
    repartition_for_workload,
)
from tillroll.settings import (
    BROADCAST_LIMIT_BYTES,
    MAX_REGULAR_BASKET_LINES,
    RuleThresholds,
)
from tillroll.sources.scratch import materialise

# Approximate saving per encoded name. Names are encoded once the total exceeds the dictionary's maximum broadcast size.
_BYTES_SAVED_PER_NAME = 16


@dataclass(frozen=True)
class BasketSpec:
    """Basket definition: the ``key`` columns identify a basket, and counts are grouped by the ``scope`` subset."""

    key: Sequence[str]
    scope: Sequence[str]
    named: bool = False

    def item(self) -> Column:
        """Return the item expression for an order line."""
        return (
            F.struct("product_id", "product_name")
            if self.named
            else F.col("product_id")
        )

    def product_of(self, item_column: str) -> Column:
        """Extract the product id from an item column."""
        return F.col(item_column)["product_id"] if self.named else F.col(item_column)

    def under_any_name(self, item_column: str) -> Column:
        """Blank the item's name, if it has one, so that all items of the same product compare equal."""
        return (
            F.col(item_column).withField("product_name", F.lit(""))
            if self.named
            else F.col(item_column)
        )


WEEKLY_ORDERS = BasketSpec(("batch_id", "order_id"), ("batch_id",))
WEEKLY_ORDERS_BY_NAME = BasketSpec(("batch_id", "order_id"), ("batch_id",), named=True)
ALL_ORDERS = BasketSpec(("batch_id", "order_id"), ())
WEEKLY_CUSTOMERS = BasketSpec(("batch_id", "customer_id"), ("batch_id",))
ALL_CUSTOMERS = BasketSpec(("customer_id",), ())


def meets_thresholds(
    pair_count: Column, orders_a: Column, thresholds: RuleThresholds
) -> Column:
    """Check whether a pair meets the minimum count and the minimum (unrounded) confidence for a rule."""
    confidence = F.try_divide(pair_count, orders_a)
    return (pair_count >= thresholds.min_pair_count) & (
        confidence >= thresholds.min_confidence
    )


@dataclass(frozen=True)
class BasketCounts:
    """Product and pair counts for a set of baskets. Every DataFrame starts with the scope columns.

    ``products`` counts ``baskets`` per ``product_id``. ``pairs`` has the ``pair_count`` of each ``a`` < ``b``
    in regular baskets. ``bulk`` has the key and ``item`` rows of bulk baskets, if there are any.
    ``totals`` counts all ``baskets``, when available. ``names`` is set if item names are dictionary-encoded.
    """

    basket: BasketSpec
    products: SizedFrame
    pairs: DataFrame
    bulk: SizedFrame | None
    totals: DataFrame | None = None
    names: DictionaryEncoder | None = None

    def rules(self, thresholds: RuleThresholds) -> DataFrame:
        """Return the ordered pairs that meet the thresholds, with ``pair_count``, ``orders_a`` and ``confidence``.

        The number of bulk baskets containing A is an upper bound on their contribution to a pair. Unless that bound
        alone meets the thresholds, only pairs whose regular count is close enough are looked up in bulk baskets.
        """
        return self.rules_among(self._both_ways(self.pairs), thresholds)

    def rules_among(
        self, pair_counts: DataFrame, thresholds: RuleThresholds
    ) -> DataFrame:
        """Compute `rules` from a materialised regular-basket ``pair_count`` for each ordered pair."""
        if self.bulk is not None:
            pair_counts = self._with_bulk_rules(pair_counts, thresholds)
        if not self.products.fits_broadcast:
            pair_counts = self._without_chance_pairs(pair_counts, thresholds)
        pairs = pair_counts.select(
            *self.basket.scope,
            *self._described("a"),
            *self._described("b"),
            "pair_count",
        )
        antecedents = self.products.lookup().withColumnRenamed(
            "product_id", "product_a_id"
        )
        return self.spelled_out(
            join_with_hash_prefix(
                pairs, antecedents, [*self.basket.scope, "product_a_id"], "left"
            )
            .select(*pairs.columns, F.coalesce("baskets", F.lit(0)).alias("orders_a"))
            .filter(
                meets_thresholds(F.col("pair_count"), F.col("orders_a"), thresholds)
            )
            .withColumn("confidence", F.col("pair_count") / F.col("orders_a"))
        )

    def abbreviated_rules(self, thresholds: RuleThresholds) -> DataFrame:
        """Return `rules` without decoding names, for callers that shuffle them before calling `spelled_out`."""
        return replace(self, names=None).rules(thresholds)

    def spelled_out(self, rules: DataFrame) -> DataFrame:
        """Decode the product names in `abbreviated_rules` without shuffling the rules."""
        if self.names is None:
            return rules
        for side in "ab":
            rules = self.names.spell_out(
                rules, f"product_{side}_name", owner=f"product_{side}_id"
            )
        return rules

    def with_baskets(
        self, df: DataFrame, product: Column, count_column: str
    ) -> DataFrame:
        """Add ``count_column`` with the number of baskets in each row's scope that contain the product."""
        join_keys = [*self.basket.scope, "product_id"]
        joined = join_with_hash_prefix(
            df.withColumn("product_id", product),
            self.products.lookup(),
            join_keys,
            "left",
        )
        return joined.select(
            *df.columns, F.coalesce("baskets", F.lit(0)).alias(count_column)
        )

    def with_pair_count(self, rules: DataFrame, count_column: str) -> DataFrame:
        """Add ``count_column`` with the number of baskets in each rule's scope that contain both products."""
        partial_counts = {"in_ordinary": self.pairs}
        if self.bulk is not None:
            rules = materialise(rules)
            partial_counts["in_bulk"] = self._pairs_in_bulk(rules)
        joined = rules.withColumns(_unordered_pair())
        for partial_column, pairs in partial_counts.items():
            pair_counts = prevent_broadcast(
                pairs.withColumnRenamed("pair_count", partial_column)
            )
            joined = join_with_hash_prefix(joined, pair_counts, self._pair_key, "left")
        return joined.select(
            *rules.columns, sum(map(F.zeroifnull, partial_counts)).alias(count_column)
        )

    def holders_of(self, rules: DataFrame) -> DataFrame:
        """Return rows whose ``pair_count`` sums, per scope, to the `with_pair_count` total for these stored rules.

        Rules that match no basket produce no rows, and bulk basket counts are not joined back to the rules.
        """
        scope = self.basket.scope
        rule_pairs = rules.withColumns(_unordered_pair()).select(*self._pair_key)
        regular_counts = join_with_hash_prefix(
            rule_pairs, prevent_broadcast(self.pairs), self._pair_key
        ).select(*scope, "pair_count")
        if self.bulk is None:
            return regular_counts
        ordered_pairs = rules.select(*scope, "product_a_id", "product_b_id").toDF(
            *self._pair_key
        )
        return regular_counts.union(
            self.holders_in_bulk(ordered_pairs).select(*scope, F.lit(1))
        )

    def pairs_exact_for(self, rules: DataFrame) -> DataFrame:
        """Return ``pairs`` with bulk basket counts included for the product pairs in ``rules``.

        Rules without the scope columns are counted in every scope.
        """
        if self.bulk is None:
            return self.pairs
        scope = [name for name in self.basket.scope if name in rules.columns]
        rule_pairs = (
            rules.withColumns(_unordered_pair()).select(*scope, "a", "b").distinct()
        )
        return self._totalled(self.pairs, self._found_in_bulk(rule_pairs))

    def holders_in_bulk(self, pairs: DataFrame) -> DataFrame:
        """Return one row per pair ``a``, ``b`` and bulk basket containing it, including the basket key."""
        items_a, items_b = (
            self.bulk.lookup().withColumnRenamed("item", side) for side in "ab"
        )
        return pairs.join(items_a, pairs.drop("b").columns).join(
            items_b, [*self.basket.key, "b"], "left_semi"
        )

    @property
    def _pair_key(self) -> list[str]:
        return [*self.basket.scope, "a", "b"]

    def _described(self, side: str) -> list[Column]:
        name_columns = (
            [F.col(side)["product_name"].alias(f"product_{side}_name")]
            if self.basket.named
            else []
        )
        return [self.basket.product_of(side).alias(f"product_{side}_id"), *name_columns]

    def _both_ways(self, pairs: DataFrame) -> DataFrame:
        directions = F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
        return pairs.select(*self.basket.scope, F.inline(directions), "pair_count")

    def _totalled(self, pair_counts: DataFrame, occurrences: DataFrame) -> DataFrame:
        combined = pair_counts.select(*self._pair_key, "pair_count").union(
            occurrences.select(*self._pair_key, F.lit(1))
        )
        return combined.groupBy(*self._pair_key).agg(
            F.sum("pair_count").alias("pair_count")
        )

    def _without_chance_pairs(
        self, pair_counts: DataFrame, thresholds: RuleThresholds
    ) -> DataFrame:
        """Prune failing pairs with a frequent antecedent, which covers most failures, before the shuffle join on A."""
        is_frequent = ~meets_thresholds(
            F.lit(thresholds.min_pair_count), F.col("baskets"), thresholds
        )
        frequent_products = broadcast_top_rows(
            self.products.rows.filter(is_frequent), "baskets"
        )
        return (
            pair_counts.withColumn("product_id", self.basket.product_of("a"))
            .join(frequent_products, [*self.basket.scope, "product_id"], "left")
            .filter(
                F.isnull("baskets")
                | meets_thresholds(F.col("pair_count"), F.col("baskets"), thresholds)
            )
            .select(*pair_counts.columns)
        )

    def _pairs_in_bulk(self, rules: DataFrame) -> DataFrame:
        """Count the bulk baskets containing each unordered product pair in ``rules``."""
        rule_pairs = rules.select(
            *self.basket.scope, "product_a_id", "product_b_id"
        ).toDF(*self._pair_key)
        matches = self.holders_in_bulk(rule_pairs).withColumns(
            {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
        )
        return (
            matches.distinct()
            .groupBy(*self._pair_key)
            .agg(F.count("*").alias("pair_count"))
        )

    def _with_bulk_rules(
        self, regular_counts: DataFrame, thresholds: RuleThresholds
    ) -> DataFrame:
        """Return exact counts, including bulk baskets, for every ordered pair that could meet the thresholds.

        Pairs whose antecedent is in no bulk basket are already exact and pass through, so a few bulk baskets are cheap.
        """
        antecedent_key = [*self.basket.scope, "a"]
        bulk_items = self.bulk.rows.withColumnRenamed("item", "a")
        bulk_counts = bulk_items.groupBy(*antecedent_key).agg(
            F.count("*").alias("in_bulk")
        )
        bounds = as_lookup(
            self.with_baskets(bulk_counts, self.basket.product_of("a"), "orders_a")
        )
        can_qualify = meets_thresholds(
            F.col("pair_count") + F.col("in_bulk"), F.col("orders_a"), thresholds
        )
        can_qualify_on_bulk = meets_thresholds(
            F.col("in_bulk"), F.col("orders_a"), thresholds
        )
        candidates = materialise(
            regular_counts.join(bounds, antecedent_key).filter(can_qualify)
        )
        matched_pairs = self._found_in_bulk(
            candidates.filter(~can_qualify_on_bulk).select(*self._pair_key)
        )
        exploded_pairs = self._partners_in_bulk(
            bulk_items.join(bounds, antecedent_key).filter(can_qualify_on_bulk)
        )
        unaffected_counts = regular_counts.join(bounds, antecedent_key, "left_anti")
        return unaffected_counts.unionByName(
            self._totalled(candidates, matched_pairs.union(exploded_pairs))
        )

    def _found_in_bulk(self, pairs: DataFrame) -> DataFrame:
        return self.holders_in_bulk(pairs).select(*self._pair_key)

    def _partners_in_bulk(self, antecedents: DataFrame) -> DataFrame:
        """Pair each antecedent ``a`` with every other product ``b`` in the same bulk basket.

        Each basket is hashed into regular-sized slices, and the slice pairs (tiles) are distributed across all tasks.
        """
        spark = antecedents.sparkSession
        basket_key = list(self.basket.key)
        num_slices = F.ceil(F.count("*") / MAX_REGULAR_BASKET_LINES.of(spark))
        slice_counts = as_lookup(
            self.bulk.rows.groupBy(*basket_key).agg(num_slices.alias("slices"))
        )
        tile_key = [*basket_key, "slice_a", "slice_b"]

        def build_tiles(items: DataFrame, side: str, other_side: str) -> DataFrame:
            sliced = (
                items.join(slice_counts, basket_key)
                .groupBy(
                    *basket_key,
                    "slices",
                    F.pmod(F.xxhash64(side), F.col("slices")).alias(f"slice_{side}"),
                )
                .agg(F.collect_list(side).alias(side))
                .withColumn(
                    f"slice_{other_side}",
                    F.explode(F.sequence(F.lit(0), F.col("slices") - 1)),
                )
                .drop("slices")
            )
            return repartition_for_workload(sliced, self.bulk.count**2, *tile_key)

        return (
            build_tiles(antecedents, "a", "b")
            .join(
                prevent_broadcast(
                    build_tiles(self.bulk.rows.withColumnRenamed("item", "b"), "b", "a")
                ),
                tile_key,
            )
            .withColumn("a", F.explode("a"))
            .withColumn("b", F.explode("b"))
            .filter(self.basket.product_of("a") != self.basket.product_of("b"))
            .select(*self._pair_key)
        )


def count_baskets(
    lines: DataFrame, basket: BasketSpec = WEEKLY_ORDERS, readable: bool = True
) -> BasketCounts:
    """Count the baskets containing each product and pair, ignoring quantities, statuses and duplicate lines.

    Both are counted in one aggregation, with a product as a pair whose ``b`` is null. Only the counts are materialised.
    If ``readable`` is false, names may be irreversibly encoded as tags. This does not affect item identity or counts.
    """
    basket_key = list(basket.key)
    bulk_keys, totals, workload = _compute_basket_stats(lines, basket)
    name_encoder = None
    if basket.named and workload * _BYTES_SAVED_PER_NAME > BROADCAST_LIMIT_BYTES.of(
        lines.sparkSession
    ):
        lines = lines.select(*basket_key, "product_id", "product_name")
        if readable:
            name_encoder = DictionaryEncoder.of(
                lines, "product_name", owner="product_id"
            )
            lines = name_encoder.shorten(lines, "product_name")
        else:
            lines = encode_as_tags(lines, "product_name", owner="product_id")
    items = lines.select(*basket_key, basket.item().alias("item"))
    bulk_items = None
    if not bulk_keys.is_empty:
        bulk_items = materialise_with_size(
            items.join(bulk_keys.lookup(), basket_key, "left_semi").distinct()
        )
        items = items.join(bulk_keys.lookup(), basket_key, "left_anti")
    occurrences = _explode_pairs(
        repartition_for_workload(items, workload, *basket_key), basket
    )
    if bulk_items is not None:
        bulk_products = bulk_items.rows.select(
            *basket_key, basket.under_any_name("item").alias("a")
        ).distinct()
        occurrences = occurrences.unionByName(
            bulk_products.select(*basket.scope, "a"), allowMissingColumns=True
        )
    singletons, pair_counts = split_and_measure(
        _count_pairs(occurrences, basket), F.isnull("b")
    )
    product_counts = singletons.rows.select(
        *basket.scope,
        basket.product_of("a").alias("product_id"),
        F.col("pair_count").alias("baskets"),
    )
    if not singletons.fits_broadcast:
        # Materialise product counts separately: they are read several times and are interleaved with the pair counts.
        product_counts = materialise(product_counts)
    return BasketCounts(
        basket,
        singletons.reshaped(product_counts),
        pair_counts,
        bulk_items,
        totals,
        name_encoder,
    )


def split_large_baskets(
    lines: DataFrame, basket_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (regular, bulk) by basket size. Key matching is null-safe."""
    oversized = (
        lines.groupBy(*basket_key)
        .count()
        .filter(F.col("count") > MAX_REGULAR_BASKET_LINES.of(lines.sparkSession))
    )
    bulk_keys = materialise_with_size(
        oversized.select(F.struct(*basket_key).alias("bulk_key"))
    )
    if bulk_keys.is_empty:
        return lines, lines.limit(0)
    is_bulk = F.struct(*basket_key) == F.col("bulk_key")
    return lines.join(bulk_keys.lookup(), is_bulk, "left_anti"), lines.join(
        bulk_keys.lookup(), is_bulk, "left_semi"
    )


def _compute_basket_stats(
    lines: DataFrame, basket: BasketSpec
) -> tuple[SizedFrame, DataFrame, int]:
    """Return the bulk basket keys, the basket count per scope, and an upper bound on pairs in regular baskets."""
    line_count = F.col("count")
    is_bulk = line_count > MAX_REGULAR_BASKET_LINES.of(lines.sparkSession)
    stats = (
        lines.groupBy(*basket.key)
        .count()
        .groupBy(
            *basket.scope, F.when(is_bulk, F.struct(*basket.key)).alias("bulk_key")
        )
        .agg(
            F.count("*").alias("baskets"),
            F.sum(F.when(is_bulk, 0).otherwise(line_count * line_count)).alias("pairs"),
        )
    )
    bulk_stats, regular_stats = split_and_measure(stats, F.isnotnull("bulk_key"))
    totals = (
        regular_stats.union(bulk_stats.rows)
        .groupBy(*basket.scope)
        .agg(F.sum("baskets").alias("baskets"))
    )
    workload = sum(row.pairs for row in regular_stats.collect())
    return bulk_stats.reshaped(bulk_stats.rows.select("bulk_key.*")), totals, workload


def _explode_pairs(items: DataFrame, basket: BasketSpec) -> DataFrame:
    """Explode each regular basket into one row per product and one per pair ``a`` < ``b`` of different products."""
    position = F.col("at")
    product_id = basket.product_of("a")
    # Pair each product's first item with itself too; this self-pair provides the single-product count.
    is_repeated_product = F.get(basket.product_of("items"), position - 1) == product_id
    remaining_items = F.slice(
        "items", position + F.when(is_repeated_product, 2).otherwise(1), F.size("items")
    )
    is_self_pair = F.col("a") == F.col("b")
    return (
        items.groupBy(hash_prefixed_keys(*basket.key))
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select(*basket.scope, "items", F.posexplode("items").alias("at", "a"))
        .withColumn("b", F.explode(remaining_items))
        .filter((product_id != basket.product_of("b")) | is_self_pair)
        .select(
            *basket.scope,
            F.when(is_self_pair, basket.under_any_name("a"))
            .otherwise(F.col("a"))
            .alias("a"),
            F.when(~is_self_pair, F.col("b")).alias("b"),
        )
    )


def _count_pairs(occurrences: DataFrame, basket: BasketSpec) -> DataFrame:
    """Compute ``pair_count`` for each ``a`` and ``b``. Structs are flattened to reduce shuffle size."""
    pair_count = F.count("*").alias("pair_count")
    if not basket.named:
        return occurrences.groupBy(*basket.scope, "a", "b").agg(pair_count)
    fields = occurrences.schema["a"].dataType.names
    flat_columns = (
        F.col(side)[field].alias(f"{side}_{field}") for side in "ab" for field in fields
    )
    item_a, item_b = (
        F.struct(*(F.col(f"{side}_{field}").alias(field) for field in fields))
        for side in "ab"
    )
    return (
        occurrences.groupBy(*basket.scope, *flat_columns)
        .agg(pair_count)
        .select(
            *basket.scope,
            item_a.alias("a"),
            F.when(F.isnotnull("b_product_id"), item_b).alias("b"),
            "pair_count",
        )
    )


def _unordered_pair() -> dict[str, Column]:
    return {
        "a": F.least("product_a_id", "product_b_id"),
        "b": F.greatest("product_a_id", "product_b_id"),
    }

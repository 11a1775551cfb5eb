"""Streaming jobs that mine association rules from order lines and apply them to recommend products."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillroll.functions.validity import is_valid
from tillroll.operators.baskets import WEEKLY_ORDERS, BasketCounts, count_baskets
from tillroll.operators.batches import distinct_batch_ids, filter_batches
from tillroll.operators.cleaning import normalise
from tillroll.operators.lookups import as_lookup, materialise_with_size
from tillroll.operators.rules import top_rules
from tillroll.schema import DOUBLE, LONG, RULES, TEXT, columns
from tillroll.session import run_concurrently
from tillroll.settings import DEFAULT_THRESHOLDS, RuleThresholds
from tillroll.sources.change_log import AppendLog, CounterLog, build_key_range_filter
from tillroll.sources.scratch import materialise, create_small_df
from tillroll.streaming.job import AppendJob, StreamJob

_BASKET_ITEMS = columns(batch_id=TEXT, order_id=TEXT, product_id=TEXT)
_BULK_BASKET_ITEMS = columns(batch_id=TEXT, order_id=TEXT, item=TEXT)
_PRODUCT_COUNTS = columns(batch_id=TEXT, product_id=TEXT, baskets=LONG)
_PAIR_COUNTS = columns(batch_id=TEXT, a=TEXT, b=TEXT, pair_count=LONG)
_RULE_CHANGES = StructType([*RULES, *columns(holds=LONG)])


class AssociationRulesJob(StreamJob):
    """Maintains each batch's association rules from a stream of clean transactions. Orders may span micro-batches.

    The job stores the components of `BasketCounts`. Each micro-batch counts only the affected orders, before and
    after adding its lines, and applies the delta. Only rules whose antecedent appears in those orders can change.
    These are recomputed from the stored counts and also written as a delta, so a rule that no longer meets the
    thresholds is removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, path)
        self._thresholds = thresholds
        log_options = {"partition_by": ["batch_id"], "tidy": True}
        self._members = AppendLog(
            spark,
            f"{self.path}/members",
            _BASKET_ITEMS,
            sort_by=["order_id"],
            **log_options,
        )
        self._bulk = AppendLog(
            spark, f"{self.path}/bulk_members", _BULK_BASKET_ITEMS, **log_options
        )
        self._products = CounterLog(
            spark,
            f"{self.path}/products",
            _PRODUCT_COUNTS,
            counter="baskets",
            **log_options,
        )
        self._pairs = CounterLog(
            spark,
            f"{self.path}/pairs",
            _PAIR_COUNTS,
            counter="pair_count",
            **log_options,
        )
        self._rules = CounterLog(
            spark, f"{self.path}/rules", _RULE_CHANGES, counter="holds", **log_options
        )

    def read(self) -> DataFrame:
        return self._rules.read().drop("holds")

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.select(*_BASKET_ITEMS.names).writeStream.foreachBatch(self._learn)

    def _learn(self, micro_batch_df: DataFrame, version: int) -> None:
        incoming_items = materialise(micro_batch_df.distinct())
        logs = self._members, self._products, self._pairs, self._bulk
        if version == 0:
            # The first micro-batch has no prior state to look up or subtract, however large the backlog is.
            counts = count_baskets(incoming_items)
            self._store(logs, _to_state_tables(incoming_items, counts), version)
            self._rules.write(
                counts.rules(self._thresholds).withColumn("holds", F.lit(1).cast(LONG)),
                version,
            )
            return
        # Read only earlier versions, so a replayed micro-batch produces the same deltas.
        batch_ids = distinct_batch_ids(incoming_items)
        order_key = list(WEEKLY_ORDERS.key)
        affected_orders = as_lookup(incoming_items.select(*order_key).distinct())
        in_range_items = filter_batches(self._members.read(version), batch_ids).filter(
            build_key_range_filter(incoming_items, "order_id")
        )
        existing_items = materialise(
            in_range_items.join(affected_orders, order_key, "left_semi")
        )
        merged_items = materialise(existing_items.union(incoming_items).distinct())
        states = run_concurrently(
            self.spark,
            partial(_compute_basket_state, merged_items),
            partial(_compute_basket_state, existing_items),
        )
        deltas = [
            log.difference(after, before)
            for log, after, before in zip(logs, *states, strict=True)
        ]
        self._store(logs, deltas, version)
        self._revise_rules(
            batch_ids,
            as_lookup(merged_items.select("batch_id", "product_id").distinct()),
            version,
        )

    def _store(
        self, logs: Sequence[AppendLog], deltas: Sequence[DataFrame], version: int
    ) -> None:
        run_concurrently(
            self.spark,
            *(
                partial(log.write, df, version)
                for log, df in zip(logs, deltas, strict=True)
            ),
        )

    def _revise_rules(
        self, batch_ids: Collection[str], affected_products: DataFrame, version: int
    ) -> None:
        def filter_affected(
            df: DataFrame, product_col: str, how: str = "left_semi"
        ) -> DataFrame:
            return filter_batches(df, batch_ids).join(
                affected_products.toDF("batch_id", product_col),
                ["batch_id", product_col],
                how,
            )

        def filter_affected_pairs(pairs: DataFrame) -> DataFrame:
            return filter_affected(pairs, "a").unionByName(
                filter_affected(filter_affected(pairs, "b"), "a", "left_anti")
            )

        products, bulk_items = (
            filter_batches(log.read(), batch_ids)
            for log in (self._products, self._bulk)
        )
        products, bulk_items = run_concurrently(
            self.spark,
            partial(materialise_with_size, products),
            partial(materialise_with_size, bulk_items),
        )
        pairs = self._pairs.read(choose=filter_affected_pairs)
        counts = BasketCounts(
            WEEKLY_ORDERS, products, pairs, None if bulk_items.is_empty else bulk_items
        )
        # Materialise so that no task holds the join sort buffers and the delta aggregation in memory at once.
        new_rules = materialise(
            filter_affected(counts.rules(self._thresholds), "product_a_id").withColumn(
                "holds", F.lit(1)
            )
        )
        previous_rules = self._rules.read(
            version, partial(filter_affected, product_col="product_a_id")
        )
        self._rules.write(self._rules.difference(new_rules, previous_rules), version)


class OrderRecommendationsJob(AppendJob):
    """Recommends a product for each valid order line in a raw stream, using one training batch's static ``rules``."""

    schema = columns(
        row_no=LONG,
        order_id=TEXT,
        product_id=TEXT,
        train_batch=TEXT,
        recommended_product_id=TEXT,
        confidence=DOUBLE,
        batch_id=TEXT,
    )

    def __init__(
        self, spark: SparkSession, path: str, rules: DataFrame, train_batch: str | None
    ) -> None:
        super().__init__(spark, path)
        self._rules = rules
        self._train_batch = train_batch

    def _transform(self, df: DataFrame) -> DataFrame:
        train_batch = F.lit(self._train_batch).cast("string")
        recommendations_df = top_rules(
            self._rules.filter(F.col("batch_id") == train_batch), limit=1
        ).select(
            F.col("product_a_id").alias("product_id"),
            F.col("product_b_id").alias("recommended_product_id"),
            "confidence",
        )
        valid_df = normalise(df).filter(is_valid())
        return valid_df.join(
            as_lookup(recommendations_df), "product_id", "left"
        ).withColumn("train_batch", train_batch)


def _compute_basket_state(members: DataFrame) -> list[DataFrame]:
    return _to_state_tables(members, count_baskets(members))


def _to_state_tables(members: DataFrame, counts: BasketCounts) -> list[DataFrame]:
    """Return the `AssociationRulesJob` state tables: basket items, product counts, pair counts and bulk items."""
    bulk_items = (
        create_small_df(members.sparkSession, [], _BULK_BASKET_ITEMS)
        if counts.bulk is None
        else counts.bulk.rows
    )
    return [members, counts.products.rows, counts.pairs, bulk_items]

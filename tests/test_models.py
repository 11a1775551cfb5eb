"""Tests for models and approximate aggregates, evaluated on held-out data or against exact pandas results."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_export
from tests.support import make_df, make_sale, values
from tillroll.models.forecast import forecast_category_sales
from tillroll.models.ratings import RatingModel
from tillroll.models.recommender import Recommender
from tillroll.models.segments import segment_customers
from tillroll.models.split import hold_out_last_batch
from tillroll.operators.sketches import (
    estimate_distinct,
    order_value_quantiles,
    sketch_batches,
)
from tillroll.queries import models, sales
from tillroll.sources.exported import ExportedTables

CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_export(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="module")
def has_patterns(data_dir, sample_dir):
    """Return whether the dataset has learnable patterns. The edge-case rows are randomly generated."""
    return data_dir == sample_dir


@pytest.fixture(scope="module")
def table(data_dir):
    return pd.read_parquet(f"{data_dir}/loaded_transactions.parquet")


@pytest.fixture(scope="module")
def training(table):
    return table[table.batch_id < table.batch_id.max()]


@pytest.fixture(scope="module")
def held_out(table):
    return table[table.batch_id == table.batch_id.max()]


@pytest.fixture(scope="module")
def split(spark, data_dir):
    return hold_out_last_batch(ExportedTables(spark, data_dir).transactions())


@pytest.fixture(scope="module")
def recommender(split):
    return Recommender.fit(split.training)


def sum_money(amounts):
    return float(
        sum(Decimal(str(amount)) for amount in amounts).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    )


def products_by_customer(df):
    return df.groupby("customer_id").product_id.agg(set).to_dict()


def test_recommends_top_ten_unpurchased_products_by_descending_score(
    recommender, training
):
    recommendations = (
        recommender.recommend()
        .toPandas()
        .sort_values("recommendation_rank")
        .groupby("customer_id")
    )
    purchased = products_by_customer(training)
    catalogue = set(training.product_id)
    assert set(recommendations.groups) == {
        customer for customer, products in purchased.items() if products != catalogue
    }
    for customer, customer_df in recommendations:
        unpurchased = catalogue - purchased[customer]
        assert list(customer_df.recommendation_rank) == list(
            range(1, min(len(unpurchased), 10) + 1)
        )
        assert len(set(customer_df.product_id) & unpurchased) == len(customer_df)
        assert customer_df.score.is_monotonic_decreasing


def test_recommender_outperforms_popularity_baseline(
    recommender, split, training, held_out, has_patterns
):
    purchased = products_by_customer(training)
    recommendations = products_by_customer(recommender.recommend().toPandas())
    buyer_counts = training.groupby("product_id").customer_id.nunique().to_dict()
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    new_purchases = {
        customer: new_products
        for customer, products in products_by_customer(held_out).items()
        if customer in purchased
        and (new_products := products & set(buyer_counts) - purchased[customer])
    }
    model_hits = sum(
        bool(new_products & recommendations[customer])
        for customer, new_products in new_purchases.items()
    )
    baseline_hits = sum(
        not new_products.isdisjoint(
            [product for product in best_sellers if product not in purchased[customer]][
                :10
            ]
        )
        for customer, new_products in new_purchases.items()
    )

    assert tuple(recommender.hit_rate_on(split.held_out).first())[:3] == (
        len(new_purchases),
        model_hits,
        baseline_hits,
    )
    if has_patterns:
        assert len(new_purchases) >= 200
        assert model_hits >= 1.3 * baseline_hits


def test_recommendations_are_independent_of_partitioning(recommender, split):
    repartitioned_model = Recommender.fit(
        split.training.repartition(5, "transaction_id")
    )
    assert values(repartitioned_model.recommend()) == values(recommender.recommend())


def test_recommends_all_unpurchased_products_when_fewer_than_ten_remain(spark):
    product_col = F.format_string("p%04d", "id").alias("product_id")
    guest_df = spark.range(9000).select(
        F.lit("GUEST").alias("customer_id"), product_col
    )
    other_df = spark.range(9000, 9003).select(
        F.lit("c1").alias("customer_id"), product_col
    )
    recommendations = products_by_customer(
        Recommender.fit(guest_df.union(other_df)).recommend().toPandas()
    )
    assert recommendations["GUEST"] == {"p9000", "p9001", "p9002"}
    assert len(recommendations["c1"]) == 10


def test_rating_model_outperforms_mean_baseline_on_held_out_batch(
    split, training, held_out, has_patterns
):
    model = RatingModel.fit(split.training)
    predictions_df = model.predict(split.held_out).toPandas()
    rated_df = held_out[held_out.rating.between(1, 5)].merge(
        predictions_df, on=CUSTOMER_PRODUCT_KEY
    )
    mean_rating = training.rating[training.rating.between(1, 5)].mean()
    estimates = rated_df.predicted_rating, mean_rating
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((rated_df.rating - estimate) ** 2)) for estimate in estimates
    )

    assert len(predictions_df) == len(held_out.drop_duplicates(CUSTOMER_PRODUCT_KEY))
    assert predictions_df.predicted_rating.between(1, 5).all()
    assert predictions_df.rated_rows.sum() == len(rated_df)
    assert tuple(model.error_on(split.held_out).first()) == pytest.approx(
        (len(rated_df), model_rmse, baseline_rmse)
    )
    if has_patterns:
        assert len(rated_df) >= 200
        assert model_rmse <= 0.8 * baseline_rmse


def test_predictions_ignore_held_out_and_invalid_ratings(spark):
    first_batch = [
        make_sale(rating=rating) for rating in (4.0, 0.0, 77.0, None, float("nan"))
    ]
    last_batch = [
        make_sale(batch_id="2026-W02", rating=1.0),
        make_sale(batch_id="2026-W02", customer_id="new", rating=9.0),
    ]
    training_df, held_out_df = hold_out_last_batch(
        make_df(spark, first_batch + last_batch)
    )
    assert values(RatingModel.fit(training_df).predict(held_out_df)) == [
        ("c1", "p1", 1, 4.0),
        ("new", "p1", 0, 4.0),
    ]


def test_single_batch_falls_back_to_midpoint_rating_and_flat_forecast(spark):
    first_batch_df = make_df(spark, [make_sale()])
    training_df, held_out_df = hold_out_last_batch(first_batch_df)
    assert values(
        RatingModel.fit(training_df).predict(held_out_df), "predicted_rating"
    ) == [(3.0,)]
    assert values(forecast_category_sales(first_batch_df)) == [
        ("Office", 1, 0.0, 10.0, 10.0)
    ]


def test_segments_are_compact_and_assign_most_customers_to_nearest_centroid(
    spark, data_dir, table
):
    customers_df = (
        models.customer_segments(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    by_customer = table.groupby("customer_id")
    batches = sorted(set(table.batch_id), reverse=True)
    assert list(customers_df.orders) == list(by_customer.order_id.nunique())
    assert list(customers_df.sales) == pytest.approx(
        list(by_customer.total_amount.agg(sum_money))
    )
    assert list(customers_df.recency) == [
        batches.index(last_batch) for last_batch in by_customer.batch_id.max()
    ]

    features = np.column_stack(
        [
            np.log(customers_df.orders),
            np.log1p(customers_df.sales),
            customers_df.recency,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers_df.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == customers_df.segment) >= 0.98
    assert (
        squared_distances[np.arange(len(features)), customers_df.segment].sum()
        <= (features**2).sum() / 2
    )


@pytest.mark.parametrize(
    "amounts",
    [[1.0], [1.0, 2.0, 3.0], [1.0, 1.01, 1.02, 1.03, 1e9], [1, 2, 3, 4, 5, 6]],
)
def test_segment_count_matches_distinct_customer_profiles_up_to_five(spark, amounts):
    rows = [
        make_sale(customer_id=f"c{i}", total_amount=amount)
        for i, amount in enumerate(amounts * 30)
    ]
    segments = values(
        segment_customers(make_df(spark, rows)).select("sales", "segment").distinct()
    )
    assert len(segments) == len(amounts)
    assert len({segment for _, segment in segments}) == min(len(amounts), 5)


def test_distinct_counts_are_estimated_within_five_percent(spark, data_dir, table):
    for row in sales.approx_distinct_counts(spark, data_dir).collect():
        week_df = table[table.batch_id == row.batch_id]
        cumulative_df = table[table.batch_id <= row.batch_id]
        exact_counts = [
            *week_df[["order_id", *CUSTOMER_PRODUCT_KEY]].nunique(),
            *cumulative_df[CUSTOMER_PRODUCT_KEY].nunique(),
        ]
        assert row.records == len(week_df)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, table
):
    order_values = table.groupby(["batch_id", "order_id"]).total_amount.agg(sum_money)
    rows = sales.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * table.batch_id.nunique()
    for batch, percentile, order_count, value in rows:
        ranks = np.flatnonzero(np.sort(order_values[batch]) == value) + 1
        assert order_count == len(order_values[batch])
        assert (
            np.abs(ranks - order_count * percentile / 100).min()
            <= 1 + order_count / 1000
        )


def test_estimates_stay_accurate_when_data_far_exceeds_sketch_size(spark):
    order_count = 400_000
    transactions_df = spark.range(1, order_count + 1, numPartitions=5).select(
        F.lit("2026-W01").alias("batch_id"),
        *(
            F.col("id").cast("string").alias(name)
            for name in ("order_id", *CUSTOMER_PRODUCT_KEY)
        ),
        F.col("id").cast("double").alias("total_amount"),
    )
    assert list(
        estimate_distinct(sketch_batches(transactions_df)).first()[1:]
    ) == pytest.approx([order_count] * 6, rel=0.05)
    quantiles = dict(
        values(order_value_quantiles(transactions_df), "percentile", "order_value")
    )
    assert quantiles == pytest.approx(
        {pct: order_count * pct / 100 for pct in (50, 90, 99)}, abs=order_count / 1000
    )

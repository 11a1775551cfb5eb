"""Forecasting, prediction and segmentation models trained on transactions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.forecast import forecast_category_sales
from tillroll.models.ratings import RatingModel
from tillroll.models.recommender import Recommender
from tillroll.models.segments import segment_customers
from tillroll.models.split import hold_out_last_batch
from tillroll.operators.batches import materialise_locally
from tillroll.queries.workspace import resolve_output_folder
from tillroll.sources.exported import ExportedTables
from tillroll.sources.report_folders import publish_report

log = logging.getLogger(__name__)


def learned_product_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten new products per customer and publish the hit rate on the held-out last batch."""
    train_df, holdout_df = hold_out_last_batch(
        ExportedTables(spark, data_dir).transactions()
    )
    recommender = Recommender.fit(train_df)
    _publish_score("recommender", recommender.hit_rate_on(holdout_df), output_dir)
    return recommender.recommend()


def rating_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the last batch's ratings with a model trained on earlier batches and publish the holdout error."""
    train_df, holdout_df = hold_out_last_batch(
        ExportedTables(spark, data_dir).transactions()
    )
    model = RatingModel.fit(train_df)
    _publish_score("ratings", model.error_on(holdout_df), output_dir)
    return model.predict(holdout_df)


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear sales trend per category and forecast the next batch."""
    return forecast_category_sales(ExportedTables(spark, data_dir).transactions())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments based on order count, sales and recency."""
    return segment_customers(ExportedTables(spark, data_dir).transactions())


def _publish_score(model_name: str, metrics: DataFrame, output_dir: str | None) -> None:
    metrics, folder = materialise_locally(metrics), resolve_output_folder(
        metrics.sparkSession, output_dir, model_name
    )
    publish_report(metrics.sparkSession, folder, {"holdout.csv": metrics})
    log.info("Holdout of the %s: %s", model_name, metrics.first().asDict())

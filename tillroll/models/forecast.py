"""Linear trend forecast of sales per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.batches import distinct_batch_ids
from tillroll.operators.history import category_trend


def forecast_category_sales(transactions: DataFrame) -> DataFrame:
    """Fit a least-squares line to each category's sales over batches 1 to n and forecast batch n + 1.

    A batch with no sales in a category counts as 0 and contributes nothing to either sum, so no cross join
    of categories and batches is needed. Negative forecasts are clamped to 0.
    """
    batch_ids = distinct_batch_ids(transactions)
    n = len(batch_ids)
    mean_index = (n + 1) / 2
    sum_squared_deviations = n * (n * n - 1) / 12
    batch_index = F.array_position(
        F.lit(batch_ids).cast("array<string>"), F.col("batch_id")
    )
    slope = (
        F.sum((batch_index - mean_index) * F.col("sales")) / sum_squared_deviations
        if n > 1
        else F.lit(0.0)
    )
    intercept = F.sum("sales") / n - slope * mean_index
    return (
        category_trend(transactions)
        .groupBy("category")
        .agg(
            F.count("*").alias("batches_with_sales"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            F.greatest(intercept + slope * (n + 1), F.lit(0.0)).alias("forecast_sales"),
        )
    )

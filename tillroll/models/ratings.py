"""Predict ratings as the global mean plus a product bias and a customer bias.

These are the baseline estimates of Koren, "Factorization Meets the Neighborhood" (2008). Each bias is a
simple aggregate, so skewed keys such as best sellers or the guest account are never collected in one task.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lookups import SizedFrame, materialise_with_size

WORST_RATING, BEST_RATING = 1.0, 5.0

# Pseudo-count added to the denominator, which shrinks biases based on few ratings towards zero.
_SHRINKAGE = 3

_RATING_KEY = ["customer_id", "product_id"]


def _valid_rating() -> Column:
    """Return the rating, or null if it is missing or out of range."""
    return F.when(F.col("rating").between(WORST_RATING, BEST_RATING), F.col("rating"))


@dataclass(frozen=True)
class RatingModel:
    """A baseline predictor holding the ``mean`` training rating and a table of biases (``offset``) per id column."""

    mean: float
    offsets: dict[str, SizedFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the product biases, then fit the customer biases on the residuals."""
        ratings = train_df.filter(_valid_rating().isNotNull()).select(
            *_RATING_KEY, "rating"
        )
        model = cls(
            ratings.agg(F.avg("rating")).first()[0] or (WORST_RATING + BEST_RATING) / 2,
            {},
        )
        bias = F.sum(F.col("rating") - F.col("estimate")) / (F.count("*") + _SHRINKAGE)
        for id_col in ("product_id", "customer_id"):
            biases = materialise_with_size(
                model._estimated(ratings).groupBy(id_col).agg(bias.alias("offset"))
            )
            model = cls(model.mean, {**model.offsets, id_col: biases})
        return model

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Return the ``rated_rows`` count and ``predicted_rating`` for each customer-product pair in the input."""
        pairs = transactions.groupBy(*_RATING_KEY).agg(
            F.count(_valid_rating()).alias("rated_rows")
        )
        return self._estimated(pairs).select(
            *pairs.columns, _prediction().alias("predicted_rating")
        )

    def error_on(self, test_df: DataFrame) -> DataFrame:
        """Return one row comparing the model's RMSE on the rated rows with that of a global-mean baseline."""

        def rmse(prediction: Column | float) -> Column:
            return F.sqrt(F.avg((F.col("rating") - prediction) ** 2))

        return self._estimated(test_df.filter(_valid_rating().isNotNull())).agg(
            F.count("*").alias("rated_rows"),
            rmse(_prediction()).alias("model_rmse"),
            rmse(self.mean).alias("baseline_rmse"),
        )

    def _estimated(self, df: DataFrame) -> DataFrame:
        """Add the ``estimate`` column. Ids with no training ratings have zero bias."""
        df = df.withColumn("estimate", F.lit(self.mean))
        for id_col, biases in self.offsets.items():
            estimate = F.col("estimate") + F.coalesce("offset", F.lit(0.0))
            df = (
                df.join(biases.lookup(), id_col, "left")
                .withColumn("estimate", estimate)
                .drop("offset")
            )
        return df


def _prediction() -> Column:
    """Clamp the estimate to the rating scale and round off floating-point noise caused by summation order."""
    return F.round(
        F.least(F.greatest("estimate", F.lit(WORST_RATING)), F.lit(BEST_RATING)), 6
    )

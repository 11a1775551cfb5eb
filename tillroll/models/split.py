"""Time-based train/test split that holds out the latest batch, so models are evaluated on an unseen week."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TrainTestSplit(NamedTuple):
    """Training and holdout transactions."""

    training: DataFrame
    held_out: DataFrame


def hold_out_last_batch(transactions: DataFrame) -> TrainTestSplit:
    """Hold out the batch with the highest id. Both filters use a literal, which enables partition pruning."""
    last_batch_id = transactions.agg(F.max("batch_id")).first()[0]
    return TrainTestSplit(
        transactions.filter(F.col("batch_id") < last_batch_id),
        transactions.filter(F.col("batch_id") == last_batch_id),
    )

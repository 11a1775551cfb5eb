"""Deployment settings and their defaults."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

DEFAULT_CURRENCY = "₹"


class SettingError(ValueError):
    """Raised for an invalid setting, with a user-facing message."""


@dataclass(frozen=True)
class RuleThresholds:
    """Inclusive thresholds a product pair must meet to become an association rule (A -> B)."""

    min_pair_count: int = 1
    min_confidence: float = 0.10

    def __post_init__(self) -> None:
        if self.min_pair_count < 1:
            raise SettingError(
                f"min_pair_count must be at least 1, not {self.min_pair_count}"
            )
        if not 0 <= self.min_confidence <= 1:
            raise SettingError(
                f"min_confidence must lie from 0 to 1, not {self.min_confidence}"
            )


DEFAULT_THRESHOLDS = RuleThresholds()


@dataclass(frozen=True)
class ReportSettings:
    """Settings for the four reports generated for a batch."""

    thresholds: RuleThresholds = DEFAULT_THRESHOLDS
    currency: str = DEFAULT_CURRENCY


DEFAULT_SETTINGS = ReportSettings()


@dataclass(frozen=True)
class TuningOption:
    """An integer Spark config option that controls how work is distributed and never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of the broadcast side of a join.
BROADCAST_LIMIT_BYTES = TuningOption(
    "spark.tillroll.broadcastLimitBytes", 32 * 1024 * 1024
)

# Maximum basket size, in lines, for which pairs are generated in a single task.
MAX_REGULAR_BASKET_LINES = TuningOption("spark.tillroll.ordinaryBasketLines", 256)

SHUFFLE_PARTITIONS = TuningOption("spark.sql.shuffle.partitions", 200)

"""Encode long strings as short codes to reduce the cost of repeated shuffles."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lookups import broadcast_top_rows, materialise_with_size
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialise

# Prefixes for an unencoded value and for a rank among an owner's values. Other codes are alphanumeric.
_VERBATIM, _OWN = "=", "#"

# Maximum number of encoded values per owner. Up to this rank, Spark applies the group limit before the shuffle.
_MAX_CODES_PER_OWNER = 1000

# Number of tags that fit in two base-36 characters.
_NUM_TAGS = 36**2


@dataclass(frozen=True)
class DictionaryEncoder:
    """Maps the most frequent strings, as many as can be broadcast, to a ``code``. Others and nulls stay unencoded.

    Each value has an owner key, such as the product id for a product name. A value with a single owner is encoded as
    its frequency rank within that owner, and the most frequent as an empty string. Most rows therefore share the
    same code, which compresses well.
    """

    codes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str, owner: str) -> Self:
        """Build the dictionary for a column. Codes for single-owner values end in ``:<owner>``."""
        counts_by_owner = (
            df.filter(F.isnotnull(column))
            .groupBy(F.col(column).alias("full_text"), owner)
            .count()
        )
        value_counts = (
            counts_by_owner.groupBy("full_text")
            .agg(
                F.sum("count").alias("count"),
                F.when(F.count("*") == 1, F.min(owner)).alias("owner"),
            )
            .withColumn("shared_text", F.when(F.isnull("owner"), F.col("full_text")))
        )
        ranked = top_per_group(
            value_counts,
            ["owner", "shared_text"],
            [F.desc("count"), "full_text"],
            _MAX_CODES_PER_OWNER,
            "place",
        )
        rank_code = F.when(
            F.col("place") > 1, F.concat(F.lit(_OWN), "place")
        ).otherwise("")
        global_code = F.conv(F.monotonically_increasing_id().cast("string"), 10, 36)
        code = F.coalesce(F.concat(rank_code, F.lit(":"), "owner"), global_code).alias(
            "code"
        )
        return cls(
            broadcast_top_rows(
                materialise(ranked.select("full_text", "count", code)), "count"
            ).drop("count")
        )

    def shorten(self, df: DataFrame, column: str) -> DataFrame:
        """Encode a column. The encoding is one-to-one within each owner but does not preserve sort order."""
        encoded_value = F.coalesce(
            F.substring_index("code", ":", 1), F.concat(F.lit(_VERBATIM), column)
        )
        joined = df.join(self.codes, F.col(column) == F.col("full_text"), "left")
        return joined.withColumn(column, encoded_value).select(*df.columns)

    def spell_out(self, df: DataFrame, column: str, owner: str) -> DataFrame:
        """Decode a column encoded by `shorten`."""
        is_owner_scoped = F.substring(column, 1, len(_OWN)).isin("", _OWN)
        code = F.when(is_owner_scoped, F.concat(column, F.lit(":"), owner)).otherwise(
            F.col(column)
        )
        decoded_value = F.coalesce(
            "full_text", F.substr(column, F.lit(len(_VERBATIM) + 1))
        )
        joined = df.withColumn(column, code).join(
            self.codes, F.col(column) == F.col("code"), "left"
        )
        return joined.withColumn(column, decoded_value).select(*df.columns)


def encode_as_tags(df: DataFrame, column: str, owner: str) -> DataFrame:
    """Irreversibly replace values, including null, with short tags that are unique within each ``owner``.

    Tags are hashed from the value, so no dictionary is needed regardless of cardinality. The few values whose tags
    collide within an owner are kept verbatim, so the result stays exact.
    """
    tag = F.conv(F.pmod(F.xxhash64(column), F.lit(_NUM_TAGS)).cast("string"), 10, 36)
    distinct_values = df.select(owner, column).distinct()
    collisions = materialise_with_size(
        distinct_values.groupBy(owner, tag.alias("tag"))
        .count()
        .filter(F.col("count") > 1)
    )
    encoded_value = F.when(F.isnull("count"), F.col("tag")).otherwise(
        F.concat(F.lit(_VERBATIM), column)
    )
    tagged = df.withColumn("tag", tag).join(collisions.lookup(), [owner, "tag"], "left")
    return tagged.withColumn(column, encoded_value).select(*df.columns)

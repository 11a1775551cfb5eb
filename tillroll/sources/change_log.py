"""Tables stored as a log of versioned, immutable sets of Parquet files.

Each version is committed with a single rename, so readers never see a partial change and a failed write leaves
the table unchanged. Streams use the micro-batch id as the version, which makes replays idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schema import LONG, columns
from tillroll.sources.scratch import create_small_df
from tillroll.sources.storage import Storage

_VERSION_PREFIX = "version="
_MAX_KEY_RANGES = 32


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate covering all keys in ``df``, for Parquet data skipping on a log sorted by that key.

    Ids mostly increase over time. Each id length gets its own range so that a placeholder does not widen the others.
    """
    ranges = (
        df.groupBy(F.least(F.length(key), F.lit(_MAX_KEY_RANGES)))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_,
        (F.col(key).between(min_key, max_key) for _, min_key, max_key in ranges),
        F.lit(False),
    )


@dataclass(frozen=True)
class AppendLog:
    """An append-only table. Versions are consecutive and start at 0.

    Compaction is tiered: every ``fold_every``-th version compacts the preceding changes, every ``fold_every``-th
    compaction merges the preceding compactions, and so on. Reads therefore combine few file sets, and each row is
    rewritten only a few times over the table's lifetime. With ``fold_every=1`` each version is a full snapshot,
    which suits small tables.

    With ``tidy`` enabled, superseded versions written by this instance are deleted once a later write shows that
    their compaction will not be replayed. Versions from earlier runs are retained.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    fold_every: int = 32
    sort_by: Sequence[str] = ()
    tidy: bool = False

    def read(
        self,
        before: int | None = None,
        choose: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state before a given version. It is empty until the first write.

        ``choose`` filters the rows by key before the changes are merged.
        """
        live_versions = self._live(before)
        stored_df = (
            choose(self._stored(live_versions))
            if choose
            else self._stored(live_versions)
        )
        return (stored_df if len(live_versions) < 2 else self._merge(stored_df)).select(
            *self.schema.names
        )

    def history(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without merging, which avoids a shuffle but may include superseded rows."""
        return self._stored(self._live(before)).select(*self.schema.names)

    def write(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Commit changes as the given version (the next by default). An existing version is never overwritten."""
        next_version = self._next_version()
        if version is not None and version < next_version:
            # A stateful stream saves its state only when the whole micro-batch is consumed.
            changes_df.write.format("noop").mode("append").save()
            return
        if version is not None and version > next_version:
            raise FileNotFoundError(self._folder(next_version))
        if versions_to_compact := self._folded_into(next_version):
            incoming_df = changes_df.select(
                *self.schema.names, F.lit(next_version).alias("version")
            )
            changes_df = self._merge(
                self._stored(versions_to_compact).unionByName(incoming_df)
            )
        if self.sort_by:
            changes_df = changes_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        with self._storage.staging(self.path) as staging:
            changes_df.select(*self.schema.names).write.partitionBy(
                *self.partition_by
            ).parquet(f"{staging}/rows")
            self._storage.move(f"{staging}/rows", self._folder(next_version))
        if self.tidy:
            for superseded in set(self._versions()) - {
                next_version,
                *self._live(next_version),
            }:
                self._storage.discard(self._folder(superseded))

    def difference(self, after: DataFrame, before: DataFrame) -> DataFrame:
        """Compute the delta between two states of a subset of the table."""
        return after.select(*self.schema.names).subtract(
            before.select(*self.schema.names)
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    def _versions(self) -> list[int]:
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self._storage.subfolders(self.path)
        ]

    def _next_version(self) -> int:
        return max(self._versions(), default=-1) + 1

    def _first_in(self, version: int) -> int:
        """Return the earliest version whose changes are included in this version's folder."""
        if self.fold_every == 1:
            return 0
        span = 1
        while (version + 1) % (span * self.fold_every) == 0:
            span *= self.fold_every
        return version + 1 - span

    def _folded_into(self, version: int) -> list[int]:
        return [
            prior_version
            for prior_version in self._live(version)
            if prior_version >= self._first_in(version)
        ]

    def _live(self, before: int | None) -> list[int]:
        """Return the versions whose folders together contain each earlier change exactly once."""
        live_versions = []
        version = (self._next_version() if before is None else before) - 1
        while version >= 0:
            live_versions.append(version)
            version = self._first_in(version) - 1
        return live_versions

    def _stored(self, versions: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, *columns(version=LONG)])
        if not versions:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )


@dataclass(frozen=True, kw_only=True)
class UpsertLog(AppendLog):
    """A table with one row per key. Each change is an upsert and must contain at most one row per key."""

    keys: Sequence[str]

    def _merge(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        return df.withColumn("age", F.row_number().over(newest_first)).filter(
            F.col("age") == 1
        )


@dataclass(frozen=True, kw_only=True)
class CounterLog(AppendLog):
    """A table of counters, keyed by all other columns. Each change increments or decrements them."""

    counter: str

    def difference(self, after: DataFrame, before: DataFrame) -> DataFrame:
        return self._merge(
            after.unionByName(before.withColumn(self.counter, -F.col(self.counter)))
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        keys = [name for name in self.schema.names if name != self.counter]
        totals_df = df.groupBy(*keys).agg(F.sum(self.counter).alias(self.counter))
        return totals_df.filter(F.col(self.counter) != 0)


@dataclass(frozen=True)
class SnapshotLog(AppendLog):
    """A small table in which every write is a full snapshot."""

    fold_every: int = 1

    def _folded_into(self, version: int) -> list[int]:
        return []

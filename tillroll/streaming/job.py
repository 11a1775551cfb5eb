"""Base classes for streaming jobs: query startup, checkpoint recovery and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.session import STATE_STORE_CONF, with_conf
from tillroll.sources.change_log import UpsertLog
from tillroll.sources.storage import Storage

# A query copies the session config on startup, so a concurrent start must not revert that config in the meantime.
_START_LOCK = Lock()


class StreamJob(ABC):
    """Incrementally maintains a result under ``path``, regardless of row order or micro-batch boundaries.

    The checkpoint is stored inside ``path``, so it cannot be lost or reused independently of its result.
    There are no watermarks, because weekly deliveries can be months late and no row may be dropped.
    State is therefore kept in RocksDB, unless the session configures another state store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = Storage(spark, path).qualified(path)

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. It keeps running if given a ``trigger_interval``, such as ``"1 minute"``."""
        writer = self._writer(df).option("checkpointLocation", f"{self.path}/progress")
        with _START_LOCK, with_conf(df.sparkSession, STATE_STORE_CONF):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, df: DataFrame) -> DataFrame:
        """Process all available rows, stop, and return the stored result."""
        self.start(df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class UpsertJob(StreamJob):
    """A stateful aggregation. Each micro-batch upserts only the rows for the ``keys`` it updated."""

    schema: ClassVar[StructType]
    keys: ClassVar[Sequence[str]]
    partition_by: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = UpsertLog(
            spark,
            f"{self.path}/table",
            self.schema,
            self.partition_by,
            keys=self.keys,
            tidy=True,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(df)
            .writeStream.outputMode("update")
            .foreachBatch(self._table.write)
        )

    @abstractmethod
    def _aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key, with the columns in ``schema``."""


class AppendJob(StreamJob):
    """A stateless transformation. Spark's file sink commits each micro-batch exactly once."""

    schema: ClassVar[StructType]

    def read(self) -> DataFrame:
        Storage(self.spark, self.path).make_folder(f"{self.path}/table")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/table")

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = self._transform(df).select(*self.schema.names).writeStream
        return (
            writer.format("parquet")
            .partitionBy("batch_id")
            .option("path", f"{self.path}/table")
        )

    @abstractmethod
    def _transform(self, df: DataFrame) -> DataFrame:
        """Return the rows to append, with the columns in ``schema``."""

"""Intermediate tables for multi-pass operators, written to the shared folder to survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import with_conf
from tillroll.sources.scratch import get_shared_folder
from tillroll.sources.storage import Storage

Materialiser = Callable[[DataFrame], DataFrame]

# Shuffle files are not reused once the table is written, so clean them up without waiting for garbage collection.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new directory as Parquet and read it back."""
    spark = df.sparkSession
    with with_conf(spark, _WRITE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that writes a DataFrame to a temporary table and reloads it. Tables last until the block exits."""
    shared_dir = get_shared_folder(spark)
    with Storage(spark, shared_dir).staging(shared_dir) as staging_dir:
        yield lambda df: write_and_reload(df, f"{staging_dir}/{uuid.uuid4().hex}")

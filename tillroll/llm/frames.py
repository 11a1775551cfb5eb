"""Helpers for reading text from document DataFrames and adding derived columns, regardless of their other columns."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.prefix_sums import with_row_number
from tillroll.operators.lookups import materialise_with_size, prevent_broadcast
from tillroll.settings import TuningOption
from tillroll.sources.scratch import materialise

# Maximum rows per id to number in a single task. Ids with more rows are treated as skewed.
REPEATS_PER_TASK = TuningOption("spark.tillroll.repeatsPerTask", 10_000)

# Chunks are sized so that the arrays built from them fit in the CPU cache. A fixed per-row overhead also bounds
# chunks of empty texts.
_CHUNK_BYTES = 256 * 1024
_ROW_BYTES = 256


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the ``text`` column."""
    return F.unhex(F.sha2(text_bytes(), 256))


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive, size-bounded chunks of an Arrow array of texts. Individual texts are never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
        // _CHUNK_BYTES
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:end].to_pylist()


def apply_text_udf(func: Callable[[list[bytes]], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It takes UTF-8 texts and returns a ``return_type`` value for each."""

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return process_batch(text_bytes())


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from an expensive expression, evaluating it once per row."""
    temp_col = _unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def enrich_by_key(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    prepare_lookup: Callable[[DataFrame], DataFrame] = prevent_broadcast,
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column and add columns derived from the matching row.

    ``derive_columns`` receives that row as a struct, or null if unmatched. Adaptive query execution splits skewed keys.
    """
    return _join_and_derive_columns(
        df,
        join_key,
        lookup_df,
        lambda record, _: derive_columns(record),
        prepare_lookup,
    )


def enrich_with_occurrence_index(
    docs: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column, Column], Mapping[str, Column]],
) -> DataFrame:
    """Like `enrich_by_key`, but also pass each row's zero-based index within its key to ``derive_columns``.

    ``join_key`` must include ``doc_id``. Most rows are numbered by a window that reuses the join's partitioning.
    Rows with a skewed id, such as null or a placeholder, are materialised with a unique row id and numbered by a
    prefix sum, so they are never shuffled into a single task.
    """

    def derive_with_window(
        record: Column, partition_key: Column
    ) -> Mapping[str, Column]:
        preceding_rows = Window.partitionBy(partition_key).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return derive_columns(record, F.count(F.lit(1)).over(preceding_rows))

    skewed_id_col = _unique_column_name(docs, "crowded_id")
    row_id_col = _unique_column_name(docs, "serial")
    id_counts = docs.groupBy(F.col("doc_id").alias(skewed_id_col)).count()
    skewed_ids = materialise_with_size(
        id_counts.filter(
            F.col("count") > REPEATS_PER_TASK.of(docs.sparkSession)
        ).select(skewed_id_col)
    )
    if skewed_ids.is_empty:
        return _join_and_derive_columns(docs, join_key, lookup_df, derive_with_window)

    join_condition = F.col("doc_id").eqNullSafe(F.col(skewed_id_col))
    regular_docs, skewed_docs = (
        docs.join(skewed_ids.lookup(), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    skewed_docs = materialise(
        skewed_docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    numbered_df = with_row_number(
        skewed_docs.select(join_key.alias("key"), row_id_col),
        "key",
        [row_id_col],
        "repeat",
    )
    joined_df = enrich_by_key(
        numbered_df, F.col("key"), lookup_df, lambda record: {"fact": record}
    )
    row_id_lookup = joined_df.select(F.col(row_id_col).alias("key"), "fact", "repeat")
    enriched_skewed_docs = enrich_by_key(
        skewed_docs,
        F.col(row_id_col),
        row_id_lookup,
        lambda row: derive_columns(row.fact, row.repeat),
    )
    return _join_and_derive_columns(
        regular_docs, join_key, lookup_df, derive_with_window
    ).union(enriched_skewed_docs.drop(row_id_col))


def replicate_rows(
    df: DataFrame, enrich: Callable[[DataFrame], DataFrame], num_copies: Column
) -> DataFrame:
    """Repeat each row ``num_copies`` times, evaluated on the output of ``enrich``. A boolean counts as 0 or 1.

    The result has the original columns and values, even if ``enrich`` overwrites a column with the same name.
    """
    original_col = _unique_column_name(df, "original")
    enriched_df = enrich(df.withColumn(original_col, F.struct("*")))
    return enriched_df.select(
        F.inline(F.array_repeat(original_col, num_copies.cast("int")))
    )


def _join_and_derive_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column, Column], Mapping[str, Column]],
    prepare_lookup: Callable[[DataFrame], DataFrame] = prevent_broadcast,
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``derive_columns`` builds from the matching row and join key."""
    key_col = _unique_column_name(df, "key")
    record_col = _unique_column_name(df, "fact")
    struct_df = lookup_df.select(
        F.col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(record_col),
    )
    joined_df = df.withColumn(key_col, join_key).join(
        prepare_lookup(struct_df), key_col, "left"
    )
    return joined_df.withColumns(
        dict(derive_columns(F.col(record_col), F.col(key_col)))
    ).drop(key_col, record_col)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name

"""Removal of long repeated substrings from a corpus, using distributed prefix doubling over a sparse suffix array.

1. Suffixes starting at anchors (about one in thirty) are ranked by their first phrase.
2. Each rank is paired with the rank 1, 2, 4, ... phrases ahead, and the pairs are sorted and reranked.
   A suffix exits the loop once its rank is unique or it is still tied past the threshold.
3. Every repeated window belongs to a tied suffix, so comparing those windows gives each repeat's exact boundaries.

All counts use partial aggregation, so even a passage shared by a third of the corpus is never collected in one task.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.anchors import ANCHORS_TYPE, Anchoring
from tillroll.llm.frames import enrich_by_key, apply_text_udf, text_bytes, text_digest
from tillroll.llm.hashing import concat_ranges
from tillroll.llm.interim import Materialiser, interim_tables
from tillroll.operators.lookups import prevent_broadcast, allow_skew_join
from tillroll.operators.partitioning import repartition_for_workload
from tillroll.settings import SettingError, TuningOption
from tillroll.sources.scratch import materialise

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PASSAGES_PER_BATCH = 8192

# Maximum number of distinct passages a rank can have and still be compared in a single task.
PASSAGES_PER_TASK = TuningOption("spark.tillroll.passagesPerTask", 1024)


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_length``-byte substring that occurs more than once.

    Occurrences may be in the same document and may overlap, but never span documents. All occurrences are removed,
    including the first. The final step compares windows using 128 bits of hashes.

    Adds ``n_bytes``, ``spans`` (maximal removed byte ranges, end-exclusive), ``n_removed``, ``kept_bytes`` and
    ``kept_text``, in which a partially removed character becomes U+FFFD. Null text is treated as empty, and text
    shorter than ``min_length`` is unchanged. Duplicate rows count as repeats of each other. Only ``text`` is read,
    and empty input returns no rows.
    """
    if min_length < 2:
        raise SettingError(f"min_length must be at least 2, not {min_length}")
    eligible_docs = (
        docs.select("text")
        .filter(F.octet_length("text") >= min_length)
        .withColumn("key", text_digest())
    )
    with interim_tables(docs.sparkSession) as store:
        with interim_tables(docs.sparkSession) as temp_store:
            texts = store(
                _build_texts_with_tied_suffixes(
                    eligible_docs, Anchoring(min_length), temp_store
                )
            )
        tied = texts.filter(F.col("ties").isNotNull())
        contents = eligible_docs.select("key", text_bytes().alias("content")).join(
            prevent_broadcast(tied), "key"
        )
        unique_windows = _find_unique_windows(
            _extract_passages(contents, min_length), min_length, store
        )
        partial_matches = tied.filter(F.col("copies") == 1).join(
            prevent_broadcast(unique_windows), "text_no", "left"
        )
        full_spans = texts.filter(F.col("copies") > 1).select(
            "key", F.array(F.struct(F.lit(0).alias("start"), "end"))
        )
        spans = materialise(
            store(
                partial_matches.select(
                    "key", _compute_repeated_spans(min_length).alias("spans")
                ).union(full_spans)
            )
        )
    return enrich_by_key(docs, text_digest(), spans, _build_result_columns)


def _build_texts_with_tied_suffixes(
    docs: DataFrame, anchoring: Anchoring, store: Materialiser
) -> DataFrame:
    """Return one row per distinct text with ``text_no``, byte length (``end``), ``copies`` and any tied suffixes."""
    anchors = apply_text_udf(anchoring.anchors, ANCHORS_TYPE).alias("anchors")
    texts = store(
        docs.select("key", F.octet_length("text").alias("end"), anchors)
        .groupBy("key", "end")
        .agg(F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    suffixes = texts.select(
        "text_no", F.posexplode("anchors").alias("position", "anchor")
    )
    ties = (
        _find_tied_suffixes(suffixes.select("text_no", "position", "anchor.*"), store)
        .groupBy("text_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "windows", "rank"))).alias(
                "ties"
            )
        )
    )
    return texts.drop("anchors").join(prevent_broadcast(ties), "text_no", "left")


def _find_tied_suffixes(suffixes: DataFrame, store: Materialiser) -> DataFrame:
    """Find suffixes that have windows and share their first ``depth`` phrases, and thus their rank, with another.

    In each iteration a rank covers ``prefix_length`` phrases. A suffix's final step is shortened so that its two
    halves overlap and end exactly at its depth. If either half is unique so is the pair, and the join can drop it.
    Rank values are reused across iterations, so each final rank is hashed with its prefix length.
    """
    tied = store(_rerank(suffixes, "rank"))
    prefix_length = 1
    resolved = []
    while True:
        past_threshold = tied.filter(
            (F.col("depth") <= prefix_length) & (F.col("windows") > 0)
        )
        resolved.append(
            past_threshold.withColumn("rank", F.xxhash64("rank", F.lit(prefix_length)))
        )
        unresolved = tied.filter(F.col("depth") > prefix_length)
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        offset = F.least(F.lit(prefix_length), F.col("depth") - prefix_length)
        heads = unresolved.withColumns(
            {"offset": offset, "next_position": F.col("position") + offset}
        )
        tails = tied.filter(F.col("depth") >= prefix_length).select(
            "text_no",
            F.col("position").alias("next_position"),
            F.col("rank").alias("next_rank"),
        )
        pairs = store(
            heads.join(prevent_broadcast(tails), ["text_no", "next_position"]).drop(
                "next_position"
            )
        )
        tied = store(_rerank(pairs, "rank", "next_rank", "offset"))
        prefix_length = prefix_length * 2


def _rerank(suffixes: DataFrame, *rank_cols: str) -> DataFrame:
    """Replace ``rank_cols`` with a single ``rank`` column and drop suffixes whose rank is unique.

    Only ties matter, so each partition is sorted and numbered independently. Numbering is stable across task retries.
    """
    tied_ranks = (
        suffixes.groupBy(*rank_cols)
        .count()
        .filter(F.col("count") > 1)
        .sortWithinPartitions(*rank_cols)
    )
    new_ranks = tied_ranks.select(
        *rank_cols, F.monotonically_increasing_id().alias("new_rank")
    )
    return (
        suffixes.join(prevent_broadcast(allow_skew_join(new_ranks)), list(rank_cols))
        .drop(*rank_cols)
        .withColumnRenamed("new_rank", "rank")
    )


def _extract_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Extract the ``passage`` spanned by each tied suffix's windows."""

    def slice_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [memoryview(content.as_buffer()) for content in batch["content"]]
            parent_indices = batch["ties"].value_parent_indices()
            ties = batch["ties"].flatten()
            for offset in range(0, len(ties), _PASSAGES_PER_BATCH):
                row_indices = parent_indices.slice(offset, _PASSAGES_PER_BATCH)
                starts, windows, ranks = ties.slice(
                    offset, _PASSAGES_PER_BATCH
                ).flatten()
                locations = zip(
                    *(
                        column.to_numpy().tolist()
                        for column in (row_indices, starts, windows)
                    ),
                    strict=True,
                )
                passages = [
                    bytes(contents[row][start : start + count + window_size - 1])
                    for row, start, count in locations
                ]
                columns = (
                    batch["text_no"].take(row_indices),
                    starts,
                    ranks,
                    pa.array(passages, pa.binary()),
                )
                yield pa.record_batch(
                    list(columns), ["text_no", "start", "rank", "passage"]
                )

    schema = "text_no long, start int, rank long, passage binary"
    return texts.select("text_no", "content", "ties").mapInArrow(slice_passages, schema)


def _find_unique_windows(
    passages: DataFrame, window_size: int, store: Materialiser
) -> DataFrame:
    """Return, for each text, the start offsets of windows that occur only once despite having a tied suffix.

    These occur at repeat boundaries. Inside a repeat, all of a rank's passages are duplicated and can be skipped.
    The rest are repartitioned by rank before being exploded into windows, which avoids shuffling the windows. Hot
    ranks are repartitioned by passage instead, and their windows are partially aggregated before the shuffle.
    """
    location_aggs = F.min("text_no").alias("text_no"), F.min("start").alias("start")
    passage_counts = store(
        passages.groupBy("rank", "passage").agg(
            F.count("*").alias("count"), *location_aggs
        )
    )
    rank_stats = passage_counts.groupBy("rank").agg(
        F.count("*").alias("variants"), F.min("count").alias("rarest")
    )
    candidates = passage_counts.join(
        prevent_broadcast(allow_skew_join(rank_stats.filter(F.col("rarest") == 1))),
        "rank",
    )
    # Repartitioning by the unchanged join key would reuse the join's partitioning and prevent splitting hot ranks.
    candidates = candidates.withColumn("rank", F.bitwise_not("rank"))
    is_hot = F.col("variants") > PASSAGES_PER_TASK.of(passages.sparkSession)
    workload = passage_counts.count() * Anchoring(window_size).choices

    def find_singletons(df: DataFrame, partition_col: str) -> DataFrame:
        """Find windows that occur once. The aggregates preserve their locations, so no join back is needed."""
        window = F.col("passage").substr(F.col("shift") + 1, F.lit(window_size))
        return (
            repartition_for_workload(df, workload, partition_col)
            .withColumn(
                "shift",
                F.explode(F.sequence(F.lit(0), F.length("passage") - window_size)),
            )
            .withColumn("start", F.col("start") + F.col("shift"))
            .groupBy("rank", F.xxhash64(window), F.xxhash64("rank", window))
            .agg(F.sum("count").alias("count"), *location_aggs)
            .filter(F.col("count") == 1)
        )

    unique_windows = find_singletons(candidates.filter(~is_hot), "rank").union(
        find_singletons(candidates.filter(is_hot), "passage")
    )
    return unique_windows.groupBy("text_no").agg(
        F.collect_list("start").alias("unique_starts")
    )


def _compute_repeated_spans(window_size: int) -> Column:
    """Merge a text's tied windows into byte ranges, excluding windows that occur only once."""

    @F.arrow_udf(_SPANS_TYPE)
    def merge_windows(
        starts: pa.Array, windows: pa.Array, unique_starts: pa.Array
    ) -> pa.Array:
        spans = []
        for row in zip(starts, windows, unique_starts, strict=True):
            range_starts, counts, unique_offsets = (
                field.values.to_numpy() for field in row
            )
            repeat_starts = np.setdiff1d(
                concat_ranges(range_starts, counts), unique_offsets, assume_unique=True
            )
            runs = np.split(
                repeat_starts, np.flatnonzero(np.diff(repeat_starts) > window_size) + 1
            )
            spans.append([(run[0], run[-1] + window_size) for run in runs if len(run)])
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    return merge_windows(
        "ties.start",
        "ties.windows",
        F.coalesce("unique_starts", F.array().cast("array<int>")),
    )


def _build_result_columns(fact: Column) -> dict[str, Column]:
    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        def join_remaining(
            text: bytes, span_starts: list[int], span_ends: list[int]
        ) -> bytes:
            return b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *span_ends], [*span_starts, None], strict=True
                )
            )

        rows = zip(texts, starts.to_pylist(), ends.to_pylist(), strict=True)
        return pa.array(
            (join_remaining(text.as_py(), *bounds) for text, *bounds in rows),
            pa.binary(),
            size=len(texts),
        )

    spans = F.coalesce(fact.spans, F.array().cast(_SPANS_TYPE))
    kept_bytes = remove_spans(text_bytes(), spans["start"], spans["end"])
    return {
        "n_bytes": F.length(text_bytes()).cast("long"),
        "spans": spans,
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ),
        "kept_bytes": kept_bytes,
        "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
    }

"""Mix sources to target weights by systematic sampling, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import enrich_with_occurrence_index, replicate_rows
from tillroll.llm.prefix_sums import with_prefix_sum, with_row_number
from tillroll.operators.lookups import materialise_with_size
from tillroll.settings import SettingError
from tillroll.sources.scratch import materialise

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copies and weights use fixed-point arithmetic so that their sums do not depend on partitioning.
_FRACTION_BITS = 24
_WEIGHT_TYPE = "decimal(38, 18)"


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), F.lit(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("source_rank") % len(weights)).cast("int"),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, based on its ``doc_id``, ``source`` and ``text``.

    A budget of ``volume`` times the corpus word count is allocated to sources by ``weight``, rounded to 18 decimal
    places. ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code
    point order with null last). Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Within each source, documents are sorted by size and their expected copies are summed
    from a single random offset. A document is sampled once for each integer that the running total crosses at its
    row. It therefore gets its expected copies rounded up or down, and each source deviates from its target by less
    than the size of its longest document.

    Adds ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words). Null is a valid source or
    id. Texts that are null or contain no words have size 0 and are never sampled, nor are sources with a null or
    non-positive weight. Duplicate rows are counted separately. Ties in size are broken by a seeded hash, so results
    are deterministic. Empty input returns no rows.
    """
    if volume < 0 or max_epochs <= 0:
        raise SettingError(
            "volume must not be negative, and max_epochs must be positive"
        )
    doc_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    doc_sizes = materialise(
        docs.select(doc_key.alias("key"), word_count.alias("size"))
        .groupBy("key", "size")
        .count()
    )
    doc_sizes = doc_sizes.withColumn("origin", F.struct("key.source"))
    sources = doc_sizes.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = _compute_source_targets(
        sources.withColumn("source", F.col("origin.source")), weight, volume, max_epochs
    )

    scale = 1 << _FRACTION_BITS
    rate = F.when(
        F.col("size") > 0, F.round(F.col("target") / F.col("source_size") * scale)
    ).otherwise(0)
    expected_df = (
        doc_sizes.join(targets, "origin")
        .withColumns(
            {"rate": rate.cast("long"), "draw": F.xxhash64(F.lit(seed), "key")}
        )
        .withColumn("expected", F.col("rate") * F.col("count"))
    )
    cumulative_df = with_prefix_sum(
        expected_df, "origin", ["size", "draw", "key"], "expected", "before"
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(scale))
    plan_df = cumulative_df.select(
        "key",
        "size",
        "source_size",
        "target",
        "rate",
        (offset + F.col("before")).alias("start"),
    )

    def derive_columns(record: Column, occurrence_index: Column) -> dict[str, Column]:
        start = record.start + occurrence_index * record.rate
        copies = F.shiftright(start + record.rate, _FRACTION_BITS) - F.shiftright(
            start, _FRACTION_BITS
        )
        size_columns = {
            name: record[name] for name in ("size", "source_size", "target")
        }
        return {**size_columns, "copies": copies, "taken": copies * record.size}

    return enrich_with_occurrence_index(docs, doc_key, plan_df, derive_columns)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled corpus, with each document unchanged and repeated as many times as `plan_mix` specifies."""
    return replicate_rows(
        docs, lambda df: plan_mix(df, weight, volume, max_epochs, seed), F.col("copies")
    )


def _compute_source_targets(
    sources: DataFrame, weight: Column, volume: float, max_epochs: float
) -> DataFrame:
    """Return per-source word targets as a join lookup. Cardinality can be high, e.g. one source per crawled host."""
    with_sort_keys = sources.withColumns(
        {"line": F.lit(0), "nameless": F.col("source").isNull()}
    )
    ranked_df = with_row_number(
        with_sort_keys, "line", ["nameless", "source"], "source_rank"
    )
    decimal_weight = F.greatest(weight.cast(_WEIGHT_TYPE), F.lit(0)).alias("weight")
    weighted = materialise_with_size(
        ranked_df.select("origin", "source_size", decimal_weight)
    )
    words_per_weight = _solve_words_per_weight(weighted.rows, volume, max_epochs)
    target = F.least(
        F.col("source_size") * float(max_epochs), F.col("weight") * words_per_weight
    )
    return weighted.reshaped(
        weighted.rows.select("origin", "source_size", target.alias("target"))
    ).lookup()


def _solve_words_per_weight(
    sources: DataFrame, volume: float, max_epochs: float
) -> float:
    """Solve for words per unit weight, capping sources and redistributing the remaining budget until convergence."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight
            >= F.col("source_size") * float(max_epochs)
        )
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (volume * total_words - max_epochs * capped_words) / float(
            uncapped_weight
        )
        prev_num_capped = num_capped

"""Detect benchmark contamination in a corpus, including items with substituted numbers, names or units.

Items and documents are converted to templates and joined on their token window hashes. A bounded-size Bloom filter
prunes nearly all corpus windows before the join, with no false negatives. Documents with identical matching windows
are deduplicated before scoring, which avoids join fan-out when many documents and items share a passage. To avoid
similar fan-out on numeric tables, templates that are mostly slots are compared only at the offsets implied by a
matching anchor window from the same item.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import (
    enrich_by_key,
    iter_text_chunks,
    replicate_rows,
    text_bytes,
    text_digest,
)
from tillroll.llm.hashing import RaggedArray, counts_to_offsets, concat_ranges
from tillroll.llm.interim import interim_tables
from tillroll.llm.templates import (
    LITERAL,
    LOOSE,
    NAME,
    TELLING,
    WORD,
    TemplateTokenizer,
    TokenWindows,
)
from tillroll.operators.lookups import (
    SizedFrame,
    as_lookup,
    materialise_with_size,
    prevent_broadcast,
    allow_skew_join,
)
from tillroll.settings import SettingError

_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (0, 32)

# Takes windows and the token offsets of their texts, and returns a boolean mask of the windows to keep.
_WindowSelector = Callable[[TokenWindows, np.ndarray], np.ndarray]

_WINDOW_SCHEMA = (
    "key binary, hash long, form tinyint, with_names boolean, position long, length long, n_words long, "
    "tokens array<long>, kinds array<tinyint>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: windows of ``window`` tokens must cover ``min_tokens`` of an item, or the entire item.

    Items shorter than a window must match in full. Items with fewer than ``shortest_item`` tokens are skipped
    because they could match by chance.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_item <= self.window <= self.min_tokens:
            raise SettingError(
                "shortest_item, window and min_tokens must be positive and must not descend"
            )

    @property
    def fewest_words(self) -> int:
        """Minimum words needed for a full-item match with substituted values: half of ``shortest_item``, rounded up."""
        return (self.shortest_item + 1) // 2


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Search the full ``text`` of each document for benchmark items, given as ``item_id`` and ``text`` columns.

    Matching ignores case, punctuation and whitespace. Windows with the same offset between document and item form
    a passage. A passage counts in full if its slot substitutions are consistent: each item value maps to a single
    document value, and distinct names stay distinct. Because any sequence of numbers matches any other, it must also
    contain a window that is at least half words, or cover an entire item with at least ``overlap.fewest_words``
    words. Otherwise, its windows that are at least half words count if they are consistent among themselves.
    Verbatim windows always count.

    Adds ``contaminated``, ``n_items`` (distinct item texts matched) and, for the best-covered item, ``item_id``,
    ``matched_tokens`` and ``reparameterised``. Ties and duplicate items resolve to the smallest id; ``item_id`` may
    be null. Null or empty texts never match. Duplicate documents get the same result, an empty benchmark flags
    nothing, and empty input returns no rows.
    """

    def derive_columns(summary: Column) -> dict[str, Column]:
        return {
            "contaminated": summary.isNotNull(),
            "n_items": F.zeroifnull(summary.n_items),
            "item_id": summary.best.item_id,
            "matched_tokens": F.zeroifnull(summary.best.matched_tokens),
            "reparameterised": F.coalesce(summary.best.reparameterised, F.lit(False)),
        }

    best_match = F.min(
        F.struct(
            -F.col("matched_tokens"), "item_id", "matched_tokens", "reparameterised"
        )
    ).alias("best")
    index = materialise_with_size(_build_benchmark_windows(benchmark, overlap))
    with interim_tables(docs.sparkSession) as materialise:
        excerpts = materialise(_find_matching_excerpts(docs, index))
        summaries = (
            _leaks(excerpts, index, overlap)
            .groupBy("excerpt")
            .agg(F.count("*").alias("n_items"), best_match)
        )
        leaks = (
            excerpts.select("key", "excerpt")
            .join(prevent_broadcast(allow_skew_join(summaries)), "excerpt")
            .drop("excerpt")
        )
        return enrich_by_key(docs, text_digest(), leaks, derive_columns, as_lookup)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    return replicate_rows(
        docs,
        lambda df: find_contamination(df, benchmark, overlap),
        ~F.col("contaminated"),
    )


def _find_matching_excerpts(docs: DataFrame, index: SizedFrame) -> DataFrame:
    """Collect the windows matching any item as ``hits`` per text digest, with positions relative to the first hit.

    ``excerpt`` is a digest of the hits, which fully determine the contamination result for a text.
    """
    widths, max_item_length = index.rows.agg(
        F.collect_set(F.size("kinds")), F.zeroifnull(F.max("length"))
    ).first()
    relative_hits = F.transform(
        "hits", lambda hit: hit.withField("position", hit.position - F.col("first"))
    )
    return (
        _extract_windows(
            docs, sorted(widths), _build_candidate_selector(index, max_item_length)
        )
        .join(index.reshaped(index.rows.select("hash")).lookup(), "hash", "left_semi")
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("position", "hash", "tokens")).alias("hits"),
            F.min("position").alias("first"),
        )
        .select("key", F.sort_array(relative_hits).alias("hits"))
        .withColumn("excerpt", F.unhex(F.sha2(F.to_json("hits"), 256)))
    )


def _leaks(excerpts: DataFrame, index: SizedFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per distinct (excerpt, item) pair that meets the overlap threshold."""
    windows = excerpts.dropDuplicates(["excerpt"]).select("excerpt", F.inline("hits"))
    slots = F.filter(
        F.arrays_zip("kinds", "item_tokens", "tokens"), lambda slot: slot.kinds != WORD
    )
    covered_positions = F.sequence(
        "item_position", F.col("item_position") + F.size("kinds") - 1
    )
    is_distinctive = F.col("form") == TELLING
    group_keys = "excerpt", "item", "item_id", "length"
    passages = (
        _matches(windows, index)
        .groupBy(*group_keys, "with_names", "shift")
        .agg(
            _collect_array_union(slots).alias("slots"),
            _collect_array_union(covered_positions).alias("covered"),
            _collect_array_union(F.when(is_distinctive, slots)).alias("telling_slots"),
            _collect_array_union(F.when(is_distinctive, covered_positions)).alias(
                "telling"
            ),
            _collect_array_union(
                F.when(F.col("tokens") == F.col("item_tokens"), covered_positions)
            ).alias("verbatim"),
        )
    )
    is_full_match = (
        (F.size("telling") > 0) | (F.size("covered") == F.col("length"))
    ) & _has_consistent_substitutions("slots")
    is_partial_match = _has_consistent_substitutions("telling_slots")
    matched_positions = (
        F.when(is_full_match, F.col("covered"))
        .when(is_partial_match, F.array_union("telling", "verbatim"))
        .otherwise(F.col("verbatim"))
    )
    is_reparameterised = (is_full_match & _has_substitutions("slots")) | (
        is_partial_match & _has_substitutions("telling_slots")
    )
    return (
        passages.groupBy(*group_keys)
        .agg(
            F.size(_collect_array_union(matched_positions)).alias("matched_tokens"),
            F.bool_or(is_reparameterised).alias("reparameterised"),
        )
        .filter(F.col("matched_tokens") >= F.least("length", F.lit(overlap.min_tokens)))
    )


def _matches(windows: DataFrame, index: SizedFrame) -> DataFrame:
    """Join excerpt windows to matching item windows, adding the offset between their positions as ``shift``.

    Anchors match at any position. An item's other windows match only at the shift of a non-literal anchor match.
    """
    anchors, non_anchors = (
        index.reshaped(index.rows.filter(F.col("anchor") == is_anchor))
        for is_anchor in (True, False)
    )
    anchor_matches = windows.join(anchors.lookup(), "hash").withColumn(
        "shift", F.col("position") - F.col("item_position")
    )
    extension_matches = (
        anchor_matches.filter(F.col("form") != LITERAL)
        .select("excerpt", "item", "with_names", "shift")
        .distinct()
        .join(non_anchors.lookup(), ["item", "with_names"])
        .withColumn("position", F.col("item_position") + F.col("shift"))
        .join(prevent_broadcast(windows), ["excerpt", "position", "hash"])
    )
    return anchor_matches.unionByName(extension_matches)


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Extract benchmark item windows, flagged so that every qualifying passage contains an ``anchor``."""
    items = (
        benchmark.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    widths = range(overlap.shortest_item, overlap.window + 1)
    word_count = F.size(F.filter("kinds", lambda kind: kind == WORD))
    has_most_words = (
        F.row_number().over(
            Window.partitionBy("key", "with_names").orderBy(
                -word_count, "form", "position"
            )
        )
        == 1
    )
    return (
        _extract_windows(
            items, widths, lambda windows, offsets: np.ones(len(windows.starts), bool)
        )
        .filter(F.size("kinds") == F.least("length", F.lit(overlap.window)))
        .withColumn(
            "anchor",
            (F.col("form") != LOOSE)
            | (has_most_words & (F.col("n_words") >= overlap.fewest_words)),
        )
        .drop("n_words")
        .join(items.select(text_digest().alias("key"), "item_id"), "key")
        .withColumnsRenamed(
            {"key": "item", "position": "item_position", "tokens": "item_tokens"}
        )
    )


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], selector: _WindowSelector
) -> DataFrame:
    """Return one row per selected window, with its tokens and its text's digest, ``length`` and ``n_words``."""
    tokenizer = TemplateTokenizer()

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in iter_text_chunks(batch["content"]):
                templates = tokenizer.read(chunk)
                tokens = templates.tokens
                for width, windows in (
                    (width, variant)
                    for width in widths
                    for variant in templates.windows(width)
                ):
                    mask = selector(windows, tokens.bounds)
                    if not mask.any():
                        continue
                    starts = windows.starts[mask]
                    text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
                    sizes = np.full(len(starts), width)
                    token_indices = concat_ranges(starts, sizes)
                    kinds = templates.slot_kinds(windows.with_names)
                    columns = {
                        "key": batch["key"].take(text_indices + row_offset),
                        "hash": windows.hashes[mask].view(np.int64),
                        "form": windows.forms[mask],
                        "with_names": np.full(len(starts), windows.with_names),
                        "position": starts - tokens.bounds[text_indices],
                        "length": tokens.counts[text_indices],
                        "n_words": np.diff(
                            counts_to_offsets(kinds == WORD)[tokens.bounds]
                        )[text_indices],
                        "tokens": RaggedArray(
                            tokens.values[token_indices].view(np.int64), sizes
                        ).to_arrow(),
                        "kinds": RaggedArray(kinds[token_indices], sizes).to_arrow(),
                    }
                    yield pa.record_batch(columns)
                row_offset += len(chunk)

    return texts.select(
        text_digest().alias("key"), text_bytes().alias("content")
    ).mapInArrow(process_batches, _WINDOW_SCHEMA)


def _build_candidate_selector(
    index: SizedFrame, max_item_length: int
) -> _WindowSelector:
    """Build a selector for candidate anchors and the ``LOOSE`` windows close enough to belong to the same item."""
    anchor_filter = _build_bloom_filter(index.reshaped(index.rows.filter("anchor")))
    extension_filter = _build_bloom_filter(
        index.reshaped(index.rows.filter(~F.col("anchor")))
    )

    def select_candidates(windows: TokenWindows, offsets: np.ndarray) -> np.ndarray:
        mask = anchor_filter(windows.hashes)
        anchor_starts = windows.starts[mask]
        loose_indices = np.flatnonzero(windows.forms == LOOSE)
        starts = windows.starts[loose_indices]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        lower = np.searchsorted(
            anchor_starts, np.maximum(starts - max_item_length, offsets[text_indices])
        )
        upper = np.searchsorted(
            anchor_starts,
            np.minimum(starts + max_item_length, offsets[text_indices + 1]),
        )
        nearby_indices = loose_indices[lower < upper]
        mask[nearby_indices] |= extension_filter(windows.hashes[nearby_indices])
        return mask

    return select_candidates


def _build_bloom_filter(index: SizedFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of at most 16 MiB over the indexed window hashes and return its membership test."""
    num_bits = min(
        1 << (max(index.count, 1) * _FILTER_BITS_PER_WINDOW).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    nonzero_cells = (
        index.rows.select(F.explode(probes.cast("array<int>")).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") % 64)
            ).alias("bits")
        )
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.uint64)
    bitset[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bits = [hashes >> shift & num_bits - 1 for shift in _PROBE_SHIFTS]
        return np.logical_and.reduce(
            [bitset[bit >> 6] >> (bit & 63) & 1 == 1 for bit in bits]
        )

    return might_contain


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _has_consistent_substitutions(slots_col: str) -> Column:
    name_slots = F.filter(slots_col, lambda slot: slot.kinds == NAME)
    return _all_distinct(F.col(slots_col)["item_tokens"]) & _all_distinct(
        name_slots["tokens"]
    )


def _has_substitutions(slots_col: str) -> Column:
    return F.exists(slots_col, lambda slot: slot.item_tokens != slot.tokens)


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)

"""Near-duplicate detection using SuperMinHash signatures, LSH banding, pair verification and union-find.

Exact duplicates are first collapsed into one node. A bucket's pairs are never fully enumerated: large buckets are
pruned of members that provably have no match in them, then split into blocks of bounded size. Two passes find the
same connected components as verifying every pair in every bucket:

1. Each block emits only a spanning forest of its most similar members, which connects most of a large component.
2. In buckets that still contain multiple components, blocks are compared pairwise, except when both belong to the
   largest component or their members provably cannot match. Every cross-component pair that the parity filter
   cannot rule out becomes a candidate.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import (
    enrich_by_key,
    enrich_with_occurrence_index,
    apply_text_udf,
    replicate_rows,
    text_digest,
)
from tillroll.llm.interim import Materialiser, interim_tables
from tillroll.llm.superminhash import SKETCH_TYPE, SimilarityConfig
from tillroll.llm.union_find import find_connected_components
from tillroll.operators.lookups import prevent_broadcast, allow_skew_join
from tillroll.settings import TuningOption
from tillroll.sources.scratch import materialise

DEFAULT_SIMILARITY = SimilarityConfig()

# Approximate number of bucket members per block.
MEMBERS_PER_BLOCK = TuningOption("spark.tillroll.bucketBlockMembers", 512)

_PAIRS_PER_BATCH = 10_000

PairSelector = Callable[[np.ndarray, pa.StructArray], list[tuple[int, int]]]


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Group the documents, with their ``doc_id`` and ``text``, that are near duplicates directly or through others.

    Adds ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (whether that is the document's
    own). A text that is null or without words has no shingles and is a group by itself. A null id is the smallest
    only where the group has no other. Repeated rows get the same findings, and no documents give no rows.
    """

    def build_columns(group: Column) -> dict[str, Column]:
        component = F.when(group.size > 0, group.keeper.doc_id).otherwise(
            F.col("doc_id")
        )
        return {
            "n_shingles": group.size,
            "component_id": component,
            "kept": component.eqNullSafe(F.col("doc_id")),
        }

    return enrich_by_key(
        docs, text_digest(), _compute_duplicate_groups(docs, similarity), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return exactly one unchanged row per `group_near_duplicates` group, even if its id is duplicated."""
    groups = _compute_duplicate_groups(docs, similarity)
    canonical = groups.filter(F.col("key") == F.col("keeper.digest")).select(
        F.col("keeper").alias("key"), "size"
    )
    is_blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")

    def build_columns(group: Column, occurrence_index: Column) -> dict[str, Column]:
        return {
            "kept": (group.isNotNull() | F.col("wordless")) & (occurrence_index == 0)
        }

    def flag_kept_rows(df: DataFrame) -> DataFrame:
        return enrich_with_occurrence_index(
            df.withColumn("wordless", is_blank),
            _document_key(),
            canonical,
            build_columns,
        )

    return replicate_rows(docs, flag_kept_rows, F.col("kept"))


def _document_key() -> Column:
    """Build a key that identifies a document and sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("nameless"),
        "doc_id",
        text_digest().alias("digest"),
    )


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each text digest to its shingle count (``size``) and its group's canonical document key (``keeper``)."""
    with interim_tables(docs.sparkSession) as store:
        nodes = store(
            docs.select(
                _document_key().alias("first"),
                apply_text_udf(similarity.sketches, SKETCH_TYPE).alias("sketch"),
            )
            .groupBy("first.digest")
            .agg(F.min("first").alias("first"), F.first("sketch").alias("sketch"))
            .select(F.monotonically_increasing_id().alias("node"), "first", "sketch.*")
        )
        members = store(_find_bucket_members(nodes))
        candidates = nodes.select("node", "first").join(
            prevent_broadcast(members.select("node")), "node", "left_semi"
        )
        keyed_docs = docs.select(_document_key().alias("first"), "text")
        texts = store(
            keyed_docs.join(prevent_broadcast(candidates), "first")
            .dropDuplicates(["first"])
            .select("node", "text")
        )
        members = _prune_large_buckets(members, texts, similarity, store)

        def find_edges(tiles: DataFrame, select_pairs: PairSelector) -> DataFrame:
            return store(
                _verify_candidate_pairs(
                    _generate_candidate_pairs(tiles, similarity, select_pairs),
                    texts,
                    similarity,
                )
            )

        edges = find_edges(_build_single_blocks(members), _spanning_forest)
        roots = find_connected_components(edges, store)
        cross_edges = find_edges(
            _build_block_pairs(members, roots, store), _across_groups
        )
        if not cross_edges.isEmpty():
            roots = find_connected_components(edges.union(cross_edges), store)

        labelled_nodes = _with_roots(nodes.select("node", "first", "size"), roots)
        canonical = labelled_nodes.groupBy("root").agg(F.min("first").alias("keeper"))
        grouped = labelled_nodes.join(
            prevent_broadcast(allow_skew_join(canonical)), "root"
        )
        return materialise(
            grouped.select(F.col("first.digest").alias("key"), "size", "keeper")
        )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, deduplicating buckets with identical membership."""
    banded = nodes.filter(F.col("size") > 0).select(
        "node", F.explode("buckets").alias("bucket")
    )
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("population"),
            F.min("node").alias("least"),
            F.bit_xor(F.xxhash64("node")).alias("all"),
        )
        .filter(F.col("population") > 1)
        .groupBy("population", "least", "all")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "population")
    )
    return banded.join(prevent_broadcast(buckets), "bucket").join(
        prevent_broadcast(nodes.select("node", "size", "parity")), "node"
    )


def _prune_large_buckets(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materialiser,
) -> DataFrame:
    """Prune large buckets using each node's unique shingles, which no other node in those buckets has.

    Unique shingles add to a pair's union but never its intersection, which bounds its Jaccard similarity. Nodes with
    too many to match any node (``loner``) are dropped. Nodes with too many to match a node with equally many are
    flagged ``aloof``, and no two of them can share an edge. Large buckets mostly come from boilerplate and
    filled-in templates, which this handles in linear time.
    """
    is_large = F.col("population") > MEMBERS_PER_BLOCK.of(members.sparkSession)
    large_buckets = members.filter(is_large)
    small_buckets = members.filter(~is_large).withColumn("aloof", F.lit(False))
    if large_buckets.isEmpty():
        return small_buckets

    def is_below_threshold(union_size: Column) -> Column:
        return F.col("size") - F.col("own") < F.floor(union_size * similarity.threshold)

    hashes = apply_text_udf(
        lambda chunk: similarity.hashed_sets(chunk)
        .to_arrow()
        .view(pa.list_(pa.int64())),
        "array<long>",
    )
    low_overlap_nodes = (
        texts.join(
            prevent_broadcast(large_buckets.select("node", "size").distinct()), "node"
        )
        .select("node", "size", F.explode_outer(hashes).alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("node", "size")
        .agg(F.count("*").alias("own"))
        .filter(is_below_threshold(F.col("size") + F.col("own")))
        .select("node", is_below_threshold(F.col("size")).alias("loner"))
    )
    remaining = store(
        large_buckets.join(prevent_broadcast(low_overlap_nodes), "node", "left")
        .filter(~F.col("loner").eqNullSafe(True))
        .withColumn("aloof", F.col("loner").isNotNull())
        .drop("population", "loner")
    )
    bucket_sizes = remaining.groupBy("bucket").agg(F.count("*").alias("population"))
    return small_buckets.unionByName(
        store(
            remaining.join(prevent_broadcast(allow_skew_join(bucket_sizes)), "bucket")
        )
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(prevent_broadcast(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _compute_block_count(member_count: Column, members: DataFrame) -> Column:
    return F.ceil(member_count / MEMBERS_PER_BLOCK.of(members.sparkSession))


def _assign_block(block_count: Column) -> Column:
    """Hash each member to a block, salted by bucket so that a component's blocks overlap across bands."""
    return F.pmod(F.xxhash64("bucket", "node"), block_count)


def _build_single_blocks(members: DataFrame) -> DataFrame:
    block = _assign_block(_compute_block_count(F.col("population"), members))
    return members.withColumns(
        {"root": F.col("node"), "block": block, "other_block": block}
    )


def _build_block_pairs(
    members: DataFrame, roots: DataFrame, store: Materialiser
) -> DataFrame:
    """Pair each bucket's blocks, skipping pairs within the largest component or among ``aloof`` nodes outside it.

    Blocks are numbered in this order: regular nodes (in neither category), the largest component, then the
    low-overlap (``aloof``) nodes.
    """
    labelled_members = store(_with_roots(members, roots))
    largest = F.max(F.struct("count", "root", "aloof"))
    low_overlap_count = F.sum("aloof") - largest.aloof
    multi_component_buckets = (
        labelled_members.groupBy("bucket", "root")
        .agg(F.count("*").alias("count"), F.count_if("aloof").alias("aloof"))
        .groupBy("bucket")
        .agg(
            largest.alias("largest"),
            low_overlap_count.alias("outsiders"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    regular_count = F.col("population") - F.col("largest.count") - F.col("outsiders")
    regular_blocks, main_blocks, low_overlap_blocks = (
        _compute_block_count(count, members)
        for count in (regular_count, F.col("largest.count"), F.col("outsiders"))
    )
    is_main = F.col("root") == F.col("largest.root")
    block_offset = (
        F.when(is_main, regular_blocks)
        .when(F.col("aloof"), regular_blocks + main_blocks)
        .otherwise(0)
    )
    excluded_blocks = F.when(is_main, main_blocks).when(
        F.col("aloof"), low_overlap_blocks
    )
    compared_blocks = (
        regular_blocks
        + main_blocks
        + low_overlap_blocks
        - F.zeroifnull(excluded_blocks)
    )
    skip_offset = F.zeroifnull(
        F.when(F.col("opponent") >= block_offset, excluded_blocks)
    )
    return (
        labelled_members.join(
            prevent_broadcast(allow_skew_join(multi_component_buckets)), "bucket"
        )
        .withColumn(
            "block",
            block_offset + _assign_block(F.coalesce(excluded_blocks, regular_blocks)),
        )
        .withColumn("opponent", F.explode(F.sequence(F.lit(0), compared_blocks - 1)))
        .withColumn("other_block", F.col("opponent") + skip_offset)
    )


def _generate_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig, select_pairs: PairSelector
) -> DataFrame:
    """Apply ``select_pairs`` to each tile (one or two blocks of a bucket) and return the distinct node pairs."""

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = set()
        for tile in (tile.values for batch in batches for tile in batch["tile"]):
            nodes = tile.field("node").to_pylist()
            distances = similarity.least_distances(
                tile.field("size").to_numpy(), tile.field("parity").to_pylist()
            )
            pairs.update(
                (nodes[min(pair)], nodes[max(pair)])
                for pair in select_pairs(distances, tile)
            )
            if len(pairs) >= _PAIRS_PER_BATCH:
                yield _pairs_to_record_batch(pairs)
                pairs.clear()
        yield _pairs_to_record_batch(pairs)

    # Grouping by separate columns would reuse the existing bucket partitioning and put a bucket's tiles in one task.
    key = F.struct(
        "bucket", F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    tile = F.sort_array(
        F.collect_list(F.struct("size", "node", "root", "block", "parity"))
    )
    tiles = members.groupBy(key).agg(tile.alias("tile"))
    return (
        tiles.select("tile")
        .mapInArrow(generate_pairs, "left long, right long")
        .distinct()
    )


def _pairs_to_record_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(list(pairs), pa.struct({"left": pa.int64(), "right": pa.int64()}))
    )


def _spanning_forest(distances: np.ndarray, _: pa.StructArray) -> list[tuple[int, int]]:
    """Return the edges of a minimum spanning forest over the finite distances, using Prim's algorithm."""
    unvisited = np.arange(1, len(distances))
    pairs = []
    min_distances = distances[0].copy()
    parents = np.zeros(len(distances), int)
    while len(unvisited):
        member = unvisited[min_distances[unvisited].argmin()]
        unvisited = unvisited[unvisited != member]
        if min_distances[member] < np.inf:
            pairs.append((parents[member], member))
        parents[distances[member] < min_distances] = member
        np.minimum(min_distances, distances[member], out=min_distances)
    return pairs


def _across_groups(
    distances: np.ndarray, tile: pa.StructArray
) -> list[tuple[int, int]]:
    """Return cross-component candidate pairs. Pairs within a block are emitted only by its single-block tile."""
    roots = tile.field("root").to_numpy()
    blocks = tile.field("block").to_numpy()
    is_candidate = (distances < np.inf) & (roots[:, None] < roots)
    if blocks.min() != blocks.max():
        is_candidate &= blocks[:, None] != blocks
    return list(zip(*np.nonzero(is_candidate), strict=True))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["left_text"], batch["right_text"], strict=True)
            is_match = [
                similarity.links(left.as_py(), right.as_py())
                for left, right in text_pairs
            ]
            yield batch.select(["left", "right"]).filter(pa.array(is_match, pa.bool_()))

    encoded = texts.select("node", F.col("text").cast("binary"))
    with_left = pairs.join(prevent_broadcast(encoded.toDF("left", "left_text")), "left")
    with_both = with_left.join(
        prevent_broadcast(encoded.toDF("right", "right_text")), "right"
    )
    return with_both.mapInArrow(verify_batches, "left long, right long")

"""Distributed connected components, using union-find within tasks and graph contraction across them."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import mix64
from tillroll.llm.interim import Materialiser
from tillroll.operators.lookups import prevent_broadcast
from tillroll.settings import TuningOption

# Maximum number of edges in a single union-find pass.
LINKS_PER_TASK = TuningOption("spark.tillroll.linksPerTask", 250_000)


def find_connected_components(
    edges: DataFrame, materialise: Materialiser, level: int = 0
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given materialised edges with columns ``left`` and ``right``.

    Each task runs union-find on its partition of the edges. A node seen by multiple tasks is assigned the root with
    the lowest random priority, and the remaining edges between those roots form a smaller graph to recurse on.
    Priorities are rehashed at each level, so even a long chain shrinks by a constant factor.
    """
    chunk_size = LINKS_PER_TASK.of(edges.sparkSession)
    num_edges = edges.count()

    def build_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, chunk_size):
            yield _build_union_find_forest(
                chunk["left"].to_numpy(), chunk["right"].to_numpy(), level
            )

    partitioned_edges = edges.select("left", "right").coalesce(
        max(math.ceil(num_edges / chunk_size), 1)
    )
    forests = materialise(
        partitioned_edges.mapInArrow(
            build_forests, "node long, root long, priority long"
        )
    )
    if num_edges <= chunk_size:
        return forests.drop("priority")

    leaders = materialise(
        forests.groupBy("node").agg(F.min_by("root", "priority").alias("leader"))
    )
    contracted_edges = (
        forests.join(prevent_broadcast(leaders.toDF("node", "left")), "node")
        .join(prevent_broadcast(leaders.toDF("root", "right")), "root")
        .filter(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
    )
    leader_roots = find_connected_components(
        materialise(contracted_edges.distinct()), materialise, level + 1
    ).toDF("leader", "root")
    return leaders.join(prevent_broadcast(leader_roots), "leader", "left").select(
        "node", F.coalesce("root", "leader").alias("root")
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) > chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer is not None:
        yield buffer


def _build_union_find_forest(
    left: np.ndarray, right: np.ndarray, level: int
) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    priorities = mix64(mix64(nodes.view(np.uint64)) + np.uint64(level)).view(np.int64)
    parents = list(range(len(nodes)))
    get_priority = priorities.tolist().__getitem__

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in endpoints.reshape(2, -1).T.tolist():
        parent_root, child_root = sorted(map(find, edge), key=get_priority)
        parents[child_root] = parent_root
    roots = [find(node) for node in range(len(nodes))]
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )

"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from sitelink.operators.joins import lookup
from sitelink.operators.scratch import materialize, tidily

# Maximum number of edges that a task holds in memory at once.
CHUNK_EDGES = 1_000_000


@tidily
def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each `node` in `edges` (`src`, `dst`) with a `component`, identified by an arbitrary member node.

    In each iteration, every task finds the components of its local edges and picks a root (`hub`) for each. A node
    seen by several tasks connects their roots, and those connections become the next iteration's edges. Only roots
    carry over, and they are picked by a reseeded hash each time, so even a long chain shrinks geometrically. A
    node produces one row per chunk of edges, regardless of its degree. Chunks are filled to capacity, so the last
    iteration, whose edges fit in a single chunk, merges them completely.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    find_roots = partial(_find_roots_by_chunk, chunk_edges=chunk_edges)
    levels = []
    for level in count():
        edges = materialize(edges.select("src", "dst"))
        n_chunks = max(1, math.ceil(edges.count() / chunk_edges))
        ranked = edges.withColumns(
            {
                f"{endpoint}_rank": xxhash64(endpoint, lit(level))
                for endpoint in ("src", "dst")
            }
        )
        local_roots = materialize(
            ranked.coalesce(n_chunks).mapInArrow(
                find_roots, f"node {node_type}, hub {node_type}"
            )
        )
        if n_chunks == 1:
            levels.append(local_roots.withColumnRenamed("hub", "parent"))
            break
        min_hash_root = min_by("hub", xxhash64("hub", lit(level)))
        parents = materialize(
            local_roots.groupBy("node").agg(min_hash_root.alias("parent"))
        )
        levels.append(parents)
        root_edges = lookup(local_roots, parents, "node", "inner").filter(
            "hub != parent"
        )
        edges = root_edges.selectExpr("hub as src", "parent as dst").distinct()

    labels = levels.pop().withColumnRenamed("parent", "component")
    for parents in reversed(levels):
        propagated = lookup(
            parents, labels.withColumnRenamed("node", "parent"), "parent"
        )
        labels = materialize(
            propagated.select(
                "node", coalesce("component", "parent").alias("component")
            )
        )
    return labels


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components connected by the given edges and return the updated roots.

    `roots[node]` is the smallest node in that node's component. `roots` may be modified in place.
    """
    while (is_cross_edge := roots[src] != roots[dst]).any():
        src = roots[src[is_cross_edge]]
        dst = roots[dst[is_cross_edge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _find_roots_by_chunk(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= chunk_edges:
            yield _find_component_roots(pa.Table.from_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _find_component_roots(pa.Table.from_batches(buffer))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-ranked node of its component within that chunk."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[codes], 2)

    roots = merge_components(np.arange(len(rank_order)), src, dst)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "hub": nodes.take(roots)})

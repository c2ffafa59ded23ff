"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

Neighbours are initialised from random groups. Each iteration self-joins the graph: a node's neighbours and reverse
neighbours form its neighbourhood, the members' vectors are joined in, and members that are closer to each other than
to their current neighbours replace those neighbours. Similarity is the inner product.

Nodes are partitioned into shards of bounded size, and edges never cross shards. Each task scores the neighbourhoods
of one shard, so a vector is shuffled once per iteration, regardless of table size or how many neighbourhoods it is in.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from sitelink.llm.batches import (
    to_list_array,
    offsets,
    concat_ranges,
    align_batches_by_key,
)
from sitelink.operators.scratch import discard, materialize
from sitelink.session import shuffle_partitions

# Per-task limits on the number of vector components and vector references held in memory.
BLOCK_COMPONENTS = 8 << 20
BLOCK_REFERENCES = 2 << 20

# Random links per node. Without them, a search could never leave a cluster.
SHORTCUTS = 4

_MIN_SHARD_NODES = 1024
_SCORE_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 1 << 20
_GRAPH_SCHEMA = (
    "node long, neighbours array<long>, scores array<float>, is_new array<boolean>"
)
_NEIGHBOURHOOD_SCHEMA = "key long, members array<long>, is_new array<boolean>"

# Sources, targets, scores and whether each edge is new.
_Edges = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class NodeTable:
    """A materialized table of (`node`, `vector`), with nodes numbered from 1 and vectors of equal dimension.

    Nodes are assigned to shards round-robin. A shard and its graph of the given `degree` fit in a single task.
    """

    def __init__(self, df: DataFrame, degree: int) -> None:
        self.rows = df
        self.vectors = df.select("node", "vector")
        self.count, self.dimensions = df.agg(count("*"), F.max(size("vector"))).first()
        self.capacity = max(
            2,
            min(
                BLOCK_COMPONENTS // (self.dimensions or 1),
                BLOCK_REFERENCES // (2 * degree),
            ),
        )
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        self.n_shards = max(
            1,
            math.ceil(self.count / self.capacity),
            min(n_cores, self.count // _MIN_SHARD_NODES),
        )
        self.shard_size = math.ceil(self.count / self.n_shards)

    def shard(self, node: str) -> Column:
        """Return the zero-based shard id for the given node column."""
        return ((col(node) - 1) % self.n_shards).cast("int")

    def drawn(self, node: str, n: int) -> Column:
        """Return an array of `n` nodes sampled from the node's shard by hashing its id."""
        n_positions = lit(max(self.count // self.n_shards, 1))
        positions = transform(
            sequence(lit(1), lit(n)),
            lambda salt: pmod(xxhash64(node, salt), n_positions),
        )
        return transform(
            positions, lambda position: position * self.n_shards + self.shard(node) + 1
        )


def group_by_block(
    df: DataFrame, block: Column, n_partitions: int | None = None
) -> GroupedData:
    """Group rows by a zero-based block id, assigning blocks to partitions round-robin."""
    n_partitions = n_partitions or max(
        shuffle_partitions(df.sparkSession),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.withColumn("block", block)
        .repartitionById(n_partitions, "block")
        .groupBy("block")
    )


def run_nn_descent(nodes: NodeTable, degree: int, tolerance: float) -> DataFrame:
    """Return each `node` with its `links`: `degree` neighbours, up to as many reverse neighbours, and random shortcuts.

    Stops once the fraction of changed edges is at most `tolerance`. This converges because edges only ever improve.
    """
    n_groups = max(1, nodes.shard_size // (4 * degree))
    replicated = nodes.rows.select(
        "node", explode(array(lit(0), lit(1))).alias("dealing")
    )
    group = pmod(xxhash64("node", "dealing"), lit(n_groups)) * 2 + col("dealing")
    key = group * nodes.n_shards + nodes.shard("node") + 1
    neighbourhoods = replicated.groupBy(key.alias("key")).agg(
        sort_array(collect_list("node")).alias("members")
    )
    neighbourhoods = neighbourhoods.withColumn(
        "is_new", array_repeat(lit(True), size("members"))
    )

    merge = partial(_merge_neighbour_lists, degree=degree)
    graph = None
    node_state = nodes.vectors.withColumn("floor", lit(None).cast("float"))
    while True:
        neighbourhood_shards = group_by_block(
            neighbourhoods, nodes.shard("key"), nodes.n_shards
        )
        node_shards = group_by_block(node_state, nodes.shard("node"), nodes.n_shards)
        candidates = neighbourhood_shards.cogroup(node_shards).applyInArrow(
            lambda left, right: _local_join(left, right, degree), _GRAPH_SCHEMA
        )
        if graph:
            existing = graph.drop("shard").withColumn(
                "is_new", array_repeat(lit(False), size("is_new"))
            )
            candidates = candidates.union(existing)
        merged = (
            candidates.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(merge, _GRAPH_SCHEMA)
        )
        previous = (graph, neighbourhoods)
        graph = materialize(merged.withColumn("shard", nodes.shard("node")))
        discard(*filter(None, previous))
        neighbourhoods = materialize(_circles(graph, degree))
        node_state = nodes.vectors.join(
            graph.select("node", get("scores", degree - 1).alias("floor")),
            "node",
            "left",
        )
        n_new = graph.agg(F.sum(size(array_remove("is_new", False)))).first()[0] or 0
        if n_new <= tolerance * nodes.count * degree:
            break
    discard(graph)
    adjacency = nodes.rows.join(
        neighbourhoods.withColumnRenamed("key", "node").hint("merge"), "node", "left"
    )
    links = array_union(coalesce("members", array()), nodes.drawn("node", SHORTCUTS))
    return materialize(adjacency.select("node", links.alias("links")))


def flatten_list_column(
    column: pa.ChunkedArray | pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(column)), np.asarray(pc.list_value_length(column))


def _circles(graph: DataFrame, degree: int) -> DataFrame:
    """Build each node's neighbourhood: the node as `key`, and its neighbours and reverse neighbours as `members`."""
    return group_by_block(graph, col("shard")).applyInArrow(
        lambda shard: _build_shard_neighbourhoods(shard, degree), _NEIGHBOURHOOD_SCHEMA
    )


def _build_shard_neighbourhoods(graph: pa.Table, degree: int) -> pa.Table:
    """Combine each node's neighbours with its `degree` nearest reverse neighbours. All edges into a hub are kept."""
    graph = graph.sort_by("node")
    ids = graph["node"].to_numpy()
    neighbour_ids, sizes = flatten_list_column(graph["neighbours"])
    sources = np.repeat(np.arange(len(ids)), sizes)
    targets = np.searchsorted(ids, neighbour_ids)
    scores = flatten_list_column(graph["scores"])[0]
    is_new = flatten_list_column(graph["is_new"])[0]
    reverse_sources, reverse_targets, _, reverse_is_new = _select_top_edges(
        [(targets, sources, scores, is_new)], degree
    )
    pairs = np.concatenate(
        [sources << 31 | targets, reverse_sources << 31 | reverse_targets]
    )
    packed = np.sort(pairs << 1 | np.concatenate([is_new, reverse_is_new]))
    packed = packed[np.diff(packed >> 1, append=-1) != 0]
    bounds = offsets(np.bincount(packed >> 32))
    members = to_list_array(bounds, ids[packed >> 1 & 0x7FFFFFFF])
    is_new = to_list_array(bounds, packed & 1 == 1)
    return pa.table([ids, members, is_new], ["key", "members", "is_new"])


def _local_join(neighbourhoods: pa.Table, nodes: pa.Table, degree: int) -> pa.Table:
    """Find candidate edges within each neighbourhood that score at least as high as the source's worst neighbour.

    Pairs in which neither member is new have already been compared, and are skipped.
    """
    nodes = nodes.sort_by("node")
    ids = nodes["node"].to_numpy()
    vectors = (
        flatten_list_column(nodes["vector"])[0].astype(np.float64).reshape(len(ids), -1)
    )
    thresholds = nodes["floor"].fill_null(-np.inf).to_numpy()

    member_ids, sizes = flatten_list_column(neighbourhoods["members"])
    is_member = np.arange(sizes.max()) < sizes[:, None]
    members = np.zeros(is_member.shape, np.int64)
    is_new = np.zeros(is_member.shape, bool)
    members[is_member], is_new[is_member] = (
        np.searchsorted(ids, member_ids),
        flatten_list_column(neighbourhoods["is_new"])[0],
    )

    candidates: list[_Edges] = []
    off_diagonal = ~np.eye(sizes.max(), dtype=bool)
    batch_size = max(1, _SCORE_BATCH_SIZE // off_diagonal.size)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(members), batch_size)
    ):
        group = members[batch]
        member_mask = is_member[batch]
        new_mask = is_new[batch]
        member_vectors = vectors[group]
        with np.errstate(over="ignore"):
            scores = (member_vectors @ member_vectors.transpose(0, 2, 1)).astype(
                np.float32
            )
        is_candidate = (scores >= thresholds[group][:, :, None]) & (
            new_mask[:, :, None] | new_mask[:, None, :]
        )
        is_candidate &= member_mask[:, :, None] & member_mask[:, None, :] & off_diagonal
        row, source, target = np.unravel_index(
            np.flatnonzero(is_candidate), is_candidate.shape
        )
        candidates.append(
            (
                group[row, source],
                group[row, target],
                scores[is_candidate],
                np.ones(len(row), bool),
            )
        )
        if sum(len(edges[0]) for edges in candidates[1:]) > _CANDIDATE_BATCH_SIZE:
            candidates = [_select_top_edges(candidates, degree)]
    return pa.Table.from_batches(
        [_edges_to_record_batch(_select_top_edges(candidates, degree), ids, ids)]
    )


def _merge_neighbour_lists(
    batches: Iterator[pa.RecordBatch], degree: int
) -> Iterator[pa.RecordBatch]:
    """Merge each node's neighbour lists into its top `degree` edges. A hub's lists are merged incrementally."""

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        neighbour_ids, sizes = flatten_list_column(batch["neighbours"])
        source_ids, sources = np.unique(batch["node"].to_numpy(), return_inverse=True)
        target_ids, targets = np.unique(neighbour_ids, return_inverse=True)
        edges = (
            np.repeat(sources, sizes),
            targets,
            flatten_list_column(batch["scores"])[0],
            flatten_list_column(batch["is_new"])[0],
        )
        return _edges_to_record_batch(
            _select_top_edges([edges], degree), source_ids, target_ids
        )

    return map(merge_batch, align_batches_by_key(batches, "node", merge_batch))


def _select_top_edges(edge_batches: list[_Edges], degree: int) -> _Edges:
    """Select each source's top `degree` distinct targets, breaking ties by the smaller target.

    A duplicate of an existing edge is not marked as new.
    """
    sources, targets, scores, is_new = map(np.concatenate, zip(*edge_batches))
    pairs = sources << 31 | targets
    order = np.argsort(pairs << 1 | is_new)
    order = order[np.diff(pairs[order], prepend=-1) != 0]
    # Float bit patterns sort in numeric order once the non-sign bits of negative values are flipped.
    bits = scores[order].view(np.int32).astype(np.int64)
    order = order[
        np.argsort(
            (sources[order] << 32) - np.where(bits < 0, bits ^ 0x7FFFFFFF, bits),
            kind="stable",
        )
    ]
    counts = np.bincount(sources[order])
    order = order[concat_ranges(offsets(counts)[:-1], np.minimum(counts, degree))]
    return sources[order], targets[order], scores[order], is_new[order]


def _edges_to_record_batch(
    edges: _Edges, source_ids: np.ndarray, target_ids: np.ndarray
) -> pa.RecordBatch:
    sources, targets, scores, is_new = edges
    starts = np.flatnonzero(np.diff(sources, prepend=-1))
    bounds = np.append(starts, len(sources))
    list_columns = (
        to_list_array(bounds, values)
        for values in (target_ids[targets], scores, is_new)
    )
    return pa.record_batch(
        [source_ids[sources[starts]], *list_columns],
        ["node", "neighbours", "scores", "is_new"],
    )

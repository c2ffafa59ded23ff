"""Approximate maximum inner product search, using greedy beam search on an NN-descent graph."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from sitelink.llm.neighbour_graph import (
    NodeTable,
    run_nn_descent,
    flatten_list_column,
    group_by_block,
)
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.rows import top_per_key
from sitelink.operators.scratch import discard, materialize
from sitelink.session import SHUFFLE_CLEANUP_SETTINGS, overridden

# Number of queries sampled to estimate recall. Each is scored against every node.
PROBES = 256

_NODE_BATCH_SIZE = 4096


class NeighbourIndex:
    """A nearest-neighbour graph index over a table's (`vec_id`, `embedding`) rows; other columns are ignored.

    A row is excluded if its id is null, or if its vector is null, zero, has a null or non-finite component, or differs
    from the most common dimension. Identical vectors share one node, so that duplicates can't fill a neighbourhood.
    The graph is split into shards of bounded size, and every query searches all of them.
    """

    def __init__(
        self, embeddings: DataFrame, degree: int = 32, tolerance: float = 0.05
    ) -> None:
        vectors = _filter_valid_vectors(embeddings, "vec_id")
        dimensions = vectors.agg(mode(size("vector"), True)).first()[0]
        vectors = vectors.filter(size("vector") == lit(dimensions))
        distinct = vectors.groupBy("vector").agg(
            F.min("vec_id").alias("least_id"), F.max("vec_id").alias("most_id")
        )
        self.nodes = NodeTable(
            add_row_numbers(distinct, ["least_id", "vector"], "node"), degree
        )
        self.copies = vectors.join(
            self.nodes.rows.filter("least_id < most_id"), "vector"
        ).select("node", "vec_id")
        self.degree = degree
        with overridden(embeddings.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            self.links = run_nn_descent(self.nodes, degree, tolerance)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 224,
        skip_own_id: bool = False,
        min_recall: float = 0.95,
    ) -> DataFrame:
        """Return the approximate top `k` rows per (`query_id`, `embedding`), as `query_id`, `rank`, `vec_id`, `score`.

        Each query runs a beam search on every shard, with `beam_width` split evenly across shards but at least `k + 1`
        per shard. The beam holds the best nodes seen so far, and their links are followed until no new node enters it.
        A search starts from the vectors with the largest norms, plus the node matching the query vector or, if there
        is none, random nodes. Scores are exact, in double precision, and ties are broken by the smaller id.

        Larger tables need wider beams, so the width is doubled until a sample of the queries reaches `min_recall`.
        A beam as wide as a shard holds all of its nodes, which makes the search exact.

        Queries are validated in the same way as indexed rows. Results are deduplicated by `query_id` and `vec_id`,
        keeping the best score. With `skip_own_id`, rows whose `vec_id` equals the `query_id` are excluded.
        """
        valid_queries = _filter_valid_vectors(queries, "query_id").filter(
            size("vector") == lit(self.nodes.dimensions)
        )
        valid_queries = valid_queries.select(
            "query_id", col("vector").cast("array<double>").alias("query")
        )
        node_lookup = self.nodes.rows.select(
            col("vector").cast("array<double>").alias("query"), col("node").alias("own")
        )
        unique_queries = (
            valid_queries.select("query").distinct().join(node_lookup, "query", "left")
        )
        unique_queries = materialize(
            unique_queries.withColumn("key", monotonically_increasing_id())
        )
        width = max(math.ceil(beam_width / self.nodes.n_shards), k + 1)
        with overridden(queries.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            nearest_nodes = self._walk_widely_enough(
                unique_queries, k, width, min_recall
            )

        duplicates = top_per_key(
            self.copies.distinct(), ["node"], ["vec_id"], k + 1, "place"
        ).filter("place > 1")
        ids = self.nodes.rows.selectExpr("node", "least_id as vec_id").union(
            duplicates.drop("place")
        )
        matches = nearest_nodes.join(ids, "node").join(
            valid_queries.join(unique_queries, "query").drop("query"), "key"
        )
        if skip_own_id:
            matches = matches.filter("vec_id != query_id")
        best_scores = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_per_key(
            best_scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _walk_widely_enough(
        self, queries: DataFrame, k: int, width: int, min_recall: float
    ) -> DataFrame:
        """Double the beam width until a sample of queries reaches `min_recall`, then run all queries at that width."""
        sample = (
            queries.orderBy(xxhash64("query")).limit(PROBES).collect()
            if width < self.nodes.shard_size
            else []
        )
        if sample:
            keys = [probe.key for probe in sample]
            thresholds = self._true_floors(
                keys, np.array([probe.query for probe in sample]), k + 1
            )
            while width < self.nodes.shard_size:
                sample_results = self._walk(
                    queries.filter(col("key").isin(keys)), width, k + 1
                )
                recall = _recall_lower_bound(sample_results, thresholds, k)
                discard(sample_results)
                if recall >= min_recall:
                    break
                width *= 2
        return self._walk(queries, width, k + 1)

    def _true_floors(
        self, keys: list[int], queries: np.ndarray, n: int
    ) -> dict[int, float]:
        """Compute the exact `n`-th best score per query key by brute force, minus a floating-point tolerance."""
        score_partition = partial(
            _compute_top_scores, keys=np.array(keys), queries=queries, n=n
        )
        scores = self.nodes.vectors.mapInArrow(
            score_partition, "key long, score double"
        )
        top_scores = top_per_key(scores, ["key"], [desc("score")], n, "place")
        return dict(
            top_scores.groupBy("key")
            .agg(F.min("score") - 1e-12 * F.max(F.abs("score")))
            .collect()
        )

    def _walk(self, queries: DataFrame, width: int, n: int) -> DataFrame:
        """Return the top `n` nodes found by beam search for each query, including ties, as `key`, `node`, `score`.

        Queries are split into batches of bounded size. Each (batch, shard) pair is searched to completion in one task.
        """
        nodes, degree = self.nodes, self.degree
        n_batches = max(1, math.ceil(2 * queries.count() / nodes.capacity))
        n_blocks = n_batches * nodes.n_shards
        first_block = pmod(F.hash("key"), lit(n_batches)) * nodes.n_shards
        query_block = explode(sequence(first_block, first_block + nodes.n_shards - 1))
        node_block = explode(
            sequence(nodes.shard("node"), lit(n_blocks - 1), lit(nodes.n_shards))
        )
        query_batches = group_by_block(queries, query_block, n_blocks)
        shards = group_by_block(
            self.links.hint("merge").join(nodes.vectors, "node"), node_block, n_blocks
        )
        results = query_batches.cogroup(shards).applyInArrow(
            lambda batch, shard: _search_shard(batch, shard, width, n, degree),
            "key long, node long, score double",
        )
        rank = F.rank().over(Window.partitionBy("key").orderBy(desc("score")))
        return materialize(
            results.withColumn("place", rank).filter(col("place") <= n).drop("place")
        )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < lit(float("inf")))
    valid = df.filter(
        col(id_column).isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.select(col(id_column).cast("long"), col("embedding").alias("vector"))


def _compute_top_scores(
    batches: Iterator[pa.RecordBatch], keys: np.ndarray, queries: np.ndarray, n: int
) -> Iterator[pa.RecordBatch]:
    """Compute each query's top `n` scores across all nodes in `batches`."""
    top_scores = np.empty((len(keys), 0))
    for nodes in batches:
        vectors = flatten_list_column(nodes["vector"])[0].reshape(-1, queries.shape[1])
        for start in range(0, len(vectors), _NODE_BATCH_SIZE):
            top_scores = np.hstack(
                [
                    top_scores,
                    queries
                    @ vectors[start : start + _NODE_BATCH_SIZE].astype(np.float64).T,
                ]
            )
            if top_scores.shape[1] > n:
                top_scores = np.partition(top_scores, -n, axis=1)[:, -n:]
    yield pa.record_batch(
        [np.repeat(keys, top_scores.shape[1]), top_scores.ravel()], ["key", "score"]
    )


def _recall_lower_bound(
    results: DataFrame, thresholds: dict[int, float], k: int
) -> float:
    """Return the sample's mean recall minus two standard errors. Uses the top k + 1 nodes, as one may be the query."""
    top_results = top_per_key(results, ["key"], [desc("score")], k + 1, "place")
    query_scores = top_results.groupBy("key").agg(collect_list("score")).collect()
    n_missed = np.array(
        [
            k + 1 - sum(score >= thresholds[key] for score in scores)
            for key, scores in query_scores
        ]
    )
    return 1 - (
        n_missed.mean() + 2 * n_missed.std() / np.sqrt(len(query_scores))
    ) / max(k, 1)


def _search_shard(
    query_batch: pa.Table, shard: pa.Table, width: int, n: int, n_entry_points: int
) -> pa.Table:
    """Search one shard and return the top `n` nodes of each query's final beam, including ties."""
    shard = shard.sort_by("node")
    ids = shard["node"].to_numpy()
    vectors = flatten_list_column(shard["vector"])[0].reshape(len(ids), -1)
    neighbour_ids, sizes = flatten_list_column(shard["links"])
    # Pad short adjacency lists with the node itself, which is already visited by the time it is expanded.
    links = np.repeat(np.arange(len(ids))[:, None], sizes.max(), axis=1)
    links[np.arange(sizes.max()) < sizes[:, None]] = np.searchsorted(ids, neighbour_ids)
    top_norm_nodes = np.argsort(
        -np.linalg.norm(vectors.astype(np.float64), axis=1), kind="stable"
    )[:n_entry_points]
    random_nodes = np.random.default_rng(0).permutation(len(ids))[:width]

    queries = flatten_list_column(query_batch["query"])[0].reshape(-1, vectors.shape[1])
    match_indices = pc.index_in(query_batch["own"], pa.array(ids)).to_pylist()
    results = [(ids[:0], ids[:0], np.empty(0))]
    for key, query, match_index in zip(
        query_batch["key"].to_numpy(), queries, match_indices
    ):
        entry_points = np.append(
            top_norm_nodes,
            random_nodes if match_index is None or width >= len(ids) else match_index,
        )
        beam, scores = _beam_search(query, entry_points, vectors, links, width)
        in_top_n = ~(scores < scores[:n][-1])
        results.append(
            (np.full(in_top_n.sum(), key), ids[beam[in_top_n]], scores[in_top_n])
        )
    return pa.table(list(map(np.concatenate, zip(*results))), ["key", "node", "score"])


def _beam_search(
    query: np.ndarray,
    frontier: np.ndarray,
    vectors: np.ndarray,
    links: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search from `frontier` and return the final beam's nodes and scores, best first. No node is scored twice."""
    is_unvisited = np.ones(len(vectors), bool)
    is_discovered = np.zeros(len(vectors), bool)
    beam, scores = frontier[:0], np.empty(0)
    while len(frontier):
        is_discovered[frontier] = True
        new_nodes = np.flatnonzero(is_discovered & is_unvisited)
        is_unvisited[new_nodes] = False
        new_scores = np.einsum(
            "nd,d->n",
            vectors.take(new_nodes, axis=0).astype(np.float64, copy=False),
            query,
        )
        if len(beam) == width:
            is_candidate = new_scores >= scores[-1]
            new_nodes = new_nodes[is_candidate]
            new_scores = new_scores[is_candidate]
        candidates = np.concatenate([beam, new_nodes])
        scores = np.concatenate([scores, new_scores])
        top_indices = np.lexsort((candidates, -scores))[:width]
        frontier = links.take(
            candidates[top_indices[top_indices >= len(beam)]], axis=0
        ).ravel()
        beam = candidates[top_indices]
        scores = scores[top_indices]
    return beam, scores

from collections import defaultdict

import numpy as np
import pytest

from sitelink.llm import neighbour_graph, queries
from sitelink.llm.neighbours import NeighbourIndex
from tests.helpers import assert_same_rows, make_df, read_table
from tests.llm.corpora import with_conflicting_columns, write_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(result, vectors, query_vectors, k, exclude_self):
    """Validate the result's ranking and scores, and return recall@k against the exact nearest neighbours."""
    rows_by_query = defaultdict(list)
    for row in result.orderBy("rank").collect():
        rows_by_query[row.query_id].append(row)
    hits = 0
    for query_id, query in query_vectors.items():
        scores = (vectors.astype(float) * query).sum(axis=1)
        ranked_ids = [
            i
            for i in np.argsort(-scores, kind="stable")
            if not exclude_self or i != query_id
        ]
        rows = rows_by_query[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], abs=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(ranked_ids[:k]))
    return hits / (k * len(query_vectors))


def test_recall_with_one_third_duplicate_vectors(spark, datasets, tmp_path):
    base_vectors = np.array(
        [row["embedding"] for row in read_table(datasets / "sf0.1", "embeddings")],
        np.float32,
    )
    vectors = np.vstack([base_vectors, np.tile(base_vectors[7], (1000, 1))])
    data_dir = write_table(
        tmp_path, "embeddings", EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())
    )
    result = queries.nearest_neighbours(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        check_and_compute_recall(
            result,
            vectors,
            {i: vectors[i] for i in range(0, len(vectors), 20)},
            20,
            True,
        )
        > 0.98
    )


def test_recall_for_unseen_queries_on_clusters_with_varying_norms(spark, at_scale):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3100)] + 0.3 * rng.normal(
        size=(3100, 16)
    )
    vectors, query_vectors = np.split(
        (points * rng.uniform(0.5, 2, (3100, 1))).astype(np.float32), [3000]
    )
    index = NeighbourIndex(
        with_conflicting_columns(
            make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
        ),
        degree=16,
    )
    result = index.search(
        make_df(
            spark,
            "query_id long, embedding array<float>",
            enumerate(query_vectors.tolist()),
        ),
        10,
        64,
    )
    assert (
        check_and_compute_recall(
            result, vectors, dict(enumerate(query_vectors)), 10, False
        )
        > 0.9
    )


def test_increases_insufficient_beam_width_for_all_queries(spark):
    points = np.random.default_rng(5).normal(size=(3400, 48))
    vectors, query_vectors = np.split(
        (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32),
        [3000],
    )
    index = NeighbourIndex(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), degree=16
    )
    result = index.search(
        make_df(
            spark,
            "query_id long, embedding array<float>",
            enumerate(query_vectors.tolist()),
        ),
        10,
        20,
    )
    assert (
        check_and_compute_recall(
            result, vectors, dict(enumerate(query_vectors)), 10, False
        )
        > 0.94
    )


def test_nn_descent_iterates_until_convergence(spark, monkeypatch):
    update_rates = []
    original_fn = neighbour_graph._circles

    def record_update_rate(graph, degree):
        update_rates.append(
            np.concatenate([row.is_new for row in graph.collect()]).mean()
        )
        return original_fn(graph, degree)

    monkeypatch.setattr(neighbour_graph, "_circles", record_update_rate)
    angles = np.linspace(0, 2 * np.pi, 4000, endpoint=False)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    NeighbourIndex(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(unit_vectors.tolist())), degree=5
    )
    assert update_rates[-1] <= 0.05 < update_rates[-2]


def test_large_index_is_sharded_without_cross_shard_edges(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK_COMPONENTS", 300 * 16)
    vectors, query_vectors = np.split(
        np.random.default_rng(7).normal(size=(1400, 16)).astype(np.float32), [1199]
    )
    index = NeighbourIndex(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), degree=16
    )
    adjacency = dict(index.links.collect())
    assert len(adjacency) == len(vectors)
    assert all(
        neighbour in adjacency and neighbour % 4 == node % 4
        for node in adjacency
        for neighbour in adjacency[node]
    )
    result = index.search(
        make_df(
            spark,
            "query_id long, embedding array<float>",
            enumerate(query_vectors.tolist()),
        ),
        10,
        20,
    )
    assert (
        check_and_compute_recall(
            result, vectors, dict(enumerate(query_vectors)), 10, False
        )
        > 0.95
    )


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *zip(range(20, 200, 20), invalid_vectors)]
    result = queries.nearest_neighbours(
        spark, write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, rows)
    )
    assert_same_rows(
        result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, 1.0), (0, 4, 1, -1.0)]
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(0, [2.0]), (1, [2.0])], [(0, 1, 1, 4.0)])]
)
def test_handles_empty_table_and_single_node_graph(spark, tmp_path, rows, expected):
    assert_same_rows(
        queries.nearest_neighbours(
            spark, write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, rows)
        ),
        expected,
    )

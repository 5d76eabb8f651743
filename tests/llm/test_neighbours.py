import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from broadsheet.llm import neighbours
from broadsheet.llm.kmeans_tree import KMeansTree
from broadsheet.llm.queries import embedding_neighbours
from tests.support import (
    assert_rows_equal,
    collect_sorted,
    require_sample_data_dir,
    table,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def exact(vectors: dict, query_ids, k: int = 5) -> list[tuple]:
    unit_vectors = {
        key: np.array(vector) / np.linalg.norm(vector)
        for key, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-float(unit_vectors[query_id] @ vector), key)
            for key, vector in unit_vectors.items()
            if key != query_id
        )
        rows += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    "spread, most_leaves", [(0.25, 0.2), (100.0, 0.8)], ids=["clustered", "uniform"]
)
def test_reaches_target_recall_with_partial_tree_traversal(
    spark, monkeypatch, spread, most_leaves
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(50, 12)), 60, axis=0) + rng.normal(
        scale=spread, size=(3000, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    queries = embeddings.filter("vec_id % 10 = 0")
    index = neighbours.build_index(embeddings, 8, 10, 12 * 1500)
    assert index.vectors.count() == 3000

    calibration = neighbours.calibrate(index, queries, 5, recall=0.9, trial_queries=100)
    actual = set(
        collect_sorted(
            neighbours.search(index, queries, 5, calibration.leaves),
            "query_id",
            "vec_id",
        )
    )
    ground_truth = {(row[0], row[2]) for row in exact(vectors, range(0, 3000, 10))}
    assert (
        len(actual) == len(ground_truth)
        and len(actual & ground_truth) / len(ground_truth) >= 0.9
    )
    assert calibration.recall >= 0.9 and calibration.leaves < most_leaves * len(
        index.tree.leaves()
    )


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 16)
    points = np.random.default_rng(2).normal(size=(150, 3)).tolist()
    vectors = {
        key: points[0] if key % 3 == 0 else point for key, point in enumerate(points)
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        (1, vectors[1]),
        (None, points[0]),
        *enumerate(invalid_vectors, 200),
    ]
    embeddings = table(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS leaf", "2 AS score", "3 AS rank"
    )
    result = neighbours.nearest_neighbours(embeddings, embeddings, recall=1.0)
    assert_rows_equal(
        result.drop("leaves_visited"),
        [(*row, 1.0) for row in exact(vectors, vectors)],
        1e-12,
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = {key: [1.0 - key, 0.5] for key in range(size)}
    embeddings = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    result = neighbours.nearest_neighbours(embeddings, embeddings)
    assert_rows_equal(
        result.drop("leaves_visited", "measured_recall"), exact(vectors, vectors)
    )


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once():
    points = np.random.default_rng(3).normal(size=(400, 6))
    tree = KMeansTree.fit(
        points / np.linalg.norm(points, axis=1, keepdims=True),
        branching=3,
        leaf_size=8,
        seed=0,
    )
    for point, assigned_leaf in zip(points[:20], tree.assign(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == sorted(
            tree.leaves()
        )


def test_neighbours_report_has_90_percent_recall_and_exact_scores(spark):
    data_dir = require_sample_data_dir("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    }
    ranked = exact(vectors, [key for key in vectors if key % 50 == 0], len(vectors))
    ground_truth = {
        (query_id, key): (rank, score) for query_id, rank, key, score in ranked
    }
    actual = collect_sorted(
        embedding_neighbours(spark, data_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == sum(rank <= 5 for rank, _ in ground_truth.values())
    assert [row[2] for row in actual] == pytest.approx(
        [ground_truth[row[:2]][1] for row in actual], abs=1e-14
    )
    assert np.mean([ground_truth[row[:2]][0] <= 5 for row in actual]) >= 0.9

"""Tests for nearest neighbour search with projection trees, using brute force as the reference."""

from math import dist, inf, nan

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, table
from trendloom.llm import queries
from trendloom.llm.neighbours import CellPartitioner, find_nearest_neighbours
from trendloom.llm.projection_trees import Forest, ForestSettings

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_and_exact_distances_on_sample_data(spark, data_root):
    vectors = dict(
        read_sample_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for _, vec_id in sorted(
            (dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )[:10]
    }
    assert [rank for _, rank, _, _ in actual] == list(range(1, 11)) * (
        len(ground_truth) // 10
    )
    assert all(
        score == pytest.approx(dist(vectors[query_id], vectors[vec_id]), rel=1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(ground_truth)


def test_low_rank_data_reaches_high_recall_with_few_candidates():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8_050, 4)) @ rng.normal(size=(4, 32))
    points, query_points = points[:8_000], points[8_000:]
    forest = Forest(points, ForestSettings())
    num_leaves = forest.leaves_needed(10, 0.96, 64)
    hits = 0
    for query in query_points:
        candidates = [point for _, point in forest.nearest(query, num_leaves)]
        assert len(candidates) < len(points) / 10
        hits += len(
            {*candidates[:10]}
            & {*np.argsort(np.linalg.norm(points - query, axis=1))[:10]}
        )
    assert hits >= 0.9 * 10 * len(query_points)


def measure_recall_and_probe_rate(spark, points, settings):
    """Return recall@10 and the mean fraction of cells probed, using every 50th point as a query."""
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(points), 50)
        for vec_id in np.argsort(np.linalg.norm(points - points[query_id], axis=1))[
            1:11
        ].tolist()
    }
    actual = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, queries_df, 10, settings),
        "query_id",
        "vec_id",
    )
    partitioner = CellPartitioner(vectors_df, 10, settings)
    probe_counts = [
        len(route)
        for route, in queries_df.select(partitioner.route("embedding")).collect()
    ]
    assert len(actual) == len(ground_truth)
    return (
        len(ground_truth.intersection(actual)) / len(ground_truth),
        np.mean(probe_counts) / partitioner.count,
    )


def test_probes_few_cells_for_low_rank_data(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(12_000, 3)) @ rng.normal(size=(3, 16))
    recall, probe_rate = measure_recall_and_probe_rate(
        spark, points, ForestSettings(min_cells=64, sample_values=16 * 3_000)
    )
    assert recall >= 0.93 and probe_rate < 0.15


def test_probes_enough_cells_to_maintain_recall_for_isotropic_data(spark):
    points = np.random.default_rng(3).normal(size=(4_000, 48))
    recall, probe_rate = measure_recall_and_probe_rate(
        spark, points, ForestSettings(min_cells=16, sample_values=48 * 500)
    )
    assert recall >= 0.93 and probe_rate > 0.5


def test_searches_vectors_with_dimensionality_missing_from_sample(spark):
    points_2d = np.random.default_rng(4).normal(size=(1_000, 2)).tolist()
    vectors_df = table(
        spark, VECTORS_SCHEMA, [*enumerate(points_2d), (-1, [1.0]), (-2, [3.0])]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = -1"),
        settings=ForestSettings(sample_values=20),
    )
    assert collect_sorted_rows(neighbours_df) == [(-1, 1, -2, 2.0)]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    random_points = np.random.default_rng(1).normal(size=(2_000, 4)).tolist()
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [
            *((vec_id, [1.0, 2.0, 3.0, 4.0]) for vec_id in range(1_000)),
            *enumerate(random_points, 1_000),
        ],
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 1"),
        k=3,
        settings=ForestSettings(shard_values=1_500),
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (3, [4.0, -4.0]),
        (3, [9.0, 9.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
        ),
        "shard",
        "phase",
        "rank",
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 2"))
    ) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 8.0),
    ]
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(table(spark, VECTORS_SCHEMA, []), vectors_df)
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(vectors_df, table(spark, VECTORS_SCHEMA, []))
        )
        == []
    )

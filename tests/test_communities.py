"""Tests for Louvain community detection: shuffle cost of iterations and invariance to block partitioning."""

import numpy as np

from tests.support import collect_sorted_rows, measure_shuffle_bytes
from trendloom.functions.hashing import xxhash64
from trendloom.operators import communities
from trendloom.workspace import materialize


def make_two_community_sets(spark, num_sets: int):
    item_expr = "explode(array_distinct(transform(sequence(1, 5), n -> id % 2 * 100 + pmod(hash(id, n), 5)))) AS item"
    return materialize(
        spark.range(num_sets).selectExpr("xxhash64(id) AS set_id", item_expr)
    )


def test_block_partitioning_and_tiling_of_large_sets_do_not_change_communities(
    spark, monkeypatch
):
    members = make_two_community_sets(spark, 12)
    expected = collect_sorted_rows(communities.louvain(members))
    monkeypatch.setattr(communities, "block_count", lambda *_: 5)
    monkeypatch.setattr(communities, "TILE_ROWS", 2)
    monkeypatch.setattr(communities, "_PENDING_TIES", 1)
    assert collect_sorted_rows(communities.louvain(members)) == expected
    assert len(expected) == 10 and len({community for _, community in expected}) == 2


def test_iterations_do_not_shuffle_input_sets(spark):
    members = make_two_community_sets(spark, 20_000)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: communities.louvain(members))
        < 60 * members.count()
    )


def test_empty_input_produces_no_communities(spark):
    assert (
        collect_sorted_rows(communities.louvain(make_two_community_sets(spark, 0)))
        == []
    )


def test_numpy_xxhash64_matches_spark(spark):
    keys = spark.range(50).selectExpr("xxhash64(id) AS key")
    keys, seed_last, seed_first = np.array(
        collect_sorted_rows(
            keys.selectExpr("key", "xxhash64(key, 7)", "xxhash64(7, key)")
        )
    ).T
    assert (xxhash64(keys, 7) == seed_last).all() and (
        xxhash64(7, keys) == seed_first
    ).all()

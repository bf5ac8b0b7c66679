"""Tests comparing the distributed operators with brute-force results on inputs with hot keys, ties and nulls."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, table
from trendloom.operators import joins
from trendloom.operators.components import connected_components
from trendloom.operators.cooccurrence import count_co_occurrences
from trendloom.operators.ranking import (
    descending_order,
    row_numbers,
    row_numbers_where,
    top_n,
)
from trendloom.operators.similarity import find_similar_sets
from trendloom.session import preferred_settings


def make_sample_sets() -> dict[int, set[int]]:
    rng = random.Random(1)
    sets = {
        set_id: set(rng.sample(range(12), rng.randint(1, 11))) for set_id in range(30)
    }
    return sets | dict.fromkeys(range(30, 45), {1, 2, 3})


def make_members_df(spark, sets):
    return table(
        spark,
        "set_id int, item int",
        [(set_id, item) for set_id in sets for item in sets[set_id]],
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_ranks_are_independent_of_partitioning(spark, partitions):
    rows = [(["hot", "hot", None, f"g{n % 7}"][n % 4], n % 5, n) for n in range(600)]
    group_counts, expected = Counter(), {}
    for group, _, n in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_counts[group] += 1
        expected[n] = group_counts[group]
    df = table(spark, "g string, score int, n int", rows).repartition(partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            dict(
                collect_sorted_rows(
                    row_numbers(df, ["g"], descending_order("score", "n")), "n", "rank"
                )
            )
            == expected
        )
        matched_df = row_numbers_where(
            df, ["g"], descending_order("score", "n"), F.col("n") % 37 == 0
        )
        assert dict(collect_sorted_rows(matched_df, "n", "rank")) == {
            n: rank for n, rank in expected.items() if n % 37 == 0
        }
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_where_assigns_distinct_ranks_to_duplicates(spark):
    df = table(
        spark,
        "score int, name string",
        [(3, None), (2, "hit"), (2, "hit"), (2, "a"), (1, "hit")],
    )
    matched_df = row_numbers_where(
        df, [], descending_order("score", "name"), F.col("name") == "hit"
    )
    assert collect_sorted_rows(matched_df) == [
        (1, "hit", 5),
        (2, "hit", 3),
        (2, "hit", 4),
    ]


def test_top_n_rejects_zero_limit(spark):
    with pytest.raises(ValueError):
        top_n(spark.range(3), [], descending_order("id"), 0)


def test_join_side_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    join_side = joins.checkpoint_with_size(
        table(spark, "text string", [("x" * 100,), (None,)])
    )
    assert (join_side.count, join_side.strategy) == (2, "broadcast")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert join_side.strategy == "merge"


def test_checkpoint_with_size_counts_multi_partition_and_empty_inputs(spark):
    assert joins.checkpoint_with_size(spark.range(1_000).repartition(5)).count == 1_000
    assert (
        joins.checkpoint_with_size(spark.range(10).filter("id < 0").distinct()).count
        == 0
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain_edges = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    star_edges = spark.range(2, 20_001).selectExpr("-1L AS a", "-id AS b")
    components = (
        connected_components(chain_edges.union(star_edges))
        .groupBy("component", "size")
        .count()
    )
    assert collect_sorted_rows(components) == [
        (-20_000, 20_000, 20_000),
        (0, 50_001, 50_001),
    ]


def test_co_occurrences_do_not_truncate_oversized_sets(spark):
    sets = make_sample_sets()
    support = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    expected = sorted((*pair, count) for pair, count in support.items() if count >= 6)
    assert (
        collect_sorted_rows(
            count_co_occurrences(make_members_df(spark, sets), 6, tile_rows=4)
        )
        == expected
    )


def test_find_similar_sets_returns_all_pairs_including_unpacked_sets(spark):
    sets = make_sample_sets()
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    ]
    assert (
        collect_sorted_rows(
            find_similar_sets(make_members_df(spark, sets), 0.7, max_packed=8),
            "a",
            "b",
            "shared",
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, nothing_is_small, how):
    df = spark.range(300).selectExpr(
        "id", "IF(id % 3 = 0, 1, IF(id % 4 = 0, NULL, id % 23)) AS key"
    )
    lookup_df = spark.range(1, 30).selectExpr(
        "nullif(id % 15, 0) AS key", "-id AS value"
    )
    assert collect_sorted_rows(
        joins.lookup_join(df, lookup_df, "key", "id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_lookup_join_handles_empty_input_and_rejects_full_outer_join(
    spark, nothing_is_small
):
    empty_df = table(spark, "key bigint, n int", [])
    lookup_df = spark.range(5).toDF("key")
    assert collect_sorted_rows(joins.lookup_join(empty_df, lookup_df, "key", "n")) == []
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(empty_df, lookup_df, "key", "n", "full")


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, nothing_is_small, hot
):
    skewed_df = spark.range(60_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot}, id % 5000) AS key"
    )
    lookup_df = spark.range(-1, 5_000).selectExpr("id AS key", "-id AS value")
    aqe_overrides = {
        f"spark.sql.adaptive.{feature}.enabled": "false"
        for feature in ("coalescePartitions", "skewJoin")
    }
    with preferred_settings(spark, aqe_overrides):
        joined_df = joins.lookup_join(skewed_df, lookup_df, "key", "id")
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 4


def test_long_tail_join_shuffles_only_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    skewed_df = spark.range(0, 300, 1, 1).selectExpr(
        "id", "IF(id % 2 = 0, 1, nullif(id % 23, 0)) AS key"
    )
    lookup_df = spark.range(30).selectExpr(
        "id % 15 AS key", "IF(id % 15 = 1, 150, 6) AS uses", "-id AS value"
    )
    joined_df = joins.long_tail_join(
        skewed_df, joins.checkpoint_with_size(lookup_df), "key", "id", "uses"
    )
    rows_with_partition = collect_sorted_rows(
        joined_df.withColumn("task", F.spark_partition_id())
    )
    assert [row[:-1] for row in rows_with_partition] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )
    assert {
        partition_id for key, *_, partition_id in rows_with_partition if key == 1
    } == {0}

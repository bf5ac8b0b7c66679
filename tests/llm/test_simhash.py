"""Tests for SimHash grouping, using brute force as the reference."""

import random
import re
from itertools import combinations_with_replacement

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, table
from trendloom.llm import queries
from trendloom.llm.simhash import (
    choose_refinement,
    build_covering_grids,
    drop_near_duplicates,
    find_spanning_edges,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("refinement", range(5))
@pytest.mark.parametrize("distance", range(5))
def test_at_least_one_grid_contains_at_most_one_axis_step(distance, refinement):
    grids = build_covering_grids(distance, refinement)
    for step_axes in combinations_with_replacement(range(32), distance):
        assert any(sum(axis in grid for axis in step_axes) <= 1 for grid in grids)


def test_grid_refinement_increases_with_point_count():
    assert [
        choose_refinement(num_points, 3) for num_points in (0, 10**8, 10**10, 10**12)
    ] == [0, 0, 1, 2]


@pytest.mark.parametrize(
    "distance, refinement", [(0, None), (2, None), (3, None), (6, None), (3, 1), (3, 2)]
)
def test_connected_components_match_brute_force(spark, distance, refinement):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(value)
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(max(1, distance - 1), distance + 1)
                )
            )
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    edges = collect_sorted_rows(
        find_spanning_edges(
            table(spark, "fingerprint bigint", zip(fingerprints)),
            distance,
            refinement=refinement,
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_splitting_skewed_cell_preserves_components_with_fewer_edges(spark):
    # Each segment has one bit set, so all fingerprints map to the same cells and form many near-duplicate pairs.
    fingerprints = [
        sum((1 + (n >> axis & 1)) << 2 * axis for axis in range(10))
        for n in range(0, 1024)
        if n % 7
    ]
    edges = collect_sorted_rows(
        find_spanning_edges(
            table(spark, "fingerprint bigint", zip(fingerprints)), 4, block_points=20
        )
    )
    matching_pairs = find_pairs_within_distance(fingerprints, 4)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, matching_pairs
    )
    assert len(edges) < len(matching_pairs) / 2


def test_groups_match_reference_for_sample_and_edge_case_documents(
    spark, data_root, tmp_path
):
    rows = read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "ONE two",
        "É\xa0é \x1c",
        generate_text(1, 30_000),
        generate_text(1, 30_000) + " more",
    ]
    rows += [
        *enumerate(edge_cases, start=1_000),
        (1_003, "One"),
        *((2_000 + i, generate_text(2, 50)) for i in range(100)),
    ]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id, other_fingerprint in doc_fingerprints
                if other_fingerprint in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert collect_sorted_rows(
        queries.simhash_groups(spark, write_corpus(tmp_path, documents=rows))
    ) == sorted(expected)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(3, 2_000)
    other_text = generate_text(4, 80)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (8, other_text),
        (None, other_text),
        (7, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, rows),
            "fingerprint",
            "component_id",
            "leads",
            "ids",
        )
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *["extra"] * 4)
        for row in [(None, other_text), (3, text + " end"), (7, None), (8, other_text)]
    ]


def test_empty_input_returns_no_documents(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []

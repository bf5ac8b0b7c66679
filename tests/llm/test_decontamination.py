"""Tests for benchmark matching against a dynamic programming edit distance. Items and their edits are synthetic."""

import random

import pytest

from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table
from trendloom.llm import queries
from trendloom.llm.decontamination import ItemMatcher, drop_contaminated, find_leaks
from trendloom.llm.edit_distance import find_best_match

ITEMS_SCHEMA = "item_id bigint, text string"
ITEM_TEXT = "Which Straße leads from the old harbour to the market, and how long is it?"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        previous, column = column, [0]
        for row, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_char != text_char),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_bit_parallel_distance_and_span_match_reference():
    rng = random.Random(0)
    for _ in range(100):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(min_length, 90)))
            for min_length in (1, 0)
        )
        distance, start, end = find_best_match(pattern, text)
        assert (
            distance
            == reference_edit_distance(pattern, text)
            == reference_edit_distance(pattern, text[start:end])
        )


@pytest.mark.parametrize("error_rate", [0.0, 0.012, 0.1, 0.25])
def test_filters_keep_all_matches_within_max_edit_distance(error_rate):
    rng, alphabet = random.Random(1), "abcdá"
    items = [
        (item_id, "".join(rng.choices(alphabet, k=size)))
        for item_id, size in enumerate([1, 9, 10, 31, 64, 65, 170])
    ]

    def make_contaminated_text(item):
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 0, 25]))) for _ in range(2)
        )
        return (
            prefix
            + apply_random_edits(
                rng, item, rng.randint(0, int(2 * error_rate * len(item)) + 1), alphabet
            )
            + suffix
        )

    texts = [make_contaminated_text(item) for _, item in items for _ in range(7)]
    for text, leaks in zip(texts, ItemMatcher(items, error_rate).leaks(texts)):
        distances = {
            item_id: reference_edit_distance(item, text) for item_id, item in items
        }
        expected = {
            item_id: distances[item_id]
            for item_id, item in items
            if distances[item_id] <= int(error_rate * len(item))
        }
        assert {item_id: distance for item_id, distance, *_ in leaks} == expected


def test_leak_offsets_refer_to_original_text_regardless_of_case_and_formatting(spark):
    filler = generate_text(0, 400_000)
    reformatted_item = ITEM_TEXT.upper().replace(" ", " |\n")
    rows = [
        (1, f"Maß 😀 {reformatted_item} end"),
        (2, f"{filler} {ITEM_TEXT.replace('old', 'odd')}"),
        (3, f"{ITEM_TEXT} {ITEM_TEXT}"),
        (3, f"{ITEM_TEXT} {ITEM_TEXT}"),
        (None, ITEM_TEXT),
        (4, ITEM_TEXT[:40]),
        (5, ITEM_TEXT[40:]),
        (6, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "leaks", "item_id", "start"
    )
    benchmark_df = with_conflicting_columns(
        table(
            spark,
            ITEMS_SCHEMA,
            [(9, ITEM_TEXT), (9, ITEM_TEXT), (10, None), (11, ""), (12, " ?! ")],
        ),
        "doc_id",
    )
    assert collect_sorted_rows(find_leaks(docs, benchmark_df)) == [
        (None, 9, 0, 73, 0, 73),
        (1, 9, 0, 73, 6, 5 + len(reformatted_item)),
        (2, 9, 1, 73, len(filler) + 1, len(filler) + 74),
        (3, 9, 0, 73, 0, 73),
        (3, 9, 0, 73, 0, 73),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark_df)) == [
        (*row, *["extra"] * 3) for row in rows[5:]
    ]


def test_returns_first_best_match_in_repetitive_text():
    item, corrupted_item = "0 " * 40, "0 " * 30 + "1 "
    texts = [corrupted_item * 1_000 + "0 " * 500_000, corrupted_item * 3]
    exact_matches, fuzzy_matches = ItemMatcher([(1, item)]).leaks(texts)
    assert exact_matches == [
        (1, 0, 79, len(corrupted_item) * 1_000, len(corrupted_item) * 1_000 + 79)
    ]
    assert fuzzy_matches == [(1, 1, 79, 0, 79)]


def test_finds_all_leaks_when_benchmark_is_split_into_blocks(spark):
    items = [(item_id or None, generate_text(item_id, 20)) for item_id in range(6)]
    docs = make_documents_df(
        spark,
        [
            (0, generate_text(99, 50)),
            *((doc_id, f"see {text}") for doc_id, (_, text) in enumerate(items, 1)),
        ],
    )
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    assert collect_sorted_rows(
        find_leaks(docs, benchmark_df, block_chars=350), "doc_id", "item_id"
    ) == [(n + 1, n or None) for n in range(6)]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df, block_chars=350), "doc_id"
    ) == [(0,)]


def test_handles_empty_tables(spark):
    assert (
        collect_sorted_rows(
            find_leaks(
                make_documents_df(spark, []),
                table(spark, ITEMS_SCHEMA, [(1, ITEM_TEXT)]),
            )
        )
        == []
    )
    assert collect_sorted_rows(
        drop_contaminated(
            make_documents_df(spark, [(1, ITEM_TEXT)]), table(spark, ITEMS_SCHEMA, [])
        )
    ) == [(1, ITEM_TEXT)]


def test_finds_all_verbatim_items_in_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")
    items = read_sample_rows(data_dir, "benchmark", "item_id", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item.casefold() in text.casefold()
    }
    assert expected and expected == set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, str(data_dir)), "doc_id", "item_id"
        )
    )

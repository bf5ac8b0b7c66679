"""Tests for URL rules, verified against brute-force and SQL references. All URLs and labels are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import (
    run_duckdb,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, collect_sorted_rows, table
from trendloom.llm import queries
from trendloom.llm.sql import SITE_RULE_MATCHES_SQL
from trendloom.llm.url_filter import RULE_SCHEMA, classify_urls, mine_url_rules

EXAMPLES_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id bigint, url string"


def reference_rules(examples, min_support, min_confidence):
    url_counts, blocked_counts = Counter(), Counter()
    for url, blocked in set(examples):
        components = zip(("host", "path"), url.removeprefix("http://").split("/", 1))
        tokens = sorted(
            {
                f"{component}:{word}"
                for component, text in components
                for word in re.findall(r"\w+", text)
            }
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        url_counts.update(itemsets)
        blocked_counts.update(itemsets if blocked else [])
    valid_rules = {
        rule
        for rule, count in blocked_counts.items()
        if count >= min_support and count / url_counts[rule] >= min_confidence
    }
    minimal_rules = [
        rule
        for rule in valid_rules
        if not any(
            subset in valid_rules
            for size in range(len(rule))
            for subset in combinations(rule, size)
        )
    ]
    return sorted(
        (" ".join(rule), blocked_counts[rule], blocked_counts[rule] / url_counts[rule])
        for rule in minimal_rules
    )


def generate_labelled_urls(count):
    """Yield (url, blocked) with 3% label noise. Host `scam` is blocked; `free` and `spins` are blocked only together."""
    rng = random.Random(0)
    for i in range(count):
        host = rng.choice(["free", "news", "shop", "wiki", "scam"])
        word = rng.choice(["spins", "books", "maps"])
        is_blocked = host == "scam" or (host, word) == ("free", "spins")
        yield f"http://{host}.example.net/{word}/{i}", is_blocked != (
            rng.random() < 0.03
        )


def test_mined_rules_match_brute_force_including_long_url_template(spark):
    template = "/".join(f"step{i}" for i in range(28))
    examples = [
        *generate_labelled_urls(500),
        *((f"http://a.test/{template}/{i}", i < 12) for i in range(13)),
    ]
    examples += [examples[0]] * 250
    examples_df = with_conflicting_columns(
        table(spark, EXAMPLES_SCHEMA, [*examples, (None, True), ("http://x/", None)]),
        "tokens",
        "items",
    )
    rules = collect_sorted_rows(
        mine_url_rules(examples_df), "pattern", "blocked_urls", "confidence"
    )
    assert rules == reference_rules(examples, 10, 0.8)
    assert {"host:free path:spins", "host:scam"} <= {pattern for pattern, *_ in rules}


def test_single_token_rules_are_not_combined(spark):
    # Without pruning, these tokens would produce over a billion triples.
    path_segments = [f"step{i}" for i in range(2_000)]
    examples = [(f"http://host{i}/{'/'.join(path_segments)}", True) for i in range(10)]
    rules = mine_url_rules(table(spark, EXAMPLES_SCHEMA, examples))
    assert collect_sorted_rows(rules, "pattern", "blocked_urls") == sorted(
        (f"path:{segment}", 10) for segment in path_segments
    )


def test_longest_matching_site_rule_overrides_mined_rules(spark):
    mined_rules = table(
        spark,
        RULE_SCHEMA,
        [
            ("host:free path:spins", "path:spins", 20, 0.9),
            ("query:ad", "query:ad", 20, 1.0),
        ],
    )
    urls = [
        "HTTP://Free.Example.NET/SPINS?ad=1#x",
        "http://free.example.net/books",
        "http://free.example.org/spins",
        "https://a.example.org/en/17?u=http://b.com/fr/",
        "https://notexample.org/es/",
        "http://Éx.org",
        "example.com/de/",
        None,
        f"http://com/de/{'x/' * 100_000}",
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [*enumerate(urls), (1, urls[1]), (None, "")]),
        "host",
        "rule",
        "pattern",
    )
    assert collect_sorted_rows(
        classify_urls(pages, mined_rules, queries.SITE_RULES).drop("confidence")
    ) == [
        (None, "", "", None, "allow", None),
        (0, "free.example.net", "/SPINS", None, "block", "query:ad"),
        (1, "free.example.net", "/books", None, "allow", None),
        (1, "free.example.net", "/books", None, "allow", None),
        (2, "free.example.org", "/spins", "org/", "allow", "host:free path:spins"),
        (3, "a.example.org", "/en/17", "example.org/en/1", "block", None),
        (4, "notexample.org", "/es/", "org/", "allow", None),
        (5, "Éx.org", "", None, "allow", None),
        (6, "", "", None, "allow", None),
        (7, "", "", None, "allow", None),
        (8, "com", f"/de/{'x/' * 100_000}", "com/de/", "block", None),
    ]
    with pytest.raises(ValueError):
        classify_urls(pages, mined_rules, {"org": "allow"})


def test_url_verdicts_end_to_end(spark, data_root, tmp_path):
    synthetic_examples = list(enumerate(generate_labelled_urls(300), start=1_000))
    pages = read_sample_rows(data_root / "sf0.01", "pages", "page_id", "url") + [
        (page_id, url) for page_id, (url, _) in synthetic_examples
    ]
    labels = [
        (page_id, int(not blocked), 0) for page_id, (_, blocked) in synthetic_examples
    ]
    data_dir = write_corpus(
        tmp_path,
        pages=[*pages, (-1, "http://free.other.test/new/spins"), (-2, None)],
        labels=labels,
    )
    verdicts = queries.url_verdicts(spark, data_dir)
    assert_same_table(
        verdicts.select("page_id", "host", "path", "rule"),
        run_duckdb(data_dir, SITE_RULE_MATCHES_SQL),
    )
    assert collect_sorted_rows(
        verdicts.filter("page_id < 1000 AND rule IS NULL AND verdict = 'block'"),
        "page_id",
    ) == [(-1,)]


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(
            classify_urls(
                table(spark, PAGES_SCHEMA, []),
                mine_url_rules(table(spark, EXAMPLES_SCHEMA, [])),
                {},
            )
        )
        == []
    )

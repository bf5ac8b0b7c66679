"""URL filtering by a short list of site rules and by association rules mined from labelled URLs.

Spark's FP-growth finds frequent token itemsets among blocked URLs. These candidates are then counted exactly
over all labelled URLs and pruned by support, confidence and redundancy. Rules are joined to URLs through an inverted
index keyed on each rule's rarest token, so a URL is tested only against rules that it is likely to match.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.joins import SizedDataFrame, lookup_join, checkpoint_with_size
from trendloom.session import get_shuffle_partitions
from trendloom.sources.tables import empty_table
from trendloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.001
MIN_BLOCKED_URLS = 10
MIN_CONFIDENCE = 0.8
MAX_RULE_TOKENS = 3
RULE_SCHEMA = "pattern string, rarest string, blocked_urls bigint, confidence double"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKENS_PER_CHUNK = 3


def extract_host(url: Column) -> Column:
    """Return the host (from the first `://` up to `/`, `?` or `#`), ASCII-lowercased, or an empty string if absent."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase alphanumeric tokens, prefixed with their component, like `host:example`."""

    def tokenize_component(component: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def mine_url_rules(
    examples: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_blocked_urls: int = MIN_BLOCKED_URLS,
    min_confidence: float = MIN_CONFIDENCE,
    max_tokens: int = MAX_RULE_TOKENS,
) -> DataFrame:
    """Mine blocking rules (pattern, rarest, blocked_urls, confidence) from all (url, blocked) rows.

    A `pattern` is up to `max_tokens` tokens, sorted and joined by spaces, and matches URLs that contain them all.
    The blocked URLs it matches must number at least `min_blocked_urls`, and make up at least `min_support` of the
    examples and `min_confidence` of all matching URLs. A rule that is a superset of another is dropped. Duplicate
    rows count once, rows with a null url or label are skipped, and other columns are ignored.
    """
    spark = examples.sparkSession
    labelled = (
        examples.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    labelled = materialize(labelled.withColumn("tokens", tokenize_url(F.col("url"))))
    min_count = max(1, min_blocked_urls, ceil(min_support * labelled.count()))

    url_tokens = labelled.select("url", "blocked", F.explode("tokens").alias("token"))
    token_counts = url_tokens.groupBy("token").agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("blocked_urls")
    )
    frequent_tokens = checkpoint_with_size(
        token_counts.filter(F.col("blocked_urls") >= min_count)
    )
    if not frequent_tokens.count:
        return empty_table(spark, RULE_SCHEMA)
    # A token that is a rule by itself makes any longer rule containing it redundant, so it gets its own basket.
    standalone_token = F.when(
        F.col("blocked_urls") / F.col("urls") >= min_confidence, F.col("token")
    )
    baskets = lookup_join(
        url_tokens.filter("blocked"), frequent_tokens, "token", "url", "inner"
    ).groupBy("url", standalone_token)
    baskets = materialize(
        _split_baskets(
            baskets.agg(F.sort_array(F.collect_list("token")).alias("items")),
            max_tokens,
        )
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / baskets.count(),
        numPartitions=get_shuffle_partitions(spark),
    )
    candidates = (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.size("items") <= max_tokens)
        .select(
            F.array_join(F.sort_array("items"), " ").alias("pattern"),
            F.explode("items").alias("token"),
        )
        .join(frequent_tokens.hinted("token", "urls"), "token")
        .groupBy("pattern")
        .agg(F.min(F.struct("urls", "token"))["token"].alias("rarest"))
    )

    rules = checkpoint_with_size(
        _match_rules(labelled, checkpoint_with_size(candidates))
        .groupBy("pattern", "rarest")
        .agg(
            F.count_if("blocked").alias("blocked_urls"),
            F.avg(F.col("blocked").cast("int")).alias("confidence"),
        )
        .filter(
            (F.col("blocked_urls") >= min_count)
            & (F.col("confidence") >= min_confidence)
        )
    )
    if not rules.count:
        return empty_table(spark, RULE_SCHEMA)
    rules_as_urls = rules.rows.select(
        F.col("pattern").alias("url"), F.split("pattern", " ").alias("tokens")
    )
    redundant = (
        _match_rules(rules_as_urls, rules)
        .filter("pattern != url")
        .select(F.col("url").alias("pattern"))
    )
    return materialize(rules.rows.join(redundant, "pattern", "left_anti"))


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Mapping[str, str]
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict, mined_rule and its confidence.

    `site_rules` maps a host and path prefix, like `example.org/es/`, to `allow` or `block`. A site rule matches its
    host and all subdomains. The longest match, with ties broken alphabetically, is returned as `rule` and determines
    the verdict. Otherwise a URL is blocked if it matches a mined rule. The highest-confidence matching mined rule
    is reported either way.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Null ids and duplicate rows are
    preserved, and other columns are ignored.
    """
    if invalid_rules := [
        rule
        for rule, verdict in site_rules.items()
        if "/" not in rule or verdict not in (ALLOW, BLOCK)
    ]:
        raise ValueError(
            f"a site rule is host/path and says allow or block, unlike {invalid_rules}"
        )
    urls = pages.select("page_id", "url")
    matches = _match_rules(
        urls.select("url", tokenize_url(F.col("url")).alias("tokens")),
        checkpoint_with_size(mined_rules),
    )
    best_matches = matches.groupBy("url").agg(
        F.min_by("pattern", F.struct(-F.col("confidence"), "pattern")).alias(
            "mined_rule"
        ),
        F.max("confidence").alias("confidence"),
    )
    block_rules = [rule for rule, verdict in site_rules.items() if verdict == BLOCK]
    is_blocked = F.when(
        F.col("rule").isNull(), F.col("mined_rule").isNotNull()
    ).otherwise(F.col("rule").isin(block_rules))
    verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return (
        lookup_join(urls, best_matches, "url", "page_id")
        .withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumn(
            "rule", _longest_prefix_match(F.col("host"), F.col("path"), site_rules)
        )
        .select("page_id", "host", "path", "rule", verdict, "mined_rule", "confidence")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _longest_prefix_match(
    host: Column, path: Column, site_rules: Mapping[str, str]
) -> Column:
    def match_site_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        return F.when(
            ((host == domain) | host.endswith(f".{domain}"))
            & path.startswith(slash + path_prefix),
            rule,
        )

    longest_first = sorted(site_rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*map(match_site_rule, longest_first), F.lit(None).cast("string"))


def _match_rules(urls: DataFrame, rules: SizedDataFrame) -> DataFrame:
    """Join each (url, tokens) row to every rule whose pattern is a subset of its tokens."""
    postings = lookup_join(
        urls.withColumn("rarest", F.explode("tokens")), rules, "rarest", "url", "inner"
    )
    return postings.filter(
        F.size(F.array_except(F.split("pattern", " "), "tokens")) == 0
    )


def _split_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split each `items` array into chunks, and emit one basket per combination of `max_tokens` chunks.

    FP-growth enumerates all subsets of a frequent basket, which is intractable for a long URL template. Every itemset
    of up to `max_tokens` tokens is in at least one of the smaller baskets, so none is lost. Short arrays are unchanged.
    """
    num_chunks = F.greatest(
        F.ceil(F.size("items") / _TOKENS_PER_CHUNK).cast("int"), F.lit(max_tokens)
    )
    chunk_indices = [F.lit(-1)]
    for position in range(max_tokens):
        next_indices = F.sequence(
            chunk_indices[-1] + 1, num_chunks - max_tokens + position
        )
        baskets = baskets.withColumn(f"strip_{position}", F.explode(next_indices))
        chunk_indices.append(F.col(f"strip_{position}"))
    chunks = (
        F.slice("items", index * _TOKENS_PER_CHUNK + 1, _TOKENS_PER_CHUNK)
        for index in chunk_indices[1:]
    )
    return baskets.select(F.concat(*chunks).alias("items"))

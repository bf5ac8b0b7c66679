"""Tests that compare sketches with exact results and evaluate models on held-out rows."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    make_input_df,
    make_archive_row,
    collect_sorted_rows,
    run_duckdb,
    table,
)
from trendloom.analytics.tag_network import detect_tag_communities
from trendloom.models import classifiers, engagement, forecast, long_stay, recommender
from trendloom.models.topics import compute_country_topics
from trendloom.plans import inputs, insights, networks, predictions
from trendloom.plans.sql import prepend_shared_ctes
from trendloom.sources.tables import read_input
from trendloom.workspace import materialize

EARLY_VIDEOS_SQL = """
    SELECT min(category) AS category, avg(rate) AS rate FROM snapshots
    WHERE video_id IS NOT NULL GROUP BY video_id HAVING min(trending_day) < '2024-03-01'
"""


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def two_scenes(spark):
    """Build videos for two countries with disjoint tags, plus a null video ID, an untagged video and a duplicate."""
    tags_by_country = {"US": "goal|match|league|coach", "FR": "oven|flour|butter|sugar"}
    rows = [
        make_archive_row(
            country=c, video_id=f"{c}{n}", title=None, tags=tags_by_country[c]
        )
        for c in tags_by_country
        for n in range(20)
    ]
    edge_cases = [
        make_archive_row(video_id=None),
        make_archive_row(video_id="bare", title=None, tags="[none]"),
        rows[0],
    ]
    return make_input_df(spark, "trending_videos", rows + edge_cases)


def run_exact_query(data_dir: str, query: str):
    return run_duckdb(data_dir, prepend_shared_ctes(query)).to_pandas()


def test_distinct_reach_is_within_five_percent_at_every_level(spark, data_dir):
    query = """
        SELECT ['month', 'country', NULL, 'all'][grouping(country, month_start) + 1], country, month_start, count(*),
               count(DISTINCT video_id), count(DISTINCT channel_title), len(list_distinct(flatten(list(clean_tags))))
        FROM (SELECT *, date_trunc('month', trending_day)::DATE AS month_start FROM snapshots)
        GROUP BY ROLLUP (country, month_start)
    """
    expected = {
        row[:3]: row[3:]
        for row in zip(
            *run_duckdb(data_dir, prepend_shared_ctes(query)).to_pydict().values()
        )
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(insights.approx_distinct_reach(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for group, (row_count, *estimates) in actual.items():
        assert row_count == expected[group][0]
        np.testing.assert_allclose(estimates, expected[group][1:], rtol=0.05)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    query = "SELECT country, category, list(rate ORDER BY rate) FROM snapshots WHERE rate IS NOT NULL GROUP BY 1, 2"
    rates_by_group = {
        (country, category): rates
        for country, category, rates in run_exact_query(data_dir, query).to_numpy()
    }
    actual = collect_sorted_rows(insights.approx_engagement_quantiles(spark, data_dir))
    assert len(actual) == len(rates_by_group)
    for country, category, n, *estimates in actual:
        rates = rates_by_group[country, category]
        assert n == len(rates)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((p - 0.005) * n), 1)
            max_rank = min(math.ceil((p + 0.005) * n) + 1, n)
            assert rates[min_rank - 1] <= estimate <= rates[max_rank - 1]


def test_approx_frequent_tags_include_all_frequent_and_no_rare_tags(spark, data_dir):
    share_expr = "count(*) / sum(count(*)) OVER (PARTITION BY country)"
    exact_shares = run_exact_query(
        data_dir, f"SELECT country, tag, {share_expr} FROM mentions GROUP BY 1, 2"
    ).to_numpy()
    mention_counts = Counter(
        map(
            tuple,
            run_exact_query(data_dir, "SELECT country, tag FROM mentions").to_numpy(),
        )
    )
    estimates = collect_sorted_rows(insights.approx_frequent_tags(spark, data_dir))
    assert all(
        abs(estimate - mention_counts[c, t]) <= 0.001 * total
        for c, t, estimate, total in estimates
    )
    actual = {row[:2] for row in estimates}
    assert (
        {(c, t) for c, t, s in exact_shares if s >= 0.005}
        <= actual
        <= {(c, t) for c, t, s in exact_shares if s >= 0.004}
    )


def test_category_accuracy_beats_majority_class_baseline(spark, data_dir):
    held_out = (
        predictions.predict_category(spark, data_dir)
        .where("category IS NOT NULL")
        .toPandas()
    )
    baseline = (
        held_out.category
        == run_exact_query(data_dir, EARLY_VIDEOS_SQL).category.mode()[0]
    ).mean()
    assert (held_out.category == held_out.predicted_category).mean() >= baseline + 0.25


def test_sentiment_accuracy_beats_majority_class_baseline(spark, data_dir):
    labelled = (
        predictions.title_sentiment(spark, data_dir)
        .where("label IS NOT NULL")
        .toPandas()
    )
    held_out = labelled[~labelled.is_training]
    baseline = (held_out.label == labelled[labelled.is_training].label.mode()[0]).mean()
    assert (held_out.label == held_out.predicted_sentiment).mean() >= baseline + 0.1


def test_engagement_mae_beats_median_baseline(spark, data_dir):
    held_out = predictions.predict_engagement(spark, data_dir).toPandas()
    baseline = (
        (
            held_out.engagement_rate
            - run_exact_query(data_dir, EARLY_VIDEOS_SQL).rate.median()
        )
        .abs()
        .mean()
    )
    assert (held_out.predicted_rate >= 0).all()
    assert (
        held_out.engagement_rate - held_out.predicted_rate
    ).abs().mean() <= 0.9 * baseline


def test_long_stay_model_meets_auc_threshold(spark, data_dir):
    scored = predictions.predict_long_stay(spark, data_dir).toPandas()
    num_positive = scored.long_stay.sum()
    num_negative = (~scored.long_stay).sum()
    auc = (
        scored.probability.rank()[scored.long_stay].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert auc >= 0.75


def test_segments_explain_half_of_the_variance(spark, data_dir):
    channels = predictions.channel_segments(spark, data_dir).toPandas()
    features = channels.assign(videos=np.log(channels.videos)).drop(
        columns=["channel_title", "segment"]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(channels.segment).transform("mean")
    assert set(channels.segment) == set(range(6))
    assert (residuals**2).sum().sum() <= (features**2).sum().sum() / 2
    centroids = features.groupby(channels.segment).mean().to_numpy()
    nearest_segment = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_segment == channels.segment).mean() >= 0.95


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    last_week_query = """
        SELECT country, category, isodow(trending_day), count(DISTINCT video_id) FROM listings
        WHERE trending_day BETWEEN '2024-04-10' AND '2024-04-16' GROUP BY ALL
    """
    naive_forecast = {
        tuple(row[:3]): row[3]
        for row in run_exact_query(data_dir, last_week_query).to_numpy()
    }
    forecast_rows = collect_sorted_rows(
        predictions.forecast_category_volume(spark, data_dir)
    )
    baseline = sum(
        abs(actual - naive_forecast.get((c, category, day.isoweekday()), 0))
        for c, category, day, actual, _ in forecast_rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in forecast_rows)
        <= 0.95 * baseline
    )


def test_recommendation_precision_is_at_least_twice_the_base_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = """
        SELECT country, channel_title, min(trending_day) < '2024-03-01' FROM listings
        WHERE channel_title IS NOT NULL GROUP BY 1, 2
    """
    observed = run_exact_query(data_dir, query).to_numpy()
    training_pairs = {
        (country, channel)
        for country, channel, is_before_cutoff in observed
        if is_before_cutoff
    }
    held_out_pairs = {
        (country, channel)
        for country, channel, is_before_cutoff in observed
        if not is_before_cutoff
    }
    countries, channels = map(set, zip(*training_pairs))
    candidates = {
        (country, channel) for country in countries for channel in channels
    } - training_pairs
    recommended = set(
        collect_sorted_rows(
            predictions.recommend_channels(spark, data_dir), "country", "channel_title"
        )
    )
    assert recommended <= candidates and len(recommended) == 15 * len(countries)
    assert len(recommended & held_out_pairs) / len(recommended) >= 2 * len(
        candidates & held_out_pairs
    ) / len(candidates)


def test_communities_recover_disjoint_tag_groups(two_scenes):
    expected = dict.fromkeys(["goal", "match", "league", "coach"], "coach")
    expected |= dict.fromkeys(["oven", "flour", "butter", "sugar"], "butter")
    assert (
        dict(
            collect_sorted_rows(detect_tag_communities(two_scenes), "tag", "community")
        )
        == expected
    )


def test_topics_recover_disjoint_tag_groups(two_scenes):
    country_topics = compute_country_topics(two_scenes, topics=2, passes=8)
    dominant_topics = dict(
        collect_sorted_rows(country_topics.where("share > 0.7"), "country", "top_terms")
    )
    assert set(dominant_topics["US"][:4]) == {"goal", "match", "league", "coach"}
    assert set(dominant_topics["FR"][:4]) == {"oven", "flour", "butter", "sugar"}


def test_communities_and_topics_recover_tag_groups_with_salted_joins(
    two_scenes, nothing_is_small
):
    assert set(
        collect_sorted_rows(
            detect_tag_communities(two_scenes), "community", "community_size"
        )
    ) == {("coach", 4), ("butter", 4)}
    dominant_topics = dict(
        collect_sorted_rows(
            compute_country_topics(two_scenes, topics=2, passes=3).where("share > 0.7"),
            "country",
            "top_terms",
        )
    )
    assert set(dominant_topics["US"][:4]) == {"goal", "match", "league", "coach"}


@pytest.mark.parametrize(
    "model", [predictions.predict_category, predictions.predict_engagement]
)
def test_salted_joins_give_the_same_predictions(spark, data_root, request, model):
    expected = collect_sorted_rows(model(spark, str(data_root / "sf0.001")))
    request.getfixturevalue("nothing_is_small")
    assert_rows(model(spark, str(data_root / "sf0.001")), expected)


def test_unit_weight_edges_affect_community_assignment(spark):
    # `shared` has one edge of weight 2 to the first tag group and six edges of weight 1 to the second.
    tag_lists = (
        ["a1|a2|a3|a4|a5|a6"] * 2
        + ["shared|a1"] * 2
        + ["shared|b1|b2|b3|b4|b5|b6", "c1|c2|c3", "c3|b1", "lonely"]
    )
    rows = [
        make_archive_row(video_id=f"v{i}", tags=tags)
        for i, tags in enumerate(tag_lists)
    ]
    community_by_tag = dict(
        collect_sorted_rows(
            detect_tag_communities(make_input_df(spark, "trending_videos", rows)),
            "tag",
            "community",
        )
    )
    assert (
        community_by_tag["shared"]
        == community_by_tag["b6"]
        != community_by_tag["a1"]
        == community_by_tag["a6"]
    )
    assert community_by_tag["lonely"] == "lonely" and len(community_by_tag) == 17


def test_communities_are_a_local_optimum_of_full_graph_modularity(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    edges = run_exact_query(data_dir, "SELECT a, b, weight FROM tag_links")
    community_by_tag = dict(
        collect_sorted_rows(
            networks.tag_communities(spark, data_dir), "tag", "community"
        )
    )
    community_weights = (
        edges.groupby([edges.a.map(community_by_tag), edges.b.map(community_by_tag)])
        .weight.sum()
        .unstack(fill_value=0)
    )
    weight_shares = community_weights.to_numpy() / edges.weight.sum()
    modularity_matrix = weight_shares - np.outer(
        weight_shares.sum(axis=0), weight_shares.sum(axis=0)
    )
    assert np.trace(modularity_matrix) > 0.5
    assert 2 * (modularity_matrix - np.diag(np.diag(modularity_matrix))).max() < 0.002


def test_topics_count_every_video_with_large_vocabulary(spark):
    def make_tags(video_index: int) -> str:
        return "|".join(f"t{video_index // 2}x{i}" for i in range(60))

    rows = [
        make_archive_row(
            country=["US", "FR"][n % 3 == 0],
            video_id=f"v{n}",
            title=None,
            tags=make_tags(n),
        )
        for n in range(1_200)
    ]
    rows.append(make_archive_row(video_id="one term", title="unique", tags=None))
    country_topics = compute_country_topics(
        make_input_df(spark, "trending_videos", rows), topics=3, passes=1
    )
    assert_rows(
        country_topics.groupBy("country").sum("videos", "share"),
        [("FR", 400, 1.0), ("US", 801, 1.0)],
    )


def test_topics_separate_overlapping_tag_groups(spark):
    rng = random.Random(0)
    tags_by_country = {
        country: [f"{country.lower()}{i}" for i in range(15)]
        for country in ("US", "FR", "JP")
    }
    rows = [
        make_archive_row(
            country=country,
            video_id=f"{country}{n}",
            title="new video",
            tags="|".join(tags),
        )
        for country, country_tags in tags_by_country.items()
        for n in range(60)
        for tags in [
            rng.sample(country_tags, 6)
            + [rng.choice(sum(tags_by_country.values(), []))]
        ]
    ]
    country_topics = compute_country_topics(
        make_input_df(spark, "trending_videos", rows), topics=3
    )
    dominant_topics = collect_sorted_rows(
        country_topics.where("videos >= 55"), "country", "top_terms"
    )
    assert len(dominant_topics) == 3 and all(
        len({*terms} & {*tags_by_country[country]}) >= 8
        for country, terms in dominant_topics
    )


def test_old_history_still_affects_forecast(spark):
    days = [date(2024, 4, 16) - timedelta(days_ago) for days_ago in range(200)]
    rows = [("US", "Steady", "v", day) for day in days] + [
        ("US", "Bygone", "w", day) for day in days[150:]
    ]
    snapshots = table(
        spark,
        "country string, category string, video_id string, trending_day date",
        rows,
    )
    totals = dict(
        collect_sorted_rows(
            forecast.forecast_volume(snapshots)
            .groupBy("category")
            .sum("forecast_videos")
        )
    )
    assert 0 < totals["Bygone"] < 2 and totals["Steady"] == pytest.approx(14, rel=0.05)


IS_LATE_VIDEO_SQL = "min(trending_day) OVER (PARTITION BY video_id) >= '2024-03-01'"
FIRST_DAY_SQL = "min(trending_day) OVER (PARTITION BY country, video_id)"
PERTURBED_METRICS = {
    "views": "views * 2",
    "likes": "likes * 9",
    "comment_count": "comment_count * 9",
    "rate": "rate * 4.5",
}


@pytest.mark.parametrize(
    "model, columns, hidden, changes",
    [
        (
            classifiers.predict_category,
            "video_id predicted_category",
            IS_LATE_VIDEO_SQL,
            {"category": "'Other'"},
        ),
        (
            engagement.predict_engagement,
            "video_id predicted_rate",
            IS_LATE_VIDEO_SQL,
            PERTURBED_METRICS,
        ),
        (
            long_stay.predict_long_stay,
            "country video_id round(probability,5)",
            f"{FIRST_DAY_SQL} >= '2024-03-01' AND trending_day > {FIRST_DAY_SQL}",
            PERTURBED_METRICS | {"category": "'Other'"},
        ),
        (
            recommender.recommend_channels,
            "country rank score",
            "trending_day >= '2024-03-01'",
            {"channel_title": "'X'"},
        ),
        (
            forecast.forecast_volume,
            "country category trending_day forecast_videos",
            "trending_day >= '2024-04-17'",
            {"video_id": "NULL"},
        ),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    spark, data_root, model, columns, hidden, changes
):
    snapshots = materialize(
        inputs.read_categorized_snapshots(spark, str(data_root / "sf0.001")).withColumn(
            "hidden", F.expr(hidden)
        )
    )
    perturbed = snapshots.withColumns(
        {
            name: F.expr(f"IF(hidden, {value}, {name})")
            for name, value in changes.items()
        }
    )
    expected = collect_sorted_rows(model(snapshots).selectExpr(*columns.split()))
    assert expected
    assert_rows(model(perturbed).selectExpr(*columns.split()), expected)


def test_held_out_labels_do_not_leak_into_sentiment_predictions(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    snapshots = inputs.read_snapshots(spark, data_dir)
    labels = read_input(spark, data_dir, "sentiment_labels")
    scored = materialize(classifiers.predict_sentiment(snapshots, labels))
    training_labels = labels.join(scored.where("is_training"), "video_id", "left_semi")
    columns = ("video_id", "predicted_sentiment")
    assert collect_sorted_rows(
        classifiers.predict_sentiment(snapshots, training_labels), *columns
    ) == collect_sorted_rows(scored, *columns)

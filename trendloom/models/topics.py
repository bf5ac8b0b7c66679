"""Topic modelling on video tags and titles, independent of the official categories.

The model is smoothed probabilistic latent semantic analysis (PLSA), fitted by expectation maximisation (EM). It is
stored as a table with one row of topic weights per video and per term, so the vocabulary needs no size limit, and
every iteration reads every term of every video. Topics are initialized from anchor terms, whose co-occurrence
profiles differ most (after Arora et al., "A practical algorithm for topic modeling with provable guarantees", 2013);
random initialization often converges to mixed topics.

Videos stay in the same block across iterations. Each iteration shuffles one partial sum per block and term, and only
for terms that occur in multiple blocks.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.analytics.snapshots import drop_null_rows
from trendloom.models.features import extract_video_terms
from trendloom.operators.blocks import (
    Block,
    zip_blocks,
    block_count,
    replace_arrays,
    persist_blocks,
    to_blocks,
    to_dataframe,
    all_reduce_by_key,
)
from trendloom.operators.joins import SizedDataFrame, checkpoint_with_size
from trendloom.operators.ranking import descending_order, top_n
from trendloom.sources.tables import empty_table
from trendloom.workspace import materialize

_SCHEMA = (
    "country string, topic int, top_terms array<string>, videos bigint, share double"
)

TOP_TERMS = 10
PASSES = 12
# Number of most frequent terms considered as anchors. This limit only applies to initialization.
ANCHOR_CANDIDATES = 512
# Smoothing pseudo-counts added to each topic for every video and every term.
VIDEO_PRIOR, TERM_PRIOR = 0.1, 0.05
# Target number of (video, term) pairs per block. Each task holds one block in memory.
BLOCK_USES = 3_000_000


def compute_country_topics(
    snapshots: DataFrame, topics: int = 12, passes: int = PASSES
) -> DataFrame:
    """Compute each country's topic distribution, treating each video as a document.

    Returns one row per country and topic with the topic's top terms, the number of videos in which it is dominant,
    and its share of the country's total topic weight. Every video with at least one term is included.
    """
    spark = snapshots.sparkSession
    origin = F.xxhash64(
        "channel_title" if "channel_title" in snapshots.columns else "country"
    )
    videos = (
        drop_null_rows(snapshots, "video_id")
        .groupBy("video_id")
        .agg(F.min(origin).alias("origin"))
    )
    terms = materialize(extract_video_terms(snapshots, "title", "tags", videos=videos))
    vocabulary = checkpoint_with_size(
        terms.groupBy("term").agg(F.count("*").alias("videos"))
    )
    if not vocabulary.count:
        return empty_table(spark, _SCHEMA)
    # Hashing keeps the blocks compact, and a collision would only make two rows share their weights.
    uses = terms.selectExpr(
        "origin", "xxhash64(video_id) AS video", "xxhash64(term) AS term"
    )
    model = _fit_topic_model(
        uses, vocabulary, _initialize_topics(uses, vocabulary.rows, topics), passes
    )

    topic_cols = [f"topic_{topic}" for topic in range(topics)]
    model = model.selectExpr(
        "is_term",
        "key",
        f"array({', '.join(topic_cols)}) AS mix",
        f"{' + '.join(topic_cols)} AS total",
    )
    country_topics = (
        drop_null_rows(snapshots, "video_id")
        .select("country", "video_id")
        .distinct()
        .join(
            model.filter("NOT is_term").hint("merge"),
            F.xxhash64("video_id") == F.col("key"),
        )
        .withColumn("main_topic", F.array_position("mix", F.array_max("mix")) - 1)
        .select(
            "country",
            "main_topic",
            "total",
            F.posexplode("mix").alias("topic", "weight"),
        )
        .groupBy("country", "topic")
        .agg(
            F.expr("count_if(topic = main_topic) AS videos"),
            F.expr("sum(weight / total) AS weight"),
        )
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("country"))
    topics_with_terms = country_topics.join(
        _get_top_terms(model, vocabulary.hinted()), "topic"
    )
    return topics_with_terms.select(
        "country", "topic", "top_terms", "videos", share.alias("share")
    )


def _initialize_topics(
    uses: DataFrame, vocabulary: DataFrame, topics: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the most frequent terms and their initial topic weights, based on co-occurrence."""
    spark = uses.sparkSession
    ranked_terms = vocabulary.selectExpr("xxhash64(term) AS key", "videos").orderBy(
        F.desc("videos"), "key"
    )
    candidates = ranked_terms.limit(ANCHOR_CANDIDATES).toArrow()["key"]
    term_index = spark.createDataFrame(
        pa.table({"term": candidates, "place": np.arange(len(candidates))})
    )
    video_terms = (
        uses.join(F.broadcast(term_index), "term")
        .groupBy("video")
        .agg(F.collect_list("place").alias("places"))
    )
    pairs = (
        video_terms.withColumn("a", F.explode("places"))
        .withColumn("b", F.explode("places"))
        .groupBy("a", "b")
        .count()
    )
    row_idx, col_idx, video_counts = (
        column.to_numpy() for column in pairs.toArrow().columns
    )
    cooccurrence = np.zeros((len(candidates), len(candidates)))
    cooccurrence[row_idx, col_idx] = video_counts
    return candidates.to_numpy(), _compute_anchor_odds(cooccurrence, topics)


def _compute_anchor_odds(cooccurrence: np.ndarray, topics: int) -> np.ndarray:
    """Return the squared cosine similarity between the co-occurrence profiles of each term and each anchor.

    Anchors are selected greedily by largest residual norm after projecting out the previous anchors.
    """
    totals = cooccurrence.sum(axis=1)
    expected = np.outer(totals, totals) / totals.sum()
    profiles = np.maximum(cooccurrence - expected, 0) / np.sqrt(expected)
    np.fill_diagonal(profiles, 0)
    residuals, anchors = profiles.copy(), []
    for _ in range(topics):
        anchors.append(np.linalg.norm(residuals, axis=1).argmax())
        direction = residuals[anchors[-1]] / (
            np.linalg.norm(residuals[anchors[-1]]) or 1
        )
        residuals -= np.outer(residuals @ direction, direction)
    unit_profiles = profiles / np.maximum(
        np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12
    )
    return (unit_profiles @ unit_profiles[anchors].T) ** 2


def _fit_topic_model(
    uses: DataFrame,
    vocabulary: SizedDataFrame,
    guess: tuple[np.ndarray, np.ndarray],
    passes: int,
) -> DataFrame:
    """Run EM on (origin, video, term) rows and return the topic weights as (is_term, key, topic_0, topic_1, ...)."""
    spark = uses.sparkSession
    topic_cols = [f"topic_{topic}" for topic in range(guess[1].shape[1])]
    # Uploaders reuse their own tags, so co-locating videos by origin leaves fewer terms shared across blocks.
    partitioned = uses.repartitionByRange(
        block_count(spark, uses.count(), BLOCK_USES), "origin", "video"
    )
    prev_blocks = persist_blocks(
        to_blocks(partitioned.drop("origin")).map(_build_indexed_block)
    )
    doc_frequencies = all_reduce_by_key(
        prev_blocks.map(lambda block: (block.terms, np.bincount(block.term)))
    )
    blocks = persist_blocks(
        zip_blocks(
            prev_blocks, doc_frequencies, partial(_initialize_block_weights, guess)
        )
    )
    for step in range(1, passes + 1):
        totals = (
            blocks.map(lambda block: block.of_terms.sum(axis=1)).sum()
            + TERM_PRIOR * vocabulary.count
        )
        prev_blocks.unpersist()
        shared_weights = all_reduce_by_key(
            blocks.map(
                lambda block: (
                    block.terms[block.shared],
                    block.of_terms.T[block.shared],
                )
            )
        )
        prev_blocks = blocks
        blocks = persist_blocks(
            zip_blocks(blocks, shared_weights, partial(_update_block_weights, totals)),
            step,
        )

    def weights_to_dataframe(weights: RDD) -> DataFrame:
        columns = weights.map(lambda arrays: dict(zip(["key", *topic_cols], arrays)))
        return to_dataframe(
            spark,
            columns,
            ", ".join(["key bigint", *(f"{name} double" for name in topic_cols)]),
        )

    video_weights = weights_to_dataframe(
        blocks.map(lambda block: (block.videos, *block.of_videos))
    )
    term_weights = (
        weights_to_dataframe(blocks.map(lambda block: (block.terms, *block.of_terms)))
        .groupBy("key")
        .sum(*topic_cols)
    )
    model = materialize(
        video_weights.selectExpr("false AS is_term", "*").union(
            term_weights.selectExpr("true", "*")
        )
    )
    prev_blocks.unpersist()
    blocks.unpersist()
    return model


def _build_indexed_block(uses: np.ndarray) -> Block:
    """Dictionary-encode (video, term) pairs as distinct `videos` and `terms` with `video` and `term` index arrays."""
    sorted_pairs = uses[:, np.lexsort(uses[::-1])]
    (videos, video_idx), (terms, term_idx) = (
        np.unique(column, return_inverse=True) for column in sorted_pairs
    )
    return Block(
        videos=videos,
        terms=terms,
        video=video_idx.astype(np.int32),
        term=term_idx.astype(np.int32),
    )


def _initialize_block_weights(
    guess: tuple[np.ndarray, np.ndarray], block: Block, videos: np.ndarray
) -> Block:
    """Initialize a block's topic weights. `videos` holds the global document frequency of each of its terms."""
    candidates, candidate_weights = guess
    topics = candidate_weights.shape[1]
    # A small pseudo-random perturbation breaks symmetry between topics that `guess` does not distinguish.
    term_weights = np.where(
        block.terms % topics == np.arange(topics)[:, None], 0.012, 0.01
    )
    _, term_idx, candidate_idx = np.intersect1d(
        block.terms, candidates, return_indices=True
    )
    term_weights[:, term_idx] += candidate_weights[candidate_idx].T
    # Down-weight rare terms: a term unique to one video would only reinforce that video's initial weights.
    block = replace_arrays(
        block, weight=1 - 0.99 / videos, shared=videos > np.bincount(block.term)
    )
    return _accumulate_topic_weights(
        block, np.ones((topics, len(block.videos))), term_weights
    )


def _update_block_weights(
    totals: np.ndarray, block: Block, of_shared_terms: np.ndarray
) -> Block:
    """Run one EM iteration on a block, given the per-topic `totals` and the global weights of its shared terms."""
    term_weights = block.of_terms.copy()
    term_weights[:, block.shared] = of_shared_terms.T
    return _accumulate_topic_weights(
        block,
        block.of_videos + VIDEO_PRIOR,
        (term_weights + TERM_PRIOR) / totals[:, None],
    )


def _accumulate_topic_weights(
    block: Block, video_weights: np.ndarray, term_weights: np.ndarray
) -> Block:
    """Compute weighted topic responsibilities for each (video, term) pair and sum them per video and per term."""
    video_idx = block.video.astype(np.intp)
    term_idx = block.term.astype(np.intp)
    scale = block.weight[term_idx] / sum(
        video_row[video_idx] * term_row[term_idx]
        for video_row, term_row in zip(video_weights, term_weights)
    )
    video_sums = np.empty_like(video_weights)
    term_sums = np.empty_like(term_weights)
    for topic, (video_row, term_row) in enumerate(zip(video_weights, term_weights)):
        responsibilities = scale * (video_row[video_idx] * term_row[term_idx])
        video_sums[topic], term_sums[topic] = np.bincount(
            video_idx, responsibilities
        ), np.bincount(term_idx, responsibilities)
    return replace_arrays(block, of_videos=video_sums, of_terms=term_sums)


def _get_top_terms(model: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each topic's `top_terms`, ranked by topic weight times the topic's share of the term's total weight."""
    scored_terms = (
        model.filter("is_term")
        .join(vocabulary, F.xxhash64("term") == F.col("key"))
        .select("term", "total", F.posexplode("mix").alias("topic", "weight"))
        .withColumn("score", F.expr("round(weight * weight / total, 6)"))
    )
    top_terms = top_n(
        scored_terms, ["topic"], descending_order("score", "term"), TOP_TERMS
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return top_terms.groupBy("topic").agg(sorted_terms["term"].alias("top_terms"))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

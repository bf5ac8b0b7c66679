"""Tag co-occurrence graph analytics and tag-based video similarity.

A video's tag set contains the distinct clean tags from all its rows, across all countries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.analytics.tags import get_distinct_video_tags
from trendloom.operators.communities import louvain
from trendloom.operators.components import connected_components
from trendloom.operators.cooccurrence import count_co_occurrences
from trendloom.operators.joins import (
    SizedDataFrame,
    join_edge_endpoints,
    prepare_join_side,
    lookup_join,
    checkpoint_with_size,
)
from trendloom.operators.pagerank import pagerank
from trendloom.operators.similarity import find_similar_sets
from trendloom.workspace import checkpoint, materialize


@dataclass(frozen=True)
class TagNetwork:
    """A graph with an edge between tags that co-occur on a minimum number of videos."""

    members: DataFrame
    """Distinct (video_id, tag) pairs."""
    tags: SizedDataFrame
    """(tag, videos) for the tags that meet the minimum video count."""
    links: DataFrame
    """Edges (a, b, weight) with a < b; the weight is the number of videos with both tags."""

    @classmethod
    def build(cls, snapshots_df: DataFrame, min_videos: int) -> "TagNetwork":
        video_tags_df = checkpoint(get_distinct_video_tags(snapshots_df))
        tag_counts = checkpoint_with_size(
            video_tags_df.groupBy("tag")
            .agg(F.count("*").alias("videos"))
            .filter(F.col("videos") >= min_videos)
        )
        frequent_df = lookup_join(
            video_tags_df, tag_counts, "tag", "video_id", "left_semi"
        )
        frequent_df = checkpoint(
            frequent_df.selectExpr("video_id AS set_id", "tag AS item")
        )
        return cls(
            video_tags_df,
            tag_counts,
            count_co_occurrences(frequent_df, min_videos).withColumnRenamed(
                "support", "weight"
            ),
        )

    def links_with_totals(self) -> DataFrame:
        """Return the edges with the video count of each endpoint as videos_a and videos_b."""
        return join_edge_endpoints(checkpoint(self.links), self.tags)


def tag_pairs(snapshots_df: DataFrame, min_videos: int = 5) -> DataFrame:
    """Return the tag pairs that co-occur on at least `min_videos` videos, with their lift."""
    network = TagNetwork.build(snapshots_df, min_videos)
    tagged_video_count = network.members.select("video_id").distinct().count()
    lift = F.col("weight") / F.col("videos_a") * tagged_video_count / F.col("videos_b")
    pairs_df = network.links_with_totals().select(
        "a", "b", "weight", "videos_a", "videos_b", lift.alias("lift")
    )
    return pairs_df.withColumnsRenamed({"a": "tag_a", "b": "tag_b", "weight": "videos"})


def compute_tag_centrality(
    snapshots_df: DataFrame, min_videos: int = 5, iterations: int = 20
) -> DataFrame:
    """Compute the degree and weighted PageRank of every tag with at least one edge."""
    return pagerank(
        TagNetwork.build(snapshots_df, min_videos).links, iterations
    ).withColumnRenamed("node", "tag")


def tag_families(
    snapshots_df: DataFrame, min_videos: int = 3, min_jaccard: float = 0.1
) -> DataFrame:
    """Find connected components over the edges with a Jaccard similarity of at least `min_jaccard`.

    Each tag is returned with its component's smallest tag and size.
    """
    union_size = F.col("videos_a") + F.col("videos_b") - F.col("weight")
    edges_df = (
        TagNetwork.build(snapshots_df, min_videos)
        .links_with_totals()
        .filter(F.col("weight") / union_size >= min_jaccard)
    )
    return connected_components(edges_df).toDF("tag", "family", "family_size")


def similar_videos(
    snapshots_df: DataFrame, min_jaccard: float = 0.7, min_tags: int = 5
) -> DataFrame:
    """Find all video pairs whose tag sets have a Jaccard similarity of at least `min_jaccard`."""
    video_tags_df = get_distinct_video_tags(snapshots_df).toDF("set_id", "item")
    return find_similar_sets(video_tags_df, min_jaccard, min_tags).toDF(
        "video_a", "video_b", "shared_tags", "jaccard"
    )


def detect_tag_communities(snapshots_df: DataFrame) -> DataFrame:
    """Return each tag's community, community size and video count. A community is labeled by its most frequent tag.

    Runs the Louvain method on the full graph, with edges weighted by the number of videos that have both tags.
    """
    video_tags_df = materialize(get_distinct_video_tags(snapshots_df))
    # Hash the keys to keep rows narrow across the many joins. A collision would only put two tags in one community.
    assignments_df = louvain(
        video_tags_df.select(
            F.xxhash64("video_id").alias("set_id"), F.xxhash64("tag").alias("item")
        )
    )
    tags_df = video_tags_df.groupBy("tag").agg(F.count("*").alias("videos"))
    tags_df = checkpoint(
        tags_df.join(
            prepare_join_side(assignments_df.toDF("item", "group")),
            F.xxhash64("tag") == F.col("item"),
        )
    )
    communities_df = tags_df.groupBy("group").agg(
        F.min_by("tag", F.struct(-F.col("videos"), "tag")).alias("community"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(tags_df, communities_df, "group", "tag").select(
        "tag", "community", "community_size", "videos"
    )

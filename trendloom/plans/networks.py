"""Queries on the tag co-occurrence graph, video similarity and video identity."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics import tag_network, titles
from trendloom.plans import inputs


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with their lift."""
    return tag_network.tag_pairs(inputs.read_archive(spark, data_dir))


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank in the co-occurrence graph."""
    return tag_network.compute_tag_centrality(inputs.read_archive(spark, data_dir))


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of tags that usually co-occur."""
    return tag_network.tag_families(inputs.read_archive(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all tags into densely connected communities, such as fandoms and topics."""
    return tag_network.detect_tag_communities(inputs.read_archive(spark, data_dir))


def similar_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of videos with nearly identical tag sets."""
    return tag_network.similar_videos(inputs.read_archive(spark, data_dir))


def video_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve re-uploaded and renamed versions of a video to a single identity."""
    return titles.resolve_video_identities(inputs.read_archive(spark, data_dir))

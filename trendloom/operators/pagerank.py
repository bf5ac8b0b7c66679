"""PageRank on an undirected, weighted graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.components import symmetrize_edges
from trendloom.operators.joins import SkewedKey, checkpoint_with_size
from trendloom.workspace import checkpoint

# The iterations between two checkpoints form one query plan, in which the edges are shuffled at most once.
STEPS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `degree` and `score` of each `node` in `edges` (a, b, weight), starting from uniform scores."""
    links = symmetrize_edges(checkpoint(edges))
    node_stats = checkpoint_with_size(
        links.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    uniform_score = 1 / max(node_stats.count, 1)
    # Scores have one row per node in every iteration, so one size measurement determines the strategy for all joins.
    nodes = node_stats.rows
    strategy = node_stats.strategy
    node_key = SkewedKey(links, "node", spread_by="neighbour")
    transitions = node_key.join(links, nodes, strategy)
    transitions = checkpoint(
        transitions.select(
            "node", "neighbour", (F.col("weight") / F.col("strength")).alias("share")
        )
    )

    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    for step in range(1, iterations + 1):
        contributions = node_key.join(transitions, scores, strategy)
        scores = (
            contributions.groupBy("neighbour")
            .agg(updated_score.alias("score"))
            .withColumnRenamed("neighbour", "node")
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores.hint(strategy), "node").select("node", "degree", "score")

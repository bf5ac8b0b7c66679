"""Louvain community detection on the item co-occurrence graph.

The weight of an edge is the number of sets that contain both items. Edges are never materialized: a node's edge
weight to a community is the sum, over its sets, of its item count times the community's. So no weak edge is pruned.

Nodes move to the neighbouring community that raises modularity most; the communities then become the nodes of the
next level (Blondel et al., "Fast unfolding of communities in large networks", 2008). Here nodes move in parallel.
To keep two nodes from swapping indefinitely, each iteration allows moves in only one direction of a new pseudo-random
ordering of the communities. An iteration that lowers modularity is rolled back and retried with fewer moves.

Sets stay in their blocks across all iterations and levels, and nodes are range-partitioned by key into as many shards.
In each iteration, shards send each node's community to the blocks and receive one sum per node and community.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.hashing import xxhash64
from trendloom.operators.blocks import (
    Block,
    zip_blocks,
    block_count,
    replace_arrays,
    compress_integers,
    exchange_messages,
    expanded,
    joined,
    persist_blocks,
    find_run_starts,
    find_runs,
    sum_by_key,
    to_blocks,
    to_dataframe,
    all_reduce_by_key,
)
from trendloom.operators.joins import (
    TILE_ROWS,
    prepare_join_side,
    lookup_join,
    checkpoint_with_size,
)
from trendloom.workspace import materialize

TOLERANCE = 0.002
# Target number of within-set node pairs per block. Each shard receives about as many.
BLOCK_PAIRS = 12_000_000
# Stop after this many consecutive iterations without improvement: the remaining moves only conflict with each other.
_PATIENCE = 4
# Minimum number of partial weights that a shard buffers before aggregating them.
_PENDING_TIES = 2_000_000


@dataclass(frozen=True)
class _Level:
    """One Louvain level: its set blocks, total edge weight (counted from both endpoints) and node offset per shard."""

    blocks: RDD
    total_weight: float
    offsets: np.ndarray


@dataclass(frozen=True)
class _CommunityAssignment:
    """Shards with each node's current (`home`) and `best` community, identified by the rank of its initial node's key.

    `modularity` is exact up to a per-level constant, and `promise` is the sum of the gains of each node's best move.
    `moves` is the number of nodes that moved to produce this assignment.
    """

    choices: RDD
    modularity: float
    promise: float
    moves: int


def louvain(members: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Deterministically assign a `community` to each `item`, given distinct (set_id, item) rows, both bigint.

    A level converges when the total potential modularity gain of its remaining moves is below `tolerance`. The
    algorithm stops at the first level in which no node moves.
    """
    members = materialize(members.select("set_id", "item"))
    # Items in exactly the same sets belong to the same community, so they start as one node.
    membership_hash = F.xxhash64(F.bit_xor(F.xxhash64("set_id")), F.count("*"))
    item_nodes = checkpoint_with_size(
        members.groupBy("item").agg(membership_hash.alias("node"))
    )
    if not item_nodes.count:
        return item_nodes.rows.withColumnRenamed("node", "community")
    assignments, seeds = item_nodes.rows, count()
    members = lookup_join(members, item_nodes, "item", "set_id", "inner")
    blocks = persist_blocks(
        _build_set_blocks(
            materialize(
                members.groupBy("set_id", "node").agg(F.count("*").alias("items"))
            )
        )
    )
    while (converged := _optimize_level(blocks, tolerance, seeds)) is not None:
        communities = converged.map(
            lambda shard: {"node": shard.keys, "home": shard.home_key}
        )
        communities = to_dataframe(
            members.sparkSession, communities, "node bigint, home bigint"
        )
        assignments = lookup_join(
            assignments, communities, "node", "item", "inner"
        ).selectExpr("item", "home AS node")
        new_keys = exchange_messages(
            converged.map(
                lambda shard: (
                    (dest, shard.home_key[idx]) for dest, idx in shard.routes.items()
                )
            )
        )
        previous_blocks = blocks
        blocks = persist_blocks(zip_blocks(blocks, new_keys, _merge_nodes))
        blocks.count()
        previous_blocks.unpersist()
        converged.unpersist()
    blocks.unpersist()
    return assignments.select("item", F.col("node").alias("community"))


def _build_set_blocks(members: DataFrame) -> RDD:
    """Partition (set_id, node, items) into blocks. Large sets are replicated, with one `asking` bucket per replica."""
    set_sizes = materialize(members.groupBy("set_id").agg(F.count("*").alias("nodes")))
    (num_pairs,) = set_sizes.selectExpr("sum(double(nodes) * nodes)").first()
    replicated = (
        members.join(
            prepare_join_side(set_sizes.filter(F.col("nodes") > TILE_ROWS)),
            "set_id",
            "left",
        )
        .selectExpr("*", f"ceil(coalesce(nodes, 1) / {TILE_ROWS}) AS strips")
        .selectExpr("*", "explode(sequence(0L, strips - 1)) AS strip")
        .selectExpr(
            "xxhash64(set_id, strip) AS copy",
            "node",
            "items",
            "IF(pmod(node, strips) = strip, items, 0L)",
        )
        .toDF("copy", "node", "items", "asking")
    )
    blocks = to_blocks(
        replicated.repartition(
            block_count(members.sparkSession, num_pairs, BLOCK_PAIRS), "copy"
        )
    )
    return blocks.map(lambda columns: _build_indexed_block(*columns))


def _build_indexed_block(
    sets: np.ndarray, nodes: np.ndarray, items: np.ndarray, asking: np.ndarray
) -> Block:
    """Build a block with ascending node `keys` and one row per (`node`, `set`) index pair, sorted by that pair."""
    (keys, node), (set_ids, sets) = np.unique(nodes, return_inverse=True), np.unique(
        sets, return_inverse=True
    )
    pair_keys, sums = sum_by_key(
        node * len(set_ids) + sets, np.column_stack([items, asking])
    )
    node, sets, items, asking = (
        column.astype(np.uint32)
        for column in (*np.divmod(pair_keys, len(set_ids)), *sums.T)
    )
    return Block(keys=keys, node=node, set=sets, items=items, asking=asking)


def _merge_nodes(block: Block, new_keys: dict) -> Block:
    return _build_indexed_block(
        block.set, joined(new_keys.values())[block.node], block.items, block.asking
    )


def _split_by_shard(keys: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """Split ascending hash keys across shards that cover equal ranges."""
    return find_runs((((keys >> 32) + (1 << 31)) * shards) >> 32)


def _initialize_level(blocks: RDD) -> tuple[_Level, RDD]:
    """Return the level and its shards, which hold node `keys`, `strength` and `routes` (node indices per block)."""
    shard_count = blocks.getNumPartitions()

    def send_strengths(block: Block) -> Iterator[tuple]:
        strength = np.bincount(
            block.node,
            block.asking * (np.bincount(block.set, block.items)[block.set] - 1),
        )
        return (
            (dest, (block.keys[idx], strength[idx].astype(np.int64)))
            for dest, idx in _split_by_shard(block.keys, shard_count)
        )

    def build_shard(messages: dict) -> Block:
        keys, strength = sum_by_key(
            *(joined(message[part] for message in messages.values()) for part in (0, 1))
        )
        routes = {
            sender: np.searchsorted(keys, block_keys).astype(np.int32)
            for sender, (block_keys, _) in messages.items()
        }
        return Block(keys=keys, strength=strength, routes=routes)

    shards = persist_blocks(
        exchange_messages(blocks.map(send_strengths)).map(build_shard)
    )
    node_counts, weights = zip(
        *shards.map(lambda shard: (len(shard.keys), shard.strength.sum())).collect()
    )
    return _Level(blocks, float(sum(weights)), np.cumsum([0, *node_counts])), shards


def _optimize_level(blocks: RDD, tolerance: float, seeds: Iterator[int]) -> RDD | None:
    """Iterate until the level converges. Return shards with each node's `home_key`, or None if no node moved."""
    level, shards = _initialize_level(blocks)
    singletons = shards.mapPartitionsWithIndex(
        partial(_init_singleton_communities, level.offsets)
    )
    best = initial = (
        _evaluate_moves(level, singletons, 0) if level.total_weight else None
    )
    shards.unpersist()
    if initial is None:
        return None
    share, failures, step = 1.0, 0, 1
    while best.promise >= tolerance and failures < _PATIENCE:
        candidate = _evaluate_moves(
            level, _move_nodes(best.choices, level.offsets, next(seeds), share), step
        )
        if candidate.modularity > best.modularity:
            best.choices.unpersist()
            best = candidate
            share = min(1.0, 2 * share)
            failures = 0
            step = step + 1
            continue
        candidate.choices.unpersist()
        if candidate.moves:
            share, failures = share / 2, failures + 1
    if best is initial:
        initial.choices.unpersist()
        return None
    return best.choices


def _init_singleton_communities(
    offsets: np.ndarray, number: int, shards: Iterator[Block]
) -> list[Block]:
    ranks = np.arange(offsets[number], offsets[number + 1])
    return [
        replace_arrays(shard, home=ranks, home_key=shard.keys, moves=0)
        for shard in shards
    ]


def _move_nodes(choices: RDD, offsets: np.ndarray, seed: int, share: float) -> RDD:
    """Move a sampled `share` of nodes to their best community if it precedes their current one in the seeded order."""

    def sample_nodes(shard: Block) -> np.ndarray:
        nodes = np.flatnonzero(
            (shard.best != shard.home)
            & (xxhash64(shard.keys, seed) % 1024 < 1024 * share)
        )
        return nodes[np.argsort(shard.best[nodes], kind="stable")]

    def request_keys(shard: Block) -> Iterator[tuple]:
        ranks = shard.best[sample_nodes(shard)]
        return (
            (dest, ranks[idx] - offsets[dest])
            for dest, idx in find_runs(np.searchsorted(offsets, ranks, "right") - 1)
        )

    def send_keys(shard: Block, requests: dict) -> Iterator[tuple]:
        return ((sender, shard.keys[idx]) for sender, idx in requests.items())

    def apply_moves(shard: Block, responses: dict) -> Block:
        nodes = sample_nodes(shard)
        keys = joined(responses.values())
        allowed = xxhash64(seed, keys) < xxhash64(seed, shard.home_key[nodes])
        moved_nodes = nodes[allowed]
        community = shard.home.copy()
        community_key = shard.home_key.copy()
        community[moved_nodes], community_key[moved_nodes] = (
            shard.best[moved_nodes],
            keys[allowed],
        )
        return replace_arrays(
            shard, home=community, home_key=community_key, moves=len(moved_nodes)
        )

    return zip_blocks(
        choices,
        exchange_messages(
            zip_blocks(choices, exchange_messages(choices.map(request_keys)), send_keys)
        ),
        apply_moves,
    )


def _evaluate_moves(level: _Level, shards: RDD, step: int) -> _CommunityAssignment:
    """For each node in `shards`, compute the modularity gain of every community that shares a set with it."""

    def send_communities(shard: Block, volumes: np.ndarray) -> Iterator[tuple]:
        volume = volumes[np.unique(shard.home, return_inverse=True)[1]]
        return (
            (dest, (compress_integers(shard.home[idx]), compress_integers(volume[idx])))
            for dest, idx in shard.routes.items()
        )

    shards = persist_blocks(shards)
    total_weight = level.total_weight
    volumes = all_reduce_by_key(
        shards.map(lambda shard: sum_by_key(shard.home, shard.strength))
    )
    communities = exchange_messages(zip_blocks(shards, volumes, send_communities))
    weights = exchange_messages(
        zip_blocks(
            level.blocks,
            communities,
            partial(_compute_community_weights, shards.getNumPartitions()),
        )
    )
    choices = persist_blocks(
        zip_blocks(
            shards,
            weights,
            partial(_select_best_communities, level.offsets[-1], total_weight),
        ),
        step,
    )
    gain, potential_gain, moves = (
        choices.map(lambda shard: np.array([shard.gain, shard.promise, shard.moves]))
        .sum()
        .tolist()
    )
    shards.unpersist()
    # Round so that floating-point summation order cannot affect whether an iteration is accepted.
    return _CommunityAssignment(
        choices,
        round(gain / total_weight, 10),
        round(2 * potential_gain / total_weight, 10),
        int(moves),
    )


def _compute_community_weights(
    shards: int, block: Block, homes: dict
) -> Iterator[tuple]:
    """Yield each shard's node-to-community edge weights within this block's sets."""
    if not homes:
        return
    labels, volume = (
        joined(expanded(message[part]) for message in homes.values()) for part in (0, 1)
    )
    communities, first_idx, labels = np.unique(
        labels, return_index=True, return_inverse=True
    )
    candidates = block.set.astype(np.int64) * len(communities) + labels[block.node]
    candidates, item_counts = sum_by_key(candidates, block.items.astype(np.int64))
    sets, candidates = np.divmod(candidates, len(communities))
    set_offsets = find_run_starts(sets)
    candidate_counts = np.bincount(sets)
    node_offsets = np.r_[find_run_starts(block.node), len(block.node)]
    for shard, node_range in _split_by_shard(block.keys, shards):
        probe_rows = np.arange(
            node_offsets[node_range.start], node_offsets[node_range.stop]
        )
        probe_rows = probe_rows[block.asking[probe_rows] > 0]
        counts = candidate_counts[block.set[probe_rows]]
        row = np.repeat(probe_rows, counts)
        candidate_idx = np.repeat(
            set_offsets[block.set[probe_rows]] - (np.cumsum(counts) - counts), counts
        ) + np.arange(len(row))
        node, target, num_nodes = (
            block.node[row],
            candidates[candidate_idx],
            node_range.stop - node_range.start,
        )
        weight = block.asking[row] * (
            item_counts[candidate_idx] - (target == labels[node]) * block.items[row]
        )
        pair_keys, weight = sum_by_key(
            target * num_nodes + node - node_range.start, weight
        )
        target, node = np.divmod(pair_keys, num_nodes)
        starts = find_run_starts(target)
        distinct_targets, lengths = target[starts], np.diff(starts, append=len(target))
        deltas = np.diff(communities[distinct_targets], prepend=0)
        yield shard, [
            compress_integers(part)
            for part in (
                deltas,
                volume[first_idx[distinct_targets]],
                lengths,
                node,
                weight,
            )
        ]


def _merge_community_weights(
    nodes: int, shard: Block, ties: dict
) -> tuple[np.ndarray, ...]:
    """Sum a shard's weights over all blocks into (node, community, weight, volume), sorted by node and community."""
    pair_keys, weights, communities, volumes = [], [], [], []
    for num_received, (sender, message) in enumerate(ties.items(), start=1):
        deltas, volume, lengths, node, weight = map(expanded, message)
        communities.append(np.cumsum(deltas))
        volumes.append(volume)
        pair_keys.append(
            shard.routes[sender][node].astype(np.int64) * nodes
            + np.repeat(communities[-1], lengths)
        )
        weights.append(weight)
        if num_received == len(ties) or sum(map(len, pair_keys[1:])) >= max(
            _PENDING_TIES, len(pair_keys[0])
        ):
            pair_keys, weights = (
                [array] for array in sum_by_key(joined(pair_keys), joined(weights))
            )
            distinct, first_idx = np.unique(joined(communities), return_index=True)
            communities = [distinct]
            volumes = [joined(volumes)[first_idx]]
    node, community = np.divmod(pair_keys[0], nodes)
    return (
        node,
        community,
        weights[0],
        volumes[0][np.searchsorted(communities[0], community)],
    )


def _select_best_communities(
    nodes: int, total_weight: float, shard: Block, ties: dict
) -> Block:
    """Select each node's `best` community. On equal gain, prefer its current community, then the greatest key."""
    if not ties:
        return replace_arrays(shard, best=shard.home, gain=0.0, promise=0.0)
    node, community, weight, volume = _merge_community_weights(nodes, shard, ties)
    strength = shard.strength[node].astype(float)
    is_current = community == shard.home[node]
    gain = weight - strength * (volume - is_current * strength) / total_weight
    starts = find_run_starts(node)
    max_gain = np.maximum.reduceat(gain, starts)
    current_gain = gain[is_current]
    best = np.where(
        current_gain == max_gain,
        shard.home,
        np.maximum.reduceat(np.where(gain == max_gain[node], community, -1), starts),
    )
    return replace_arrays(
        shard,
        best=best,
        gain=current_gain.sum(),
        promise=(max_gain - current_gain).sum(),
    )


# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

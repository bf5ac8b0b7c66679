"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint is split into 32 two-bit segments whose popcounts are its coordinates. Flipping one bit changes
one coordinate by one, so the Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints. A range join on Manhattan distance therefore has no false negatives, and an exact check follows it.

Points are indexed in a few grids, each with unit cells over a subset of the axes. The grids are chosen so that any
two points within the distance threshold are at most one step apart in some grid, so each cell is joined with itself
and the cells one step below it. Inputs with billions of points use more grids with more axes, which reduces
false-positive candidates without changing the matches.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trendloom.llm.batches import (
    to_utf8_bytes,
    lengths_to_offsets,
    split_by_size,
    sliced_udf,
    expand_ranges,
)
from trendloom.operators.components import connected_components
from trendloom.operators.joins import (
    prepare_join_side,
    lookup_join,
    checkpoint_with_size,
    tiled_join,
)
from trendloom.workspace import checkpoint, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Skewed cells are split into blocks of about this many points, and their block pairs are distributed across tiles.
BLOCK_POINTS = 256
TILE_BLOCKS = 32

_AXES = 32
_LOW_BITS_MASK = 0x5555555555555555
_PAIR_BATCH_SIZE = 1 << 20
_REFINEMENT_LEVELS = range(4)
# Approximate number of point pairs that can be compared in the time it takes to shuffle one row.
_PAIRS_PER_ROW = 40

Grid = frozenset[int]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half of the shingles, counting duplicates. A text with fewer than `shingle_words` words is a single
    shingle. Null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    def hash_text(utf8: bytes) -> bytes:
        words = utf8.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, to_utf8_bytes(texts))), "<i8")
        )

    return sliced_udf(hash_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each input row (doc_id, text).

    Fingerprints match if their Hamming distance is at most `max_distance`, and `component_id` is the smallest doc_id
    in the connected component. Fingerprints are deduplicated before the search, so large groups of exact duplicates
    are cheap. Null and empty texts have fingerprint zero and match like any other. Duplicate input rows each produce
    an output row. A null doc_id never labels a group, so component_id is null only if all its doc_ids are null.
    Other columns are ignored.
    """
    fingerprints_df = materialize(
        docs_df.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    points_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    points_df = materialize(points_df)
    components_df = connected_components(find_spanning_edges(points_df, max_distance))
    components_df = prepare_join_side(
        components_df.select(F.col("node").alias("fingerprint"), "component")
    )
    members_df = checkpoint(
        points_df.join(components_df, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = lookup_join(
        members_df, component_ids_df, "component", "fingerprint"
    ).select("fingerprint", "component_id")
    groups_df = lookup_join(fingerprints_df, lookup_df, "fingerprint", "doc_id")
    return groups_df.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Retained rows are deduplicated on (doc_id, text). Rows with a null doc_id are all kept.
    """
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, max_distance)
    canonical_counts_df = groups_df.groupBy("doc_id").agg(
        F.count_if(F.col("doc_id") == F.col("component_id")).alias("leads")
    )
    duplicate_ids = checkpoint_with_size(
        canonical_counts_df.filter(F.col("leads") != 1)
    )
    repeated_ids_df = duplicate_ids.rows.filter(F.col("leads") > 1)

    def filter_docs(ids_df: DataFrame, how: str) -> DataFrame:
        ids_df = ids_df.select("doc_id").hint(duplicate_ids.strategy).alias("ids")
        return docs_df.alias("docs").join(
            ids_df, F.col("docs.doc_id") == F.col("ids.doc_id"), how
        )

    unique_df = filter_docs(duplicate_ids.rows, "left_anti")
    return (
        unique_df
        if repeated_ids_df.isEmpty()
        else unique_df.union(
            filter_docs(repeated_ids_df, "left_semi").dropDuplicates(["doc_id", "text"])
        )
    )


def find_spanning_edges(
    points_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_points: int = BLOCK_POINTS,
    refinement: int | None = None,
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints that preserve the match graph's connected components.

    Each task reduces its matches to a spanning forest to avoid emitting every pair in a dense group. `refinement`
    (see `build_covering_grids`) affects only the cost and defaults to the cheapest level for the number of points.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(
            f"the bit distance lies between 0 and 63, not at {max_distance}"
        )
    if refinement is None:
        refinement = choose_refinement(points_df.count(), max_distance)
    blocks_df = materialize(
        _build_blocks(
            points_df, build_covering_grids(max_distance, refinement), block_points
        )
    )
    probes_df = blocks_df.select(
        F.explode(_own_and_lower_cells(F.col("cell"))).alias("cell"),
        F.col("cell").alias("guest_cell"),
        F.col("block").alias("guest_block"),
        F.col("points").alias("guests"),
    ).filter(F.col("cell").isNotNull())
    should_compare = F.expr(
        "guest_cell != cell OR guest_block < block OR (guest_block = block AND size(points) > 1)"
    )
    block_pairs_df = (
        tiled_join(probes_df, blocks_df, "cell", TILE_BLOCKS)
        .filter(should_compare)
        .select("guests", "points")
    )
    return block_pairs_df.mapInArrow(
        partial(_find_block_edges, max_distance=max_distance), "a bigint, b bigint"
    )


def build_covering_grids(max_distance: int, refinement: int) -> list[Grid]:
    """Build sets of axes such that, for any `max_distance` unit steps, some set contains at most one step.

    The axes are split into max_distance // 2 + 1 disjoint groups, so by the pigeonhole principle one group contains
    at most one step. The axes outside each group are split into parts, and the group is extended with every
    combination of `refinement` parts. Each combination omits max_distance - 1 parts, enough to exclude all but one step.
    """
    num_groups = max_distance // 2 + 1
    num_parts = max(0, max_distance - 1) + refinement
    grids = []
    for group in range(num_groups):
        group_axes = frozenset(range(group, _AXES, num_groups))
        other_axes = [axis for axis in range(_AXES) if axis not in group_axes]
        extensions = combinations(
            (other_axes[part::num_parts] for part in range(num_parts)), refinement
        )
        grids += (group_axes.union(*extension) for extension in extensions)
    return list(dict.fromkeys(grids))


def choose_refinement(num_points: int, max_distance: int) -> int:
    """Choose the refinement level with the lowest estimated cost in shuffled rows and false-positive comparisons."""

    def estimate_cost_per_point(refinement: int) -> float:
        # Per axis, a random popcount is nonzero with probability 3/4; two are equal with 3/8 and differ by one with 1/2.
        num_axes = np.array(
            [len(grid) for grid in build_covering_grids(max_distance, refinement)]
        )
        collision_probability = (3 / 8) ** num_axes + num_axes / 2 * (3 / 8) ** (
            num_axes - 1
        )
        return np.sum(
            _PAIRS_PER_ROW * (1 + 3 / 4 * num_axes)
            + num_points / 2 * collision_probability
        )

    return next(
        (
            level
            for level in _REFINEMENT_LEVELS
            if estimate_cost_per_point(level) <= estimate_cost_per_point(level + 1)
        ),
        _REFINEMENT_LEVELS.stop,
    )


def _build_blocks(
    points_df: DataFrame, grids: Sequence[Grid], block_points: int
) -> DataFrame:
    """Group the fingerprints in each grid `cell` into `points` arrays of bounded size, indexed by `block`."""
    cells_df = points_df.select(
        "fingerprint", F.explode(_grid_cells(F.col("fingerprint"), grids)).alias("cell")
    )
    skewed_cells_df = (
        cells_df.groupBy("cell")
        .agg(F.ceil(F.count("*") / block_points).alias("blocks"))
        .filter("blocks > 1")
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).alias(
        "block"
    )
    blocks = lookup_join(cells_df, skewed_cells_df, "cell", "fingerprint").groupBy(
        "cell", block
    )
    return blocks.agg(F.collect_list("fingerprint").alias("points"))


def _grid_cells(bits: Column, grids: Sequence[Grid]) -> Column:
    """Return a point's cell in each grid.

    Each segment holds its popcount in unary, or the unused code 0b10 if its axis is not in the grid.
    """
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    counts = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    masks = [sum(0b11 << 2 * axis for axis in grid) for grid in grids]
    return F.array(
        *(
            counts.bitwiseAND(_bigint_literal(mask)).bitwiseOR(
                _bigint_literal(_LOW_BITS_MASK << 1 & ~mask)
            )
            for mask in masks
        )
    )


def _own_and_lower_cells(cell: Column) -> Column:
    """Return the cell and, for each axis, the neighbouring cell one step lower, or null if there is none."""

    def decrement_axis(axis: int) -> Column:
        count = F.shiftrightunsigned(cell, 2 * axis).bitwiseAND(0b11)
        top_bit = F.when(count == 0b01, _bigint_literal(0b01 << 2 * axis)).when(
            count == 0b11, _bigint_literal(0b10 << 2 * axis)
        )
        return cell.bitwiseXOR(top_bit)

    return F.array(cell, *map(decrement_axis, range(_AXES)))


def _bigint_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("bigint")


def encode_unary_counts(bits: np.ndarray) -> np.ndarray:
    """Encode segment popcounts in unary, so the Hamming distance between encodings equals the Manhattan distance."""
    low = bits & _LOW_BITS_MASK
    high = (bits >> 1) & _LOW_BITS_MASK
    return low | high | (low & high) << 1


def _find_block_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probes, points = (
            column.flatten().to_numpy().view(np.uint64) for column in batch.columns
        )
        probe_counts, point_counts = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        starts, pair_counts = (
            np.repeat(values, probe_counts)
            for values in (lengths_to_offsets(point_counts)[:-1], point_counts)
        )
        for chunk in split_by_size(pair_counts, _PAIR_BATCH_SIZE):
            a = np.repeat(probes[chunk], pair_counts[chunk])
            b = points[expand_ranges(starts[chunk], pair_counts[chunk])]
            in_range = (
                np.bitwise_count(encode_unary_counts(a) ^ encode_unary_counts(b))
                <= max_distance
            )
            a, b = a[in_range], b[in_range]
            is_match = np.bitwise_count(a ^ b) <= max_distance
            yield pa.record_batch(
                list(_forest(a[is_match].view(np.int64), b[is_match].view(np.int64))),
                ["a", "b"],
            )


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a forest that links each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]

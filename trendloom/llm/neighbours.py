"""Approximate nearest neighbour search using a two-level index of random-projection trees.

A routing tree, fitted on a bounded sample, partitions the space into cells, and each vector is assigned to one cell.
Cells are hash-partitioned by id into bounded-size shards so that duplicate vectors do not cause task skew. Each task
builds a forest over all vectors in its shard. Queries are routed only to nearby cells. Within each shard of those
cells, all trees are traversed with a shared priority queue and the vectors in the visited leaves are ranked by exact
distance. Spark then merges the per-shard top-k results.

The number of cells and leaves to search depends on the data, so both levels are calibrated against brute-force
search. Structured data needs few of each; unstructured data uses as many as the target recall requires.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from trendloom.llm.batches import lengths_to_offsets, sliced_udf
from trendloom.llm.projection_trees import Forest, ForestSettings, Router
from trendloom.operators.ranking import top_n
from trendloom.workspace import materialize

DEFAULT_K = 10

_SAMPLES_PER_CELL = 256
_SAMPLING_RANGE = 1 << 40
_QUERY_BLOCK_SIZE = 1_024
_CANDIDATES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class CellPartitioner:
    """Provides column functions that map vectors to cells, fitted on (vec_id, embedding) rows.

    Only a bounded sample is collected to the driver. There is one router per embedding dimension; dimensions too
    rare to appear in the sample fall back to cell 0.
    """

    def __init__(self, vectors_df: DataFrame, k: int, settings: ForestSettings):
        dim_col = F.size("embedding")
        num_rows, num_values, max_dim = (
            stat or 1
            for stat in vectors_df.agg(
                F.count("*"), F.sum(dim_col), F.max(dim_col)
            ).first()
        )
        num_cells = max(settings.min_cells, ceil(num_values / settings.shard_values))
        sample_size = min(
            num_rows,
            num_cells * _SAMPLES_PER_CELL,
            ceil(settings.sample_values / max_dim),
        )
        sample_key = F.pmod(
            F.xxhash64("vec_id", F.lit(settings.seed)), F.lit(_SAMPLING_RANGE)
        )
        sample_df = (
            vectors_df.where(sample_key < 2 * _SAMPLING_RANGE * sample_size // num_rows)
            .groupBy("vec_id")
            .agg(F.min("embedding"))
        )
        samples_by_dim = defaultdict(list)
        for chunk in (
            sample_df.orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()
            .column(1)
            .chunks
        ):
            for vector in _to_numpy_vectors(chunk):
                samples_by_dim[len(vector)].append(vector)
        routers = {
            dim: Router(
                np.array(sample), sample_size / num_rows, num_cells, k, settings
            )
            for dim, sample in samples_by_dim.items()
        }
        self.count = max((router.cells for router in routers.values()), default=1)
        self._routers = vectors_df.sparkSession.sparkContext.broadcast(routers)

    def home(self, embedding: Column | str) -> Column:
        """Return the cell a vector is assigned to."""
        return self._asking(Router.home, 0, pa.int32())(embedding)

    def route(self, embedding: Column | str) -> Column:
        """Return the cells to search for a query."""
        return self._asking(Router.route, [0], pa.list_(pa.int32()))(embedding)

    def _asking(
        self, router_method: Callable, default, arrow_type: pa.DataType
    ) -> Callable[[Column | str], Column]:
        broadcast_routers = self._routers

        def apply_router(vector: np.ndarray):
            router = broadcast_routers.value.get(len(vector))
            return router_method(router, vector) if router else default

        return sliced_udf(
            lambda embeddings: pa.array(
                map(apply_router, _to_numpy_vectors(embeddings)), arrow_type
            ),
            from_arrow_type(arrow_type),
        )


class _ShardIndex:
    """A forest over a shard's deduplicated vectors, with the ids of each vector in ascending order."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, settings: ForestSettings
    ):
        points, row_to_point = np.unique(vectors, axis=0, return_inverse=True)
        point_indices, self._ids = np.unique(
            np.stack([row_to_point.ravel(), ids]), axis=1
        )
        self._offsets = np.searchsorted(point_indices, np.arange(len(points) + 1))
        self._k = k
        self._forest = Forest(points, settings)
        self._leaves = self._forest.leaves_needed(k, settings.recall, settings.probes)

    def search(self, query_id: int, query: np.ndarray) -> Iterator[dict]:
        scores, max_distance = {}, 0.0
        for distance, point_idx in self._forest.nearest(query, self._leaves):
            if len(scores) >= self._k and distance > max_distance:
                break
            max_distance = distance
            for vec_id in self._ids[
                self._offsets[point_idx] : self._offsets[point_idx + 1]
            ][: self._k + 1].tolist():
                if vec_id != query_id:
                    scores.setdefault(vec_id, distance)
        for score, vec_id in sorted(
            (score, vec_id) for vec_id, score in scores.items()
        )[: self._k]:
            yield {"query_id": query_id, "vec_id": vec_id, "score": score}


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query as (query_id, rank, vec_id, score).

    Both inputs need (vec_id, embedding); other columns are ignored. `score` is the exact Euclidean distance in double
    precision, and ties go to the smaller vec_id. A query only matches vectors of the same dimension and never its own
    id. Rows are dropped if the id is null or the vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate ids in `vectors` are returned once, scored by their nearest vector. Duplicate ids in `queries`
    are deduplicated by keeping the lexicographically smallest vector.
    """
    vectors_df = _filter_valid_vectors(vectors)
    partitioner = CellPartitioner(vectors_df, k, settings)
    vectors_df = materialize(
        vectors_df.withColumn("cell", partitioner.home("embedding"))
    )
    queries_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries_df = queries_df.withColumn(
        "route", partitioner.route("embedding")
    ).withColumn("cell", F.explode("route"))

    shard_offsets = _compute_shard_offsets(
        vectors_df, partitioner.count, settings.shard_values
    )
    shard_start, shard_stop = (
        F.get(F.lit(shard_offsets), F.col("cell") + step) for step in (0, 1)
    )

    def with_shard_and_phase(df: DataFrame, shard: Column, is_query: bool) -> DataFrame:
        # Sorting by `phase` places the vectors of each dimension immediately before the queries of that dimension.
        phase = 2 * F.size("embedding") + int(is_query)
        return df.select(
            "vec_id", "embedding", phase.alias("phase"), shard.alias("shard")
        )

    candidates_df = (
        with_shard_and_phase(
            vectors_df,
            (shard_start + F.pmod(F.xxhash64("vec_id"), shard_stop - shard_start)).cast(
                "int"
            ),
            False,
        )
        .union(
            with_shard_and_phase(
                queries_df, F.explode(F.sequence(shard_start, shard_stop - 1)), True
            )
        )
        .repartitionById(shard_offsets[-1], F.col("shard"))
        .sortWithinPartitions("phase")
        .mapInArrow(
            partial(_search_shard, k=k, settings=settings),
            from_arrow_schema(_CANDIDATES_SCHEMA),
        )
    )
    # Vectors sharing an id may span several cells. Repartition once for both deduplication and ranking.
    candidates_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    top_k_df = top_n(candidates_df, ["query_id"], [F.col("score"), F.col("vec_id")], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        df.select(F.col("vec_id").cast("bigint"), "embedding")
        .dropna()
        .where(is_finite & is_nonzero)
    )


def _compute_shard_offsets(
    vectors_df: DataFrame, num_cells: int, shard_values: int
) -> list[int]:
    """Return each cell's first shard id, followed by the total shard count.

    The collect is bounded because there are fewer cells than sampled vectors.
    """
    values_per_cell = dict(
        vectors_df.groupBy("cell").agg(F.sum(F.size("embedding"))).collect()
    )
    return lengths_to_offsets(
        [ceil(values_per_cell.get(cell, 1) / shard_values) for cell in range(num_cells)]
    ).tolist()


def _search_shard(
    batches: Iterable[pa.RecordBatch], k: int, settings: ForestSettings
) -> Iterator[pa.RecordBatch]:
    index, query_phase = None, None
    for phase, blocks in groupby(_iter_blocks(batches), key=lambda block: block[0]):
        if phase % 2 == 0:
            _, ids, vectors = zip(*blocks)
            index, query_phase = (
                _ShardIndex(np.concatenate(ids), np.concatenate(vectors), k, settings),
                phase + 1,
            )
        elif phase == query_phase:
            for _, ids, vectors in blocks:
                rows = [
                    row
                    for query_id, query in zip(ids.tolist(), vectors)
                    for row in index.search(query_id, query)
                ]
                yield pa.RecordBatch.from_pylist(rows, _CANDIDATES_SCHEMA)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield bounded-size (phase, ids, vector matrix) blocks, each containing a single phase."""
    for batch in batches:
        phases = batch["phase"].to_numpy()
        boundaries = {
            *np.flatnonzero(np.diff(phases, prepend=-1)).tolist(),
            *range(0, len(batch), _QUERY_BLOCK_SIZE),
            len(batch),
        }
        for start, stop in pairwise(sorted(boundaries)):
            vectors = (
                batch["embedding"][start:stop]
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(stop - start, -1)
            )
            yield int(phases[start]), batch["vec_id"][start:stop].to_numpy(), vectors


def _to_numpy_vectors(embeddings: pa.Array) -> list[np.ndarray]:
    values = embeddings.flatten().to_numpy().astype(np.float64)
    return [
        values[start:stop]
        for start, stop in pairwise(
            lengths_to_offsets(embeddings.value_lengths().to_numpy()).tolist()
        )
    ]

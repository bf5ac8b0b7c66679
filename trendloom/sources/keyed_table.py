"""A Parquet table with one row per key, updated by numbered batches of upserts and deletes."""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.operators.joins import join_null_safe
from trendloom.session import get_shuffle_partitions
from trendloom.sources.commits import CommittedParts
from trendloom.sources.folders import Folder
from trendloom.sources.tables import empty_table

DELETED_COLUMN = "_deleted"
_BATCH, _BUCKET = "_batch", "bucket"
_LAYOUT_FILE = "layout.json"

INITIAL_BUCKETS = 8
# When the average bucket exceeds this size, the table is rebucketed into buckets of half this size.
BUCKET_BYTES = 256 << 20
# A bucket's deltas are compacted into its base once they reach this fraction of the base size, or this count.
# This amortizes the cost of each rewrite and bounds the number of directories a read has to open.
COMPACTION_RATIO = 0.25
MAX_PENDING_BATCHES = 200
# When the selected buckets total at least this size, a Bloom filter drops irrelevant rows before any shuffle.
BLOOM_FILTER_MIN_BYTES = 2 << 20
# The Bloom filter has at most 2^19 words. Each value sets three bits in a single word.
_BLOOM_WORD_EXPR = "shiftrightunsigned(_hash, 45)"
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (24, 30, 36)
)


@dataclass
class _Layout:
    """Manifest of each bucket's parts as (directory, size in bytes): the base first, followed by its deltas."""

    parts: list[list[tuple[str, int]]]

    def folders(self) -> set[str]:
        return {folder for bucket in self.parts for folder, _ in bucket}


class KeyedTable:
    """A table hash-bucketed on `bucket_by`, a subset of the key columns. Keys may be null.

    A batch writes only its own rows, and reads and compacts only the affected buckets. Buckets grow in number
    rather than size, so the cost of a batch does not scale with the table. Commits are idempotent per batch ID,
    so a job can be replayed or restarted at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        compact_after: int = 10,
    ):
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        if not set(self._bucket_by) <= set(keys):
            raise ValueError(
                f"a table is divided by its keys, not by {self._bucket_by}"
            )
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, {DELETED_COLUMN} boolean, {_BATCH} bigint"
        self._compact_after = compact_after
        self._folder = Folder(spark, path)
        self._commits = CommittedParts(spark, path, "batch")
        self._written: set[str] = set()

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 for a new table."""
        return max(self._commits.numbers(), default=-1)

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert `rows`, which must be unique by key. Rows with `_deleted` set to true delete their key instead."""
        if batch_id <= self.last_batch():
            return
        layout = self._layout()
        self._append(layout, batch_id, rows)
        size = sum(size for bucket in layout.parts for _, size in bucket)
        if size > len(layout.parts) * BUCKET_BYTES:
            table_df, layout = self._rows(layout.parts), _Layout(
                [[] for _ in range(ceil(2 * size / BUCKET_BYTES))]
            )
            self._append(layout, batch_id, table_df)
        elif buckets_to_compact := [
            bucket for bucket in layout.parts if self._is_due_for_compaction(bucket)
        ]:
            compacted_df = self._rows(buckets_to_compact)
            for bucket in buckets_to_compact:
                bucket.clear()
            self._append(layout, batch_id, compacted_df)
        Folder(self._spark, self._commits.path(batch_id)).write_note(
            _LAYOUT_FILE, json.dumps(asdict(layout))
        )
        self._commits.commit(batch_id)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ID `before`.

        Pass `near`, a DataFrame with the `bucket_by` columns, to prune the read to the buckets its rows hash to.
        The result includes every row that matches `near` on those columns, and may include non-matching rows.
        """
        buckets = self._layout(before).parts
        if near is not None and any(buckets):
            bucket_ids = near.select(self._bucket(len(buckets))).distinct().collect()
            buckets = [buckets[bucket_id] for (bucket_id,) in bucket_ids]
            if (
                sum(size for bucket in buckets for _, size in bucket)
                >= BLOOM_FILTER_MIN_BYTES
            ):
                return self._rows(buckets, self._sieve(near))
        return self._rows(buckets)

    def superseded_paths(self) -> list[str]:
        """List the directories no longer needed for reads or restarts, including those left by interrupted runs."""
        dir_names = self._folder.subfolders() if self._folder.exists() else []
        write_dirs = [name for name in dir_names if name.startswith("rows-")]
        bucket_dirs = {
            folder
            for write_dir in write_dirs
            for folder in self._bucket_folders(write_dir).values()
        }
        return [
            f"{self._folder.path}/{folder}"
            for folder in sorted(bucket_dirs - self._needed())
        ]

    def clean_up(self) -> None:
        """Delete superseded directories written by this instance. Call only when no reader uses an older snapshot.

        Directories from other runs are left to the table's owner, who can list them with `superseded_paths`.
        """
        for folder in self._written - self._needed():
            self._folder.remove(folder)
            self._written.remove(folder)

    def _needed(self) -> set[str]:
        return (
            self._layout().folders() | self._layout(before=self.last_batch()).folders()
        )

    def _layout(self, before: int | None = None) -> _Layout:
        batch_ids = [
            batch_id
            for batch_id in self._commits.numbers()
            if before is None or batch_id < before
        ]
        if not batch_ids:
            return _Layout([[] for _ in range(INITIAL_BUCKETS)])
        return _Layout(
            **json.loads(
                Folder(self._spark, self._commits.path(batch_ids[-1])).read_note(
                    _LAYOUT_FILE
                )
            )
        )

    def _hash(self) -> Column:
        return F.xxhash64(
            *(F.col(name).cast(self._schema[name].dataType) for name in self._bucket_by)
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(self._hash(), F.lit(num_buckets)).alias(_BUCKET)

    def _sieve(self, near: DataFrame) -> DataFrame:
        """Build a Bloom filter over `near` as (_word, _bits) rows. Its size is bounded, so it is safe to broadcast."""
        by_word = near.select(self._hash().alias("_hash")).groupBy(
            F.expr(f"{_BLOOM_WORD_EXPR} AS _word")
        )
        return F.broadcast(by_word.agg(F.expr(f"bit_or({_BLOOM_MASK_EXPR}) AS _bits")))

    def _append(self, layout: _Layout, batch_id: int, rows: DataFrame) -> None:
        """Write `rows` to a new directory and add a part to `layout` for each bucket that receives data."""
        write_dir = f"rows-{batch_id:08d}-{uuid.uuid4().hex[:12]}"
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else F.lit(False)
        )
        output_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema),
            is_deleted.alias(DELETED_COLUMN),
            F.lit(batch_id).cast("bigint").alias(_BATCH),
            self._bucket(len(layout.parts)),
        )
        # Salt the write: until the table is rebucketed, a bucket may get far more rows than one task should write.
        tasks_per_bucket = ceil(get_shuffle_partitions(self._spark) / len(layout.parts))
        repartitioned_df = output_df.repartition(
            _BUCKET, F.pmod(F.hash(*self.keys), F.lit(tasks_per_bucket))
        )
        repartitioned_df.write.partitionBy(_BUCKET).parquet(
            f"{self._folder.path}/{write_dir}"
        )
        for bucket_id, folder in self._bucket_folders(write_dir).items():
            layout.parts[bucket_id].append((folder, self._folder.size(folder)))
            self._written.add(folder)

    def _bucket_folders(self, write_dir: str) -> dict[int, str]:
        specs = (
            name.partition("=")
            for name in Folder(
                self._spark, f"{self._folder.path}/{write_dir}"
            ).subfolders()
        )
        return {
            int(value): f"{write_dir}/{_BUCKET}={value}"
            for column, _, value in specs
            if column == _BUCKET
        }

    def _rows(
        self,
        buckets: Sequence[list[tuple[str, int]]],
        bloom_df: DataFrame | None = None,
    ) -> DataFrame:
        def scan_parts(parts: Iterable[tuple[str, int]]) -> DataFrame:
            reader = self._spark.read.schema(self._stored_schema).option(
                "recursiveFileLookup", True
            )
            parts_df = reader.parquet(
                *(self._folder.pattern(folder) for folder, _ in parts)
            )
            if bloom_df is None:
                return parts_df
            might_contain = F.expr(
                f"_word = {_BLOOM_WORD_EXPR} AND (({_BLOOM_MASK_EXPR}) & ~_bits) = 0"
            )
            return (
                parts_df.withColumn("_hash", self._hash())
                .join(bloom_df, might_contain, "left_semi")
                .drop("_hash")
            )

        if not any(buckets):
            return empty_table(self._spark, self._schema)
        df = scan_parts(bucket[0] for bucket in buckets if bucket)
        if delta_parts := [part for bucket in buckets for part in bucket[1:]]:
            deltas_df = scan_parts(delta_parts)
            value_cols = [name for name in df.columns if name not in self.keys]
            latest_df = deltas_df.groupBy(*self.keys).agg(
                F.max_by(F.struct(*value_cols), _BATCH).alias("row")
            )
            unchanged_df = join_null_safe(
                df, deltas_df.select(*self.keys), self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(latest_df.select(*self.keys, "row.*"))
        return df.filter(~F.col(DELETED_COLUMN)).select(*self._schema.names)

    def _is_due_for_compaction(self, bucket: list[tuple[str, int]]) -> bool:
        delta_sizes = [size for _, size in bucket[1:]]
        if not delta_sizes or len(delta_sizes) < self._compact_after:
            return False
        return (
            len(delta_sizes) >= MAX_PENDING_BATCHES
            or sum(delta_sizes) >= COMPACTION_RATIO * bucket[0][1]
        )

"""WARC archives as a table of chunks, so that neither writing nor reading holds a whole record in memory.

Each row holds one payload chunk, keyed by record_id and chunk_no, along with its record's header fields.
Every record has at least one row. The reader adds `running_digest`, the SHA-1 of the payload up to and including
the chunk, so a record's last row has its full digest and the payload can be verified without reassembling it.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendloom.llm.batches import get_task_attempt_name, split_into_slices
from trendloom.llm.warc_format import RESPONSE, REVISIT, read_records, write_record
from trendloom.operators.joins import prepare_join_side, lookup_join
from trendloom.session import get_shuffle_partitions
from trendloom.sources.file_tasks import FileSystemClient
from trendloom.sources.folders import Folder, escape_glob
from trendloom.workspace import materialize

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 28
MIN_REVISIT_BYTES = 1_000

# `payload_digest` is the digest declared in the header; `stored_bytes` is the stored payload size, so 0 for a revisit.
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "content_type": pa.string(),
        "http_head": pa.binary(),
        "payload_digest": pa.string(),
        "stored_bytes": pa.int64(),
        "chunk_no": pa.int64(),
        "chunk": pa.binary(),
        "is_last": pa.bool_(),
        "running_digest": pa.string(),
    }
)

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_ROWS, _BATCH_BYTES = 2_048, 4 << 20


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per (page_id, url, html) row, using the UTF-8 html as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id becomes the
    response and the others become revisits of it. Only digests are aggregated, however many duplicates there are.

    A null html is treated as empty, a null or empty url becomes `about:blank`, and a null page_id stays null and sorts
    lowest. Record ids are derived from content, so duplicate rows produce duplicate records; other ties on page_id
    are broken by record id. Other columns are ignored.
    """
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias("url")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    records = pages.select(F.col("page_id").cast("bigint"), url, payload).withColumn(
        "content", F.sha2("payload", 256)
    )
    records = records.withColumn(
        "record_id", _make_record_id(F.to_json(F.struct("page_id", "url", "content")))
    )
    revisits = _find_revisits(records.where(F.length("payload") >= min_revisit_bytes))

    is_revisit = F.col("refers_to").isNotNull()
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_records = records.join(
        prepare_join_side(revisits), "record_id", "left"
    ).select(
        "record_id",
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "url",
        "refers_to",
        "page_id",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.sha1("payload").alias("payload_digest"),
        F.length(stored_payload).cast("bigint").alias("stored_bytes"),
        stored_payload.alias("stored"),
    )
    exploded_chunks = F.posexplode(_pieces(F.col("stored"), chunk_bytes)).alias(
        "chunk_no", "chunk"
    )
    chunks = warc_records.select(
        *warc_records.columns[:-1], exploded_chunks
    ).withColumn("chunk_no", F.col("chunk_no").cast("bigint"))
    return chunks.withColumn(
        "is_last", (F.col("chunk_no") + 1) * chunk_bytes >= F.col("stored_bytes")
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Stream a chunk table into new `.warc.gz` files of about `archive_bytes`, and return the `path` of each.

    A record's chunks must be consecutive within a partition, as produced by `pages_to_chunks` and `read_archives`;
    otherwise the job fails. Each task attempt uses unique file names, and the Parquet `manifest` in the same
    folder lists only files from successful attempts.
    """
    spark = chunks.sparkSession
    output_dir = Folder(chunks.sparkSession, folder)
    rows = chunks.select(
        *(name for name in CHUNK_SCHEMA.names if name != "running_digest")
    )
    manifest = rows.mapInArrow(
        partial(_write_files, folder=output_dir.path, archive_bytes=archive_bytes),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{output_dir.path}/{_MANIFEST}")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each archive in the folder's manifest, or list WARC files recursively if it has none."""
    archive_dir = Folder(spark, folder)
    if archive_dir.exists(_MANIFEST):
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            archive_dir.pattern(_MANIFEST)
        )
        return manifest.select(
            F.concat(F.lit(f"{archive_dir.path}/"), "file").alias("path")
        )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(escape_glob(folder)).select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC file at each `path` into a chunk table. A corrupt record fails the read."""
    paths = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return paths.mapInArrow(
        partial(_read_files, chunk_bytes=chunk_bytes), from_arrow_schema(CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row (page_id, payload_bytes, payload_digest, record_type, refers_to, url) per record read.

    Size and digest describe the bytes actually read. A revisit takes both from the response it references, and
    `refers_to` is that response's page_id; all three are null if the response is missing from `chunks`.
    """
    metadata_columns = [
        "record_id",
        "record_type",
        "refers_to",
        "page_id",
        "url",
        "stored_bytes",
        "running_digest",
    ]
    records = materialize(chunks.where("is_last").select(*metadata_columns))
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    payload_columns = [
        F.col("stored_bytes").alias("payload_bytes"),
        F.col("running_digest").alias("payload_digest"),
    ]
    revisits = records.where(is_revisit).select(
        "record_id", "record_type", "refers_to", "page_id", "url"
    )
    responses = (
        records.where(~is_revisit)
        .select(
            F.col("record_id").alias("refers_to"),
            F.col("page_id").alias("response_page"),
            *payload_columns,
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved_revisits = lookup_join(revisits, responses, "refers_to", "record_id")
    non_revisits = records.where(~is_revisit).select(
        "page_id", *payload_columns, "record_type", "url"
    )
    return resolved_revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("response_page").alias("refers_to"),
        "url",
    )


def _make_record_id(record_key: Column) -> Column:
    """Build a version 8 UUID URN from the SHA-256 of `record_key`."""
    return F.regexp_replace(
        F.sha2(record_key, 256),
        "(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    """Return the record_id of each record with a duplicate payload, and the canonical record's id as `refers_to`."""
    record_keys = materialize(records.select("content", "page_id", "record_id"))
    responses = (
        record_keys.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id"))["record_id"].alias("refers_to"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    joined = lookup_join(record_keys, responses, "content", "record_id")
    return (
        joined.where("record_id != refers_to")
        .select("record_id", "refers_to")
        .distinct()
    )


def _pieces(payload: Column, chunk_bytes: int) -> Column:
    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substr(data, start, F.lit(chunk_bytes))
        )

    # Bind the payload to a lambda variable so it is copied out of its row once instead of once per chunk.
    return F.transform(F.array(payload), split_into_chunks)[0]


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch[part].to_pylist()
        for batch in batches
        for part in split_into_slices(batch["chunk"])
    )

    def iter_record_chunks(first_row: dict) -> Iterator[bytes]:
        for chunk_no, row in enumerate(chain([first_row], rows)):
            if (row["record_id"], row["chunk_no"]) != (
                first_row["record_id"],
                chunk_no,
            ):
                return
            yield row["chunk"]
            if row["is_last"]:
                return

    fs = FileSystemClient()
    for file_index, first_row_in_file in enumerate(rows):
        file_name = f"pages-{get_task_attempt_name()}-{file_index:04d}.warc.gz"
        with fs.create(f"{folder}/{file_name}") as file:
            for record_count, first_row in enumerate(
                chain([first_row_in_file], rows), start=1
            ):
                write_record(file, first_row, iter_record_chunks(first_row))
                if (file_size := file.tell()) >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, "records": record_count, "bytes": file_size}]
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs = FileSystemClient()
    rows = []
    buffered_bytes = 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(fs.open(path), _BATCH_BYTES) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if file.peek(2).startswith(_GZIP_MAGIC)
                else file
            )
            for row in read_records(stream, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["chunk"])
                if len(rows) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

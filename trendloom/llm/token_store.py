"""Token ids stored as seekable zstandard shards, so a reader decompresses only the documents it requests.

Each document is one checksummed frame of little-endian ids, 16 bits wide if the vocabulary allows. A shard's metadata
lists its doc_ids. The Parquet `manifest` lists the shards in order and is written last, so it commits the store:
orphan files from failed or retried tasks are not in the manifest and are never read.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendloom.llm.batches import (
    get_task_attempt_name,
    list_array,
    lengths_to_offsets,
    cache_per_worker,
    packed_array,
    split_by_size,
    split_into_slices,
)
from trendloom.llm.letter_runs import LetterRunSplitter
from trendloom.llm.seekable import FrameReader, FrameWriter
from trendloom.operators.ranking import running_totals
from trendloom.session import get_shuffle_partitions
from trendloom.sources.file_tasks import FileSystemClient
from trendloom.sources.folders import Folder
from trendloom.workspace import checkpoint

TOKENS_PER_SHARD = 1 << 27
DOCS_PER_SHARD = 1 << 20
# When a worker's word cache exceeds this many bytes, it evicts all words except those in the current batch.
REMEMBERED_BYTES = 48 << 20

_MANIFEST = "manifest"
_SHARD_COLUMNS = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_ENCODE_BATCH_BYTES = 8 << 20
_TOKENIZER_CALL_BYTES = 1 << 14
_READ_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenizerSpec:
    """The path to a `tokenizers` file and the end-of-document token id. Only the driver needs the file.

    Set `by_word` if the tokenizer drops whitespace and never uses context across it. A text's ids are then the
    concatenated ids of its words, so workers can cache each word's encoding, which is several times faster.

    Also set `letter_runs` if it pre-tokenizes each run of letters as one piece (except after an apostrophe), normalizes
    it letter by letter, and has no added token that is a word. Words are then split from their punctuation, and purely
    alphabetic ones go straight to the tokenizer's model. The ids are the same, and rare words are much cheaper.
    """

    path: str
    end_id: int
    by_word: bool = False
    letter_runs: bool = False


class _Encoder:
    """Tokenizes texts into uncompressed frame payloads."""

    def __init__(
        self, tokenizer_json: str, end_id: int, by_word: bool, letter_runs: bool
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = by_word
        self._letter_runs = LetterRunSplitter(self._tokenizer) if letter_runs else None
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def frames(self, texts: pa.Array) -> list[bytes]:
        return [
            ids + self._end
            for ids in (
                self._encode_by_word(texts) if self._by_word else self._encode(texts)
            )
        ]

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        for part in split_into_slices(texts, _TOKENIZER_CALL_BYTES):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[part].to_pylist(), add_special_tokens=False
            ):
                yield np.array(encoding.ids, self.id_type).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = (
            self._letter_runs.words(texts)
            if self._letter_runs
            else pc.ascii_split_whitespace(texts)
        )
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, tokenizing only cache misses."""
        positions = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(new_words)]
        )
        ids = self._known_ids.take(cache_indices)
        if self._known_words.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._known_words, self._known_ids = words, ids
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._letter_runs:
            return pa.array(self._encode(words), pa.binary())
        ids, offsets = array("I"), array("q", [0])
        for part in split_into_slices(words, _TOKENIZER_CALL_BYTES):
            for word in words[part].to_numpy(zero_copy_only=False):
                ids.fromlist(self._letter_runs.ids(word))
                offsets.append(len(ids))
        return packed_array(np.array(ids, self.id_type), np.array(offsets))


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerSpec,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenize every (doc_id, text) row into a new store, in ascending doc_id order, and return its manifest.

    Documents are range-partitioned and sorted, and each task writes its own shards. A null or empty text is encoded
    as just the end id. Rows with a duplicate doc_id are all stored, ordered by text. Rows with a null doc_id cannot
    be looked up and are dropped. Other columns are ignored, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    store = Folder(docs.sparkSession, folder)
    if store.exists(_MANIFEST):
        raise FileExistsError(f"{folder} holds a token store already")
    tokenizer_json = Path(tokenizer.path).read_text(encoding="utf-8")
    make_encoder = cache_per_worker(
        spark,
        _Encoder,
        tokenizer_json,
        tokenizer.end_id,
        tokenizer.by_word,
        tokenizer.letter_runs,
    )
    write_partition = partial(
        _write_shards,
        folder=store.path,
        make_encoder=make_encoder,
        shard_tokens=shard_tokens,
    )
    shards = checkpoint(
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        )
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, f"{_SHARD_COLUMNS}, task bigint, number bigint")
    )
    shards_with_totals = running_totals(
        shards, [], [F.col("task"), F.col("number")], "n_tokens"
    )
    manifest = shards_with_totals.withColumn(
        "start", F.col("running_total") - F.col("n_tokens")
    )
    manifest.drop("task", "number", "running_total").write.parquet(
        f"{store.path}/{_MANIFEST}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: file, first_doc_id, last_doc_id, n_docs, n_tokens and `start` (global token offset)."""
    return spark.read.schema(f"{_SHARD_COLUMNS}, start bigint").parquet(
        Folder(spark, folder).pattern(_MANIFEST)
    )


def read_token_store(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for all documents, or only for those in `doc_ids`.

    `start` is the document's global token offset. `ids` is an array of ints or, if `packed`, their
    little-endian 32-bit bytes. Shards are pruned by doc_id range, and only the requested frames are fetched.
    A frame checksum mismatch fails the read.
    """
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
    read_partition = partial(
        _read_shards,
        folder=Folder(spark, folder).path,
        wanted=requested_ids,
        packed=packed,
    )
    shards = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    ids_type = "binary" if packed else "array<int>"
    return shards.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    make_encoder: Callable[[], _Encoder],
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    documents = chain.from_iterable(
        zip(
            batch["doc_id"][part].to_pylist(),
            make_encoder().frames(batch["text"][part]),
        )
        for batch in batches
        for part in split_into_slices(batch["text"], _ENCODE_BATCH_BYTES)
    )
    fs = FileSystemClient()
    partition_id = TaskContext.get().partitionId()
    for shard_index, first_doc in enumerate(documents):
        file_name = f"tokens-{get_task_attempt_name()}-{shard_index:04d}.zst"
        bytes_per_id = make_encoder().id_type.itemsize
        doc_ids, token_count = [], 0
        with fs.create(f"{folder}/{file_name}") as file:
            writer = FrameWriter(file)
            for doc_id, frame in chain([first_doc], documents):
                writer.add(frame)
                doc_ids.append(doc_id)
                token_count += len(frame) // bytes_per_id
                if token_count >= shard_tokens or len(doc_ids) == DOCS_PER_SHARD:
                    break
            writer.finish(np.array([bytes_per_id, *doc_ids], "<i8").tobytes())
        shard = {
            "file": file_name,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_docs": len(doc_ids),
        }
        yield pa.RecordBatch.from_pylist(
            [
                shard
                | {"n_tokens": token_count, "task": partition_id, "number": shard_index}
            ]
        )


def _read_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    wanted: np.ndarray | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    fs = FileSystemClient()
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        if (
            wanted is not None
            and not (
                (wanted >= shard["first_doc_id"]) & (wanted <= shard["last_doc_id"])
            ).any()
        ):
            continue
        with fs.open(f"{folder}/{shard['file']}") as file:
            reader = FrameReader(file)
            (bytes_per_id,), doc_ids = np.split(np.frombuffer(reader.note, "<i8"), [1])
            token_counts = reader.sizes // bytes_per_id
            offsets = shard["start"] + lengths_to_offsets(token_counts)
            frame_indices = (
                np.arange(len(doc_ids))
                if wanted is None
                else np.flatnonzero(np.isin(doc_ids, wanted))
            )
            for indices in (
                frame_indices[part]
                for part in split_by_size(
                    token_counts[frame_indices], _READ_BATCH_TOKENS
                )
            ):
                ids = np.frombuffer(
                    b"".join(reader.read(indices)), f"<u{bytes_per_id}"
                ).astype("<i4")
                ids_per_doc = (packed_array if packed else list_array)(
                    ids, lengths_to_offsets(token_counts[indices])
                )
                columns = {
                    "doc_id": doc_ids[indices],
                    "start": offsets[indices],
                    "n_tokens": token_counts[indices],
                    "ids": ids_per_doc,
                }
                yield pa.record_batch(columns)

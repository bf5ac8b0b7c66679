"""Queries that run each corpus operator over a full table in a data directory and return an auditable result."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm import bpe, warc
from trendloom.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, format_records
from trendloom.llm.decontamination import find_leaks
from trendloom.llm.neighbours import find_nearest_neighbours
from trendloom.llm.secret_scan import DETECTORS, find_secrets
from trendloom.llm.simhash import find_near_duplicate_groups
from trendloom.llm.tables import repartition_small_file, read_table, get_tokenizer_path
from trendloom.llm.token_store import TokenizerSpec, read_token_store, write_token_store
from trendloom.llm.toxicity import REJECT_SCORE, ToxicityModel, train_toxicity_model
from trendloom.llm.url_filter import ALLOW, BLOCK, classify_urls, mine_url_rules
from trendloom.operators.joins import join_null_safe, prepare_join_side
from trendloom.workspace import create_scratch_folder

BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
QUERY_SAMPLE_INTERVAL = 100
# WARC records require a date, but the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime.fromtimestamp(0, UTC)


def compute_chat_digests(
    records: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format chat records (conv_id, position, record), parse the output, and aggregate it per conversation.

    `turns_sha256` hashes each turn's role and text, both newline-terminated. `loss_sha256` and `loss_chars` cover the
    unescaped text under the loss mask. Partial SHA-256 digests cannot be merged, so this audit, unlike the formatter,
    collects the full text of multi-part conversations. Single-part conversations are hashed before the shuffle.
    """
    is_single_part = F.col("parts") == 1
    turns = template.read_turns(F.col("formatted"))
    parts_df = format_records(records, template).select(
        "conv_id",
        "part",
        "parts",
        F.transform(
            turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        ).alias("turns"),
        F.array_join(
            template.read_trained_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("trained"),
        F.length("formatted").alias("chars"),
    )

    def aggregate_sha256(text: Column) -> Column:
        indexed_part = F.when(~is_single_part, F.struct("part", text.alias("text")))
        full_text = F.array_join(F.sort_array(F.collect_list(indexed_part))["text"], "")
        return F.coalesce(
            F.max(F.when(is_single_part, F.sha2(text, 256))), F.sha2(full_text, 256)
        )

    return parts_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_sha256(F.array_join("turns", "")).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        aggregate_sha256(F.col("trained")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary."""
    return bpe.Vocabulary.from_rank_file(
        get_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its ids and decoded bytes."""
    round_trip = bpe.encode_and_decode("text", load_byte_vocabulary(tokenizer_dir))
    round_trip_df = _read_documents(spark, data_dir).select(
        "doc_id", round_trip.alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        F.expr("length(trip.ids) DIV 4").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest doc_id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and fuzzy matches of benchmark items in the documents, with their edit distance and position."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read them back, returning each one's offset, length and CRC-32."""
    target = target or create_scratch_folder(spark, "tokens")
    path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    tokenizer = TokenizerSpec(path, END_OF_DOCUMENT_ID, by_word=True, letter_runs=True)
    write_token_store(read_table(spark, data_dir, "documents"), target, tokenizer)
    stored_df = read_token_store(spark, target, packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on all labelled documents outside the holdout set."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out(F.col("doc_id")))
        .select("doc_id", "toxic")
    )
    return train_toxicity_model(
        read_table(spark, data_dir, "documents").join(
            prepare_join_side(labels_df), "doc_id"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, rejection flag and holdout flag."""
    score = fit_toxicity_model(spark, data_dir).score("text").alias("score")
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= REJECT_SCORE).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from toxic or low-quality pages.

    Labels are joined to pages on doc_id = page_id.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels_df = read_table(spark, data_dir, "labels")
    labels_df = labels_df.selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS blocked"
    )
    return classify_urls(
        pages_df, mine_url_rules(pages_df.join(labels_df, "page_id")), SITE_RULES
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the strong findings, plus all findings as `kind:start:end`.

    A strong finding's span covers the full regex match. A weak finding's span covers only the value.
    """
    docs_df = _read_documents(spark, data_dir)
    detector_order = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    start = F.when(F.col("strong"), F.col("match_start")).otherwise(F.col("start"))
    span = F.struct(
        start, detector_order, F.concat_ws(":", "kind", start, "end").alias("label")
    )

    def concat_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    counts = {
        f"n_{detector.kind}": F.count_if(F.col("kind") == detector.kind)
        for detector in DETECTORS
        if detector.strong
    }
    span_lists = {
        "base": concat_span_labels(F.when(F.col("strong"), span)),
        "spans": concat_span_labels(span),
    }
    findings_df = (
        find_secrets(docs_df)
        .groupBy("doc_id")
        .agg(*(expr.alias(name) for name, expr in (counts | span_lists).items()))
    )
    report_df = (
        join_null_safe(docs_df.select("doc_id"), findings_df, ["doc_id"], "left")
        .fillna(0, list(counts))
        .fillna("")
    )
    return report_df.select(
        "doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, with duplicates as revisit records, then read back and index the records."""
    chunks = warc.pages_to_chunks(
        repartition_small_file(read_table(spark, data_dir, "pages")),
        UNKNOWN_CAPTURE_TIME,
    )
    archives = warc.write_archives(
        chunks, target or create_scratch_folder(spark, "warc")
    )
    return warc.build_record_index(warc.read_archives(archives)).drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose vec_id is a multiple of 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_file(read_table(spark, data_dir, "documents"))

"""Convert raw documents into token IDs for training.

The pipeline removes toxic documents, near duplicates and documents containing a benchmark item, in that order.
It then redacts secrets and tokenizes the remaining text. Each stage takes (spark, docs, sf_dir), where
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm import bpe
from trendloom.llm.decontamination import drop_contaminated
from trendloom.llm.queries import load_byte_vocabulary, fit_toxicity_model
from trendloom.llm.secret_scan import redact_secrets
from trendloom.llm.simhash import drop_near_duplicates
from trendloom.llm.tables import repartition_small_file, read_table
from trendloom.llm.toxicity import drop_toxic
from trendloom.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item from `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` for modified documents."""
    return redact_secrets(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `lang` and `source` with its byte-level BPE `ids` and token count."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        bpe.encode("text", load_byte_vocabulary()).alias("ids"),
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = repartition_small_file(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

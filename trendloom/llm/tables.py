"""Schemas and readers for the corpus input tables, and path resolution for vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from trendloom.sources.folders import Folder, escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A file in this size range benefits from parallelism, but usually has one row group and is read by a single task.
_REPARTITION_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def repartition_small_file(df: DataFrame) -> DataFrame:
    """Repartition a table read from one small file ahead of expensive per-row work. Return other tables unchanged."""
    spark, files = df.sparkSession, df.inputFiles()
    if (
        len(files) == 1
        and Folder.from_uri(spark, files[0]).size() in _REPARTITION_SIZE_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)

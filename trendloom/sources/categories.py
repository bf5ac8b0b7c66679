"""Read and parse the per-country JSON documents that map category IDs to names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.schemas import INPUT_TABLES
from trendloom.sources.folders import Folder
from trendloom.sources.packed import VISIBLE, original_path
from trendloom.sources.tables import empty_table

# File names are a two-character country code followed by this suffix.
DOCUMENT_SUFFIX = "_category_id.json"
# Parse items individually so that a malformed item does not invalidate the rest.
DOCUMENT_SCHEMA = "items array<string>"
ITEM_SCHEMA = "id string, snippet struct<title: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_category_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the category documents in `folder` as (file_name, file_text), without listing its subfolders."""
    source_dir = Folder(spark, folder)
    glob_pattern = f"{{??,{VISIBLE}??}}{DOCUMENT_SUFFIX}"
    if not source_dir.holds(glob_pattern):
        return empty_table(spark, INPUT_TABLES["category_files"])
    files_df = spark.read.text(source_dir.pattern(glob_pattern), wholetext=True)
    return files_df.select(original_path(F.col("_metadata.file_name")), "value").toDF(
        "file_name", "file_text"
    )


def parse_category_entries(files_df: DataFrame) -> DataFrame:
    """Return one row per country and category ID, with its first name (`category`) and occurrence count (`entries`).

    Unrelated files, items without an ID and invalid JSON documents are skipped. Each country has one
    document, so IDs are deduplicated within that row without a shuffle.
    """
    # Validate the whole document, since `from_json` alone returns partial results for truncated JSON.
    is_single_json_value = "json_array_length('[' || file_text || ']') = 1"
    raw_items = F.from_json("file_text", DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)["items"]
    return (
        files_df.filter(
            f"substr(file_name, 3) = '{DOCUMENT_SUFFIX}' AND {is_single_json_value}"
        )
        .select(
            "file_name",
            F.transform(raw_items, lambda item: F.from_json(item, ITEM_SCHEMA)).alias(
                "items"
            ),
        )
        .selectExpr(
            "file_name", "items.id AS ids", "posexplode(items) AS (position, item)"
        )
        .filter("array_position(ids, item.id) = position + 1")
        .selectExpr(
            "left(file_name, 2) AS country",
            "item.id AS category_id",
            "item.snippet.title AS category",
            "bigint(size(ids) - size(array_remove(ids, item.id))) AS entries",
        )
    )


def build_category_lookup(files_df: DataFrame) -> DataFrame:
    """Build the (country, category_id, category) lookup table, with one row per country and ID."""
    return parse_category_entries(files_df).drop("entries")

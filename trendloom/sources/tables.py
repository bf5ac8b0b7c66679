"""Parquet I/O for input tables and for published tables partitioned by country."""

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.schemas import INPUT_TABLES, PUBLISHED_TABLES, check_schema
from trendloom.sources.folders import escape_glob


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or directory, with its declared schema."""
    return read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_TABLES[table_name]
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its columns in schema order, even if it is partitioned or empty."""
    return spark.read.schema(schema).parquet(escape_glob(path)).select(*schema.names)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def overwrite_by_country(df: DataFrame, path: str) -> None:
    """Overwrite the table at `path`. Each task writes its own files, so large partitions are written in parallel."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "country"
    ).parquet(path)


def require_country_code(country: str) -> str:
    """Validate that a country code is safe to use in a glob pattern or directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9]{2}", country):
        raise ValueError(f"a country code has two letters or digits, not {country!r}")
    return country


class TableStore(Protocol):
    """A storage backend for published tables."""

    def overwrite(self, table_name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, which must match the table's declared schema."""

    def read(self, table_name: str) -> DataFrame:
        """Read a published table."""


@dataclass(frozen=True)
class ParquetStore:
    """Stores each published table in a subdirectory of `folder`, partitioned by country."""

    spark: SparkSession
    folder: str

    def overwrite(self, table_name: str, df: DataFrame) -> None:
        check_schema(table_name, df)
        overwrite_by_country(df, f"{self.folder}/{table_name}")

    def overwrite_country(self, table_name: str, country: str, df: DataFrame) -> None:
        """Overwrite one country's partition, leaving the other partitions untouched.

        Writes directly to the partition path because dynamic partition overwrite would keep stale rows on empty input.
        """
        check_schema(table_name, df)
        partition_path = (
            f"{self.folder}/{table_name}/country={require_country_code(country)}"
        )
        df.filter(F.col("country") == country).drop("country").write.mode(
            "overwrite"
        ).parquet(partition_path)

    def read(self, table_name: str) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/{table_name}", PUBLISHED_TABLES[table_name]
        )

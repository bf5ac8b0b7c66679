"""Smoke test job that checks that a new installation can write, read and count data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendloom.functions.parsing import parse_digits
from trendloom.workspace import checkpoint

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_people(people_df: DataFrame, path: str) -> None:
    """Write the address list to a new folder as CSV with a header, preserving all values."""
    people_df.write.options(**_CSV_OPTIONS).csv(path)


def count_in_zipcode(spark: SparkSession, path: str, zipcode: int) -> DataFrame:
    """Print the CSV's inferred schema and the number of people in `zipcode`. Return the count as num_people."""
    reader = spark.read.options(multiLine=True, **_CSV_OPTIONS)
    inferred_df = reader.csv(path, inferSchema=True)
    inferred_df.printSchema()
    # Read zip codes as strings: numeric parsing would accept malformed values such as `+78727` and `78727.0`.
    fields = [
        StructField(field.name, StringType()) if field.name == "zipcode" else field
        for field in inferred_df.schema
    ]
    people_df = reader.schema(StructType(fields)).csv(path)
    residents_df = people_df.filter(parse_digits(F.col("zipcode")) == zipcode)
    residents_df = checkpoint(residents_df.agg(F.count("*").alias("num_people")))
    print(f"People in zip code {zipcode}: {residents_df.first().num_people}")
    return residents_df

"""Test helpers for the corpus operators. All generated text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import table
from trendloom.llm.tables import SCHEMAS

WORDS = [
    consonant + vowel + suffix
    for consonant in "bdfgklmnprst"
    for vowel in "aeiouéü"
    for suffix in ("n", "la", "rot", "sk")
]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in names})


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Missing trailing fields are null, and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(sql))


def has_python_operator(df: DataFrame, capsys) -> bool:
    df.explain()
    plan = capsys.readouterr().out
    return any(operator in plan for operator in ("Python", "InArrow", "InPandas"))

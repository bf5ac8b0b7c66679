"""Helpers to build small inputs and to compare results."""

import json
import math
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendloom.schemas import INPUT_TABLES


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_input_df(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame for the named input table from dicts. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(name, records), INPUT_TABLES[name])


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[name]))


def make_archive_row(**overrides) -> dict:
    """Build a raw archive row from default values and the given overrides."""
    defaults = {
        "country": "US",
        "video_id": "v1",
        "trending_date": "24.10.01",
        "title": "A title",
        "channel_title": "A channel",
        "category_id": "1",
        "publish_time": "2024-01-08T12:00:00.000Z",
        "tags": 'one|"two"',
        "views": "100",
        "likes": "8",
        "comment_count": "2",
    }
    return defaults | overrides


def make_feed_update(
    update_id: int, fetched_at: str, received_at: str | None = None, **overrides
) -> dict:
    """Build a raw feed update. Timestamps are given as ISO 8601 strings in UTC."""
    return make_archive_row(**overrides) | {
        "update_id": update_id,
        "fetched_at": parse_utc(fetched_at),
        "received_at": parse_utc(received_at or fetched_at),
    }


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_category_document(country: str, category_names: dict[str, str]) -> dict:
    items = [
        {"id": category_id, "snippet": {"title": name}}
        for category_id, name in category_names.items()
    ]
    return {
        "file_name": f"{country}_category_id.json",
        "file_text": json.dumps({"items": items}, indent=1),
    }


def write_files(folder: Path, text_by_path: dict[str, str]) -> str:
    """Write each text to its relative path under `folder`, without newline translation."""
    for relative_path, text in text_by_path.items():
        path = folder / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the session's tasks while `action` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(sql))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a 1e-9 relative tolerance."""
    actual_table = actual.toArrow()
    assert [(f.name, _normalize_type(f.type)) for f in actual_table.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match, ignoring order. Floats use a 1e-9 relative tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    assert _is_close(
        actual_rows, expected_rows
    ), f"{actual_rows} is not {expected_rows}"


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _to_sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    return sorted(
        (_normalize_value(row) for row in arrow_table.to_pylist()), key=_sort_key
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right

"""Test helpers for inspecting and comparing a job's rows, output files and query plans."""

import io
import json
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from feedsync import statements
from feedsync.schemas import TABLE_SCHEMAS
from feedsync.sinks.payloads import get_payload_table

STATEMENTS = statements.load_all()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statements.with_shared_tables(query)).fetchall()


def read_sent_batches(location: Path, posted_day: date) -> list[list[dict]]:
    """Return a day's request bodies in send order, parsed without Spark."""
    partition_dirs = get_payload_table(SparkSession.active(), str(location)).folders(
        [posted_day]
    )
    files = sorted(
        file
        for directory in partition_dirs.values()
        for file in Path(directory).glob("part-*")
    )
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return explain_plan(df)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def assert_matches_statement(actual: DataFrame, job_name: str, data_dir: str):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(STATEMENTS[job_name])
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types)), (
            expected.columns,
            expected_types,
        )
        assert_same_rows(actual, expected.fetchall())


@contextmanager
def override_settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

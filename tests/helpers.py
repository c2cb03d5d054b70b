"""Helpers for writing small input tables and comparing results regardless of row order."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quarterbook.functions.text import WHITE_SPACE
from quarterbook.sources.tables import INPUT_TABLES
from quarterbook.storage.journal import Journal

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append the given rows to each input table as one Parquet file; omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            {col: _ARROW_TYPES[dtype] for col, dtype in INPUT_TABLES[name].items()}
        )
        table_folder = Path(folder) / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        path = table_folder / f"part-{len(list(table_folder.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(folder)


def read_rows(folder: object, table: str | None = None) -> list[dict]:
    """Read the rows of an input table or of a job's Parquet output directory."""
    return pq.read_table(
        f"{folder}/{table}.parquet" if table else str(folder)
    ).to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    rows = (row.asDict(recursive=True) for row in df.collect())
    return [{name: _to_naive_utc(value) for name, value in row.items()} for row in rows]


def _row_sort_key(row: dict) -> list:
    values = (row[name] for name in sorted(row))
    return [
        (
            (False, 0)
            if value is None or isinstance(value, float | list)
            else (True, value)
        )
        for value in values
    ]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order: doubles to nine significant digits, other values exactly."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(row[name], float):
                assert math.isclose(
                    row[name], value, rel_tol=1e-9
                ), f"{name}: {row} != {expected_row}"
            else:
                assert row[name] == value, f"{name}: {row} != {expected_row}"


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    folder = Path(spark.conf.get("spark.eventLog.dir"))

    def wait_for_event_log() -> Path:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return next(folder.glob("local-*"))

    plans = []
    start_offset = wait_for_event_log().stat().st_size
    yield plans
    with wait_for_event_log().open("rb") as log_file:
        log_file.seek(start_offset)
        events = (
            json.loads(line) for line in log_file if b"SQLExecutionStart" in line[:100]
        )
        # Trim expressions embed line breaks in the plan text; strip them to keep one line per node.
        plans += [
            event["physicalPlanDescription"].replace(WHITE_SPACE, "")
            for event in events
        ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a single-table filter and return the number of rows scanned after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


class Stopped(Exception):
    """Raised to simulate the job's process being killed."""


def fail_before_publishing(table: str, after: int = 0):
    """Let a table publish ``after`` versions, then fail between writing and publishing the next."""
    original_record = Journal.record
    publish_counter = count()

    def record_or_fail(journal, *args, **kwargs):
        if (
            journal.folder.path.endswith(f"/{table}/_versions")
            and next(publish_counter) == after
        ):
            raise Stopped(table)
        original_record(journal, *args, **kwargs)

    return mock.patch.object(Journal, "record", record_or_fail)

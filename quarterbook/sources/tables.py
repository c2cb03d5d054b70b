"""Read input tables, each a Parquet file or folder named ``<name>.parquet`` in a data folder."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook import schemas
from quarterbook.errors import MissingInputError
from quarterbook.sources.folders import WHEREABOUTS
from quarterbook.storage.files import Location
from quarterbook.storage.table import Table
from quarterbook.storage.warehouse import STORE_TABLES

log = logging.getLogger(__name__)


def _string_schema(*names: str) -> schemas.Schema:
    return dict.fromkeys(names, "string")


INPUT_TABLES: dict[str, schemas.Schema] = {
    "index_pages": {"page_id": "bigint", **_string_schema("url", "html")},
    "filing_archives": {
        "archive_id": "bigint",
        "archive_path": "string",
        "fetched_at": "timestamp",
        "zip_bytes": "binary",
    },
    "landed_files": {
        "file_id": "bigint",
        **_string_schema("archive_path", "file_name"),
        "file_bytes": "binary",
    },
    "ledger_lines": {
        "line_id": "bigint",
        "archive_path": "string",
        "received_at": "timestamp",
        **_string_schema("data_ref", "reg_ans", "cd_conta_contabil", "descricao"),
        **_string_schema("vl_saldo_inicial", "vl_saldo_final"),
    },
    "registry_files": {
        "file_id": "bigint",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "registry_rows": {"row_id": "bigint", **schemas.OPERATORS},
    "registry_editions": {
        "row_id": "bigint",
        "published_at": "timestamp",
        **schemas.OPERATORS,
    },
    "expense_imports": {"row_id": "bigint", **_string_schema(*schemas.EXPENSES)},
    "summary_imports": {"row_id": "bigint", **_string_schema(*schemas.SUMMARY)},
    "stored_operators": schemas.OPERATORS,
    "stored_expenses": schemas.STORED_EXPENSES,
    "stored_summary": schemas.STORED_SUMMARY,
    "lookup_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        **_string_schema("kind", "cnpj", "search_text"),
        "page_no": "int",
        "page_size": "int",
    },
}


def _table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"


def _require_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    location = _table_location(spark, data_dir, name)
    if not location.exists():
        raise MissingInputError(f"{data_dir} has no table {location.name}")
    return location


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Return the table, or None if it is missing. ``stored_*`` tables may come from a warehouse."""
    location = _table_location(spark, data_dir, name)
    if location.exists():
        df = spark.read.parquet(location.path)
        schemas.require_columns(df, INPUT_TABLES[name], name)
        is_file_table = "binary" in INPUT_TABLES[name].values()
        has_location_cols = is_file_table and {*WHEREABOUTS} <= {*df.columns}
        return df.select(
            *INPUT_TABLES[name], *(WHEREABOUTS if has_location_cols else ())
        )
    if name in STORE_TABLES:
        table = Table(Location(spark, data_dir), STORE_TABLES[name])
        if table.exists():
            return table.read()
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table. Raises :class:`MissingInputError` if it or one of its columns is missing."""
    df = find_table(spark, data_dir, name)
    if df is None:
        raise MissingInputError(f"{data_dir} has no table {name}")
    return df


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table. If it is missing, warn and return an empty DataFrame with its schema."""
    df = find_table(spark, data_dir, name)
    if df is None:
        log.warning("%s has no table %s; going on without its rows", data_dir, name)
        return schemas.empty_table(spark, INPUT_TABLES[name])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the table as a stream that picks up Parquet files as they are added."""
    location = _require_table_location(spark, data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only as a glob; the braces form an exact-match glob.
    return reader.parquet(f"{data_dir}/{{{location.name}}}")


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes with the data in a Parquet folder or warehouse table."""
    location = _table_location(spark, data_dir, name)
    if location.exists():
        return location.fingerprint()
    # Warehouse files are immutable and each load gets a new name, so hashing the paths is enough.
    files = sorted(read_table(spark, data_dir, name).inputFiles())
    return hashlib.sha256(repr(files).encode()).hexdigest()


def input_signature(
    spark: SparkSession, data_dir: str, *names: str, **parameters: object
) -> str:
    """Return a signature that changes when the named tables' files or the parameters change."""
    fingerprints = [
        _require_table_location(spark, data_dir, name).fingerprint() for name in names
    ]
    return repr((fingerprints, sorted(parameters.items())))

"""Read corpus tables from a data directory and locate tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import MissingInputError
from quarterbook.schemas import require_columns
from quarterbook.storage.files import Location

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table. Raises :class:`MissingInputError` if it or a column is missing."""
    location = Location(spark, data_dir) / f"{table_name}.parquet"
    if not location.exists():
        raise MissingInputError(f"{data_dir} has no table {table_name}")
    df = spark.read.parquet(location.path)
    require_columns(df, REQUIRED_COLUMNS[table_name], table_name)
    return df


def vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path`` or ``$TOKENIZER_DIR/<default_name>``. It must exist on every executor."""
    if path is not None:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"give the path of {default_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], default_name)

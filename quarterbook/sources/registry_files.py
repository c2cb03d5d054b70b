"""Read operator registry extracts, whose header names and order drift between editions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from quarterbook.functions.delimited import field_at
from quarterbook.functions.text import cleaned
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.sources.byte_ranges import RANGE_BYTES
from quarterbook.sources.csv_files import CsvColumns
from quarterbook.sources.text_blocks import (
    as_blocks,
    column_names,
    block_error,
    explode_records,
    find_column,
    distribute_for_parsing,
    with_header,
)

# Patterns for each column's lowercased header: the preferred match, then any fallback.
REGISTRY_COLUMNS = {
    "registro_ans": ("^(?=.*registro)(?=.*(ans|operadora))", "registro"),
    "cnpj": ("cnpj",),
    "razao_social": ("^(?=.*razao)(?=.*social)", "razao|denominacao"),
    "modalidade": ("modalidade",),
    "uf": ("^uf$",),
}
REGISTRY_CSV = CsvColumns(
    REGISTRY_COLUMNS, {"registro_ans": "Registro_ANS", "cnpj": "CNPJ"}
)


def _with_column_positions(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split the files into blocks and add each registry column's position in the file."""
    blocks = (
        with_header(
            as_blocks(
                distribute_for_parsing(files), separator=";", range_bytes=range_bytes
            )
        )
        .withColumn("separator", lit(";"))
        .withColumn("names", column_names("header", "separator"))
    )
    positions = {
        col: find_column("names", *patterns)
        for col, patterns in REGISTRY_COLUMNS.items()
    }
    usable = F.col("registro_ans").isNotNull() & F.col("cnpj").isNotNull()
    return (
        with_columns_evaluated_once(blocks, **positions)
        .withColumn("usable", usable)
        .drop("names")
    )


def read_registry_files(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the extracts into a common schema, trimming values and converting blanks to null.

    An extract missing the registration or tax id column produces a single row, with details in
    ``unusable``.
    """
    blocks = _with_column_positions(files, range_bytes)
    report = struct(
        "file_id", "file_name", "header", block_error(blocks).alias("error")
    )
    blocks = blocks.withColumn("unusable", when(~F.col("usable"), report))
    values = (
        cleaned(field_at("fields", name)).alias(name) for name in REGISTRY_COLUMNS
    )
    records = explode_records(blocks, block_key=["file_id", "block_no"])
    return records.select("file_id", "record_no", *values, "unusable")

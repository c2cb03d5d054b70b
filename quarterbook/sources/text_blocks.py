"""Text blocks: the intermediate format for parsing landed files and archive members into records.

A block is a contiguous sequence of complete records from one file. It holds the bytes in
``content``, a 0-based ``block_no``, and the file's ``first_line`` and ``is_utf8``, so any task can
parse it independently. Block 0 starts with the first line. Blocks read by byte range also carry
``records_before``, the number of preceding records.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    inline_outer,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from quarterbook.functions import delimited
from quarterbook.functions.arrays import chunk_array
from quarterbook.functions.text import ColumnOrName, trimmed
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.sizing import spread
from quarterbook.sources.byte_ranges import (
    RANGE_BYTES,
    plan_blocks,
    read_blocks,
    read_chunks,
)
from quarterbook.sources.folders import split_inline_and_external, spill_large_files
from quarterbook.storage.workspace import materialized

_RECORDS_PER_SLICE = 5_000
# Parquet rarely exceeds this compression ratio for text.
_TEXT_COMPRESSION = 100


def distribute_for_parsing(files: DataFrame) -> DataFrame:
    """Spill large files to external storage and repartition so that parsing uses all cores."""
    return spread(spill_large_files(files, "file_bytes", _TEXT_COMPRESSION), "file_id")


def _to_single_blocks(files: DataFrame) -> DataFrame:
    content = coalesce("file_bytes", lit(b""))
    return files.withColumns(
        {
            "is_utf8": is_valid_utf8(content.cast("string")),
            "first_line": delimited.extract_first_line(content),
            "block_no": lit(0),
            "content": content,
        }
    ).drop("file_bytes")


def as_blocks(
    files: DataFrame,
    key: Sequence[str] = ("file_id",),
    separator: str | None = None,
    range_bytes: int = RANGE_BYTES,
    body_of: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read inline files (``file_bytes``) as one block and external files (``address``) as many.

    Null content is treated as empty. If ``separator`` is omitted, it is inferred from each header.
    ``body_of`` filters the first blocks to select the files whose remaining blocks are fetched.
    """
    inline_files, external_files = split_inline_and_external(files)
    if external_files is None:
        return _to_single_blocks(inline_files)
    plan = plan_blocks(external_files.drop("file_bytes"), key, separator, range_bytes)
    if body_of:
        first_blocks = plan.filter("block_no = 0")
        selected_keys = materialized(
            body_of(read_blocks(first_blocks, key, separator)).select(*key)
        )
        plan = first_blocks.unionByName(
            join_dimension(plan.filter("block_no > 0"), selected_keys, key, "left_semi")
        )
    blocks = read_blocks(plan, key, separator)
    return _to_single_blocks(inline_files).unionByName(blocks, allowMissingColumns=True)


def read_first_blocks(files: DataFrame) -> DataFrame:
    """Read block 0 of each file, for jobs that need only headers."""
    return as_blocks(files, body_of=lambda first_blocks: first_blocks.limit(0))


def as_pieces(
    files: DataFrame,
    key: Sequence[str] = ("file_id",),
    range_bytes: int = RANGE_BYTES,
    headers: bool = False,
) -> DataFrame:
    """Like :func:`as_blocks`, but split at character boundaries, for jobs that don't parse records."""
    inline_files, external_files = split_inline_and_external(files)
    if external_files is None:
        return _to_single_blocks(inline_files)
    chunks = read_chunks(external_files.drop("file_bytes"), key, range_bytes, headers)
    return _to_single_blocks(inline_files).unionByName(chunks)


def block_error(blocks: DataFrame) -> Column:
    """Return the error from splitting a block's file into records, or null if there was none."""
    return (col("error") if "error" in blocks.columns else lit(None)).cast("string")


def encoding_name() -> Column:
    """Return the name of the encoding used to decode a block."""
    return when(col("is_utf8"), "utf-8").otherwise("latin-1")


def with_header(blocks: DataFrame) -> DataFrame:
    """Add the file's decoded ``header``."""
    return with_columns_evaluated_once(
        blocks, header=delimited.decode_header("first_line", "is_utf8")
    )


def column_names(header: ColumnOrName, separator: ColumnOrName) -> Column:
    """Parse the header into unquoted, trimmed, lowercase column names."""
    return transform(
        delimited.split_fields(header, separator),
        lambda field: lower(trimmed(delimited.unquoted(field))),
    )


def find_column(names: ColumnOrName, *patterns: str) -> Column:
    """Return the 1-based position of the first name matching a pattern, or null if none matches.

    A later pattern is tried only if no name matches the earlier ones.
    """

    def find_first_match(pattern: str) -> Column:
        matches = transform(names, lambda name: name.rlike(f"(?s){pattern}"))
        return nullif(array_position(matches, True).cast("int"), lit(0))

    return coalesce(*map(find_first_match, patterns))


def _slice_and_repartition(blocks: DataFrame, block_key: Sequence[str]) -> DataFrame:
    """Split each block's ``records`` into slices and rebalance them across partitions."""
    slices = chunk_array("records", _RECORDS_PER_SLICE)
    passthrough_columns = blocks.drop("records").columns
    sliced = blocks.select(
        *passthrough_columns, posexplode(slices).alias("slice_no", "records")
    )
    return sliced.hint("rebalance", *block_key, "slice_no")


def explode_records(
    blocks: DataFrame,
    predicate: Callable[[Column], Column] | None = None,
    block_key: Sequence[str] = (),
) -> DataFrame:
    """Explode ``usable`` blocks into one row per record, split on ``separator`` into ``fields``.

    ``record_no`` is 1-based within a block, offset by ``records_before`` if present. If the blocks
    have ``line_nos``, each record gets its ``line_no``. Records whose text fails ``predicate`` are
    numbered but filtered out before any shuffle. An unusable file is kept as one row without fields.
    Pass ``block_key``, the columns that identify a block, to rebalance the remaining records of
    large files across tasks.
    """
    records_before = (
        zeroifnull("records_before") if "records_before" in blocks.columns else 0
    )

    def number_record(text: Column, index: Column) -> Column:
        fields = [
            (records_before + index + 1).cast("bigint").alias("record_no"),
            text.alias("record"),
        ]
        if "line_nos" in blocks.columns:
            fields.append(get("line_nos", index).alias("line_no"))
        return struct(*fields)

    body = when(
        col("block_no") == 0, substr("content", octet_length("first_line") + 2)
    ).otherwise(col("content"))
    raw_records = delimited.split_records(
        delimited.decode_text(body, "is_utf8"), "separator"
    )
    records = transform(raw_records, number_record)
    if predicate:
        records = F.filter(records, lambda entry: predicate(entry["record"]))

    columns_to_drop = (
        "content",
        "first_line",
        "is_utf8",
        "header",
        "records_before",
        "line_nos",
    )
    passthrough_columns = blocks.drop(*columns_to_drop).columns
    parsed_blocks = blocks.select(
        *passthrough_columns, when(col("usable"), records).alias("records")
    )
    if block_key:
        parsed_blocks = _slice_and_repartition(parsed_blocks, block_key)
    return (
        parsed_blocks.select(*passthrough_columns, inline_outer("records"))
        .filter(col("record").isNotNull() | (~col("usable") & (col("block_no") == 0)))
        .withColumn("fields", delimited.split_fields("record", "separator"))
        .drop("record")
    )

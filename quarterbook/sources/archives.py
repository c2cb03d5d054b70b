"""Read quarterly ZIP archives: identify their quarters, unpack text members and parse expenses."""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.functions.delimited import field_at
from quarterbook.functions.periods import period_key, parse_archive_quarter_or_zero
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ordering import with_row_number
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.sizing import spread
from quarterbook.rules.quarters import (
    DEFAULT_QUARTER_COUNT,
    periods_from_paths,
    with_quarter_from_path,
)
from quarterbook.schemas import CLAIMS_ACCOUNT, QUARTER_KEY
from quarterbook.sources import unzip
from quarterbook.sources.archive_files import extract_members
from quarterbook.sources.filings import (
    detect_layouts,
    parse_filings,
    make_layout_filter,
)
from quarterbook.sources.folders import (
    file_size,
    split_inline_and_external,
    spill_large_files,
)
from quarterbook.sources.text_blocks import (
    as_blocks,
    as_pieces,
    column_names,
    explode_records,
    find_column,
)
from quarterbook.storage.workspace import materialized, working_folder

BLOCK_BYTES = 1 << 20
_BLOCK_KEY = ("archive_id", "member_no", "block_no")

# Maps each ledger line column to its header in the source file.
LEDGER_LINE_HEADERS = {
    "data_ref": "DATA",
    "reg_ans": "REG_ANS",
    "cd_conta_contabil": "CD_CONTA_CONTABIL",
    "descricao": "DESCRICAO",
    "vl_saldo_inicial": "VL_SALDO_INICIAL",
    "vl_saldo_final": "VL_SALDO_FINAL",
}

# Pickle the task module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(unzip)


def build_quarter_manifest(
    archives: DataFrame, quarters: int = DEFAULT_QUARTER_COUNT
) -> DataFrame:
    """Each archive that names a quarter, with that quarter's ``recency`` from 1 for the newest."""
    periods_desc = lit(periods_from_paths(archives)[::-1]).cast("array<int>")
    recency = array_position(periods_desc, period_key()).cast("int")
    return with_quarter_from_path(archives).select(
        "archive_id",
        *QUARTER_KEY,
        recency.alias("recency"),
        (recency <= quarters).alias("selected"),
        file_size(archives, "zip_bytes").alias("size_bytes"),
    )


def _unpack_by_size(
    archives: DataFrame,
    unpack_inline: Callable,
    split_members: Callable,
    block_bytes: int,
) -> DataFrame:
    """Use ``unpack_inline`` on small archives; extract the rest and apply ``split_members``."""
    inline, external = split_inline_and_external(
        spill_large_files(archives, "zip_bytes")
    )
    inputs = spread(
        inline.select("archive_id", "archive_path", "zip_bytes"), "archive_id"
    )
    schema = from_arrow_schema(unzip.BLOCK_SCHEMA)
    blocks = inputs.mapInArrow(partial(unpack_inline, block_bytes=block_bytes), schema)
    if external is None:
        return blocks
    folder = working_folder(archives.sparkSession, "members")
    members, corrupt = extract_members(
        external, folder, isnotnull("member_no"), block_bytes
    )
    error_rows = corrupt.withColumns({"member_no": lit(0), "block_no": lit(0)})
    for df in (
        split_members(members, _BLOCK_KEY[:2], range_bytes=block_bytes),
        error_rows,
    ):
        blocks = blocks.unionByName(df, allowMissingColumns=True)
    return blocks.drop("entry_no", "address")


def unpack_text_blocks(
    archives: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    digests: bool = True,
    body_of: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Unpack ``.csv`` and ``.txt`` members into text blocks of about ``block_bytes``.

    A small archive inlined in ``zip_bytes`` is unpacked by one task; other archives use as many
    tasks as their members need. ``member_no`` is the 1-based index of a text member in its archive.
    An archive that can't be read in full produces no blocks, only one row with ``member_no`` 0 and
    the ``error``. A member with a line too long for a block produces one empty block with an
    ``error``.

    If ``digests`` is false, ``size_bytes`` and ``sha256`` are omitted. See :func:`as_blocks` for
    ``body_of``.
    """
    unpack_inline = partial(unzip.unpack_batches, digests=digests)
    blocks = _unpack_by_size(
        archives, unpack_inline, partial(as_blocks, body_of=body_of), block_bytes
    )
    return blocks if digests else blocks.drop("size_bytes", "sha256")


def unpack_byte_blocks(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like :func:`unpack_text_blocks`, but ignore record boundaries to support any content."""
    unpack_inline = partial(unzip.unpack_batches, digests=True, whole_records=False)
    return _unpack_by_size(archives, unpack_inline, as_pieces, block_bytes).drop(
        "first_line"
    )


def unpack_for_parsing(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Rebalance :func:`unpack_text_blocks` output across tasks, for jobs that parse all records."""
    return unpack_text_blocks(archives, block_bytes, digests=False).hint(
        "rebalance", *_BLOCK_KEY
    )


def _reading_order() -> Column:
    """Return the record sort key: archive, ``.csv`` before ``.txt``, member path and position."""
    is_txt = lower("member_name").endswith(".txt").alias("is_txt")
    return struct(
        "archive_id", is_txt, "member_name", "member_no", "block_no", "record_no"
    )


def _skip_reason() -> Column:
    return when(col("member_no") == 0, "corrupt").when(~col("usable"), "unusable")


def skipped_files(entries: DataFrame) -> DataFrame:
    """Return the corrupt archives and unusable members reported by a reader in this module."""
    skipped = entries.dropna(subset="problem")
    return skipped.select(
        "archive_id", "archive_path", "member_name", "problem", "error"
    )


def read_archives(
    archives: DataFrame, account: str = CLAIMS_ACCOUNT, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return positive expense records and skipped files, unpacking the archives only once.

    ``problem`` is null for expense records. A corrupt archive produces one ``corrupt`` row, and a
    member that lacks a required column or has an ``error`` produces one ``unusable`` row.
    """
    blocks = detect_layouts(
        unpack_text_blocks(
            archives, block_bytes, False, make_layout_filter("ledger", "generic")
        )
    )
    entries = parse_filings(blocks, account, _BLOCK_KEY)
    return (
        entries.where(_skip_reason().isNotNull() | (col("valor_despesas") > 0))
        .withColumns(parse_archive_quarter_or_zero("archive_path"))
        .select(
            "archive_id",
            "archive_path",
            "member_name",
            _skip_reason().alias("problem"),
            "error",
            _reading_order().alias("reading_order"),
            "layout",
            "reg_ans",
            "cnpj",
            "razao_social",
            *QUARTER_KEY,
            "valor_despesas",
        )
    )


def read_ledger_lines(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Read all records of the usable ledger members as raw fields, numbered in read order.

    Also returns the :func:`skipped_files` that may have contained more records.
    """
    ledgers = detect_layouts(unpack_for_parsing(archives, block_bytes)).where(
        (col("layout") == "ledger") | isnotnull("error")
    )
    positions = {
        name: find_column("names", f"^{header.lower()}$")
        for name, header in LEDGER_LINE_HEADERS.items()
    }
    with_column_names = ledgers.withColumn("names", column_names("header", "separator"))
    entries = materialized(
        explode_records(
            with_columns_evaluated_once(with_column_names, **positions)
        ).select(
            *("archive_id", "archive_path", "member_name", "error"),
            _skip_reason().alias("problem"),
            _reading_order().alias("reading_order"),
            *(field_at("fields", name).alias(name) for name in LEDGER_LINE_HEADERS),
        )
    )
    records = entries.where(isnull("problem"))
    records = records.select("archive_id", "reading_order", *LEDGER_LINE_HEADERS)
    metadata = archives.selectExpr(
        "archive_id", "archive_path", "fetched_at AS received_at"
    )
    lines = join_dimension(
        with_row_number(records, ["reading_order"], "line_id"), metadata, ["archive_id"]
    )
    columns = ("line_id", "archive_path", "received_at", *LEDGER_LINE_HEADERS)
    return lines.select(*columns), skipped_files(entries)

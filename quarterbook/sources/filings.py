"""Detect the encoding and layout of filing text files and parse their expense records.

A *ledger* file is a trial balance, with one record per registration and account. Any other file
is *generic*: it may still list expenses by tax id, under filer-specific headers.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    lower,
    sha2,
    struct,
    substring,
    substring_index,
    upper,
    when,
)

from quarterbook.functions.cnpj import fitted_cnpj
from quarterbook.functions.delimited import (
    decode_text,
    field_at,
    split_fields,
    strip_byte_order_mark,
)
from quarterbook.functions.numbers import parse_amount
from quarterbook.functions.periods import parse_archive_quarter_or_zero
from quarterbook.functions.text import empty_if_null, registration_key, trimmed
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.sizing import spread
from quarterbook.schemas import CLAIMS_ACCOUNT, QUARTER_KEY
from quarterbook.sources.byte_ranges import RANGE_BYTES, with_text_digest
from quarterbook.sources.folders import WHEREABOUTS, split_inline_and_external
from quarterbook.sources.text_blocks import (
    as_blocks,
    as_pieces,
    column_names,
    encoding_name,
    block_error,
    explode_records,
    find_column,
    read_first_blocks,
    distribute_for_parsing,
    with_header,
)
from quarterbook.storage.workspace import checkpoint_rows, materialized

# A file is a ledger if all three columns appear in the first 500 characters of its header.
LEDGER_COLUMNS = {
    "id_column": "REG_ANS",
    "account_column": "CD_CONTA_CONTABIL",
    "value_column": "VL_SALDO_FINAL",
}
LEDGER_HEADER_CHARS = 500

# Header patterns for the tax id, amount and name columns of a generic file.
GENERIC_COLUMNS = {
    "id_column": "cnpj",
    "value_column": "valor|despesa",
    "name_column": "razao|social|denominacao",
}

# Keywords for expenses, events and claims, and how many header characters each check searches.
EXPENSE_KEYWORDS = "despesa|evento|sinistro"
KEYWORD_HEADER_CHARS = 2_000
COLUMN_HEADER_CHARS = 1_500

POSITION_COLUMNS = ("id_column", "account_column", "value_column", "name_column")


def _is_text_file() -> Column:
    return col("file_name").rlike(r"(?i)\.(csv|txt)\z")


def _is_ledger() -> Column:
    return col("layout") == "ledger"


def decode_files(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return the ``encoding``, ``header`` and ``text`` of each text file with available content.

    An inline file produces one row. An external file is split into chunks ordered by ``block_no``,
    and only the first chunk has the header.
    """
    location_cols = [name for name in WHEREABOUTS if name in files.columns]
    available = files.filter(_is_text_file()).dropna(
        "all", subset=["file_bytes", *location_cols]
    )
    return with_header(
        as_pieces(available, range_bytes=range_bytes, headers=True)
    ).select(
        *("file_id", "archive_path", "file_name", *location_cols, "block_no"),
        encoding_name().alias("encoding"),
        "header",
        when(col("block_no") > 0, decode_text("content", "is_utf8"))
        .otherwise(strip_byte_order_mark(decode_text("content", "is_utf8")))
        .alias("text"),
    )


def describe_texts(texts: DataFrame) -> DataFrame:
    """Summarize :func:`decode_files` output per file, adding ``char_count`` and ``text_sha256``."""
    inline, chunks = split_inline_and_external(
        texts.withColumn("char_count", length("text").cast("bigint"))
    )
    columns = ["file_id", "encoding", "char_count", "header", "text_sha256"]
    inline_summary = inline.withColumn("text_sha256", sha2("text", 256)).select(columns)
    if chunks is None:
        return inline_summary
    aggregations = F.sum("char_count").alias("char_count"), F.max("header").alias(
        "header"
    )
    files = materialized(
        chunks.groupBy("file_id", "encoding", *WHEREABOUTS).agg(*aggregations)
    )
    return inline_summary.union(with_text_digest(files).select(columns))


def find_expense_files(files: DataFrame) -> DataFrame:
    """Find each archive's likely claims expense files, with the ``reason`` for each match.

    The reason is ``keyword`` if the file name or header mentions expenses. Archives with no keyword
    match fall back to files with tax id and amount columns, with the reason ``columns``.
    Spreadsheets are matched by name only.
    """
    candidates = files.filter(
        _is_text_file() | col("file_name").rlike(r"(?i)\.xlsx?\z")
    )
    source_cols = {"file_bytes", "address"}.intersection(files.columns)
    readable = candidates.withColumns(
        {c: when(_is_text_file(), col(c)) for c in source_cols}
    )

    def header_matches(pattern: str, max_chars: int) -> Column:
        return lower(substring("header", 1, max_chars)).rlike(pattern)

    reason = when(
        lower(substring_index("file_name", "/", -1)).rlike(EXPENSE_KEYWORDS)
        | header_matches(EXPENSE_KEYWORDS, KEYWORD_HEADER_CHARS),
        "keyword",
    ).when(
        header_matches(GENERIC_COLUMNS["id_column"], COLUMN_HEADER_CHARS)
        & header_matches(GENERIC_COLUMNS["value_column"], COLUMN_HEADER_CHARS),
        "columns",
    )
    # The matches are used three times, so checkpoint them to read the file contents only once.
    matches = checkpoint_rows(
        with_header(read_first_blocks(readable))
        .select("file_id", "archive_path", "file_name", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    keyword_matches = matches.filter(col("reason") == "keyword")
    matched_archives = keyword_matches.select("archive_path").distinct()
    fallback = join_dimension(
        matches.filter(col("reason") == "columns"),
        matched_archives,
        ["archive_path"],
        "left_anti",
    )
    return keyword_matches.unionByName(fallback)


def detect_layouts(blocks: DataFrame) -> DataFrame:
    """Add ``layout``, ``separator``, the :data:`POSITION_COLUMNS` and ``usable`` to each block."""
    header_prefix = upper(substring("header", 1, LEDGER_HEADER_CHARS))
    is_ledger = reduce(and_, map(header_prefix.contains, LEDGER_COLUMNS.values()))
    separator = when(_is_ledger() | col("header").contains(";"), ";").otherwise(",")
    with_names = (
        with_header(blocks)
        .withColumn("layout", when(is_ledger, "ledger").otherwise("generic"))
        .withColumn("separator", separator)
        .withColumn("names", column_names("header", "separator"))
    )

    ledger_pos = {
        role: find_column("names", f"^{name.lower()}$")
        for role, name in LEDGER_COLUMNS.items()
    }
    generic_pos = {
        role: find_column("names", pattern) for role, pattern in GENERIC_COLUMNS.items()
    }
    positions = {
        role: when(_is_ledger(), ledger_pos.get(role)).otherwise(generic_pos.get(role))
        for role in POSITION_COLUMNS
    }
    usable = (
        col("id_column").isNotNull()
        & col("value_column").isNotNull()
        & (col("account_column").isNotNull() | ~_is_ledger())
    )
    return (
        with_columns_evaluated_once(with_names, **positions)
        .withColumn("usable", usable)
        .drop("names")
    )


def detect_file_layouts(files: DataFrame) -> DataFrame:
    """Return the first block of each landed text file, with its detected layout."""
    return detect_layouts(
        read_first_blocks(spread(files.filter(_is_text_file()), "file_id"))
    )


def make_layout_filter(*layouts: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps blocks from files readable in one of the given layouts."""
    matches_layout = col("usable") & col("layout").isin(*layouts)
    return lambda blocks: detect_layouts(blocks).filter(matches_layout)


def parse_filings(
    blocks: DataFrame, account: str = CLAIMS_ACCOUNT, block_key: Sequence[str] = ()
) -> DataFrame:
    """Parse ledger and generic blocks from :func:`detect_layouts` into records.

    Ledger records have ``reg_ans``; generic ones have ``cnpj`` and ``razao_social``.
    ``valor_despesas`` is null unless the record is an expense: it matches ``account`` or has a tax
    id. Unparseable amounts become 0. An unusable block produces one row of nulls.
    Ledger records for other accounts are dropped before any repartitioning by ``block_key``.
    """

    def should_keep(record: Column) -> Column:
        code = field_at(split_fields(record, "separator"), "account_column")
        return ~_is_ledger() | (record.contains(account) & (trimmed(code) == account))

    records = explode_records(blocks, should_keep, block_key)
    values = with_columns_evaluated_once(
        records, **{role: field_at("fields", role) for role in POSITION_COLUMNS}
    )
    cnpj = when(~_is_ledger(), fitted_cnpj("id_column"))
    is_expense = (trimmed("account_column") == account) | cnpj.isNotNull()
    return with_columns_evaluated_once(
        values,
        reg_ans=when(_is_ledger(), registration_key("id_column")),
        cnpj=cnpj,
        razao_social=when(~_is_ledger(), empty_if_null(trimmed("name_column"))),
        valor_despesas=when(is_expense, coalesce(parse_amount("value_column"), lit(0))),
    ).drop("fields", "separator", *POSITION_COLUMNS)


def _read_layout(
    files: DataFrame, layout: str, account: str, range_bytes: int
) -> DataFrame:
    texts = distribute_for_parsing(files.filter(_is_text_file()))
    blocks = detect_layouts(
        as_blocks(texts, range_bytes=range_bytes, body_of=make_layout_filter(layout))
    )
    may_match_layout = (col("layout") == layout) | isnotnull("error")
    blocks = blocks.withColumn("error", block_error(blocks)).filter(may_match_layout)
    report = struct(
        "file_id", "archive_path", "file_name", "header", *POSITION_COLUMNS, "error"
    )
    annotated = blocks.withColumn("unusable", when(~col("usable"), report))
    return (
        parse_filings(annotated, account, ["file_id", "block_no"])
        .filter(isnotnull("valor_despesas") | ~col("usable"))
        .withColumns(parse_archive_quarter_or_zero("archive_path"))
    )


def read_ledger_files(
    files: DataFrame, account: str = CLAIMS_ACCOUNT, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read one account's closing balances from ledger files, with their archive's quarter.

    A file missing a required column produces a single row, with details in ``unusable``.
    """
    reg_ans = empty_if_null("reg_ans").alias("reg_ans")
    return _read_layout(files, "ledger", account, range_bytes).select(
        "file_id", "record_no", reg_ans, *QUARTER_KEY, "valor_despesas", "unusable"
    )


def read_generic_files(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records that have a tax id from generic files, with their archive's quarter.

    A file missing a required column produces a single row, with details in ``unusable``.
    """
    return _read_layout(files, "generic", CLAIMS_ACCOUNT, range_bytes).select(
        "file_id",
        "record_no",
        "cnpj",
        "razao_social",
        *QUARTER_KEY,
        "valor_despesas",
        "unusable",
    )

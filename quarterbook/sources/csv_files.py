"""Read external CSV files of any size, preserving record order and source positions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, isnull, lit, when

from quarterbook.errors import MissingInputError
from quarterbook.functions.delimited import field_at
from quarterbook.functions.text import null_if_empty
from quarterbook.operators.ordering import with_running_sums
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.sources.byte_ranges import RANGE_BYTES, plan_blocks, read_blocks
from quarterbook.sources.folders import WHEREABOUTS
from quarterbook.sources.text_blocks import (
    column_names,
    encoding_name,
    explode_records,
    find_column,
    with_header,
)
from quarterbook.storage.workspace import discard, materialized


class CsvColumns(NamedTuple):
    """Header patterns for :func:`find_column`, and display names of the required columns."""

    patterns: Mapping[str, Sequence[str]]
    required: Mapping[str, str]


class CsvFiles:
    """Byte-range reader for a listing of CSV files with headers.

    Encoding is detected from each file's full contents. Columns are matched by header, ignoring
    case and order. Raises :class:`MissingInputError` with the file name if a required column is
    missing or a record is too long to read.
    """

    def __init__(
        self,
        files: DataFrame,
        columns: CsvColumns,
        separator: str = ";",
        range_bytes: int = RANGE_BYTES,
    ):
        self._columns = columns
        self._separator = separator
        listing = files.select("file_id", "file_name", *WHEREABOUTS)
        plan = plan_blocks(listing, separator=separator, range_bytes=range_bytes)
        cumulative = with_running_sums(
            plan, ["file_id", "block_no"], until=F.col("n_records")
        )
        row_offset = F.col("until") - F.col("n_records") - F.col("records_before")
        self._plan = materialized(
            cumulative.withColumn("rows_before", row_offset).drop("until")
        )
        discard(plan)
        self._require_readable()

    def _blocks(self, plan: DataFrame) -> DataFrame:
        """Read the planned blocks and add each requested column's position in the file."""
        blocks = read_blocks(plan, separator=self._separator, number_lines=True).drop(
            *WHEREABOUTS
        )
        with_names = (
            with_header(blocks)
            .withColumn("separator", lit(self._separator))
            .withColumn("names", column_names("header", "separator"))
        )
        column_patterns = self._columns.patterns.items()
        positions = {
            name: find_column("names", *patterns) for name, patterns in column_patterns
        }
        return with_columns_evaluated_once(with_names, **positions).drop("names")

    def _require_readable(self) -> None:
        checks = (
            when(isnull(name), label) for name, label in self._columns.required.items()
        )
        missing_columns = null_if_empty(concat_ws(", ", *checks))
        error = coalesce(
            concat("file_name", lit(": "), "error"),
            concat("file_name", lit(" lacks required columns: "), missing_columns),
        )
        if (
            message := self._blocks(self._plan.filter("block_no = 0"))
            .agg(F.min(error))
            .first()[0]
        ):
            raise MissingInputError(message)

    def counts(self) -> DataFrame:
        """Return ``file_name``, ``encoding`` and ``record_count`` per file, using only the plan."""
        by_file = self._plan.groupBy("file_name", encoding_name().alias("encoding"))
        return by_file.agg(F.sum("n_records").alias("record_count"))

    def records(self) -> DataFrame:
        """Return one row per record with raw field values; empty and missing fields are null.

        ``row_id`` numbers records from 1 across all files, and ``record_no`` within each file.
        ``line_no`` is the line on which the record begins. All three come from the plan, so the
        rows are ordered without a sort or shuffle.
        """
        blocks = self._blocks(self._plan)
        annotated = blocks.withColumns(
            {"encoding": encoding_name(), "usable": lit(True)}
        )
        return explode_records(annotated).select(
            (F.col("rows_before") + F.col("record_no")).alias("row_id"),
            *("file_name", "record_no", "line_no", "encoding"),
            *(
                null_if_empty(field_at("fields", col)).alias(col)
                for col in self._columns.patterns
            ),
        )

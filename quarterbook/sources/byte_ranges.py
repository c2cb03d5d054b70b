"""Split text files of any size across tasks, even when quoted fields contain line breaks.

Each file is a row with an ``address`` and ``size_bytes``. Content is read twice and never shuffled:

1. Each byte range is scanned independently for UTF-8 validity, its effect on the quote state, and
   where its records begin for either initial state.
2. A prefix scan over these results resolves each range's actual quote state. That determines its
   first record and the number of preceding records and lines.
3. Each task reads its blocks, which span from one range's first record to the next range's.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from quarterbook.functions.numbers import ceil_div
from quarterbook.operators.tasks import partition_by_task, flat_map, assign_tasks
from quarterbook.sources import quoting, range_reader
from quarterbook.sources.range_reader import (
    FINDINGS,
    LARGEST_BLOCK_BYTES,
    LONGEST_HEADER_BYTES,
    RangeReader,
)
from quarterbook.storage import task_files
from quarterbook.storage.workspace import materialize_with_cleanup

RANGE_BYTES = 2 << 20

_RANGE = ("address", "size_bytes", "start", "stop")

# Pickle the task modules by value so executors don't need this package installed.
for module in (quoting, range_reader, task_files):
    cloudpickle.register_pickle_by_value(module)


def _split_into_ranges(
    files: DataFrame, key: Sequence[str], range_bytes: int
) -> DataFrame:
    """Split files into ranges by ``block_no``. Range 0 is an empty first-line placeholder."""
    if range_bytes < 1:
        raise ValueError(f"range_bytes must be at least 1, not {range_bytes}")
    block_numbers = sequence(lit(0), ceil_div("size_bytes", range_bytes).cast("int"))
    end = col("block_no").cast("bigint") * range_bytes
    ranges = files.withColumn("block_no", explode(block_numbers)).withColumns(
        {"start": greatest(end - range_bytes, lit(0)), "stop": least(end, "size_bytes")}
    )
    return assign_tasks(ranges, [*key, "block_no"], col("stop") - col("start"))


def _resolve_range_states(scan_results: DataFrame, key: Sequence[str]) -> DataFrame:
    """Resolve each range's quote state and count the preceding records and lines in its file."""
    file_window = Window.partitionBy(*key)
    preceding = file_window.orderBy("block_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    quote_flips = count_if("ends_quoted").over(preceding)
    flips_at_reset = zeroifnull(
        F.max(when(col("resets"), col("flips"))).over(preceding)
    )
    starts_quoted = (col("flips") - flips_at_reset) % 2
    last_marked_block = F.max(when(col("has_marks"), col("block_no"))).over(file_window)
    is_final = col("block_no") >= zeroifnull(last_marked_block)
    selected_parse = get(
        "readings", (2 * starts_quoted + is_final.cast("int")).cast("int")
    )
    resolved = scan_results.withColumn("flips", quote_flips).withColumn(
        "reading", selected_parse
    )
    return resolved.withColumns(
        {
            "is_utf8": bool_and("is_utf8").over(file_window),
            "start": when(col("block_no") == 0, 0).otherwise(col("reading.start")),
            "line_no": F.sum("line_feeds").over(preceding)
            + col("reading.line_feeds")
            + 1,
            "n_records": col("reading.records"),
            "records_before": zeroifnull(F.sum("reading.records").over(preceding)),
        }
    )


def plan_blocks(
    files: DataFrame,
    key: Sequence[str] = ("file_id",),
    separator: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Compute ``start`` and ``stop`` offsets of record-aligned blocks. ``key`` identifies a file.

    Each block has its file's columns and ``is_utf8``, plus ``n_records``, ``records_before`` and
    its starting ``line_no``. Block 0 contains only the first line. A file with a line too long
    for its block produces only an empty block 0 with an ``error``.

    The window functions process one small row per range, about half a million rows per terabyte.
    """
    sort_columns = [*key, "block_no"]
    file_window = Window.partitionBy(*key)
    reader = RangeReader(LONGEST_HEADER_BYTES, separator)

    def build_plan() -> DataFrame:
        ranges = partition_by_task(
            _split_into_ranges(files, key, range_bytes), sort_columns
        )
        resolved = _resolve_range_states(
            flat_map(ranges, reader.inspect, _RANGE, FINDINGS), key
        )
        block_starts = resolved.filter("block_no = 0 OR start < size_bytes")
        stop = coalesce(
            lead("start").over(file_window.orderBy("block_no")), "size_bytes"
        )
        limit = when(col("block_no") == 0, LONGEST_HEADER_BYTES).otherwise(
            LARGEST_BLOCK_BYTES
        )
        message = "no block of %d bytes holds the line ending at byte %d"
        is_too_long = col("stop") - col("start") > limit
        error = F.min(when(is_too_long, format_string(message, limit, "stop"))).over(
            file_window
        )
        blocks = block_starts.withColumn("stop", stop).withColumn("error", error)
        return blocks.filter("block_no = 0 OR error IS NULL").select(
            *files.columns,
            *("block_no", "task", "is_utf8", "error", "start"),
            when(isnull("error"), col("stop")).otherwise(0).alias("stop"),
            *("line_no", "n_records", "records_before"),
        )

    return materialize_with_cleanup(build_plan)


def read_blocks(
    plan: DataFrame,
    key: Sequence[str] = ("file_id",),
    separator: str | None = None,
    number_lines: bool = False,
) -> DataFrame:
    """Read planned blocks as text blocks. The partitions and their rows are in file order.

    ``number_lines`` adds ``line_nos``, the starting line number of each record in the block.
    """
    inputs = list(_RANGE)
    schema = "first_line binary, content binary"
    if number_lines:
        inputs = [*inputs, "line_no"]
        schema = f"{schema}, line_nos array<bigint>"
    reader = RangeReader(LONGEST_HEADER_BYTES, separator)
    blocks = flat_map(
        partition_by_task(plan, [*key, "block_no"]), reader.read_block, inputs, schema
    )
    return blocks.drop("task", "start", "stop", "line_no", "n_records")


def read_chunks(
    files: DataFrame,
    key: Sequence[str] = ("file_id",),
    range_bytes: int = RANGE_BYTES,
    headers: bool = False,
) -> DataFrame:
    """Read arbitrary files in chunks aligned to UTF-8 characters, ignoring record boundaries.

    Concatenating ``content`` in ``block_no`` order reproduces the file. ``is_utf8`` describes the
    whole file and is aggregated over all its chunks. Chunk 0 contains the first character, such as
    a byte-order mark. With ``headers`` it also has the ``first_line``, unless that line is too
    large for a single value.
    """
    sort_columns = [*key, "block_no"]
    reader = RangeReader(LARGEST_BLOCK_BYTES if headers else 0)

    def check_file_encodings() -> DataFrame:
        ranges = partition_by_task(
            _split_into_ranges(files, key, range_bytes), sort_columns
        )
        checked = flat_map(ranges, reader.check_encoding, _RANGE, "is_utf8 boolean")
        return checked.withColumn(
            "is_utf8", bool_and("is_utf8").over(Window.partitionBy(*key))
        )

    ranges = partition_by_task(
        materialize_with_cleanup(check_file_encodings), sort_columns
    )
    chunks = flat_map(
        ranges, reader.read_piece, _RANGE, "first_line binary, content binary"
    )
    return chunks.drop("task", "start", "stop")


def with_text_digest(files: DataFrame) -> DataFrame:
    """Add ``text_sha256``, the digest of each file transcoded from its ``encoding`` to UTF-8."""
    partitioned = partition_by_task(
        assign_tasks(files, ["file_id"], col("size_bytes")), ["file_id"]
    ).drop("task")
    inputs = ["address", "size_bytes", "encoding"]
    return flat_map(
        partitioned, RangeReader(0).digest_text, inputs, "text_sha256 string"
    )

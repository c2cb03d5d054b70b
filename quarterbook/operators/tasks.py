"""Distributed processing of work items, with one row per file, byte range or archive member.

Spark sizes tasks by row size, which here doesn't reflect the amount of work. Rows are instead
partitioned by the size of the data they reference, and each task reads that data itself.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.operators.ordering import Order, with_running_sums
from quarterbook.operators.sizing import split_bytes
from quarterbook.storage.workspace import materialized

# Estimated cost of opening a file, as an equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 10_000


def assign_tasks(work_items: DataFrame, order: Order, size: Column) -> DataFrame:
    """Add a ``task`` id, packing consecutive rows together until their sizes fill a file split.

    The split size is reduced if needed to give every core a task. Two rows that each exceed the
    split size never share a task.
    """
    cost = size + _FILE_OPEN_COST_BYTES
    cumulative = materialized(with_running_sums(work_items, order, _end=cost))
    bytes_per_task = split_bytes(
        work_items, cumulative.agg(F.max("_end")).first()[0] or 1
    )
    task_id = call_function("div", col("_end") - cost, lit(bytes_per_task)).cast("int")
    return cumulative.withColumn("task", task_id).drop("_end")


def partition_by_task(work_items: DataFrame, order: Order) -> DataFrame:
    """Repartition a materialized table into one partition per ``task``, sorted by ``order``."""
    num_tasks = (work_items.agg(F.max("task")).first()[0] or 0) + 1
    return work_items.repartitionById(num_tasks, "task").sortWithinPartitions(*order)


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    input_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols``, and emit the row with each result's columns.

    Columns missing from a result are null. Results are streamed in batches of a few megabytes.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough = [
        field for field in df.schema if field.name not in result_schema.names
    ]
    passthrough_cols = [field.name for field in passthrough]
    arrow_schema = to_arrow_schema(result_schema)

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[dict]
    ) -> pa.RecordBatch:
        columns = batch.select(passthrough_cols).take(row_indices).columns
        columns += pa.RecordBatch.from_pylist(results, arrow_schema).columns
        return pa.record_batch(columns, [*passthrough_cols, *arrow_schema.names])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, num_bytes = [], [], 0
            for row_index, arguments in enumerate(batch.select(input_cols).to_pylist()):
                for result in func(*arguments.values()):
                    row_indices.append(row_index)
                    results.append(result)
                    num_bytes += sum(
                        len(value) for value in result.values() if type(value) is bytes
                    )
                    if num_bytes >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, num_bytes = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    return df.mapInArrow(
        process_partition, StructType([*passthrough, *result_schema]).toNullable()
    )

"""Exactly-once micro-batch writes to tables.

Filings arrive months late and must still be counted, so there is no watermark, and Spark's state
store could never evict a key. The jobs keep their state in tables instead. A batch either rewrites
only the affected partitions or appends rows to be merged on read. Each table commits the batch id
atomically with the batch's rows, so batches that Spark replays are skipped.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from quarterbook.errors import QuarterbookError
from quarterbook.schemas import conform_to_schema
from quarterbook.storage.files import Location
from quarterbook.storage.table import Table
from quarterbook.storage.workspace import checkpoint_rows

FILES_PER_BATCH = 1_000


class MicroBatch(NamedTuple):
    """A micro-batch identifier: the checkpoint's query id and the batch id within that query."""

    stream_id: str
    batch_id: int


def process_available(
    stream_df: DataFrame,
    output: Location,
    job_name: str,
    handler: Callable[[DataFrame, MicroBatch], None],
) -> None:
    """Run ``handler`` on each micro-batch of the job's unprocessed files, then stop."""
    checkpoint = output / "_checkpoints" / job_name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
        handler(batch_df, MicroBatch(stream_id, batch_id))

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _is_batch_committed(table: Table, batch: MicroBatch) -> bool:
    marks = table.marks()
    if marks.get("stream_id", batch.stream_id) != batch.stream_id:
        raise QuarterbookError(
            f"{table.spec.name} was filled under another checkpoint, so it is unknown which rows "
            "it has; restore _checkpoints, or start again in a new output folder"
        )
    return marks.get("batch_id", -1) >= batch.batch_id


def append_once(table: Table, df: DataFrame, batch: MicroBatch) -> None:
    """Append a batch's rows, unless the batch is already committed."""
    if not _is_batch_committed(table, batch):
        table.append(df, **batch._asdict())


class MergeOnReadTable:
    """A merge-on-read table of keyed state, in which any batch may update any key.

    Each batch appends its rows, and :meth:`read` applies ``merge`` to reduce them to one per key.
    The table is compacted only once the appended row count reaches the merged row count, so the
    amortized write cost per row is constant regardless of table size.
    """

    def __init__(self, table: Table, merge: Callable[[DataFrame], DataFrame]):
        self.table = table
        self._merge = merge

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self.table.read()
        return self._merge(df) if self.table.marks().get("added_rows") else df

    def replace(self, df: DataFrame, **marks: object) -> None:
        """Overwrite the table with ``df``, which must have one row per key and is read twice."""
        self.table.replace(df, merged_rows=df.count(), **marks)

    def add_once(self, df: DataFrame, batch: MicroBatch) -> None:
        """Add a batch's rows, compacting if needed, unless the batch is already committed."""
        if _is_batch_committed(self.table, batch):
            return
        df = checkpoint_rows(conform_to_schema(df, self.table.spec.schema))
        marks = self.table.marks()
        added_rows = marks.get("added_rows", 0) + df.count()
        if added_rows < marks.get("merged_rows", 0):
            self.table.append(df, added_rows=added_rows, **batch._asdict())
        else:
            merged_df = self._merge(self.table.read().unionByName(df))
            self.replace(checkpoint_rows(merged_df), **batch._asdict())


def touched_rows(table: Table, updates: DataFrame) -> DataFrame:
    """Read all stored partitions affected by ``updates``; the result may include others too."""
    if not table.exists():
        return table.read()
    partitions_df = updates.agg(
        *(collect_set(name).alias(name) for name in table.spec.partition_by)
    )
    return table.read(**partitions_df.first().asDict())


def merge_once(
    table: Table,
    updates: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    batch: MicroBatch,
) -> None:
    """Overwrite the affected partitions with ``merge(stored_df, updates)``, once per batch."""
    if not _is_batch_committed(table, batch):
        updates = checkpoint_rows(updates)
        table.replace_partitions(
            merge(touched_rows(table, updates), updates), **batch._asdict()
        )


def make_sum_merge(*sum_cols: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that sums ``sum_cols``, grouping by all other columns."""

    def merge(stored_df: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = stored_df.unionByName(updates).groupBy(
            *stored_df.drop(*sum_cols).columns
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))

    return merge

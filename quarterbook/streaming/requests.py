"""Streaming job that ranks operators by their number of report requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from quarterbook.functions.periods import utc_date
from quarterbook.operators.ordering import top_k_per_group
from quarterbook.reports.profiles import filter_requests_by_kind
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.storage.table import Table, TableSpec
from quarterbook.storage.workspace import checkpoint_rows, output_folder
from quarterbook.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    make_sum_merge,
    append_once,
    merge_once,
    process_available,
    touched_rows,
)

DAILY_REQUESTS = TableSpec(
    "daily_requests",
    {"request_day": "date", "cnpj": "string", "request_count": "bigint"},
    ("request_day",),
)
COUNTED_REQUESTS = TableSpec(
    "counted_requests",
    {"request_day": "date", "request_id": "bigint"},
    ("request_day",),
)


def run_stream_requested_operators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``daily_requests`` and return each day's ``k`` most requested operators.

    A redelivered request keeps its original timestamp, so however late it arrives, deduplication
    only needs that day's partition of ``counted_requests``.
    """
    output = output_folder(spark, output_dir, "stream_requested_operators")
    daily_table = Table(output, DAILY_REQUESTS)
    counted_table = Table(output, COUNTED_REQUESTS)

    def update_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        counted_df = touched_rows(counted_table, batch_df)
        new_df = checkpoint_rows(
            batch_df.distinct().join(counted_df, "request_id", "left_anti")
        )
        increments_df = new_df.groupBy("request_day", "cnpj").agg(
            count("*").alias("request_count")
        )
        # Commit counts first, so a replay after a failure between writes sees the same new requests.
        merge_once(daily_table, increments_df, make_sum_merge("request_count"), batch)
        append_once(counted_table, new_df, batch)

    stream_df = stream_table(spark, data_dir, "lookup_requests", files_per_batch)
    requests_df = filter_requests_by_kind(stream_df, "detail", "history").select(
        "request_id", utc_date("requested_at").alias("request_day"), "cnpj"
    )
    process_available(
        requests_df.dropna(), output, "stream_requested_operators", update_counts
    )

    operators_df = read_table(spark, data_dir, "stored_operators")
    is_registered = isnotnull("registro_ans").alias("registered")
    return (
        top_k_per_group(daily_table.read(), ["request_day"], k, "request_count", "cnpj")
        .join(operators_df, "cnpj", "left")
        .select("request_day", "position", "cnpj", "request_count", is_registered)
    )

"""Per-operator reports: profile details, expense histories and JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from quarterbook.functions.cnpj import format_cnpj, padded_cnpj
from quarterbook.functions.numbers import ceil_div, format_brl
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ordering import with_running_sums
from quarterbook.operators.pruning import KeySummary
from quarterbook.rules.totals import operator_totals
from quarterbook.schemas import (
    EXPENSE_AMOUNTS,
    OPERATORS,
    QUARTER_KEY,
    conform_to_schema,
)
from quarterbook.sinks.folders import publish_json, set_aside
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.workspace import checkpoint_rows, output_folder

HISTORY_PAGE_SIZE = 1_000
# Maximum rows in a history numbered by a single task. Longer histories are range-partitioned.
SHORT_HISTORY = 10_000

_HISTORY_ORDER = (*QUARTER_KEY, "id")
# Number of low id bits dropped to form a chunk key. Ids are unique, so this bounds the chunk size.
_STRETCH_BITS = 16


def _with_profile(per_operator: DataFrame, operators: DataFrame) -> DataFrame:
    """Full outer join expense aggregates (one row per tax id) to the registry.

    The registry name takes precedence for registered operators, even when it is null. ``found_in``
    records the source of the profile.
    """
    is_registered = col("registro_ans").isNotNull()
    return (
        per_operator.withColumnRenamed("razao_social", "filed_name")
        .join(operators, "cnpj", "full")
        .withColumns(
            {
                "razao_social": when(is_registered, col("razao_social")).otherwise(
                    col("filed_name")
                ),
                "found_in": when(is_registered, "registry").otherwise("expenses"),
            }
        )
    )


def operator_profiles(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return every known tax id with its profile, and its ``valor_total`` if it has expenses."""
    profiles = _with_profile(operator_totals(expenses), operators)
    return profiles.select(*OPERATORS, "found_in", "valor_total")


def filter_requests_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Filter requests to the given kinds and pad ``cnpj`` to match the stored format."""
    return requests.filter(col("kind").isin(*kinds)).withColumn(
        "cnpj", padded_cnpj("cnpj")
    )


def operator_details(
    requests: DataFrame, operators: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Join each request to its operator profile; ``found_in`` is null for an unknown ``cnpj``.

    Expenses are aggregated only for requested tax ids that are not in the registry. If few tax ids
    are requested, both table scans are pruned to those keys.
    """
    keys = KeySummary.of(requests, "cnpj")
    operators = operators.filter(keys.admits())
    unregistered = (
        requests.select("cnpj").distinct().join(operators, "cnpj", "left_anti")
    )
    fallback_profiles = (
        keys.select(expenses.select("cnpj", "razao_social"), unregistered)
        .groupBy("cnpj")
        .agg(
            F.max("razao_social").alias("razao_social"),
            lit("expenses").alias("found_in"),
        )
    )
    registered = operators.withColumn("found_in", lit("registry"))
    profiles = registered.unionByName(
        checkpoint_rows(fallback_profiles), allowMissingColumns=True
    )
    return join_dimension(requests, profiles, ["cnpj"])


def numbered_history(expenses: DataFrame) -> DataFrame:
    """Add each expense's ``position`` in its operator's history, oldest first.

    Rows are range-partitioned and checkpointed only if an operator has more than
    :data:`SHORT_HISTORY` rows.
    """
    rows = conform_to_schema(expenses, EXPENSE_AMOUNTS)
    if rows.groupBy("cnpj").count().filter(col("count") > SHORT_HISTORY).isEmpty():
        position = row_number().over(
            Window.partitionBy("cnpj").orderBy(*_HISTORY_ORDER)
        )
        numbered = rows.withColumn("position", position.cast("bigint"))
    else:
        numbered = with_running_sums(rows, _HISTORY_ORDER, ["cnpj"], position=lit(1))
    return numbered.select("id", "cnpj", "position", *QUARTER_KEY, "valor_despesas")


def operator_history(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return the numbered history of each distinct ``cnpj`` in ``requests``.

    If few tax ids are requested, the table scan is pruned to those keys.
    """
    keys = requests.select("cnpj").dropna().distinct()
    amounts = KeySummary.of(requests, "cnpj").select(
        expenses.select(*EXPENSE_AMOUNTS), keys
    )
    # Numbering rereads its input, so checkpoint the filtered rows to avoid rescanning the table.
    return numbered_history(checkpoint_rows(amounts))


def _collect_history() -> Column:
    """Aggregate a group's expenses into an array, oldest first."""
    entry = struct(
        *(col(name).cast("int").alias(name) for name in ("trimestre", "ano")),
        "valor_despesas",
    )
    return sort_array(collect_list(struct(*_HISTORY_ORDER, entry.alias("entry"))))[
        "entry"
    ]


def operator_documents(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Build one row per operator, with its profile and its full history as ``despesas``.

    Each history is sorted in parallel chunks, which the final aggregation concatenates. Document
    size still grows with the history; use :func:`history_pages` if it may not fit in a single row.
    """
    name = F.max("razao_social").alias("razao_social")
    chunk_key = shiftright("id", _STRETCH_BITS).alias("stretch")
    chunks = expenses.groupBy("cnpj", *QUARTER_KEY, chunk_key).agg(
        name, _collect_history().alias("rows")
    )
    sorted_chunks = sort_array(collect_list(struct(*QUARTER_KEY, "stretch", "rows")))
    histories = chunks.groupBy("cnpj").agg(
        name, flatten(sorted_chunks["rows"]).alias("despesas")
    )
    return _with_profile(histories, operators).select(
        *OPERATORS, coalesce("despesas", array()).alias("despesas")
    )


def history_pages(expenses: DataFrame, page_size: int = HISTORY_PAGE_SIZE) -> DataFrame:
    """Paginate each operator's history so that row and task sizes stay bounded under skew."""
    return (
        numbered_history(expenses)
        .groupBy("cnpj", ceil_div("position", page_size).alias("page_no"))
        .agg(_collect_history().alias("despesas"))
    )


def formatted_operator_report(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Format every operator for display: punctuated tax id, name and total in BRL."""
    return operator_profiles(operators, expenses).select(
        "cnpj",
        format_cnpj("cnpj").alias("cnpj_text"),
        "razao_social",
        format_brl("valor_total").alias("valor_text"),
    )


def _read_store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    operators = read_table(spark, data_dir, "stored_operators")
    return operators, read_table(spark, data_dir, "stored_expenses")


def _read_requests(
    spark: SparkSession, data_dir: str, kind: str, cnpjs: Sequence[str]
) -> DataFrame:
    """Create one request per tax id in ``cnpjs``, or read logged requests of ``kind`` if empty."""
    if cnpjs:
        rows = [
            (request_id, kind, cnpj) for request_id, cnpj in enumerate(cnpjs, start=1)
        ]
        requests = spark.createDataFrame(
            rows, "request_id bigint, kind string, cnpj string"
        )
    else:
        requests = read_table(spark, data_dir, "lookup_requests")
    return filter_requests_by_kind(requests, kind).select("request_id", "cnpj")


def run_operator_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cnpjs: Sequence[str] = (),
) -> DataFrame:
    """Look up ``cnpjs`` or all logged detail requests; write unmatched ones to ``unanswered``."""
    output = output_folder(spark, output_dir, "operator_details")
    requests = _read_requests(spark, data_dir, "detail", cnpjs).distinct()
    responses = checkpoint_rows(
        operator_details(requests, *_read_store(spark, data_dir))
    )
    unmatched = responses.filter(isnull("found_in")).select(*requests.columns)
    report_metrics(
        output,
        "operator_details",
        requests_unanswered=set_aside(unmatched, output / "unanswered"),
    )
    return responses.dropna(subset="found_in").select(
        "request_id", *OPERATORS, "found_in"
    )


def run_operator_history(
    spark: SparkSession, data_dir: str, cnpjs: Sequence[str] = ()
) -> DataFrame:
    """List the expenses, oldest first, for ``cnpjs`` or for all logged history requests."""
    requests = _read_requests(spark, data_dir, "history", cnpjs)
    return operator_history(requests, read_table(spark, data_dir, "stored_expenses"))


def run_operator_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per operator to ``documents``, and read the output back."""
    output = output_folder(spark, output_dir, "operator_documents")
    return publish_json(
        operator_documents(*_read_store(spark, data_dir)), output / "documents"
    )


def run_operator_history_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = HISTORY_PAGE_SIZE,
) -> DataFrame:
    """Write every history to ``history_pages`` as JSON documents of bounded size."""
    output = output_folder(spark, output_dir, "operator_history_pages")
    pages = history_pages(read_table(spark, data_dir, "stored_expenses"), page_size)
    return publish_json(pages, output / "history_pages")


def run_formatted_operator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all operators with punctuated tax ids and totals formatted as BRL."""
    return formatted_operator_report(*_read_store(spark, data_dir))

"""Operators ranked by total expense: the full ranking, a single page, or batched page requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from quarterbook.functions.numbers import ceil_div, safe_divide
from quarterbook.operators.concurrency import run_concurrently
from quarterbook.operators.ordering import (
    Order,
    descending_order,
    number_and_count_rows,
    collect_ranked_list,
    with_running_sums,
)
from quarterbook.rules.screening import first_failure
from quarterbook.rules.totals import operator_totals
from quarterbook.schemas import TOTAL
from quarterbook.sinks.folders import publish_json, set_aside
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.workspace import output_folder

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100

_ENTRY_COLUMNS = ("cnpj", "razao_social", "valor_total")
_RANKING_COLUMNS = ("valor_total", "cnpj")


def _ranking_order() -> Order:
    return descending_order(*_RANKING_COLUMNS)


def operator_ranking(
    expenses: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Compute each operator's position, page number and cumulative share of all expenses."""
    ranked = with_running_sums(
        operator_totals(expenses),
        _ranking_order(),
        position=lit(1),
        running=col("valor_total"),
    )
    grand_total = expenses.agg(F.sum("valor_despesas")).scalar()
    return ranked.select(
        *_ENTRY_COLUMNS,
        "position",
        ceil_div("position", page_size).alias("page_no"),
        col("running").cast(TOTAL).alias("running_total"),
        safe_divide("running", grand_total).alias("running_share"),
    )


def operator_page(
    expenses: DataFrame, page_no: int = 1, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of the ranking, with ``position``, ``total`` and ``page_count`` columns.

    The cost is independent of the page number. An out-of-range page is empty.
    """
    if page_no < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"pages count from 1 and hold 1 to {MAX_PAGE_SIZE} operators")
    ranked, total = number_and_count_rows(
        operator_totals(expenses), _ranking_order(), "position"
    )
    offset = min((page_no - 1) * page_size, total)
    page = ranked.filter(
        col("position").between(offset + 1, offset + page_size)
    ).select(
        *_ENTRY_COLUMNS,
        "position",
        lit(total).cast("bigint").alias("total"),
        ceil_div(lit(total), page_size).alias("page_count"),
    )
    return page.orderBy("position").limit(page_size)


def validate_page_requests(requests: DataFrame) -> DataFrame:
    """Return the list requests with defaults applied and a rejection ``reason`` if invalid."""
    return (
        requests.filter(col("kind") == "list")
        .select("request_id", "page_no", "page_size")
        .fillna({"page_no": 1, "page_size": DEFAULT_PAGE_SIZE})
        .withColumn(
            "reason",
            first_failure(
                bad_page=col("page_no") >= 1,
                bad_size=col("page_size").between(1, MAX_PAGE_SIZE),
            ),
        )
    )


def _page_offset() -> Column:
    return (col("page").cast("bigint") - 1) * col("limit")


def build_page_responses(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Build one response per distinct ``page_no, page_size``.

    A response has ``data``, ``total``, ``page`` and ``limit``. Operators are ranked once; each page
    is then exploded into its positions (at most :data:`MAX_PAGE_SIZE`) and joined to the ranking.
    """
    ranked, total = number_and_count_rows(
        operator_totals(expenses), _ranking_order(), "position"
    )
    positions = sequence(_page_offset() + 1, _page_offset() + col("limit"))
    page_positions = (
        requests.select(col("page_no").alias("page"), col("page_size").alias("limit"))
        .distinct()
        .withColumn("position", explode(positions))
    )
    matched_entry = when(isnotnull("cnpj"), struct(*_ENTRY_COLUMNS))
    return (
        page_positions.join(ranked, "position", "left")
        .groupBy("page", "limit")
        .agg(collect_ranked_list(matched_entry, *_RANKING_COLUMNS).alias("data"))
        .select("data", lit(total).cast("bigint").alias("total"), "page", "limit")
    )


def run_operator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all operators, with page numbers and their cumulative share of all expenses."""
    return operator_ranking(read_table(spark, data_dir, "stored_expenses"))


def run_operator_page(
    spark: SparkSession,
    data_dir: str,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of the operator ranking, with pagination metadata."""
    return operator_page(
        read_table(spark, data_dir, "stored_expenses"), page_no, page_size
    )


def run_list_operator_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build every requested page of the operator ranking, and return the operators on each.

    Responses are written to ``pages`` as JSON, and requests with an invalid page number or size to
    ``refused_pages``.
    """
    output = output_folder(spark, output_dir, "list_operator_pages")
    requests = validate_page_requests(read_table(spark, data_dir, "lookup_requests"))
    expenses = read_table(spark, data_dir, "stored_expenses")
    responses = build_page_responses(requests.filter(isnull("reason")), expenses)
    published, rejected_count = run_concurrently(
        spark,
        lambda: publish_json(responses, output / "pages"),
        lambda: set_aside(
            requests.dropna(subset="reason").distinct(), output / "refused_pages"
        ),
    )
    report_metrics(output, "list_operator_pages", requests_refused=rejected_count)
    return published.select("*", posexplode("data").alias("offset", "entry")).select(
        col("page").alias("page_no"),
        col("limit").alias("page_size"),
        (_page_offset() + col("offset") + 1).alias("position"),
        "entry.*",
        "total",
        ceil_div("total", col("limit")).alias("page_count"),
    )

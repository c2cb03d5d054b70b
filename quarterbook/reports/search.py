"""Substring search over operator names and tax ids.

The search text is trimmed and lowercased. It matches an operator whose lowercased name contains it
or, if it has digits, whose tax id contains those digits. An empty string matches all operators.
Matching is accent-sensitive and does not support wildcards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    struct,
)

from quarterbook.functions.text import (
    ColumnOrName,
    extract_digits,
    empty_if_null,
    trimmed,
)
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.sizing import spread
from quarterbook.operators.substrings import find_substrings
from quarterbook.reports.search_index import SearchIndex
from quarterbook.rules.totals import operator_totals
from quarterbook.sources.tables import read_table, table_fingerprint
from quarterbook.storage.files import Location
from quarterbook.storage.workspace import checkpoint_rows, materialized, output_folder

# Sample searches covering whitespace, case, accents, digits, symbols and the empty string.
DEFAULT_SEARCH_TEXTS = (" Saúde ", "ODONTO", "12.3", "24h", "%", "")
INDEX_FOLDER = "search_index"


def _normalize_search_text(text: ColumnOrName) -> Column:
    return lower(trimmed(empty_if_null(text)))


def _searchable_operators(expenses: DataFrame) -> DataFrame:
    return operator_totals(expenses).withColumns(
        {
            "name": lower(empty_if_null("razao_social")),
            "cnpj_digits": extract_digits("cnpj"),
        }
    )


def _matches_cnpj_digits() -> Column:
    digits = extract_digits("search_text")
    return (digits != "") & col("cnpj_digits").contains(digits)


def _explode_search_texts(texts: Sequence[str]) -> Column:
    return explode(
        array_distinct(array(*(_normalize_search_text(lit(text)) for text in texts)))
    )


def _filter_matches(candidates: DataFrame) -> DataFrame:
    matches = candidates.filter(
        col("name").contains(col("search_text")) | _matches_cnpj_digits()
    )
    return matches.select("search_text", "cnpj", "razao_social", "valor_total")


def search_operators(expenses: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Return the operators matching each of a small set of search texts, in a single scan."""
    return _filter_matches(
        _searchable_operators(expenses).withColumn(
            "search_text", _explode_search_texts(texts)
        )
    )


def search_in_index(
    spark: SparkSession, index: SearchIndex, texts: Sequence[str]
) -> DataFrame:
    """Return the same rows as :func:`search_operators`, using the index's posting lists."""
    searches = spark.range(0, 1, 1, 1).select(
        _explode_search_texts(texts).alias("search_text")
    )
    return _filter_matches(index.candidates(searches))


def match_counts(searches: DataFrame, expenses: DataFrame) -> DataFrame:
    """Add ``match_count`` and ``top_cnpj``, the match with the highest total, to distinct searches.

    Many search texts can share the same digits, so tax id matches are aggregated once per digit
    string rather than expanded per text. Name matches exclude operators already matched by tax id,
    to avoid double counting.
    """
    operators = checkpoint_rows(
        _searchable_operators(expenses).select(
            "cnpj", "name", "cnpj_digits", (-col("valor_total")).alias("rank")
        )
    )
    operators = spread(operators, "cnpj")
    match_aggs = (
        count("*").alias("found"),
        F.min(struct("rank", "cnpj")).alias("best"),
    )
    texts = searches.select(
        "search_text", extract_digits("search_text").alias("digits")
    )

    digit_matches = find_substrings(
        operators, "cnpj", "cnpj_digits", texts.select("digits")
    )
    digit_matches = materialized(digit_matches.groupBy("digits").agg(*match_aggs))
    cnpj_matches = join_dimension(texts, digit_matches, ["digits"], "inner").drop(
        "digits"
    )
    name_matches = (
        find_substrings(operators, "cnpj", "name", texts.select("search_text"))
        .filter(~_matches_cnpj_digits())
        .unionByName(operators.withColumn("search_text", lit("")))
        .groupBy("search_text")
        .agg(*match_aggs)
    )
    matches = (
        name_matches.unionByName(cnpj_matches)
        .groupBy("search_text")
        .agg(
            F.sum("found").alias("match_count"), F.min("best")["cnpj"].alias("top_cnpj")
        )
    )
    return searches.join(matches, "search_text", "left").fillna(0, "match_count")


def run_search_operators(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = DEFAULT_SEARCH_TEXTS
) -> DataFrame:
    """Search all operators for each of the given texts.

    If the data directory has an up-to-date ``search_index``, the expenses table is not scanned.
    """
    index_dir = Location(spark, data_dir) / INDEX_FOLDER
    if index_dir.exists():
        index = SearchIndex(
            index_dir, table_fingerprint(spark, data_dir, "stored_expenses")
        )
        if index.is_current():
            return search_in_index(spark, index, texts)
    return search_operators(read_table(spark, data_dir, "stored_expenses"), texts)


def run_index_operator_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    texts: Sequence[str] = DEFAULT_SEARCH_TEXTS,
) -> DataFrame:
    """Build ``search_index`` if it is missing or stale, and run the given searches against it.

    If ``output_dir`` is the data directory, later searches use the index until the expenses change.
    """
    index_dir = output_folder(spark, output_dir, "index_operator_search") / INDEX_FOLDER
    index = SearchIndex(
        index_dir, table_fingerprint(spark, data_dir, "stored_expenses")
    )
    if not index.is_current():
        index.build(
            _searchable_operators(read_table(spark, data_dir, "stored_expenses"))
        )
    return search_in_index(spark, index, texts)


def run_search_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged searches in one batch, returning the match count and top hit for each text."""
    searches = (
        read_table(spark, data_dir, "lookup_requests")
        .filter(col("kind") == "search")
        .groupBy(_normalize_search_text("search_text").alias("search_text"))
        .agg(count_distinct("request_id").alias("request_count"))
    )
    return match_counts(
        materialized(searches), read_table(spark, data_dir, "stored_expenses")
    )

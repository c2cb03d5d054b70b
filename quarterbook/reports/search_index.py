"""A persisted n-gram index for operator search, which avoids aggregating all expenses per query.

The folder holds the numbered ``operators`` with their totals, and ``postings``: an inverted index
from each 1- to 3-gram of a name or of a tax id's digits to the matching operator numbers. A query's
candidates are the intersection of its n-grams' posting lists, and only those rows are compared.

Posting lists are split into blocks by operator number. Each block is intersected independently, so
a very common n-gram is spread over many rows and tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quarterbook.functions.text import extract_digits, trigrams
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ordering import with_row_number
from quarterbook.operators.pruning import KeySummary
from quarterbook.sinks.folders import publishing
from quarterbook.storage.files import Location
from quarterbook.storage.workspace import materialized, temporary_tables

_BLOCK_BITS = 12
# Maps each searchable column to the prefix of its n-grams in the index.
_FIELD_PREFIXES = {"name": "n", "cnpj_digits": "d"}


def _add_field_prefix(field: str, ngrams: Column) -> Column:
    return transform(ngrams, lambda ngram: concat(lit(_FIELD_PREFIXES[field]), ngram))


def _index_ngrams(field: str) -> Column:
    short_ngrams = (
        regexp_extract_all(field, lit(f"(?s)(?=(.{{{n}}}))."), 1) for n in (1, 2)
    )
    return _add_field_prefix(
        field, array_distinct(concat(*short_ngrams, trigrams(field)))
    )


def _query_ngrams(field: str, query: Column) -> Column:
    """Return the n-grams a value must have to contain ``query``; none for an empty query."""
    ngrams = when(length(query).between(1, 2), array(query)).otherwise(trigrams(query))
    return struct(
        lit(field).alias("field"), _add_field_prefix(field, ngrams).alias("runs")
    )


class SearchIndex:
    """The index stored in ``folder``. ``source`` identifies the version of the indexed expenses."""

    def __init__(self, folder: Location, source: str):
        self._folder, self._source = folder, source

    def _read(self, name: str) -> DataFrame:
        return self._folder.spark.read.parquet((self._folder / name).path)

    def is_current(self) -> bool:
        """Return whether the index exists and the expenses haven't changed since it was built."""
        marker = self._folder / "_source"
        return marker.exists() and marker.read_text() == self._source

    def build(self, operators: DataFrame) -> None:
        """Rebuild the index from ``operators``, which needs ``cnpj`` and the searchable columns."""
        with temporary_tables(), publishing(self._folder) as staging_dir:
            numbered = with_row_number(materialized(operators), ["cnpj"], "number")
            numbered.write.parquet((staging_dir / "operators").path)
            ngram = explode(concat(*map(_index_ngrams, _FIELD_PREFIXES))).alias("run")
            block = shiftright("number", _BLOCK_BITS).alias("block")
            numbers = sort_array(collect_list("number")).alias("numbers")
            postings = materialized(
                numbered.select("number", ngram).groupBy("run", block).agg(numbers)
            )
            postings.orderBy("run", "block").write.parquet(
                (staging_dir / "postings").path
            )
            (staging_dir / "_source").write_text(self._source)

    def candidates(self, searches: DataFrame) -> DataFrame:
        """Match each distinct ``search_text`` to the operators that have all of its n-grams."""
        text = col("search_text")
        fields = array(
            _query_ngrams("name", text),
            _query_ngrams("cnpj_digits", extract_digits(text)),
        )
        query_ngrams = searches.select(text, inline(fields)).select(
            text, "field", size("runs").alias("n_runs"), explode("runs").alias("run")
        )
        postings = self._read("postings").filter(
            KeySummary.of(query_ngrams, "run").admits()
        )
        per_block = join_dimension(postings, query_ngrams, ["run"], "inner").groupBy(
            text, "field", "block"
        )
        posting_lists = per_block.agg(
            collect_list("numbers").alias("lists"), F.max("n_runs").alias("n")
        )
        intersection = aggregate(
            "lists", col("lists")[0], lambda acc, x: array_intersect(acc, x)
        )
        complete_blocks = posting_lists.filter(size("lists") == col("n"))
        hits = materialized(
            complete_blocks.select(
                text, explode(intersection).alias("number")
            ).distinct()
        )

        operators = self._read("operators")
        matches = operators.filter(KeySummary.of(hits, "number").admits()).join(
            hits, "number"
        )
        if not searches.filter(text == "").isEmpty():
            matches = matches.unionByName(operators.withColumn("search_text", lit("")))
        return matches.drop("number")

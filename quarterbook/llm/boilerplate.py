"""Remove boilerplate lines shared by many sites, such as banners, footers and notices.

A line's frequency is its number of distinct sites, so repetition within one site does not make it
boilerplate. Site counts are estimated with a HyperLogLog sketch per line, which stays small at any
cardinality. Only lines whose estimate is near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    least,
    lit,
    min_by,
    nvl,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quarterbook.llm import minhash
from quarterbook.llm.frames import let, row_key, broadcast_if_small, temp_column_name
from quarterbook.llm.inputs import read_corpus
from quarterbook.operators.joins import join_dimension
from quarterbook.schemas import require_columns
from quarterbook.storage.workspace import materialized, materialize_with_cleanup

MIN_SITES = 10
_SKETCH_BITS = 10
# Estimates within six standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(1 << _SKETCH_BITS)
_LINE_WHITESPACE = " \t\v\f\r"

TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM documents),
lines AS (
    SELECT row_no, doc_id, source, line, line_no,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM numbered,
        unnest(coalesce(string_split(text, chr(10)), [NULL])) WITH ORDINALITY AS t(line, line_no)
),
marked AS (
    SELECT *, coalesce(bare <> '', false)
        AND count(DISTINCT source) OVER (PARTITION BY bare) >= {MIN_SITES} AS removed
    FROM lines
)
SELECT doc_id, count(*) FILTER (removed) AS n_removed_lines,
    CASE WHEN bool_and(removed) THEN ''
        ELSE string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed) END AS text
FROM marked GROUP BY row_no, doc_id
"""


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line: ``row_key``, ``site``, ``line_no`` and ``line_hash``.

    An additional ``share`` column holds the line's fraction of the text's bytes, in thousandths.
    """
    lines = docs.select(
        row_key().alias("row_key"),
        when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site"),
        octet_length("text").alias("size"),
        split("text", "\n").alias("lines"),
    ).select("row_key", "site", "size", posexplode("lines").alias("line_no", "line"))
    trimmed = btrim("line", lit(_LINE_WHITESPACE))
    share = ceil(1000.0 * octet_length("line") / col("size")).cast("int")
    hashed = lines.filter(trimmed != "").withColumns(
        {"line_hash": xxhash64(trimmed), "share": share}
    )
    return hashed.drop("line", "size")


def find_frequent_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Return each ``line_hash`` that occurs on at least ``min_sites`` distinct sites."""
    estimate = hll_sketch_estimate(hll_sketch_agg("site", _SKETCH_BITS))
    margin = math.ceil(_SKETCH_ERROR_MARGIN * min_sites)
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = materialized(approx_counts.filter(col("sites") >= min_sites - margin))
    is_certain = col("sites") > min_sites + margin

    borderline = candidates.filter(~is_certain).select("line_hash")
    occurrences = join_dimension(
        lines.select("line_hash", "site"), borderline, ["line_hash"], "left_semi"
    )
    exact_counts = occurrences.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites)
    return candidates.filter(is_certain).unionByName(confirmed).select("line_hash")


def _find_mirrors(
    occurrences: DataFrame, docs: DataFrame, mirror_percent: int
) -> DataFrame:
    """Cluster documents that consist mostly of frequent lines, as widely mirrored pages do.

    Each line gets one representative document. A document is assigned to the highest-priority
    representative of its lines that has a similar MinHash signature. Returns one row per
    ``row_key`` with its cluster's distinct site count (``n_sites``) and canonical site (``home``).
    """
    shares = occurrences.groupBy("row_key", "site").agg(F.sum("share").alias("share"))
    candidates = broadcast_if_small(materialized(shares.filter("share >= 500")))
    texts = docs.select(row_key().alias("row_key"), "text").join(candidates, "row_key")
    coverage_rank = -least(F.round("share", -2), lit(1000))
    page = struct(coverage_rank.alias("rank"), "sketch.set_hash", "sketch.signature")
    with_sketch = texts.withColumn("sketch", minhash.sketch("text"))
    pages = materialized(with_sketch.select("row_key", "site", page.alias("page")))

    page_lines = occurrences.select("row_key", "line_hash").join(
        pages.distinct(), "row_key"
    )
    representatives = materialized(
        page_lines.groupBy("line_hash").agg(F.min("page").alias("model"))
    )
    similarity = minhash.estimated_similarity("page.signature", "model.signature")
    matched_page = when(
        similarity >= minhash.estimate_lower_bound(mirror_percent / 100), col("model")
    )
    cluster_id = F.min(coalesce(matched_page, "page"))["set_hash"].alias("group")
    page_pairs = join_dimension(page_lines, representatives, ["line_hash"], "inner")
    assignments = materialized(page_pairs.groupBy("row_key", "site").agg(cluster_id))
    # Choose by hash so pages shared by the same mirrors aren't all attributed to one site.
    canonical_site = min_by(
        "site", when(isnotnull("site"), xxhash64("group", "site"))
    ).alias("home")
    clusters = assignments.groupBy("group").agg(
        canonical_site, count_distinct("site").alias("n_sites")
    )
    members = assignments.groupBy("row_key").agg(F.min("group").alias("group"))
    return join_dimension(members, materialized(clusters), ["group"], "inner").drop(
        "group"
    )


def _discount_mirrors(
    occurrences: DataFrame, docs: DataFrame, min_sites: int, mirror_percent: int
) -> DataFrame:
    """Keep occurrences of lines that are still frequent when each mirror cluster counts as one site.

    Heavily edited copies can keep nearly all lines of a mirrored page above the threshold. Such
    pages are excluded from the result so that their text is preserved.
    """
    occurrences = materialized(occurrences)
    mirrors = materialized(_find_mirrors(occurrences, docs, mirror_percent))
    canonicalized = occurrences.join(mirrors, "row_key", "left").withColumn(
        "site", nvl("home", "site")
    )
    canonicalized = materialized(canonicalized)
    frequent_lines = materialized(find_frequent_lines(canonicalized, min_sites))
    matches = join_dimension(canonicalized, frequent_lines, ["line_hash"], "left_semi")
    mirrored_lines = matches.filter(col("n_sites") >= min_sites).select(
        "row_key", "line_no", "share"
    )
    coverage = (
        mirrored_lines.distinct().groupBy("row_key").agg(F.sum("share").alias("share"))
    )
    return matches.join(
        coverage.filter(col("share") >= 10 * mirror_percent), "row_key", "left_anti"
    )


def _remove_lines(text_col: str, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(keep_indices, lambda index: lines[index]), "\n")

    return let(split(text_col, "\n"), join_remaining_lines)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    mirror_percent: int | None = None,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``; add ``n_removed_lines``.

    Lines are split on line feeds and compared by a 64-bit hash after trimming. Blank lines are
    kept. Every row is returned, including duplicates and rows with a null id. A null text stays
    null, and a text with all lines removed becomes empty. Documents with a null ``site_col`` don't
    count toward the threshold but are still cleaned. Long texts are not truncated, all other
    columns pass through unchanged, and empty input produces an empty result.

    If ``mirror_percent`` is set, documents with roughly that similarity or more count as one site.
    A page mirrored on many sites then keeps its lines, so near-deduplication can retain one copy.
    """
    require_columns(docs, ["doc_id", "text", site_col])
    key_col = temp_column_name()
    line_nos_col = temp_column_name()

    def find_lines_to_remove() -> DataFrame:
        lines = materialized(hash_lines(docs, site_col))
        boilerplate = materialized(find_frequent_lines(lines, min_sites))
        matches = join_dimension(lines, boilerplate, ["line_hash"], "left_semi")
        if mirror_percent:
            matches = _discount_mirrors(matches, docs, min_sites, mirror_percent)
        return (
            matches.groupBy("row_key")
            .agg(collect_set("line_no"))
            .toDF(key_col, line_nos_col)
        )

    joined = docs.join(
        broadcast_if_small(materialize_with_cleanup(find_lines_to_remove)),
        row_key() == col(key_col),
        "left",
    )
    is_clean = col(line_nos_col).isNull()
    output_columns = {
        "text": when(is_clean, col("text")).otherwise(
            _remove_lines("text", col(line_nos_col))
        ),
        "n_removed_lines": when(is_clean, 0)
        .otherwise(size(line_nos_col))
        .cast("bigint"),
    }
    return joined.withColumns(output_columns).drop(key_col, line_nos_col)


def run_remove_boilerplate(
    spark: SparkSession, data_dir: str, min_sites: int = MIN_SITES
) -> DataFrame:
    """Read the corpus and return each document's text with boilerplate lines removed."""
    cleaned = remove_boilerplate(read_corpus(spark, data_dir), min_sites)
    return cleaned.select("doc_id", "n_removed_lines", "text")

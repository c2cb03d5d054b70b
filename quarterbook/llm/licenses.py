"""Detect license notices and texts in documents using only built-in Spark functions.

Documents are split into overlapping windows of three-word shingles. MinHash LSH retrieves candidate
templates for each window, which are verified by exact containment: the fraction of the template's
shingles found in the window. Templates of similar length share a :class:`WindowScale`, whose
windows are only slightly longer than the templates. This gives a lower bound on the Jaccard
similarity of a true match, which determines the number of bands.

Templates are a DataFrame of any size. Windows keep only shingles that occur in some template, which
leaves containment unchanged and can only increase similarity. Windows that become identical, such
as those of a widely copied notice, are deduplicated before MinHashing and verification.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    create_map,
    element_at,
    exists,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quarterbook.llm.frames import let, row_key, broadcast_if_small, temp_column_name
from quarterbook.llm.inputs import read_corpus
from quarterbook.llm.license_templates import built_in_templates, read_templates
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.sizing import spread
from quarterbook.storage.workspace import materialized, materialize_with_cleanup

MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
SHINGLE_WORDS = 3
BAND_ROWS = 2
STRIDES_PER_WINDOW = 3
# A match with inserted words still fits one window up to this multiple of its template's length.
MAX_SPAN_RATIO = 1.25


class WindowScale(NamedTuple):
    """Sliding window settings: stride in shingles, minimum shared shingles and LSH band count."""

    stride: int
    least_shared: int
    bands: int


def _shingles(text_col: str) -> Column:
    """Hash every three-word shingle. Words are lowercased runs of letters or digits."""

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(F.size(words) - SHINGLE_WORDS + 1, lit(0))
        )
        offsets = range(SHINGLE_WORDS)
        return transform(
            start_words, lambda _, i: xxhash64(*(words[i + n] for n in offsets))
        )

    return let(
        regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0), hash_shingles
    )


def _shingled_templates(templates: DataFrame) -> DataFrame:
    """Return each distinct ``template`` with its ``license``, ``stride`` and ``shingles`` set."""
    deduped = templates.select(
        "license", coalesce("text", lit("")).alias("text")
    ).distinct()
    min_stride = greatest(
        F.size("shingles") * MAX_SPAN_RATIO / (STRIDES_PER_WINDOW - 1), lit(1)
    )
    return with_columns_evaluated_once(deduped, shingles=_shingles("text")).select(
        xxhash64("license", "text").alias("template"),
        "license",
        F.pow(2, ceil(log2(min_stride))).cast("int").alias("stride"),
        array_distinct("shingles").alias("shingles"),
    )


def _plan_window_scales(
    templates: DataFrame, min_containment: float, miss_probability: float
) -> list[WindowScale]:
    """Return one scale per power-of-two stride, with enough bands to meet ``miss_probability``."""
    size = F.size("shingles")
    n_shared = ceil(F.round(min_containment * size, 9))
    similarity = n_shared / (col("stride") * STRIDES_PER_WINDOW + size - n_shared)
    aggs = F.min(n_shared), F.min(similarity), min_by("license", size)
    scales = []
    for stride, min_shared, min_similarity, shortest_license in (
        templates.groupBy("stride").agg(*aggs).collect()
    ):
        if not min_shared:
            raise ValueError(
                f"a template of {shortest_license} has under {SHINGLE_WORDS} words"
            )
        bands = math.ceil(
            math.log(miss_probability) / math.log(1 - min_similarity**BAND_ROWS)
        )
        scales.append(WindowScale(stride, min_shared, bands))
    if not scales:
        raise ValueError("there are no templates")
    return scales


def _scale_value_for_stride(scales: Sequence[WindowScale], field: str) -> Column:
    entries = (
        lit(value)
        for scale in scales
        for value in (scale.stride, getattr(scale, field))
    )
    return create_map(*entries)[col("stride")]


def _explode_bands(
    shingle_sets: DataFrame, id_col: str, scales: Sequence[WindowScale]
) -> DataFrame:
    """Return one row per shingle set, identified by ``id_col``, and LSH band ``key``."""

    def min_hash(seed: Column) -> Column:
        return array_min(transform("shingles", lambda shingle: xxhash64(shingle, seed)))

    def hash_band(band: Column) -> Column:
        minhashes = (min_hash(band * BAND_ROWS + row) for row in range(BAND_ROWS))
        return xxhash64("stride", *minhashes)

    band_keys = transform(
        sequence(lit(1), _scale_value_for_stride(scales, "bands")), hash_band
    )
    return spread(shingle_sets, id_col).select(id_col, explode(band_keys).alias("key"))


def _candidate_windows(
    docs: DataFrame, templates: DataFrame, scales: Sequence[WindowScale]
) -> DataFrame:
    """Return windows with enough template shingles to match, listed by position in ``hits``."""
    template_shingles = materialized(
        templates.select(explode("shingles").alias("shingle")).distinct()
    )
    keyed = docs.select(row_key().alias("row_key"), "text")
    shingled = with_columns_evaluated_once(keyed, shingles=_shingles("text"))
    doc_shingles = shingled.select(
        "row_key", posexplode("shingles").alias("place", "shingle")
    )
    sorted_hits = sort_array(collect_set(struct("place", "shingle"))).alias("hits")
    doc_hits = (
        join_dimension(doc_shingles, template_shingles, ["shingle"], "left_semi")
        .groupBy("row_key")
        .agg(sorted_hits)
    )

    def stride_if_dense(scale: WindowScale) -> Column:
        def starts_dense_window(hit: Column, i: Column) -> Column:
            end_position = get("hits", i + scale.least_shared - 1)["place"]
            return end_position - hit["place"] < scale.stride * STRIDES_PER_WINDOW

        return when(F.size(F.filter("hits", starts_dense_window)) > 0, scale.stride)

    strides = explode(array_compact(array(*map(stride_if_dense, scales)))).alias(
        "stride"
    )
    hits = doc_hits.select("row_key", "hits", strides).select(
        "row_key", "stride", inline("hits")
    )
    last_start = col("place") - col("place") % col("stride")
    first_start = greatest(
        last_start - col("stride") * (STRIDES_PER_WINDOW - 1), lit(0)
    )
    window_hits = hits.withColumn(
        "start", explode(sequence(first_start, last_start, "stride"))
    )
    windows = window_hits.groupBy("row_key", "stride", "start").agg(sorted_hits)
    shingles = sort_array(array_distinct("hits.shingle"))
    candidates = windows.filter(
        F.size(shingles) >= _scale_value_for_stride(scales, "least_shared")
    )
    return candidates.withColumn("window", xxhash64("stride", shingles))


def _verify_containment(
    windows: DataFrame,
    templates: DataFrame,
    scales: Sequence[WindowScale],
    min_containment: float,
) -> DataFrame:
    """Return the templates contained in each distinct ``window``, with the ``shared`` shingles."""
    shingles = array_distinct(first("hits.shingle")).alias("shingles")
    window_sets = materialized(windows.groupBy("window", "stride").agg(shingles))
    template_bands = materialized(_explode_bands(templates, "template", scales))
    window_bands = materialized(_explode_bands(window_sets, "window", scales))
    candidates = (
        join_dimension(window_bands, template_bands, ["key"], "inner")
        .drop("key")
        .distinct()
    )
    template_sets = templates.select(
        "template", "license", col("shingles").alias("wanted")
    )
    pairs = join_dimension(
        window_sets.join(candidates, "window"), template_sets, ["template"], "inner"
    )
    compared = with_columns_evaluated_once(
        pairs, shared=array_intersect("shingles", "wanted")
    )
    return compared.select(
        *("window", "template", "license", "shared"),
        (F.size("shared") / F.size("wanted")).alias("containment"),
        (2 * F.size("shared") - F.size("wanted")).alias("evidence"),
    ).filter(col("containment") >= min_containment)


def match_templates(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return the best ``match`` for each document ``row_key`` and ``template`` hash.

    ``templates`` must have ``license`` and ``text`` columns. A match holds the ``license``, the
    ``containment`` and a word span from ``start`` (inclusive) to ``end`` (exclusive). Matches are
    ranked by ``evidence``: the number of template shingles found minus the number missing. Ties go
    to the shortest match, then the earliest. A window that reaches ``min_containment`` for a
    template is missed with probability at most ``miss_probability``.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError("both thresholds must lie between 0 and 1")
    templates = materialized(_shingled_templates(templates))
    scales = _plan_window_scales(templates, min_containment, miss_probability)
    windows = materialized(_candidate_windows(docs, templates, scales))
    verified = materialized(
        _verify_containment(windows, templates, scales, min_containment)
    )

    def first_shared_position(hits: Column) -> Column:
        shingle = array_intersect(hits["shingle"], "shared")[0]
        return element_at(hits, array_position(hits["shingle"], shingle).cast("int"))[
            "place"
        ]

    match = struct(
        first_shared_position(col("hits")).alias("start"),
        (first_shared_position(reverse("hits")) + SHINGLE_WORDS).alias("end"),
        "license",
        "containment",
    )
    matched_windows = join_dimension(
        windows.select("row_key", "window", "hits"), verified, ["window"], "inner"
    )
    matches = matched_windows.select(
        "row_key", "template", "evidence", match.alias("match")
    )
    rank = struct(
        -col("evidence"), col("match.end") - col("match.start"), "match.start"
    )
    aggs = min_by("match", rank).alias("match"), F.max("evidence").alias("evidence")
    return matches.groupBy("row_key", "template").agg(*aggs)


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches mostly covered by one with higher evidence, such as a related license."""

    def suppresses(other: Column, entry: Column) -> Column:
        span, other_span = entry["match"], other["match"]
        overlap = least(span["end"], other_span["end"]) - greatest(
            span["start"], other_span["start"]
        )
        return (2 * overlap > span["end"] - span["start"]) & (
            other["evidence"] > entry["evidence"]
        )

    unsuppressed = F.filter(
        matches, lambda entry: ~exists(matches, lambda other: suppresses(other, entry))
    )
    return sort_array(array_distinct(unsuppressed["match"]))


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add a ``license_matches`` array sorted by position. See :func:`match_templates` for fields.

    ``templates`` defaults to the built-in templates. When matches overlap, the one with the highest
    evidence is kept, including ties. All rows are returned, including duplicates and rows with a
    null id. Null texts and texts without a license get an empty array, and long texts are never
    truncated. An existing ``license_matches`` column is replaced; other columns pass through. Empty
    input produces an empty result.
    """
    key_col = temp_column_name()
    matches_col = temp_column_name()
    templates = (
        built_in_templates(docs.sparkSession) if templates is None else templates
    )

    def aggregate_matches() -> DataFrame:
        matches = match_templates(docs, templates, min_containment).groupBy("row_key")
        return matches.agg(
            _suppress_overlapping_matches(collect_set(struct("match", "evidence")))
        ).toDF(key_col, matches_col)

    matches_by_row = broadcast_if_small(materialize_with_cleanup(aggregate_matches))
    joined = docs.withColumn(key_col, row_key()).join(matches_by_row, key_col, "left")
    return joined.withColumn("license_matches", coalesce(matches_col, array())).drop(
        key_col, matches_col
    )


def run_scan_licenses(
    spark: SparkSession,
    data_dir: str,
    min_containment: float = MIN_CONTAINMENT,
    templates: str | None = None,
) -> DataFrame:
    """Report the licenses that each document mentions or quotes, with their word offsets.

    ``templates`` is a folder of license texts, one per file, to add to the built-in templates.
    """
    all_templates = built_in_templates(spark)
    if templates:
        all_templates = all_templates.union(read_templates(spark, templates))
    scanned = find_licenses(
        read_corpus(spark, data_dir), all_templates, min_containment
    )
    names = sort_array(array_distinct("license_matches.license"))
    return scanned.select(
        "doc_id", array_join(names, ",").alias("licenses"), "license_matches"
    )

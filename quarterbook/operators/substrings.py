"""Multi-pattern substring search using equi-joins instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    map_from_entries,
    regexp_extract_all,
    struct,
    substr,
    transform,
    try_element_at,
)

from quarterbook.storage.workspace import materialized

# Each pattern is indexed by a prefix (its anchor), using the largest of these widths that fits.
_ANCHOR_WIDTHS = (1, 4)


def _char_ngrams(text_col: str, width: int) -> Column:
    """Return all character n-grams of length ``width``, in order."""
    return regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{width}}}))."), 1)


def _candidate_substrings(text_col: str, width: int) -> Column:
    """Extract substrings at each position, using the lengths ``_lengths`` maps its anchor to."""

    def substrings_at(anchor: Column, offset: Column) -> Column:
        lengths = coalesce(try_element_at("_lengths", anchor), array())
        return transform(lengths, lambda length: substr(text_col, offset + 1, length))

    return flatten(transform(_char_ngrams(text_col, width), substrings_at))


def find_substrings(
    df: DataFrame, key: str, text_col: str, patterns: DataFrame
) -> DataFrame:
    """Return each row once per literal pattern found in ``text_col``. ``key`` must be unique.

    ``patterns`` has one column, which is added to the output. Null and empty patterns never match.

    A text's distinct anchors are joined to the lengths of the patterns that start with them.
    Substrings of those lengths are then joined to the patterns. Both joins carry only the row key,
    not the text. A substring equals at most one pattern, so the work doesn't grow with the number
    of patterns.
    """
    (pattern_col,) = patterns.columns
    # Materializing gives both lookup tables their own shuffle, so a skewed anchor join can be split.
    patterns = materialized(patterns.filter(F.length(pattern_col) > 0).distinct())
    width = array_max(
        F.filter(lit(list(_ANCHOR_WIDTHS)), lambda n: n <= F.length(pattern_col))
    )
    by_anchor = patterns.groupBy(left(pattern_col, width).alias("_anchor"))
    anchors = materialized(
        by_anchor.agg(collect_set(F.length(pattern_col)).alias("_lengths"))
    )

    text_anchors = array_distinct(
        concat(*(_char_ngrams(text_col, n) for n in _ANCHOR_WIDTHS))
    )
    anchor_matches = (
        df.select(key, explode(text_anchors).alias("_anchor"))
        .join(anchors, "_anchor")
        .groupBy(key)
        .agg(
            map_from_entries(collect_list(struct("_anchor", "_lengths"))).alias(
                "_lengths"
            )
        )
    )
    substrings = array_distinct(
        concat(*(_candidate_substrings(text_col, n) for n in _ANCHOR_WIDTHS))
    )
    candidates = df.join(anchor_matches, key).select(
        key, explode(substrings).alias(pattern_col)
    )
    matches = candidates.join(patterns, pattern_col, "left_semi")
    return df.join(matches, key).select(*df.columns, pattern_col)

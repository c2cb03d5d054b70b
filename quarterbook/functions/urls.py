"""Resolve links in a directory listing against its URL, following RFC 3986 section 5.2."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from quarterbook.functions.text import ColumnOrName, as_column

# Captures scheme, authority, path and suffix (query and fragment), each with its delimiters.
_URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)"
# Fast path: most links name a direct child of the folder and can simply be appended.
_PLAIN_NAME = r"^[^.:/?#][^:/?#]*+/?\z"


def _split_url(url: Column) -> list[Column]:
    return [regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3, 4)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        depth = size(stack)
        return (
            when(~segment.isin(".", ".."), array_append(stack, segment))
            .when((segment == ".") | (depth == 0), stack)
            .when(depth == 1, array(lit("")))
            .otherwise(F.slice(stack, 1, depth - 1))
        )

    # A trailing dot segment refers to a folder, so the result must end in a slash.
    segments = split(regexp_replace(path, r"(^|/)\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _resolve(base: Column, link: Column) -> Column:
    base_scheme, base_authority, base_path, base_suffix = _split_url(base)
    scheme, authority, path, suffix = _split_url(link)

    origin = (
        when(scheme != "", concat(scheme, authority))
        .when(authority != "", concat(base_scheme, authority))
        .otherwise(concat(base_scheme, base_authority))
    )
    is_relative = (scheme == "") & ~link.startswith("/")
    base_folder = regexp_replace(base_path, r"[^/]+\z", "")
    full_path = when(is_relative, concat(base_folder, path)).otherwise(path)
    base_query = when(link.startswith("?"), "").otherwise(
        substring_index(base_suffix, "#", 1)
    )
    return when(
        is_relative & (path == ""), concat(origin, base_path, base_query, suffix)
    ).otherwise(concat(origin, _remove_dot_segments(full_path), suffix))


def resolve_link(folder_url: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve ``link`` to an absolute URL. The trailing slash on ``folder_url`` is optional."""
    folder_url = as_column(folder_url)
    link = as_column(link)
    base = when(folder_url.endswith("/"), folder_url).otherwise(
        concat(folder_url, lit("/"))
    )
    is_plain_name = link.rlike(_PLAIN_NAME) & ~base.rlike(r"[?#]|\./")
    return when(is_plain_name, concat(base, link)).otherwise(_resolve(base, link))

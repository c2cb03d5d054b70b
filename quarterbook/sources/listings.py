"""Extract links and discover archives from the publication site's directory listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    rtrim,
    substring_index,
    transform,
)

from quarterbook.functions.periods import (
    ARCHIVE_NAME_PATTERN,
    YEAR_PATTERN,
    is_quarter_archive_path,
    parse_archive_quarter,
)
from quarterbook.functions.text import trimmed
from quarterbook.functions.urls import resolve_link
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.sizing import spread
from quarterbook.rules.quarters import (
    DEFAULT_QUARTER_COUNT,
    in_periods,
    latest_periods,
    distinct_periods,
)
from quarterbook.sources.folders import file_size
from quarterbook.storage.workspace import checkpoint_rows

# Entries in a generated listing start with a double-quoted href; other anchors are ignored.
LINK_PATTERN = r'(?iU)<a\s+href="([^"]+)"'
# Parent and root directory links. Links starting with "?" only sort the listing.
NAVIGATION_LINKS = ("../", "..", "/")


def extract_links(pages: DataFrame) -> DataFrame:
    """Return each listing entry as an absolute ``link_url``, with its ``position`` on the page."""
    hrefs = transform(regexp_extract_all("html", lit(LINK_PATTERN), 1), trimmed)
    entries = F.filter(
        hrefs, lambda link: ~link.isin(*NAVIGATION_LINKS) & ~link.startswith("?")
    )
    exploded = posexplode(entries).alias("offset", "link")
    links = spread(pages, "page_id").select("page_id", "url", exploded)
    return with_columns_evaluated_once(
        links, link_url=resolve_link("url", "link")
    ).select("page_id", (col("offset") + 1).alias("position"), "link_url")


def discover_latest_quarters(
    pages: DataFrame, quarters: int = DEFAULT_QUARTER_COUNT
) -> DataFrame:
    """Return distinct archive links for the latest quarters listed in the year directories."""
    year_pages = pages.filter(col("url").rlike(rf"(?:^|/){YEAR_PATTERN}/*\z"))
    archives = checkpoint_rows(
        extract_links(year_pages)
        .filter(col("link_url").rlike(rf"(?:^|/){ARCHIVE_NAME_PATTERN}/*\z"))
        .select(col("link_url").alias("archive_url"))
        .distinct()
        .withColumns(parse_archive_quarter(rtrim("archive_url", lit("/"))))
    )
    return archives.filter(
        in_periods(latest_periods(distinct_periods(archives), quarters))
    )


def _archive_key(path_col: str) -> Column:
    """Build the join key between a link and its download: batch, year folder and file name."""
    return lower(substring_index(path_col, "/", -3)).alias("archive_key")


def missing_archives(pages: DataFrame, archives: DataFrame) -> DataFrame:
    """Return listed archives whose download is missing or empty, with one URL for each."""
    listed = (
        extract_links(pages)
        .filter(is_quarter_archive_path("link_url"))
        .groupBy(_archive_key("link_url"))
        .agg(F.min("link_url").alias("archive_url"))
    )
    downloaded = (
        archives.filter(file_size(archives, "zip_bytes") > 0)
        .select(_archive_key("archive_path"))
        .distinct()
    )
    return (
        listed.join(downloaded, "archive_key", "left_anti")
        .withColumns(parse_archive_quarter("archive_key"))
        .select("archive_key", "ano", "trimestre", "archive_url")
    )

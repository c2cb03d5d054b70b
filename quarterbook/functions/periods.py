"""Column expressions for parsing archive names and dates, and for calendar quarter arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    last_day,
    lit,
    make_date,
    regexp_extract,
    shiftright,
    substring,
    unix_seconds,
    when,
)

from quarterbook.functions.text import ColumnOrName, as_column, null_if_empty, trimmed

# Filings are published as <year folder>/<quarter>T<year>.zip, such as 2025/1T2025.zip.
YEAR_PATTERN = "(?:20[0-9]{2}|2100)"
ARCHIVE_NAME_PATTERN = r"(?i:[1-4]T[0-9]{4}\.zip)"

_SECONDS_PER_DAY = 86_400


def is_quarter_archive_path(path: ColumnOrName) -> Column:
    """Check whether the path ends with a year folder and a quarterly archive filename."""
    return as_column(path).rlike(rf"(?:^|/){YEAR_PATTERN}/{ARCHIVE_NAME_PATTERN}\z")


def parse_archive_quarter(path: ColumnOrName) -> dict[str, Column]:
    """Extract ``ano`` and ``trimestre`` from a path known to end with a quarterly archive name."""
    return {
        "ano": substring(path, -8, 4).try_cast("int"),
        "trimestre": substring(path, -10, 1).try_cast("int"),
    }


def parse_archive_quarter_or_zero(path: ColumnOrName) -> dict[str, Column]:
    """Extract ``ano`` and ``trimestre``; both are 0 if the path is not a quarterly archive path."""
    is_valid = is_quarter_archive_path(path)
    return {
        name: when(is_valid, col).otherwise(0)
        for name, col in parse_archive_quarter(path).items()
    }


def parse_date(text: ColumnOrName) -> Column:
    """Parse the first ten characters as year-month-day; null if invalid or outside 2000..2100."""
    pattern = rf"^{YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}\z"
    date_text = regexp_extract(substring(trimmed(text), 1, 10), pattern, 0)
    return null_if_empty(date_text).try_cast("date")


def period_key() -> Column:
    """Return the row's quarter as the readable, sortable key ``ano * 10 + trimestre``."""
    return F.col("ano").cast("int") * 10 + F.col("trimestre")


def quarter_index() -> Column:
    """Return the row's quarter as a sequential index that is contiguous across year boundaries."""
    return F.col("ano").cast("int") * 4 + F.col("trimestre") - 1


def quarter_from_index(index: ColumnOrName) -> dict[str, Column]:
    """Convert a :func:`quarter_index` to ``ano`` and ``trimestre``."""
    index = as_column(index)
    return {"ano": shiftright(index, 2), "trimestre": index % 4 + 1}


def period_key_from_index(index: ColumnOrName) -> Column:
    """Convert a :func:`quarter_index` to a :func:`period_key`."""
    quarter = quarter_from_index(index)
    return quarter["ano"] * 10 + quarter["trimestre"]


def quarter_end() -> Column:
    """Return the last day of the row's quarter."""
    return last_day(make_date("ano", F.col("trimestre") * 3, lit(1)))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

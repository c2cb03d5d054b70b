"""Derive a filing's quarter from its archive name, never from the dates in its records."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quarterbook.errors import MissingInputError
from quarterbook.functions.periods import (
    is_quarter_archive_path,
    period_key,
    parse_archive_quarter,
    parse_archive_quarter_or_zero,
)
from quarterbook.operators.projection import with_columns_evaluated_once

# Default number of quarters processed per run.
DEFAULT_QUARTER_COUNT = 3


def with_quarter_from_path(df: DataFrame) -> DataFrame:
    """The rows whose ``archive_path`` names a quarter, with that ``ano`` and ``trimestre``."""
    return df.filter(is_quarter_archive_path("archive_path")).withColumns(
        parse_archive_quarter("archive_path")
    )


def distinct_periods(df: DataFrame) -> list[int]:
    """Collect the distinct period keys, oldest first. The result is small: one key per quarter."""
    return sorted(row[0] for row in df.select(period_key()).distinct().collect())


def in_periods(periods: Iterable[int]) -> Column:
    """Match rows in any of the periods. The year predicate enables file skipping in the scan."""
    periods = list(periods)
    return col("ano").isin(sorted({key // 10 for key in periods})) & period_key().isin(
        periods
    )


def periods_from_paths(df: DataFrame) -> list[int]:
    """Return the period keys in ``archive_path``, oldest first. Each path is parsed only once."""
    paths = df.select("archive_path").distinct()
    periods = distinct_periods(
        with_columns_evaluated_once(
            paths, **parse_archive_quarter_or_zero("archive_path")
        )
    )
    return [period for period in periods if period != 0]


def latest_periods(
    periods: list[int], quarter_count: int = DEFAULT_QUARTER_COUNT
) -> list[int]:
    """Return the last ``quarter_count`` of the sorted periods, which need not be consecutive.

    Raises :class:`MissingInputError` if ``periods`` is empty.
    """
    if quarter_count < 1:
        raise ValueError(f"quarters must be at least 1, not {quarter_count}")
    if not periods:
        raise MissingInputError("no archive names a quarter")
    return periods[-quarter_count:]


def filter_latest_filings(
    df: DataFrame, quarter_count: int = DEFAULT_QUARTER_COUNT
) -> DataFrame:
    """Keep the rows from the latest ``quarter_count`` quarters found in ``archive_path``."""
    periods = latest_periods(periods_from_paths(df), quarter_count)
    stems = [
        f"{period % 10}{letter}{period // 10:04d}."
        for period in periods
        for letter in "Tt"
    ]
    # This coarse filter is pushed down to the Parquet scan to skip older quarters' row groups.
    prefiltered = df.filter(reduce(or_, map(col("archive_path").contains, stems)))
    return with_quarter_from_path(prefiltered).filter(period_key() >= periods[0])

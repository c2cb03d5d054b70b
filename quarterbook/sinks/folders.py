"""Staged writes to output folders, so that downstream tools only see complete output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from quarterbook.errors import QuarterbookError
from quarterbook.schemas import conform_to_schema
from quarterbook.sources.handoff import SEPARATOR, HandoffFormat, read_handoff
from quarterbook.storage.files import Location, unique_name

# Quoted line breaks make a CSV file unsplittable, so each file must be small enough for one task.
_ROWS_PER_CSV_FILE = 2_000_000
# Readers load thousands of rows of a row group at once, so megabyte-sized rows need small groups.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 32,
}
# Marks a folder as job output that a rerun may replace. Readers skip underscore-prefixed files.
_MARKER = "_PUBLISHED"


def _require_replaceable(target: Location) -> None:
    if target.exists() and not (target / _MARKER).exists():
        raise QuarterbookError(
            f"{target} exists and is no job's output, so it is left alone"
        )


@contextmanager
def publishing_together(output: Location) -> Iterator[Location]:
    """Yield a staging folder whose contents are moved to ``output`` if the block succeeds.

    If the block fails, ``output`` is unchanged. On success, existing folders with the same names
    are moved to its ``_replaced`` subfolder.
    """
    with output.scratch_folder() as staging:
        yield staging
        names = staging.glob("*")
        for name in names:
            _require_replaceable(output / name)
        for name in names:
            if (output / name).exists():
                (output / name).move_to(
                    output / "_replaced" / f"{name}-{unique_name()}"
                )
            (staging / name).move_to(output / name)


@contextmanager
def publishing(target: Location) -> Iterator[Location]:
    """Yield a staging folder that is moved to ``target`` if the block succeeds."""
    _require_replaceable(target)
    with publishing_together(target.parent) as staging:
        yield staging / target.name
        (staging / target.name / _MARKER).write_text("")


def publish_parquet(df: DataFrame, target: Location, **options: object) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the published files."""
    with publishing(target) as staging:
        df.write.options(**options).parquet(staging.path)
    return df.sparkSession.read.schema(df.schema).parquet(target.path)


def set_aside(rejected: DataFrame, target: Location) -> int:
    """Quarantine rejected rows as Parquet and return the row count."""
    observation = Observation()
    with publishing(target) as staging:
        rejected.observe(observation, count("*").alias("rows")).write.parquet(
            staging.path
        )
    return observation.get["rows"]


def publish_json(df: DataFrame, target: Location) -> DataFrame:
    """Write ``df`` as JSON Lines, keeping null fields, and read the published files back."""
    with publishing(target) as staging:
        df.write.json(staging.path, ignoreNullFields=False)
    return df.sparkSession.read.json(target.path, schema=df.schema, mode="FAILFAST")


def publish_csv(df: DataFrame, output: Location, handoff: HandoffFormat) -> None:
    """Write a hand-off dataset as a CSV folder in ``output``. File names sort in row order."""
    with publishing(output / handoff.csv_folder) as staging:
        writer = conform_to_schema(df, handoff.schema).toDF(*handoff.headers).write
        writer.option("maxRecordsPerFile", _ROWS_PER_CSV_FILE).csv(
            staging.path,
            sep=SEPARATOR,
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            lineSep="\n",
        )


def read_published_csv(output: Location, handoff: HandoffFormat) -> DataFrame:
    """Read the output of :func:`publish_csv` with the hand-off format's declared schema."""
    return read_handoff(output.spark, output / handoff.csv_folder, handoff)

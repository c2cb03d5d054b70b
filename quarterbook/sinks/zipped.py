"""Export hand-off CSV as deflated ZIP archives, one per partition, written by the executors."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, raise_error, when
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.functions.delimited import format_record, field_at
from quarterbook.functions.text import null_if_empty
from quarterbook.schemas import conform_to_schema
from quarterbook.sinks import zip_writer
from quarterbook.sinks.folders import publishing
from quarterbook.sinks.zip_writer import MANIFEST, ZippedLines
from quarterbook.sources.archives import unpack_for_parsing
from quarterbook.sources.folders import LARGEST_UNSPLIT_BYTES
from quarterbook.sources.handoff import SEPARATOR, HandoffFormat
from quarterbook.sources.text_blocks import explode_records
from quarterbook.storage import task_files
from quarterbook.storage.files import Location

# Pickle the task modules by value so executors don't need this package installed.
for module in (zip_writer, task_files):
    cloudpickle.register_pickle_by_value(module)


def publish_zipped_csv(
    df: DataFrame, output: Location, handoff: HandoffFormat
) -> DataFrame:
    """Write a hand-off dataset to its ZIP folder in ``output`` and return the manifest.

    The folder contains ``archives/*.zip`` and ``manifest``, a table of their names and row counts.
    """
    spark = df.sparkSession
    target = output / handoff.zip_folder
    line = concat(format_record(*handoff.schema, separator=SEPARATOR), lit("\n"))
    lines = conform_to_schema(df, handoff.schema).select(
        line.cast("binary").alias("line")
    )
    spark.dataSource.register(ZippedLines)
    with publishing(target) as staging:
        writer = lines.write.format(ZippedLines.name()).mode("append")
        writer.save(
            staging.qualified(), member=f"{handoff.name}.csv", header=handoff.header
        )
    return spark.read.schema(from_arrow_schema(MANIFEST)).parquet(
        (target / "manifest").path
    )


def read_zipped_csv(output: Location, handoff: HandoffFormat) -> DataFrame:
    """Read the output of :func:`publish_zipped_csv`. A corrupt archive fails the read."""
    folder = output / handoff.zip_folder / "archives"
    files = output.spark.read.format("binaryFile").load(folder.path)
    metadata = (
        "xxhash64(path) AS archive_id",
        "path AS archive_path",
        "length AS size_bytes",
    )
    is_large = col("length") > LARGEST_UNSPLIT_BYTES
    small_archives = files.where(~is_large).selectExpr(
        *metadata, "content AS zip_bytes"
    )
    large_archives = files.where(is_large).selectExpr(*metadata, "path AS address")
    archives = small_archives.unionByName(large_archives, allowMissingColumns=True)
    read_error = raise_error(concat_ws(": ", "archive_path", "error"))
    blocks = unpack_for_parsing(archives).withColumns(
        {
            "separator": lit(SEPARATOR),
            "usable": when(col("error").isNull(), True).otherwise(read_error),
        }
    )
    columns = (
        null_if_empty(field_at("fields", lit(position))).cast(data_type).alias(name)
        for position, (name, data_type) in enumerate(handoff.schema.items(), start=1)
    )
    return explode_records(blocks).select(*columns)

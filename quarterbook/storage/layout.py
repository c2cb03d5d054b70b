"""The physical layout of a table's loads and their registration in the Spark catalog."""

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from quarterbook.schemas import Schema, to_ddl, empty_table
from quarterbook.storage.files import Location

# Spark reads bucketing metadata only from the catalog, so each bucketed version is registered here.
VERSIONS_DATABASE = "quarterbook_versions"

# The Bloom filter is sized for the keys of a full row group at this false positive rate.
# Parquet writes a smaller filter for fewer keys, and none if they are all dictionary-encoded.
_ROWS_PER_GROUP = 1_000_000
_FILTER_BYTES = 2 << 20
_FALSE_HITS = 0.001
# Number of candidate filter sizes. Each is half the previous one, down to 1 KiB.
_FILTER_SIZES = 12


@dataclass(frozen=True)
class Layout:
    """Partitioning, sorting and bucketing of the loads under ``data``.

    If ``buckets`` is set, rows are bucketed by ``sort_by``. Aggregations on that key, and joins
    between identically bucketed tables, need no shuffle. The ``looked_up`` columns get Bloom
    filters, which let point lookups skip row groups that min/max statistics can't prune.
    """

    data: Location
    schema: Schema
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...]
    buckets: int = 0
    looked_up: tuple[str, ...] = ()

    def _filter_options(self) -> dict[str, object]:
        options = {
            "parquet.block.row.count.limit": _ROWS_PER_GROUP,
            "parquet.bloom.filter.max.bytes": _FILTER_BYTES,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for column in self.looked_up:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.fpp#{column}"] = _FALSE_HITS
            options[f"parquet.bloom.filter.candidates.number#{column}"] = _FILTER_SIZES
        return options if self.looked_up else {}

    def _private_name(self, table_name: str) -> str:
        self.data.spark.sql(f"CREATE DATABASE IF NOT EXISTS {VERSIONS_DATABASE}")
        return f"{VERSIONS_DATABASE}.{table_name}"

    def arranged(self, df: DataFrame) -> DataFrame:
        """Prepare a write: rebalance by bucket to limit the file count, or sort within partitions."""
        if self.buckets:
            bucketed = df.withColumn(
                "_bucket", pmod(F.hash(*self.sort_by), self.buckets)
            )
            return bucketed.hint("rebalance", "_bucket").drop("_bucket")
        sort_columns = (*self.partition_by, *self.sort_by)
        return df.sortWithinPartitions(*sort_columns) if self.sort_by else df

    def write(self, df: DataFrame, load_folder: Location) -> list[str]:
        """Write the output of :meth:`arranged` as a new load and return its partition folders."""
        writer = df.write.format("parquet").options(**self._filter_options())
        writer = writer.partitionBy(*self.partition_by)
        if self.buckets:
            table_name = self._private_name(f"load_{uuid.uuid4().hex}")
            writer = writer.bucketBy(self.buckets, *self.sort_by).sortBy(*self.sort_by)
            writer.saveAsTable(table_name, path=load_folder.qualified())
            # The table is external, so dropping it doesn't delete the data files.
            self.data.spark.sql(f"DROP TABLE {table_name}")
        else:
            writer.save(load_folder.path)
        return self.data.glob(
            "/".join([load_folder.name, *(f"{key}=*" for key in self.partition_by)])
        )

    def scan(self, folders: list[str]) -> DataFrame:
        """Read the folders as plain Parquet, ignoring bucketing."""
        if not folders:
            return empty_table(self.data.spark, self.schema)
        reader = self.data.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.data.path
        )
        return reader.parquet(
            *((self.data / folder).path for folder in folders)
        ).select(*self.schema)

    def read(self, folders: list[str]) -> DataFrame:
        """Read the folders, exposing any bucketing to the query planner through the catalog."""
        if not self.buckets or not folders:
            return self.scan(folders)
        digest = hashlib.sha256(
            repr((self.data.qualified(), folders)).encode()
        ).hexdigest()
        table_name = self._private_name(f"version_{digest[:32]}")
        self.declare(table_name, folders)
        return self.data.spark.table(table_name).select(*self.schema)

    def declare(self, table_name: str, folders: list[str]) -> None:
        """Create the external table if it doesn't exist and register the folders as partitions."""
        spark = self.data.spark
        keys = ", ".join(self.sort_by)
        path = self.data.qualified()
        bucket_clause = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(self.schema)}, load_id string) USING parquet "
            f"PARTITIONED BY ({', '.join(('load_id', *self.partition_by))}) "
            f"{bucket_clause if self.buckets else ''} LOCATION {path!r} COMMENT {path!r}"
        )
        partition_specs = [
            ", ".join(
                "{} = {!r}".format(*segment.split("=")) for segment in folder.split("/")
            )
            for folder in folders
        ]
        if partition_specs:
            clauses = " ".join(f"PARTITION ({spec})" for spec in partition_specs)
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {clauses}")

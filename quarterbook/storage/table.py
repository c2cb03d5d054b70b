"""Parquet tables whose writes are validated first and then committed atomically.

Spark's overwrite mode deletes before it writes, so a failure leaves a partial table, and a job
can't read the data it is replacing. Here Spark writes each load to its own folder, and a single
journal entry then lists the folders that make up the table::

    stored_expenses/data/load_id=<name>/ano=2025/trimestre=1/part-*.parquet
    stored_expenses/_versions/0000000003.json

A load is computed once. Row-level violations are counted during the write, and uniqueness is
checked on the key columns of the written files, so the validated data is what gets published.

The entry also stores each load's min/max range for every unique column. Duplicate key checks use
Bloom filters and scan only loads with overlapping ranges, so sequential ids need no such scan.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, to_json, zeroifnull

from quarterbook.errors import ConstraintError, QuarterbookError
from quarterbook.operators.pruning import KeySummary
from quarterbook.schemas import Schema, conform_to_schema
from quarterbook.storage.constraints import Constraint, enforce, require_new_keys
from quarterbook.storage.files import Location, ScratchFolder
from quarterbook.storage.journal import Journal
from quarterbook.storage.layout import Layout


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, physical layout and constraints.

    Partition columns are non-null numbers or dates. Files are sorted by ``sort_by`` so that
    lookups can skip row groups. ``amount`` names the column summed for a load's control total.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    constraints: tuple[Constraint, ...] = ()
    amount: str | None = None

    @property
    def key_rules(self) -> list[Constraint]:
        """The uniqueness constraints, which can't be evaluated row by row."""
        return [
            constraint for constraint in self.constraints if constraint.rule == "unique"
        ]

    @property
    def keys(self) -> list[str]:
        """The unique key columns, which must be strings or integers."""
        return [constraint.column for constraint in self.key_rules]


class LoadMetrics(NamedTuple):
    """Metrics observed while writing a load. ``total`` is None if there is no amount column."""

    row_count: int
    total: Decimal | None
    broken_row_rules: int
    key_ranges: dict[str, list]


class StagedLoad(NamedTuple):
    """A written and validated load. ``publish`` commits it and returns its row count."""

    figures: LoadMetrics
    publish: Callable[[], int]


def _parse_load_name(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _find_key_range_overlaps(
    new_range: list, stored_ranges: dict[str, dict], key: str
) -> dict[str, tuple]:
    """Intersect the new load's ``key`` range with that of each overlapping stored load."""
    # A load that predates range statistics may contain any key; one with a null range has none.
    ranges = {
        name: recorded.get(key, new_range) for name, recorded in stored_ranges.items()
    }
    return {
        name: (max(low, new_range[0]), min(high, new_range[1]))
        for name, (low, high) in ranges.items()
        if None not in (low, new_range[0])
        and low <= new_range[1]
        and new_range[0] <= high
    }


class Table:
    """A versioned Parquet table defined by ``spec`` and stored under ``root``.

    Each write returns its row count. Its keyword arguments, ``marks``, are commit metadata (such
    as the source micro-batch) and are published atomically with the rows.
    """

    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self._data = root / spec.name / "data"
        self._versions = Journal(root / spec.name / "_versions")
        self._names = Journal(root / spec.name / "_names")

    def version(self) -> int:
        """Return the current version number, starting at 1, or 0 before the first commit."""
        return self._versions.last_number()

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self.version() > 0

    def marks(self) -> dict:
        """Return the latest value of each commit metadata key since the table was last replaced."""
        return self._versions.latest()[1].get("marks", {})

    def buckets(self) -> int:
        """Return the bucket count shared by all loads, or 0 if the table isn't bucketed."""
        return self._versions.latest()[1].get("buckets", 0)

    def _layout(self, buckets: int) -> Layout:
        spec = self.spec
        lookup_cols = (*spec.keys, *spec.sort_by)
        return Layout(
            self._data,
            spec.schema,
            spec.partition_by,
            spec.sort_by,
            buckets,
            lookup_cols,
        )

    def _current(self) -> tuple[Layout, list[str]]:
        entry = self._versions.latest()[1]
        return self._layout(entry.get("buckets", 0)), entry.get("folders", [])

    def read(self, **partition_filters: Iterable[object]) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes.

        ``partition_filters`` maps partition columns to the values to read. Other partitions are
        pruned before file listing.
        """
        layout, folders = self._current()
        for column, values in partition_filters.items():
            segments = {f"{column}={value}" for value in values}
            folders = [
                folder for folder in folders if segments.intersection(folder.split("/"))
            ]
        return layout.scan(folders) if partition_filters else layout.read(folders)

    def replace(self, df: DataFrame, **marks: object) -> int:
        """Overwrite the whole table with ``df``."""
        return self.stage_replacement(df, **marks).publish()

    def stage_replacement(self, df: DataFrame, **marks: object) -> StagedLoad:
        """Stage and validate ``df``; publishing the result overwrites the whole table."""
        return self._stage(df, marks, survives=None)

    def append(self, df: DataFrame, **marks: object) -> int:
        """Append ``df``, failing if any of its keys already exists in the table."""
        return self._stage(df, marks, lambda partition, written: True).publish()

    def replace_partitions(self, df: DataFrame, **marks: object) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        staged = self._stage(
            df, marks, lambda partition, written: partition not in written
        )
        return staged.publish()

    def compact(self) -> int:
        """Compact a stream's many small loads into one, preserving rows and commit metadata."""
        return self.replace_partitions(
            self.read().hint("rebalance", *self.spec.partition_by)
        )

    def rebucket(self, buckets: int) -> int:
        """Rewrite the table with a new bucket count (0 for none), which later loads also use."""
        return self._stage(
            self.read(), {}, lambda partition, written: False, buckets
        ).publish()

    def _stage(
        self,
        df: DataFrame,
        marks: dict,
        survives: Callable[[str, set[str]], bool] | None,
        buckets: int | None = None,
    ) -> StagedLoad:
        base_version, current = self._versions.latest()
        layout = self._layout(current.get("buckets", 0) if buckets is None else buckets)
        load = ScratchFolder(self._data, "load_id=load")
        added, metrics = self._write(df, layout, load)
        retained = []
        if survives and current:
            written = {_parse_partition_path(folder) for folder in added}
            retained = [
                folder
                for folder in current["folders"]
                if survives(_parse_partition_path(folder), written)
            ]
            marks = {**current["marks"], **marks}
        current_ranges = current.get("key_ranges", {})
        stored_ranges = {
            name: current_ranges.get(name, {})
            for name in map(_parse_load_name, retained)
        }
        key_ranges = {load.name: metrics.key_ranges, **stored_ranges}
        try:
            # Read back only the keys, unless a row-level check failed: then report every violation.
            if rules := (
                self.spec.constraints
                if metrics.broken_row_rules
                else self.spec.key_rules
            ):
                enforce(layout.scan(added), rules, self.spec.name)
            for key, new_range in metrics.key_ranges.items():
                if overlaps := _find_key_range_overlaps(new_range, stored_ranges, key):
                    self._require_new_keys(layout, added, retained, key, overlaps)
        except ConstraintError:
            load.remove()
            raise

        def publish() -> int:
            entry = {
                "folders": added + retained,
                "key_ranges": key_ranges,
                "marks": marks,
            }
            self._versions.record(
                {**entry, "buckets": layout.buckets}, after=base_version
            )
            for name in filter(self._is_registered_as, self._known_names()):
                self.register(name)
            return metrics.row_count

        return StagedLoad(metrics, publish)

    def _write(
        self, df: DataFrame, layout: Layout, load: Location
    ) -> tuple[list[str], LoadMetrics]:
        """Write a load and return its folders and metrics, collected once per write task."""
        spec, observation = self.spec, Observation()
        row_rules = [rule for rule in spec.constraints if rule not in spec.key_rules]
        violation_count = sum(
            (rule.violations(col(rule.column)) for rule in row_rules), lit(0)
        )
        metrics = struct(
            count("*").alias("_rows"),
            (zeroifnull(F.sum(spec.amount)) if spec.amount else lit(None)).alias(
                "_total"
            ),
            violation_count.alias("_broken"),
            *(array(F.min(key), F.max(key)).alias(key) for key in spec.keys),
        )
        metrics_json = to_json(metrics, {"ignoreNullFields": "false"}).alias("figures")
        output_df = layout.arranged(conform_to_schema(df, spec.schema))
        folders = layout.write(output_df.observe(observation, metrics_json), load)
        observed = json.loads(observation.get["figures"], parse_float=Decimal)
        return folders, LoadMetrics(
            *map(observed.pop, ("_rows", "_total", "_broken")), key_ranges=observed
        )

    def _require_new_keys(
        self,
        layout: Layout,
        added: list[str],
        retained: list[str],
        key: str,
        overlaps: dict,
    ) -> None:
        """Raise if any new key is already stored.

        Only keys within the stored ranges can conflict, so a large load may have few candidates.
        """
        lows, highs = zip(*overlaps.values())
        candidates_df = layout.scan(added).filter(
            col(key).between(min(lows), max(highs))
        )
        key_summary = KeySummary.of(candidates_df, key)
        loads = {
            name
            for name, overlap in overlaps.items()
            if key_summary.may_lie_in(*overlap)
        }
        if folders := [
            folder for folder in retained if _parse_load_name(folder) in loads
        ]:
            stored_df = layout.scan(folders).filter(key_summary.admits())
            require_new_keys(candidates_df, stored_df, key, self.spec.name)

    def superseded(self) -> list[str]:
        """Return the paths of loads that the current version doesn't reference.

        They are not deleted automatically. Deleting them is safe once no job is reading or writing
        the table.
        """
        referenced = set(map(_parse_load_name, self._current()[1]))
        loads = self._data.glob("load_id=*")
        return [(self._data / load).path for load in loads if load not in referenced]

    def _known_names(self) -> list[str]:
        return self._names.latest()[1].get("names", [])

    def _is_registered_as(self, name: str) -> bool:
        """Return whether ``name`` is in the catalog and still points to this table's folder."""
        catalog = self.spark.catalog
        table_exists = catalog.tableExists(name)
        return (
            table_exists
            and catalog.getTable(name).description == self._data.qualified()
        )

    def register(self, name: str) -> None:
        """Drop and recreate the external catalog table ``name``, which each later write refreshes.

        It has an extra column, ``load_id``, identifying the load that wrote each row.
        """
        spark, (layout, folders) = self.spark, self._current()
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise QuarterbookError(
                f"{name} exists and is no external table, so it is left alone"
            )
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        layout.declare(name, folders)
        full_name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        if full_name not in (names := self._known_names()):
            self._names.record({"names": [*names, full_name]})

"""Shared storage for a job's checkpoints and, by default, its output."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import QuarterbookError
from quarterbook.storage.files import Location, ScratchFolder, unique_name

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_written_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_intermediate_folders: ContextVar[list[ScratchFolder]] = ContextVar("by_products")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's memory and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise QuarterbookError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="quarterbook-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return Location(spark, folder)


def output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Location:
    """Return ``output_dir`` if given, otherwise a new job folder under the shared folder."""
    if output_dir is not None:
        return Location(spark, output_dir)
    return shared_folder(spark) / "quarterbook" / f"{job_name}-{unique_name()}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def working_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a unique path for intermediate files in this application's checkpoint directory."""
    shared_folder(spark)
    folder = ScratchFolder(
        Location(spark, spark.sparkContext.getCheckpointDir()), prefix
    )
    _intermediate_folders.get([]).append(folder)
    return folder


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which gives the optimizer accurate size statistics.

    :func:`checkpoint_rows` instead inherits the upstream plan's size estimate, which joins inflate
    without bound. The files are stored in this application's checkpoint directory and are deleted
    with it, or earlier by :func:`discard`.
    """
    spark = rows.sparkSession
    folder = working_folder(spark, "table")
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _written_folders[materialized_df] = folder
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialized` DataFrames that won't be read again."""
    for df in dfs:
        _written_folders.pop(df).remove()


@contextmanager
def _track_intermediate_folders() -> Iterator[list[ScratchFolder]]:
    folders: list[ScratchFolder] = []
    token = _intermediate_folders.set(folders)
    try:
        yield folders
    finally:
        _intermediate_folders.reset(token)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the intermediate tables and working folders created in the block once it succeeds."""
    with _track_intermediate_folders() as folders:
        yield
    for folder in folders:
        folder.remove()


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it wrote."""
    with _track_intermediate_folders() as folders:
        df = build()
    materialized_df = materialized(df)
    for folder in folders:
        folder.remove()
    return materialized_df

"""A Spark data source that writes a column of encoded lines as ZIP archives, one per partition.

    lines.write.format("zipped_lines").options(member=..., header=...).mode("append").save(folder)

Each task attempt writes to a staging folder. On commit, the archive from each partition's accepted
attempt is moved to ``archives`` and listed in ``manifest``. An aborted write creates neither.
"""

import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from quarterbook.storage.task_files import create_file, resolve_address, move_file

MANIFEST = pa.schema({"archive_name": pa.string(), "row_count": pa.int64()})


@dataclass
class _StagedArchive(WriterCommitMessage):
    address: str
    archive_name: str
    row_count: int


class _ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, member: str, header: str):
        self._folder = folder
        self._member = member
        self._header = header
        self._staging = f"{folder}/_staging-{uuid.uuid4().hex}"

    def _make_folder(self, address: str) -> None:
        file_system, path = resolve_address(address)
        file_system.create_dir(path)

    def _remove_staging(self) -> None:
        self._make_folder(self._staging)
        file_system, path = resolve_address(self._staging)
        file_system.delete_dir(path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedArchive:
        context = TaskContext.get()
        address = f"{self._staging}/{context.taskAttemptId()}.partial"
        staged = _StagedArchive(address, f"part-{context.partitionId():06d}.zip", 0)
        if (first_batch := next(iterator, None)) is None:
            return staged
        self._make_folder(self._staging)
        with (
            create_file(address) as stream,
            zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive,
            archive.open(self._member, "w", force_zip64=True) as member,
        ):
            member.write(f"{self._header}\n".encode())
            for batch in chain([first_batch], iterator):
                member.write(b"".join(batch.column(0).to_numpy(zero_copy_only=False)))
                staged.row_count += batch.num_rows
        return staged

    def commit(self, messages: list[_StagedArchive]) -> None:
        archives = [staged for staged in messages if staged.row_count]
        for name in ("archives", "manifest"):
            self._make_folder(f"{self._folder}/{name}")
        for staged in archives:
            move_file(staged.address, f"{self._folder}/archives/{staged.archive_name}")
        with create_file(f"{self._folder}/manifest/part-0.parquet") as stream:
            pq.write_table(
                pa.Table.from_pylist(list(map(vars, archives)), MANIFEST), stream
            )
        self._remove_staging()

    def abort(self, messages: list[_StagedArchive | None]) -> None:
        self._remove_staging()


class ZippedLines(DataSource):
    """The ``zipped_lines`` format. Each archive has one ``member`` that starts with ``header``."""

    @classmethod
    def name(cls) -> str:
        return "zipped_lines"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        file_system, path = resolve_address(f"{self.options['path']}/manifest")
        if file_system.get_file_info(path).type != FileType.NotFound:
            raise FileExistsError(f"{self.options['path']} already holds an export")
        return _ArchiveWriter(
            *(self.options[name] for name in ("path", "member", "header"))
        )

"""A data source for folders of zipped exports: ``spark.read.format("export_archives").load(folder)``.

It reads the zip files of a folder on any storage that pyarrow knows, one partition per archive and member,
and streams each member without holding the archive in memory. Rows are chunks of whole CSV records.
As a stream it hands out every archive once, whatever its date; the names of archives already read are kept
in the stream's progress.

Options: ``path``, the folder, and ``member``, a pattern such as ``*_Viagem.csv`` that fits one member of every archive.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from trilha.sources.archives import read_chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "export_archives"
SCHEMA = "file_id string, member string, chunk_no int, data binary"


def archive_names(folder: str) -> list[str]:
    """Names of the zip files that lie directly in the folder, in order."""
    storage, path = fs.FileSystem.from_uri(folder)
    files = storage.get_file_info(fs.FileSelector(path))
    return sorted(f.base_name for f in files if f.type == fs.FileType.File and f.extension.lower() == "zip" and not f.base_name.startswith((".", "_")))


@dataclass
class ArchiveMember(InputPartition):
    """One member of one archive."""

    archive: str


def read_member(folder: str, member: str, partition: ArchiveMember | None) -> Iterator[tuple]:
    """The chunks of one archive's member; Spark gives no partition where a folder holds no archive."""
    if partition is None:
        return
    storage, path = fs.FileSystem.from_uri(folder)
    with storage.open_input_file(f"{path}/{partition.archive}") as file:
        try:
            archive = zipfile.ZipFile(file)
        except zipfile.BadZipFile as exc:
            raise ValueError(f"archive {partition.archive} cannot be opened: {exc}") from exc
        for chunk_no, data in enumerate(read_chunks(archive, member, partition.archive)):
            yield partition.archive, member, chunk_no, data


class FolderReader(DataSourceReader):
    """Reads the wanted member of all archives."""

    def __init__(self, folder: str, member: str) -> None:
        self.folder, self.member = folder, member

    def partitions(self) -> list[InputPartition]:
        return [ArchiveMember(name) for name in archive_names(self.folder)]

    def read(self, partition: ArchiveMember | None) -> Iterator[tuple]:
        return read_member(self.folder, self.member, partition)


class FolderStreamReader(DataSourceStreamReader):
    """Reads the wanted member of archives as they arrive; an offset lists the archives found so far."""

    def __init__(self, folder: str, member: str) -> None:
        self.folder, self.member = folder, member

    def initialOffset(self) -> dict:
        return {"archives": []}

    def latestOffset(self) -> dict:
        return {"archives": archive_names(self.folder)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [ArchiveMember(name) for name in sorted({*end["archives"]} - {*start["archives"]})]

    def read(self, partition: ArchiveMember | None) -> Iterator[tuple]:
        return read_member(self.folder, self.member, partition)


class ExportArchives(DataSource):
    """The ``export_archives`` format."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> FolderReader:
        return FolderReader(self.options["path"], self.options["member"])

    def streamReader(self, schema: StructType) -> FolderStreamReader:
        return FolderStreamReader(self.options["path"], self.options["member"])


def read_folder(spark: SparkSession, folder: str, member: str) -> DataFrame:
    """Chunks of the member of every archive in the folder."""
    spark.dataSource.register(ExportArchives)
    return spark.read.format(FORMAT).option("member", member).load(folder)


def stream_folder(spark: SparkSession, folder: str, member: str) -> DataFrame:
    """The same chunks as a stream, each archive once."""
    spark.dataSource.register(ExportArchives)
    return spark.readStream.format(FORMAT).option("member", member).load(folder)

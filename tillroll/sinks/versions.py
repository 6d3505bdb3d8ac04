"""Several tables published together, as numbered versions.

A version is one row of a manifest, which names the data files of every table in it.  The row
appears in a single step once all files are written, so a reader sees all tables of one version or
none of them, and a publication that stops partway is never seen and takes no number.  Files that
did not change can serve in later versions too, so a correction only rewrites the files it touches.

One writer at a time is assumed; readers may come and go.  Files are only deleted by
:meth:`VersionedTables.clean` and only if the same object wrote them; it reports all others that no
version needs, for their owner to remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sinks.reports import read_if_written

MANIFEST_SCHEMA = "version INT, removed BOOLEAN, tables ARRAY<STRUCT<name: STRING, schema: STRING, files: ARRAY<STRING>>>"


@dataclass(frozen=True)
class StoredTable:
    schema: StructType
    files: tuple[str, ...]


class VersionedTables:
    """Tables under ``root``: files in ``data/``, published versions in ``manifest/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: list[str] = []

    def _manifest(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.root}/manifest", MANIFEST_SCHEMA)

    def _log(self, version: int, removed: bool, tables: Mapping[str, StoredTable]) -> None:
        rows = [(name, table.schema.json(), list(table.files)) for name, table in tables.items()]
        (self.spark.createDataFrame([(version, removed, rows)], MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/manifest"))

    def published(self) -> dict[int, bool]:
        """Every version ever published, and whether it can still be read."""
        manifest = self._manifest()
        rows = manifest.groupBy("version").agg(F.max("removed").alias("removed")).collect() if manifest is not None else []
        return {r.version: not r.removed for r in sorted(rows)}

    def tables(self, version: int | None = None) -> dict[str, StoredTable]:
        """The tables of a version, by default the newest one."""
        readable = [number for number, there in self.published().items() if there]
        version = max(readable, default=None) if version is None else version
        if version not in readable:
            raise LookupError(f"version {version} of {self.root} is not there" if version else f"nothing is published in {self.root}")
        row = self._manifest().where((F.col("version") == version) & ~F.col("removed")).first()
        return {t.name: StoredTable(StructType.fromJson(json.loads(t.schema)), tuple(t.files)) for t in row.tables}

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The rows of one table.  To read several of one version, fix its number first."""
        return self._read(self.tables(version)[table])

    def _read(self, stored: StoredTable) -> DataFrame:
        if not stored.files:
            return self.spark.createDataFrame([], stored.schema)
        return self.spark.read.schema(stored.schema).parquet(*stored.files)

    def publish(self, tables: Mapping[str, DataFrame], sort_by: str | None = None,
                reused: Mapping[str, StoredTable] | None = None) -> int:
        """Write all tables and make them the next version; returns its number.

        With ``sort_by``, each file holds a range of that column, so readers of a range skip the
        others.  ``reused`` names files of earlier versions that go on in this one; the new rows are
        added to them.
        """
        stored = dict(reused or {})
        for name, rows in tables.items():
            folder = f"{self.root}/data/{uuid.uuid4().hex}"
            self._written.append(folder)
            ranged = rows.repartitionByRange(sort_by).sortWithinPartitions(sort_by) if sort_by else rows
            ranged.write.parquet(folder)
            files = self.spark.read.schema(rows.schema).parquet(folder).inputFiles()
            stored[name] = StoredTable(rows.schema, (*(stored[name].files if name in stored else ()), *sorted(files)))
        version = max(self.published(), default=0) + 1
        self._log(version, False, stored)
        return version

    def split(self, table: str, affected: DataFrame) -> tuple[StoredTable, DataFrame]:
        """A table of the newest version in two parts: the files without a row that matches ``affected``, and all rows of the others.

        ``affected`` holds values of columns of the table, each row at most once.
        """
        stored = self.tables()[table]
        if not stored.files:
            return stored, self._read(stored)
        rows = self._read(stored).withColumn("_file", F.col("_metadata.file_path"))
        touched = {_name(r[0]) for r in rows.join(affected, affected.columns, "left_semi").select("_file").distinct().collect()}
        parts = [tuple(file for file in stored.files if (_name(file) in touched) == wanted) for wanted in (False, True)]
        return StoredTable(stored.schema, parts[0]), self._read(StoredTable(stored.schema, parts[1]))

    def clean(self, keep: int = 1) -> list[str]:
        """Withdraw all but the ``keep`` newest versions and delete files that no kept version needs.

        Versions are withdrawn before their files go, so no reader is sent to a file that is about to
        be deleted.  A stopped call can simply be made again.  Returns the folders that nothing needs
        but that another writer made.
        """
        readable = [number for number, there in self.published().items() if there]
        for number in readable[:-keep]:
            self._log(number, True, {})
        needed = {_name(file) for number in readable[-keep:] for table in self.tables(number).values() for file in table.files}
        written, others = {folder.split("/")[-1] for folder in self._written}, []
        for folder in self.folders():
            files = [str(status.getPath()) for status in self._files(folder)]
            stale = [file for file in files if _name(file) not in needed]
            if folder.split("/")[-1] not in written:
                others += [folder] if len(stale) == len(files) else []
            elif len(stale) == len(files):
                self._delete(folder)
            else:
                for file in stale:
                    self._delete(file)
        return others

    def _file_system(self, path: str):
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def folders(self) -> Iterator[str]:
        system, data = self._file_system(f"{self.root}/data")
        if system.exists(data):
            yield from [str(status.getPath()) for status in system.listStatus(data)]

    def _files(self, folder: str) -> list:
        """Data files of a folder; those of a stopped write may lie deeper and are none."""
        system, path = self._file_system(folder)
        return [status for status in system.listStatus(path) if status.getPath().getName().startswith("part-")]

    def _delete(self, path: str) -> None:
        """Delete a folder that this object wrote, or a file in one; any other path is refused."""
        written = {folder.split("/")[-1] for folder in self._written}
        if not written & set(path.split("/")[-2:]):
            raise PermissionError(f"{path} was not written here")
        system, found = self._file_system(path)
        system.delete(found, True)


def _name(path: str) -> str:
    """Folder and name of a data file; Spark and Hadoop write what stands before them in different ways."""
    return "/".join(path.split("/")[-2:])

"""Versioned tables with atomic commits, built on Spark output folders.

Overwriting a Parquet folder deletes the old data before the new data exists, and appending to one
exposes a partial load after a crash. Each load is therefore staged in a new folder under ``data/``, then
committed by a small metadata file under ``versions/`` that records the table's folders and the loader's
bookmark. A failure at any point leaves the previous version readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from comptoir.operators.frames import create_empty_df
from comptoir.storage.folders import Folder
from comptoir.storage.schema import enforce_schema

_PARTITION_COLUMN = "part"

# Load folders written by this process, which are the only ones it may delete.
_written_here: set[str] = set()


class Part(NamedTuple):
    """A data folder of a table, with its partition value and the version that added it."""

    folder: str
    partition: str | None
    version: int


class StagedWrite(NamedTuple):
    """Rows that are written but not yet visible to readers."""

    parts: list[Part]
    schema: StructType
    row_count: int


class StoredTable:
    """A table handle pinned to the version that was current when opened, and advanced by its own commits.

    A table supports one writer at a time; a write through a stale handle fails and leaves the table unchanged.
    If ``declared_schema`` is given, every write is validated against it before any file is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType | None = None,
        *,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._declared = declared_schema
        self._format = file_format
        self._versions = Folder(spark, f"{self.path}/versions")
        latest_version_file = self._versions.last_name("*.json")
        self._adopt(
            json.loads(self._versions.read_text(latest_version_file))
            if latest_version_file
            else {}
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def has_rows(self) -> bool:
        return bool(self.parts)

    def read(
        self,
        partitions: Collection[str | None] | None = None,
        *,
        after_version: int = 0,
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or to data added after ``after_version``."""
        if self.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        parts = [
            part
            for part in self.parts
            if partitions is None or part.partition in partitions
        ]
        return self._scan(
            [part for part in parts if part.version > after_version], self.schema
        )

    def replace(
        self,
        df: DataFrame,
        *,
        partition: Column | None = None,
        bookmark: Mapping | None = None,
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        staged = self.write_draft(df, partition)
        self.publish(staged, keep=[], bookmark=bookmark)
        return staged.row_count

    def append(
        self,
        df: DataFrame,
        *,
        partition: Column | None = None,
        superseding: Collection[str | None] = (),
        bookmark: Mapping | None = None,
    ) -> int:
        """Append ``df`` by column name, replacing the ``superseding`` partitions; return the number of rows written."""
        staged = self.write_draft(self.conform(df), partition)
        if staged.row_count or superseding or bookmark or not self.exists:
            retained_parts = [
                part for part in self.parts if part.partition not in superseding
            ]
            self.publish(staged, keep=retained_parts, bookmark=bookmark)
        return staged.row_count

    def conform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` in table column order; raise unless its column names and types match the table schema exactly."""
        return df if self.schema is None else enforce_schema(df, self.schema)

    def write_draft(
        self, df: DataFrame, partition: Column | None = None
    ) -> StagedWrite:
        """Stage ``df`` without committing it. ``partition`` must produce non-null, path-safe values."""
        if self._declared is not None:
            df = enforce_schema(df, self._declared)
        version = self.version + 1
        folder = f"data/{version:010d}-{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        _written_here.add(target)
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        if partition is None:
            observed_df.write.save(target, self._format)
            parts = [Part(folder, None, version)]
        else:
            observed_df.withColumn(_PARTITION_COLUMN, partition).write.save(
                target, self._format, partitionBy=_PARTITION_COLUMN
            )
            partition_folders = Folder(self.spark, target).names(
                f"{_PARTITION_COLUMN}=*"
            )
            parts = [
                Part(
                    f"{folder}/{name}",
                    name.removeprefix(f"{_PARTITION_COLUMN}="),
                    version,
                )
                for name in partition_folders
            ]
        row_count = observation.get["rows"]
        return StagedWrite(parts if row_count else [], df.schema, row_count)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows so that they can be validated before the commit."""
        return self._scan(staged.parts, staged.schema)

    def publish(
        self, staged: StagedWrite, *, keep: list[Part], bookmark: Mapping | None = None
    ) -> None:
        """Atomically commit a new version with the staged parts, the parts in ``keep`` and the updated bookmark."""
        metadata = {
            "version": self.version + 1,
            "schema": staged.schema.jsonValue(),
            "parts": [part._asdict() for part in keep + staged.parts],
            "bookmark": {**self.bookmark, **(bookmark or {})},
        }
        version_file = f"{metadata['version']:010d}.json"
        if (self._versions.last_name("*.json") or "") >= version_file:
            raise FileExistsError(f"{self.path} was changed by another job")
        self._versions.publish_text(version_file, json.dumps(metadata))
        self._adopt(metadata)

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version no longer references, for the storage owner to purge."""
        referenced = {part.folder for part in self.parts}
        unreferenced = []
        for load_folder in Folder(self.spark, f"{self.path}/data").names():
            may_still_be_published = int(load_folder.partition("-")[0]) > self.version
            if may_still_be_published:
                continue
            partition_folders = Folder(
                self.spark, f"{self.path}/data/{load_folder}"
            ).names(f"{_PARTITION_COLUMN}=*")
            folders = [f"data/{load_folder}/{name}" for name in partition_folders] or [
                f"data/{load_folder}"
            ]
            unreferenced += [
                f"{self.path}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
        return unreferenced

    def purge_superseded(self) -> list[str]:
        """Delete the superseded folders written by this process, and return those left by earlier runs."""
        remaining_folders = []
        for folder in self.superseded_folders():
            if folder in _written_here or folder.rpartition("/")[0] in _written_here:
                Folder(self.spark, folder).delete()
            else:
                remaining_folders.append(folder)
        return remaining_folders

    def _adopt(self, metadata: Mapping) -> None:
        self.version: int = metadata.get("version", 0)
        self.schema = (
            StructType.fromJson(metadata["schema"]) if metadata else self._declared
        )
        self.parts = [
            Part(*(part[name] for name in Part._fields))
            for part in metadata.get("parts", [])
        ]
        self.bookmark: dict = metadata.get("bookmark", {})

    def _scan(self, parts: list[Part], schema: StructType) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            [f"{self.path}/{part.folder}" for part in parts], self._format, schema
        )

"""Landing tables loaded from files, each with a manifest of processed files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from comptoir.operators.frames import collect_as_literal, union_all
from comptoir.operators.lookup import anti_join
from comptoir.sources.deliveries import (
    FileFormat,
    get_arrival_column,
    null_rejection_reason,
)
from comptoir.sources.schemas import PROVENANCE_COLUMNS
from comptoir.storage.schema import cast_columns, parse_schema
from comptoir.storage.table import StagedWrite, StoredTable

logger = logging.getLogger(__name__)

_ROWS, _MANIFEST = "rows", "manifest"


class LoadResult(NamedTuple):
    """The staged write, counts and bookmark produced by a load."""

    draft: StagedWrite
    rows: int
    refused_files: int
    bookmark: dict


class LandingTable:
    """A table that stores its data and file manifest as two partitions, written by the same job.

    A file is therefore in the manifest if and only if its rows are committed, even when a load is interrupted.
    If the table has a ``row_id``, new rows get unique IDs greater than all existing ones.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType) -> None:
        self._schema = StructType(
            [
                *columns,
                *parse_schema(
                    f"{PROVENANCE_COLUMNS}, refusal string, is_receipt boolean"
                ),
            ]
        )
        self.table = StoredTable(spark, path, self._schema)

    def read(self, *, after_version: int = 0) -> DataFrame:
        """Read the data rows, excluding the manifest."""
        return self.table.read({_ROWS}, after_version=after_version).drop(
            "refusal", "is_receipt"
        )

    def manifest(self) -> DataFrame:
        """Return one row per processed file; ``refusal`` is the rejection reason, or null if the file was accepted."""
        return self.table.read({_MANIFEST}).select(
            "source_file", "ingested_at", "refusal"
        )

    def append_files(
        self,
        deliveries: DataFrame,
        file_format: FileFormat,
        *,
        skip: DataFrame | None = None,
    ) -> int:
        """Load each file whose name is neither in the manifest nor in ``skip``; return the number of rows added.

        File names are compared first, without reading any content, and then only deliveries at least
        as recent as the oldest new one are read.
        """
        processed_files = self.manifest().select("source_file")
        if skip is not None:
            processed_files = processed_files.union(
                skip.select("source_file")
            ).distinct()
        if self.table.has_rows:
            new_files = anti_join(
                deliveries.where(file_format.claims()),
                processed_files,
                ["source_file"],
                unique=True,
            )
            earliest_arrival = collect_as_literal(
                new_files, F.min(get_arrival_column(new_files))
            )
            if earliest_arrival is None:
                return 0
            deliveries = deliveries.where(
                col(get_arrival_column(deliveries)) >= earliest_arrival
            )
        result = self._write(
            file_format.read(deliveries, skip=processed_files, receipts=True)
        )
        self.table.publish(
            result.draft, keep=self.table.parts, bookmark=result.bookmark
        )
        return result.rows

    def replace_by_files(self, deliveries: DataFrame, file_format: FileFormat) -> int:
        """Overwrite the table from the files of one full export; return the number of rows loaded.

        If the export is empty or any of its files is rejected, only the manifest is overwritten.
        """
        result = self._write(file_format.read(deliveries, receipts=True))
        if result.rows and not result.refused_files:
            self.table.publish(result.draft, keep=[], bookmark=result.bookmark)
            return result.rows
        manifest_parts = [
            part for part in result.draft.parts if part.partition == _MANIFEST
        ]
        existing_data_parts = [
            part for part in self.table.parts if part.partition == _ROWS
        ]
        self.table.publish(
            result.draft._replace(parts=manifest_parts), keep=existing_data_parts
        )
        return 0

    def adopt(self, df: DataFrame) -> int:
        """Bootstrap the table from rows ingested elsewhere, recording their source files in the manifest."""
        if self.table.exists:
            return 0
        files = df.groupBy("source_file").agg(F.min("ingested_at").alias("ingested_at"))
        combined_df = union_all(
            [
                df.withColumn("is_receipt", lit(False)),
                files.withColumn("is_receipt", lit(True)),
            ]
        )
        result = self._write(combined_df.withColumn("refusal", null_rejection_reason()))
        self.table.publish(result.draft, keep=[], bookmark=result.bookmark)
        return result.rows

    def _write(self, df: DataFrame) -> LoadResult:
        has_row_id = "row_id" in self._schema.names
        last_row_id = self.table.bookmark.get("last_row_id", 0)
        if has_row_id and "row_id" not in df.columns:
            df = df.withColumn(
                "row_id", monotonically_increasing_id() + last_row_id + 1
            )
        observation = Observation()
        df = df.observe(
            observation,
            count_if(~col("is_receipt")).alias("rows"),
            count("refusal").alias("refused"),
            F.max("row_id" if has_row_id else lit(0)).alias("last_row_id"),
        )
        partition = when(col("is_receipt"), _MANIFEST).otherwise(_ROWS)
        staged = self.table.write_draft(cast_columns(df, self._schema), partition)
        metrics = observation.get
        if metrics["refused"]:
            logger.warning(
                "%s: %d file(s) refused, see the manifest",
                self.table.path,
                metrics["refused"],
            )
        bookmark = {"last_row_id": max(metrics["last_row_id"] or 0, last_row_id)}
        return LoadResult(staged, metrics["rows"], metrics["refused"], bookmark)

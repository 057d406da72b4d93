"""Drop folder ingestion. Each delivery of a file is one ``(source_file, ingested_at, contenu)`` row."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    substring_index,
    when,
)

from comptoir.operators.duplicates import keep_first
from comptoir.operators.lookup import anti_join
from comptoir.storage.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_drop_folder(
    spark: SparkSession, folder: str, *, stream: bool = False
) -> DataFrame:
    """Recursively read the files under ``folder`` as deliveries.

    ``ingested_at`` is the load time, so a file copied in with an old modification time does not fall
    behind the watermark of an incremental fact table. The modification time is kept as ``arrived_at``.
    """
    # By default a stream ignores any file modified more than a week before the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d") if stream else spark.read
    return reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    ).select(
        substring_index("path", "/", -1).alias("source_file"),
        expr(
            "timestamp_ntz '1970-01-01' + interval 1 microsecond * unix_micros(now())"
        ).alias("ingested_at"),
        col("content").alias("contenu"),
        col("modificationTime").alias("arrived_at"),
        col("path").alias("delivery_id"),
    )


def get_arrival_column(deliveries: DataFrame) -> str:
    """Return the name of the column used to order deliveries and to prune old ones from a scan."""
    return "arrived_at" if "arrived_at" in deliveries.columns else "ingested_at"


def deduplicate_deliveries(
    deliveries: DataFrame, skip: DataFrame | None = None
) -> DataFrame:
    """Keep the earliest delivery of each file name, excluding the names in ``skip``, which must be distinct.

    The deliveries to drop are identified from names, arrival times and IDs only, so file content is never
    sorted or aggregated. This small set is materialized so that Spark knows its size when planning the join.
    Deliveries without a ``delivery_id``, as in streaming micro-batches, are deduplicated by aggregation.
    """
    arrival_column = get_arrival_column(deliveries)

    def keep_earliest(df: DataFrame) -> DataFrame:
        new_deliveries = (
            df if skip is None else anti_join(df, skip, ["source_file"], unique=True)
        )
        return keep_first(new_deliveries, ["source_file"], [arrival_column])

    if "delivery_id" not in deliveries.columns:
        return keep_earliest(deliveries)
    metadata = deliveries.select("source_file", arrival_column, "delivery_id")
    excluded_ids = anti_join(
        metadata, keep_earliest(metadata), ["delivery_id"], unique=True
    ).select("delivery_id")
    return anti_join(
        deliveries,
        materialize(excluded_ids, "redeliveries"),
        ["delivery_id"],
        unique=True,
    )


def file_name_matches(prefix: str, suffix: str) -> Column:
    """Return a predicate for file names matching ``prefix*suffix`` that can be pushed down to Parquet scans."""
    return col("source_file").startswith(prefix) & col("source_file").endswith(suffix)


class FileFormat(ABC):
    """Base class for parsing one file format into rows.

    A file is accepted or rejected as a whole, and only the earliest delivery of each file name is used.
    Files are distributed across the executors and each is read once.
    """

    @abstractmethod
    def claims(self) -> Column:
        """Return a predicate that matches deliveries of this format by file name."""

    @abstractmethod
    def split(self, files: DataFrame) -> DataFrame:
        """Add the ``records`` array and ``refusal``, the rejection reason (null if the file is valid)."""

    @abstractmethod
    def fields(self, records: DataFrame) -> DataFrame:
        """Add the business columns, derived from ``record`` and its 1-based position ``record_no``."""

    def holds_data(self) -> Column:
        """Return a predicate that is true when ``record`` is a data row rather than a header or blank row."""
        return lit(True)

    def files(self, deliveries: DataFrame, skip: DataFrame | None) -> DataFrame:
        """Return the deduplicated deliveries of this format, excluding the file names in ``skip``."""
        return deduplicate_deliveries(deliveries.where(self.claims()), skip)

    def read(
        self,
        deliveries: DataFrame,
        *,
        skip: DataFrame | None = None,
        receipts: bool = False,
    ) -> DataFrame:
        """Parse accepted files into rows with provenance columns, excluding the distinct file names in ``skip``.

        With ``receipts``, every file, accepted or rejected, emits an extra row flagged by ``is_receipt``
        that carries its ``refusal``. This lets a load build its manifest in the same pass.
        """
        files = self.split(self.files(deliveries, skip))
        accepted_records = coalesce(
            when(col("refusal").isNull(), col("records")), array()
        )
        exploded = posexplode(array_prepend(accepted_records, lit(None))).alias(
            "record_no", "record"
        )
        records = files.select("*", exploded).withColumn(
            "is_receipt", col("record_no") == 0
        )
        row_filter = when(col("is_receipt"), receipts).otherwise(self.holds_data())
        parsed = self.fields(records.where(row_filter))
        business_columns = [
            name for name in parsed.columns if name not in records.columns
        ]
        return parsed.select(
            *business_columns,
            "source_file",
            "ingested_at",
            *(["refusal", "is_receipt"] if receipts else []),
        )


def refused_files(deliveries: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Return the rejected files with the reason in ``refusal``, using a single scan for all formats."""
    files = deduplicate_deliveries(
        deliveries.where(reduce(or_, (file_format.claims() for file_format in formats)))
    )
    files = files.select(
        "source_file",
        "ingested_at",
        col("contenu").alias("bytes"),
        null_rejection_reason().alias("verdict"),
    )
    for file_format in formats:
        validated = file_format.split(
            files.withColumn("contenu", when(file_format.claims(), col("bytes")))
        )
        rejection_reason = when(file_format.claims(), col("refusal")).otherwise(
            col("verdict")
        )
        files = validated.withColumn("verdict", rejection_reason).select(*files.columns)
    # Drop nulls with explode: a filter would be pushed down and parse every file a second time.
    return files.select(
        "source_file",
        "ingested_at",
        explode(array_compact(array("verdict"))).alias("refusal"),
    )


def null_rejection_reason() -> Column:
    return lit(None).cast("string")

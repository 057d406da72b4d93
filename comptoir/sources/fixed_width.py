"""Reader for the order system's fixed-width exports, encoded in Windows-1252."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    element_at,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract,
    size,
    substring,
    transform,
    when,
)

from comptoir.functions.text import (
    decode_latin_1,
    empty_to_null,
    latin_1_to_windows_1252,
    strip_whitespace,
)
from comptoir.operators.frames import collect_as_literal
from comptoir.sources.deliveries import (
    FileFormat,
    deduplicate_deliveries,
    file_name_matches,
)


@dataclass(frozen=True)
class FixedWidthFiles(FileFormat):
    """Splits lines into columns of the given widths. The whole file is rejected if any line has the wrong width."""

    prefix: str
    widths: Mapping[str, int]

    @property
    def line_width(self) -> int:
        return sum(self.widths.values())

    def claims(self) -> Column:
        return file_name_matches(self.prefix, ".txt")

    def split(self, files: DataFrame) -> DataFrame:
        validated = _split_lines(
            files.withColumn("expected_width", lit(self.line_width))
        )
        rejection_reason = format_string(
            "line %d is %d characters wide, not %d",
            "first_bad_line",
            "first_bad_width",
            "expected_width",
        )
        return validated.withColumn(
            "refusal", when(col("first_bad_line").isNotNull(), rejection_reason)
        )

    def fields(self, records: DataFrame) -> DataFrame:
        columns, start = {}, 1
        for name, width in self.widths.items():
            columns[name] = strip_whitespace(substring("record", start, width))
            start += width
        return records.withColumn(
            "record", latin_1_to_windows_1252("record")
        ).withColumns(columns)


class MultipartExportFiles(FixedWidthFiles):
    """Reads the parts of an export in order, because deduplication keeps the first row for each code."""

    def files(self, deliveries: DataFrame, skip: DataFrame | None) -> DataFrame:
        return (
            super()
            .files(deliveries, skip)
            .orderBy(length("source_file"), "source_file")
        )


# Record layouts: the columns in order, with their widths in characters.
CLIENT_FILES = MultipartExportFiles(
    "CLIENTS_AS400_", {"clicod": 8, "clinom": 30, "clivil": 20, "clicp": 5}
)
ORDER_FILES = FixedWidthFiles(
    "CMDES_AS400_",
    {
        "clicod": 8,
        "cmdnum": 10,
        "cmddat": 8,
        "artcod": 6,
        "qtecmd": 5,
        "prixun": 10,
        "mttht": 12,
        "stcmd": 6,
    },
)


def get_latest_client_export_parts(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that make up the latest month's client export, regardless of arrival time."""
    return deliveries.where(in_latest_client_export(deliveries))


def in_latest_client_export(deliveries: DataFrame) -> Column:
    """Return a predicate that is true when ``source_file`` belongs to the latest month's client export."""
    export_prefix = empty_to_null(
        regexp_extract("source_file", rf"\A{CLIENT_FILES.prefix}[0-9]{{6}}_", 0)
    )
    latest_prefix = collect_as_literal(
        deliveries.where(CLIENT_FILES.claims()), F.max(export_prefix)
    )
    return (
        lit(False)
        if latest_prefix is None
        else col("source_file").startswith(latest_prefix)
    )


def inspect_files(
    deliveries: DataFrame, layouts: Sequence[FixedWidthFiles]
) -> DataFrame:
    """Return one validation row per file matching any layout, including its first line with the wrong width."""
    expected_width = coalesce(
        *(when(layout.claims(), layout.line_width) for layout in layouts)
    )
    files = deduplicate_deliveries(
        deliveries.where(reduce(or_, (layout.claims() for layout in layouts)))
    )
    return _split_lines(files.withColumn("expected_width", expected_width)).select(
        "source_file",
        "expected_width",
        size("fits").cast("bigint").alias("nb_lines"),
        size(array_remove("fits", True)).cast("bigint").alias("nb_bad"),
        "first_bad_line",
        "first_bad_width",
        col("first_bad_line").isNull().alias("loadable"),
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Split files into lines, ignoring a trailing newline, and check each line against ``expected_width``."""
    line_count = size("pieces") - (element_at("pieces", -1) == "").cast("int")
    return (
        files.withColumn("pieces", F.split(decode_latin_1("contenu"), r"\r?\n"))
        .withColumn("records", F.slice("pieces", 1, line_count))
        .withColumn(
            "fits",
            transform("records", lambda line: length(line) == col("expected_width")),
        )
        .withColumn("first_bad_line", nullif(array_position("fits", False), lit(0)))
        .withColumn(
            "first_bad_width",
            length(element_at("records", col("first_bad_line").cast("int"))),
        )
    )

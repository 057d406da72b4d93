"""Reader for semicolon-delimited files that resolves columns by header name rather than position."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from comptoir.functions.text import (
    normalize_column_name,
    decode_latin_1,
    decode_utf_8,
    empty_to_null,
    latin_1_to_windows_1252,
    full_match,
)
from comptoir.operators.frames import evaluate_once
from comptoir.sources.deliveries import FileFormat, file_name_matches

# A double-quoted cell may contain ';' and line breaks. Embedded quotes are escaped by doubling them.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"(?=[;\r\n]|\z)|[^;\r\n]*+)'
_ROW_PATTERN = rf"\G({_CELL_PATTERN}(?:;{_CELL_PATTERN})*+)(?:\r\n|[\r\n]|\z)"
_EMPTY_ROW_PATTERN = '(?:"")?(?:;(?:"")?)*+'


@dataclass(frozen=True)
class DelimitedFiles(FileFormat):
    """Parses the rows below the header. Values are kept as raw strings; empty or missing cells become null.

    A file with data rows but no recognisable header is rejected, since all its values would be null.
    With ``sheet`` (a spreadsheet export), rows of empty cells are skipped and each row keeps its ``row_no``.
    """

    prefix: str
    columns: tuple[str, ...]
    encoding: Literal["utf-8", "windows-1252"]
    header_row: int = 1
    sheet: bool = False

    def claims(self) -> Column:
        return file_name_matches(self.prefix, ".csv")

    def split(self, files: DataFrame) -> DataFrame:
        text = (
            decode_utf_8("contenu", strict=False)
            if self.encoding == "utf-8"
            else decode_latin_1("contenu")
        )
        column_indices = (
            array_position("header", name).cast("int") - 1 for name in self.columns
        )
        has_invalid_header = (array_max("places") < 0) & (
            size(array_remove("records", "")) > self.header_row
        )
        return (
            files.withColumn("records", regexp_extract_all(text, lit(_ROW_PATTERN)))
            .withColumn(
                "header",
                transform(
                    _split_cells(get("records", self.header_row - 1)),
                    normalize_column_name,
                ),
            )
            .withColumn("places", array(*column_indices))
            .withColumn(
                "refusal",
                when(
                    has_invalid_header,
                    f"row {self.header_row} names none of the expected columns",
                ),
            )
        )

    def holds_data(self) -> Column:
        is_blank = (
            full_match("record", _EMPTY_ROW_PATTERN)
            if self.sheet
            else col("record") == ""
        )
        return (col("record_no") > self.header_row) & ~is_blank

    def fields(self, records: DataFrame) -> DataFrame:
        if self.encoding == "windows-1252":
            records = records.withColumn("record", latin_1_to_windows_1252("record"))
        if self.sheet:
            records = records.withColumn("row_no", col("record_no"))
        values = {
            name: _parse_cell(get("record", col("places")[index]))
            for index, name in enumerate(self.columns)
        }
        return records.withColumn(
            "record", evaluate_once(_split_cells(col("record")))
        ).withColumns(values)


DISCOUNT_SHEETS = DelimitedFiles(
    "remises_ventes_",
    ("client", "remise", "commentaire", "valable_jusqu_au"),
    "utf-8",
    header_row=2,
    sheet=True,
)
BANK_STATEMENTS = DelimitedFiles(
    "releve_bancaire_",
    ("date_operation", "libelle", "montant", "devise"),
    "windows-1252",
)


def _split_cells(row: Column) -> Column:
    quote_aware_cells = regexp_extract_all(
        concat(row, lit(";")), lit(rf"\G({_CELL_PATTERN});")
    )
    return when(row.contains('"'), quote_aware_cells).otherwise(F.split(row, ";"))


def _parse_cell(cell: Column) -> Column:
    is_quoted = cell.like('"%"')
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return empty_to_null(when(is_quoted, unquoted).otherwise(cell))

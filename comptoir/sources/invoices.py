"""Readers for the two supplier invoice channels: structured XML and OCR text from scans."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from comptoir.functions.text import decode_utf_8, empty_to_null
from comptoir.sources.deliveries import FileFormat, file_name_matches
from comptoir.sources.xml_text import parse_xml

# Path of each field relative to the Invoice element. If an element repeats, the first occurrence is used.
_XML_PATHS = {
    "numero_facture": "InvoiceNumber",
    "date_facture": "IssueDate",
    "fournisseur_nom": "Seller/Name",
    "fournisseur_siren": "Seller/SIREN",
    "montant_ht": "TaxableAmount",
    "montant_tva": "TaxAmount",
    "montant_ttc": "GrandTotalAmount",
}
_XML_FIELDS = (
    "Invoice array<struct<InvoiceNumber array<string>, IssueDate array<string>,"
    " Seller array<struct<Name array<string>, SIREN array<string>>>,"
    " TaxableAmount array<string>, TaxAmount array<string>, GrandTotalAmount array<string>>>"
)
_XML_OPTIONS = {"excludeAttribute": "true", "ignoreSurroundingSpaces": "false"}

# Patterns for the labelled lines of a scanned invoice. Scans never include the pre-tax or tax amounts.
_TEXT_PATTERNS = {
    "numero_facture": r"FACTURE N\.\s*(\S+)",
    "date_facture": r"Date:\s*(\S+)",
    "fournisseur_nom": r"Fournisseur:\s*(.+)",
    "fournisseur_siren": r"SIREN:\s*(\S+)",
    "montant_ttc": r"Montant TTC:\s*([0-9.,?X]+)\s*EUR",
}
_TEXT_SEPARATOR = "\n\n---\n\n"
_UNREADABLE_DIGIT_PATTERN = "[?X]"


class InvoiceChannel(NamedTuple):
    """An invoice delivery channel. ``invoices`` parses a file's bytes into an invoice array, or null if malformed."""

    canal: str
    prefix: str
    suffix: str
    invoices: Callable[[Column], Column]


@dataclass(frozen=True)
class InvoiceFiles(FileFormat):
    """Parses one row per invoice or text block, with its channel in ``canal``. All channels share one scan."""

    channels: tuple[InvoiceChannel, ...]

    def claims(self) -> Column:
        return reduce(
            or_,
            (
                file_name_matches(channel.prefix, channel.suffix)
                for channel in self.channels
            ),
        )

    def split(self, files: DataFrame) -> DataFrame:
        def dispatch_by_channel(
            get_value: Callable[[InvoiceChannel], Column | str],
        ) -> Column:
            return coalesce(
                *(
                    when(
                        file_name_matches(channel.prefix, channel.suffix),
                        get_value(channel),
                    )
                    for channel in self.channels
                )
            )

        records = dispatch_by_channel(lambda channel: channel.invoices(col("contenu")))
        parsed = files.withColumns(
            {
                "records": records,
                "channel": dispatch_by_channel(lambda channel: channel.canal),
            }
        )
        return parsed.withColumn(
            "refusal", when(col("records").isNull(), "not well-formed")
        )

    def fields(self, records: DataFrame) -> DataFrame:
        values = {name: empty_to_null(f"record.{name}") for name in _XML_PATHS}
        return records.withColumns({**values, "canal": col("channel")})


def _parse_xml_invoices(content: Column) -> Column:
    def get_first_child(element: Column, tag: str) -> Column:
        return get(element[tag], 0)

    def flatten_invoice(invoice: Column) -> Column:
        return struct(
            *(
                reduce(get_first_child, path.split("/"), invoice).alias(name)
                for name, path in _XML_PATHS.items()
            )
        )

    def extract_invoices(root: Column) -> Column:
        return coalesce(transform(root["Invoice"], flatten_invoice), array())

    return parse_xml(content, _XML_FIELDS, _XML_OPTIONS, extract_invoices)


def _parse_text_invoices(content: Column) -> Column:
    def extract_fields(block: Column) -> Column:
        fields = {
            name: regexp_extract(block, pattern, 1)
            for name, pattern in _TEXT_PATTERNS.items()
        }
        fields["montant_ttc"] = regexp_replace(
            fields["montant_ttc"], rf"\A.*{_UNREADABLE_DIGIT_PATTERN}.*", ""
        )
        return struct(*(fields.get(name, lit("")).alias(name) for name in _XML_PATHS))

    blocks = F.split(decode_utf_8(content, strict=False), _TEXT_SEPARATOR)
    return transform(F.filter(blocks, lambda block: block.rlike(r"\S")), extract_fields)


_STRUCTURED_CHANNEL = InvoiceChannel(
    "facturx", "factures_facturx_", ".xml", _parse_xml_invoices
)
_SCANNED_CHANNEL = InvoiceChannel(
    "non_structure", "factures_non_structurees_", ".txt", _parse_text_invoices
)

XML_INVOICES = InvoiceFiles((_STRUCTURED_CHANNEL,))
TEXT_INVOICES = InvoiceFiles((_SCANNED_CHANNEL,))
ALL_INVOICES = InvoiceFiles((_STRUCTURED_CHANNEL, _SCANNED_CHANNEL))

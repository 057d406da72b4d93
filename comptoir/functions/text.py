"""Normalisation of manually entered and legacy text."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    decode,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_replace,
    translate,
    trim,
    try_validate_utf8,
    upper,
    when,
)

UNKNOWN_STATUS = "INCONNU"

_WHITESPACE = " \t\n\r\f\v\xa0"

# Windows-1252 differs from Latin-1 only in bytes 0x80 to 0x9F; five of them are unassigned.
_WINDOWS_1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") or chr(byte)
    for byte in range(0x80, 0xA0)
}

_BASE_LETTERS = {
    chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
    for code_point in range(0xC0, 0x100)
}


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches; unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column | str) -> Column:
    return nullif(as_column(text), lit(""))


def trim_upper(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to upper case."""
    return upper(trim(text))


def trim_lower(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lower case."""
    return lower(trim(text))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; spaces are removed first because ``trim`` is much cheaper."""
    return btrim(trim(text), lit(_WHITESPACE))


def normalize_name(name: Column | str) -> Column:
    """Keep only ASCII letters and digits and convert to upper case; accented letters are dropped."""
    return upper(regexp_replace(name, "[^A-Za-z0-9]+", ""))


def fold_accents(text: Column | str) -> Column:
    """Replace accented Latin-1 letters with their base letter."""
    return translate(text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))


def normalize_column_name(header: Column | str) -> Column:
    """Convert a free-text header to a snake_case column name: ``Remise (%)`` becomes ``remise``."""
    return btrim(
        regexp_replace(lower(fold_accents(header)), "[^a-z0-9]+", "_"), lit("_")
    )


def normalize_siren(siren: Column | str) -> Column:
    """Remove whitespace from a SIREN, returning null if the result is empty."""
    return empty_to_null(regexp_replace(siren, r"\s+", ""))


def normalize_status(
    status: Column | str, patterns_by_status: Mapping[str, tuple[str, ...]]
) -> Column:
    """Return the first status with a ``LIKE`` pattern matching the trimmed, upper-cased value, else INCONNU."""
    code = trim_upper(status)
    matches = [
        when(code.like(pattern), name)
        for name, patterns in patterns_by_status.items()
        for pattern in patterns
    ]
    return coalesce(*matches, lit(UNKNOWN_STATUS))


def decode_latin_1(content: Column | str) -> Column:
    """Decode bytes as Latin-1, which maps every possible byte to one character."""
    return decode(content, "ISO-8859-1")


def latin_1_to_windows_1252(text: Column | str) -> Column:
    """Restore euro signs, ligatures and typographic quotes in Windows-1252 text decoded as Latin-1.

    Spark decodes Windows-1252 only behind a legacy session flag. Few values contain these
    characters, so only those values are translated, which keeps the cost low.
    """
    text = as_column(text)
    translated = translate(
        text, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    return when(text.rlike(r"[\x80-\x9f]"), translated).otherwise(text)


def decode_utf_8(content: Column | str, *, strict: bool) -> Column:
    """Decode bytes as UTF-8. Invalid bytes yield null when ``strict``, otherwise the replacement character."""
    text = as_column(content).cast("string")
    return try_validate_utf8(text) if strict else make_valid_utf8(text)

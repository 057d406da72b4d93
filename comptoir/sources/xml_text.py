"""Decode and parse binary XML content, rejecting files that are not well-formed.

``from_xml`` only accepts text, does not expand declared entities and stops at the root's end tag. These
helpers add decoding, entity expansion and single-root validation. External resources are never fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    format_string,
    from_xml,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substring,
    transform,
    translate,
    when,
)

from comptoir.functions.text import decode_latin_1, decode_utf_8

_CORRUPT_RECORD_COLUMN = "_malformed"

# Matched against bytes decoded as Latin-1: valid UTF-16 starting with a BOM or '<', and an encoding declaration.
_UTF_16_PATTERNS = {
    "UTF-16LE": r"(?s)\A(?:\xFF\xFE|<\x00)(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "UTF-16BE": r"(?s)\A(?:\xFE\xFF|\x00<)(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}
_ENCODING_DECLARATION = r"""(?i)\A<\?xml\s[^>]*?encoding\s*=\s*["'](?:{})["']"""
_SINGLE_BYTE_ENCODINGS = {
    "latin_1": "iso-8859-1|latin-?1",
    "iso8859_15": "iso-8859-15",
    "cp1252": "windows-1252|cp1252",
}

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_MISC = r"(?:\s++|<\?.*?\?>|<!--.*?-->)*+"
_DOCTYPE = rf"""<!DOCTYPE\s(?:[^\[>"']++|{_QUOTED}|\[(?:<!--.*?-->|<\?.*?\?>|{_QUOTED}|[^\]"'])*+\])*+>"""
_PROLOG = rf"(?s)\A\x{{FEFF}}?({_MISC})(?:{_DOCTYPE})?+"
_ENTITY = r"""(?s)<!ENTITY\s+([^\s%]+)\s+(["'])(.*?)\2\s*>"""
_CDATA_BOUNDARY = r"(?=<!\[CDATA\[)|(?<=\]\]>)"
# Maximum number of characters that entities may add to a file, to guard against entity expansion attacks.
_MAX_ENTITY_EXPANSION = 1 << 24

# Fast path that avoids a second parse: the root tag occurs once and contains no markup that could hide another.
_SIMPLE_SINGLE_ROOT = rf"""(?s)\A{_MISC}<([^\s/>!]++)(?:[^/>"']|{_QUOTED})*+>(?:[^<]++|<(?![!?]|/?\1[\s/>]))*+</\1\s*>{_MISC}\z"""


def parse_xml(
    content: Column,
    schema_ddl: str,
    options: Mapping[str, str],
    extract: Callable[[Column], Column],
) -> Column:
    """What ``read`` makes of the root element, parsed with the given fields; null if the file is not well-formed."""

    def parse(text: Column) -> Column:
        root = from_xml(
            text,
            f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string",
            {**options, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
        )
        result = _evaluate_once(
            root,
            lambda parsed: when(
                parsed[_CORRUPT_RECORD_COLUMN].isNull(), extract(parsed)
            ),
        )
        return when(text.rlike(_SIMPLE_SINGLE_ROOT) | _has_single_root(text), result)

    return _evaluate_once(
        _evaluate_once(_decode_content(content), _strip_doctype), parse
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _decode_content(content: Column) -> Column:
    header = decode_latin_1(substring(content, 1, 200))
    latin_1_text = decode_latin_1(content)
    candidates = [
        when(
            header.contains("\x00") & latin_1_text.rlike(pattern),
            decode(content, encoding),
        )
        for encoding, pattern in _UTF_16_PATTERNS.items()
    ]
    non_ascii_bytes = bytes(range(0x80, 0x100))
    for codec, aliases in _SINGLE_BYTE_ENCODINGS.items():
        translated = translate(
            latin_1_text,
            non_ascii_bytes.decode("latin_1"),
            non_ascii_bytes.decode(codec, "replace"),
        )
        candidates.append(
            when(header.rlike(_ENCODING_DECLARATION.format(aliases)), translated)
        )
    return coalesce(*candidates, decode_utf_8(content, strict=True))


def _strip_doctype(text: Column) -> Column:
    """Strip the BOM and DOCTYPE, and expand the entities declared in the DOCTYPE."""
    prolog = regexp_replace(regexp_extract(text, _PROLOG, 0), "(?s)<!--.*?-->", "")
    declarations = reverse(regexp_extract_all(prolog, lit(_ENTITY), 0))

    def expand_entity(body: Column, declaration: Column) -> Column:
        reference = format_string("&%s;", regexp_extract(declaration, _ENTITY, 1))
        value = regexp_extract(declaration, _ENTITY, 3)
        reference_count = (length(body) - length(replace(body, reference))) / length(
            reference
        )
        segments = transform(
            split(body, _CDATA_BOUNDARY),
            lambda segment: when(segment.startswith("<![CDATA["), segment).otherwise(
                replace(segment, reference, value)
            ),
        )
        added_length = length(body) + reference_count * length(value) - length(text)
        return when(added_length <= _MAX_ENTITY_EXPANSION, array_join(segments, ""))

    return aggregate(declarations, regexp_replace(text, _PROLOG, "$1"), expand_entity)


def _has_single_root(text: Column) -> Column:
    """Parse the document inside a wrapper element to check that it has exactly one root and no top-level text."""
    wrapper_tag = concat(lit("end"), md5(text))
    body = regexp_replace(text, r"(?s)\A<\?xml\s.*?\?>", "")
    wrapper = from_xml(
        format_string("<%1$s>%2$s</%1$s>", wrapper_tag, body),
        f"xs_any array<string>, _VALUE array<string>, {_CORRUPT_RECORD_COLUMN} string",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    return (
        wrapper[_CORRUPT_RECORD_COLUMN].isNull()
        & wrapper["_VALUE"].isNull()
        & (size(wrapper["xs_any"]) == 1)
    )

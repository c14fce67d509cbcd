"""Extract link targets from HTML.

A single regex consumes every comment, script and tag in order, so text that only looks like a
link is skipped. Possessive quantifiers keep matching linear and avoid stack overflows, even on
long or malformed pages.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

_SPACE = r"\t\n\f\r "
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?>"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+)"""
_ATTRIBUTE = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
_ATTRIBUTES = rf"(?:[{_SPACE}/]++|{_ATTRIBUTE})*+"
_NAME_END = rf"(?=[{_SPACE}/>])"

_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_TEXT_ELEMENT = (
    rf"(script|style|title|textarea){_NAME_END}{_ATTRIBUTES}>.*?(?=</\1{_NAME_END}|\z)"
)
_ANCHOR = rf"a{_NAME_END}({_ATTRIBUTES})>"
_OTHER_TAG = rf"/?[a-z][^{_SPACE}/>]*+{_ATTRIBUTES}"
_DECLARATION = r"[!?/][^>]*+"
_MARKUP = rf"(?is)<(?:{_COMMENT}|{_TEXT_ELEMENT}|{_ANCHOR}|{_OTHER_TAG}|{_DECLARATION})"
_HREF = rf"(?i)href{_EQUALS}({_VALUE})|{_ATTRIBUTE}"

_NUMERIC_ENTITY = r"\A&#(?:[xX][0-9a-fA-F]+|[0-9]+);?"
# Inside an attribute, a name with no semicolon that is followed by "=" is a query parameter.
_NAMED_ENTITY = r"\A&([a-zA-Z0-9]++(?:;|(?!=)))"

# HTML decodes numeric entities 128 to 159 as Windows-1252 where that encoding defines them.
_CP1252_REPLACEMENTS = {
    chr(code): character
    for code in range(0x80, 0xA0)
    if (character := bytes([code]).decode("cp1252", "ignore"))
}
# Spark map lookups are linear scans, so put the short, common names first.
_ENTITIES_JSON = json.dumps({name: html5[name] for name in sorted(html5, key=len)})


def anchor_hrefs(html: Column | str) -> Column:
    """Extract and decode the non-empty ``href`` values of ``a`` tags, in document order."""
    anchors = regexp_extract_all(html, lit(_MARKUP), 2)
    hrefs = regexp_extract_all(array_join(anchors, ">"), lit(_HREF), 1)
    non_empty_hrefs = F.filter(hrefs, lambda value: ~value.isin("", '""', "''"))
    return transform(transform(non_empty_hrefs, _unquote), decode_entities)


def decode_entities(value: Column) -> Column:
    """Decode the named and numeric HTML entities in an attribute value."""
    decoded = array_join(transform(split(value, "(?=&)"), _decode_leading_entity), "")
    return when(value.contains("&"), decoded).otherwise(value)


def _unquote(value: Column) -> Column:
    is_quoted = substring(value, 1, 1).isin('"', "'")
    return when(is_quoted, substring(value, 2, length(value) - 2)).otherwise(value)


def _decode_leading_entity(piece: Column) -> Column:
    entities = from_json(lit(_ENTITIES_JSON), "map<string,string>")
    decoded_named = concat(
        try_element_at(entities, regexp_extract(piece, _NAMED_ENTITY, 1)),
        regexp_replace(piece, _NAMED_ENTITY, ""),
    )
    decoded_numeric = concat(
        _decode_code_point(_parse_code_point(piece)),
        regexp_replace(piece, _NUMERIC_ENTITY, ""),
    )
    return when(piece.rlike(_NUMERIC_ENTITY), decoded_numeric).otherwise(
        coalesce(decoded_named, piece)
    )


def _parse_code_point(piece: Column) -> Column:
    """Parse a numeric entity's code point. Eight digits suffice to detect out-of-range values."""
    hexadecimal = conv(
        regexp_extract(piece, r"\A&#[xX]0*([0-9a-fA-F]{1,8})", 1), 16, 10
    )
    decimal = regexp_extract(piece, r"\A&#0*([0-9]{1,8})", 1)
    return coalesce(hexadecimal, decimal).try_cast("bigint")


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    utf32 = unhex(
        format_string("0000feff%08x", when(is_valid, code_point).otherwise(0xFFFD))
    )
    return translate(
        decode(utf32, "UTF-32"),
        "".join(_CP1252_REPLACEMENTS),
        "".join(_CP1252_REPLACEMENTS.values()),
    )

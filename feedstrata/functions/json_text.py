"""Strict JSON parsing on top of ``from_json``.

``from_json`` has two limitations for this feed:

* It stops after the first value, so ``{...} <html>`` would pass. Documents are therefore parsed
  as the first element of an array whose second element, a *sentinel*, must parse unchanged.
* Read as strings, ``"2013"`` and ``2013`` are identical. :func:`mark_strings` therefore prefixes
  every string and key with ``@``. A *marked value* is the text that ``from_json`` then returns:
  ``@`` plus the contents for a string, marked JSON for anything else, and null for null.

The variant type is unsuitable: it sorts keys, rejects duplicate keys and prints 1.0 as 1.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRING_MARKER = "@"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'

# Captures the text up to the next number outside a string, then the number itself.
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# Matches the start of a JSON document, so most non-JSON files can skip parsing.
_JSON_START = r'\A[ \t\r\n]*+(?:[\[{"0-9-]|true|false|null)'


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value."""
    sentinel = xxhash64(text).cast("string")
    values = from_json(
        _wrap_in_brackets(text, lit(","), sentinel),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(array(sentinel))


def normal_form(text: Column) -> Column:
    """Normalize a document's whitespace and escapes; return null if it is not valid JSON.

    Preserves key order, unknown fields and number literals. Numbers pass through the parser as
    strings prefixed with ``#``, because parsing them as doubles would lose precision.
    """
    encoded = regexp_replace(mark_strings(text), _UP_TO_NUMBER, '$1"#$2"')
    normalized = _strip_brackets(get_json_object(_wrap_in_brackets(encoded), "$"))
    decoded = regexp_replace(
        normalized, f'"#([^"]*+)"|("){_STRING_MARKER}{_REST_OF_STRING}', "$1$2$3"
    )
    return when(text.rlike(_JSON_START) & is_json(text), decoded)


def mark_strings(text: Column) -> Column:
    """Prefix every string and key in the JSON text with the string marker."""
    return regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_MARKER}$1')


def get_field(document: Column, key: str) -> Column:
    """Return a top-level key's marked value, or null if the document is not one valid object."""
    schema = ArrayType(_marked_schema([key]).add("seal", "boolean"))
    parsed = from_json(
        _wrap_in_brackets(mark_strings(document), lit(',{"seal":true}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    return _let(
        parsed,
        lambda pair: when(get(pair, 1)["seal"], get(pair, 0)[_STRING_MARKER + key]),
    )


def object_entries(value: Column) -> Column:
    """Parse a marked object into an array of ``key`` and marked ``value`` structs.

    Returns null for non-objects. For duplicate keys, the last occurrence is kept.
    """

    def deduplicate_by_key(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduplicated
        )

    def unmark_key(entry: Column) -> Column:
        return entry.withField("key", _strip_marker(entry["key"]))

    reversed_entries = reverse(
        map_entries(from_json(value, "map<string,string>", _STRICT_JSON_OPTIONS))
    )
    return transform(reverse(_let(reversed_entries, deduplicate_by_key)), unmark_key)


def array_elements(value: Column) -> Column:
    """Return the marked values in a marked array, treating an object as a one-element array."""
    return when(value.startswith("{"), array(value)).when(
        value.startswith("["), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def parse_records(value: Column, keys: Sequence[str]) -> Column:
    """Parse each of the :func:`array_elements` into a struct of the marked values for ``keys``.

    Parses the array in a single pass, falling back to per-element parsing if it has non-objects.
    """
    schema = _marked_schema(keys)
    return coalesce(
        from_json(value, ArrayType(schema), _STRICT_JSON_OPTIONS),
        transform(
            array_elements(value),
            lambda element: from_json(element, schema, _STRICT_JSON_OPTIONS),
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a marked value, distinguishing integers from decimals."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("decimal")
    )


def as_text(value: Column) -> Column:
    """Return the contents of a marked string, or the JSON text of any other marked value."""
    return when(value.startswith(_STRING_MARKER), _strip_marker(value)).otherwise(
        _unmark_strings(value)
    )


def as_json(value: Column) -> Column:
    """Serialize a marked value as JSON text."""
    quoted = _strip_brackets(to_json(array(_strip_marker(value))))
    return when(value.startswith(_STRING_MARKER), quoted).otherwise(
        _unmark_strings(value)
    )


def as_int(value: Column) -> Column:
    """Cast a marked unquoted integer to a 32-bit int; return null for ``"7"`` and ``7.0``."""
    return value.try_cast("int")


def as_truncated_bigint(value: Column) -> Column:
    """Truncate a marked unquoted number to a bigint; return null on overflow."""
    return value.try_cast("decimal(38,18)").try_cast("bigint")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return transform(array(value), func)[0]


def _marked_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(_STRING_MARKER + key, StringType()) for key in keys])


def _strip_marker(marked_string: Column) -> Column:
    return substr(marked_string, lit(len(_STRING_MARKER) + 1))


def _unmark_strings(text: Column) -> Column:
    return regexp_replace(text, f'"{_STRING_MARKER}{_REST_OF_STRING}', '"$1')


def _wrap_in_brackets(*parts: Column) -> Column:
    return concat(lit("["), *parts, lit("]"))


def _strip_brackets(array_text: Column) -> Column:
    return regexp_extract(array_text, r"(?s)\A\[(.*)\]\z", 1)

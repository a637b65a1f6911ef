"""Helpers for reading JSON payloads with one parse per row.

This module works around four ``from_json`` behaviors that affect untrusted payloads.

* It ignores trailing content after the first value. The payload is therefore wrapped in an
  envelope, whose trailing sentinel field must parse successfully.
* It drops a whole array when one element is malformed or has the wrong type. Such a payload is
  reparsed as a variant, which rejects malformed JSON and nulls only the mistyped element.
* For a string field, it returns an object or array as JSON text, which is indistinguishable from
  a string that starts with a bracket. Such strings are therefore tagged before parsing.
* It parses decimals as doubles, so ``2.50`` becomes ``2.5`` and long values lose precision.
  They are therefore converted to tagged strings before parsing.

A tag is a marker (a Unicode noncharacter) followed by a letter. Markers already in the payload
are escaped with a letter too. The ``json_`` helpers and ``variant_to_json`` reverse this encoding,
so always read parsed text through them.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.casts import safe_decimal, safe_integer

_STRICT_JSON = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'mistyped'
)"""
_TAG_MARKER = chr(0xFDD0)
_STRING_TAG, _NUMBER_TAG, _OWN_MARK = (_TAG_MARKER + suffix for suffix in "snm")

# From the last match, skip strings, punctuation and short integers, then capture the next number.
# In Java, a greedy quantifier on a single character class is twice as fast as a possessive one.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]+|"[^"\\]*(?:\\.[^"\\]*)*+"|(?:0|-?+[1-9]\d{0,17}+)(?![\d.eE]))*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,\]}])"
)

# The first character of a JSON value determines its type. Anything not listed is a number.
_JSON_TYPES = """map(
    '"', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'n', 'null'
)"""


def text_fields(names: Iterable[str]) -> str:
    """Build a DDL field list for ``parse_object`` that reads each key as a string."""
    return ", ".join(f"`{name}` string" for name in names)


def parse_object(payload: str, fields: str) -> Column:
    """Parse ``fields`` into a struct; null unless the payload is a single valid JSON object."""
    return F.expr(_parse_json_sql(payload, f"struct<{fields}>"))


def parse_array(payload: str, fields: str) -> Column:
    """Parse ``fields`` from each element; null unless the payload is a single valid JSON array."""
    return F.expr(_parse_json_sql(payload, f"array<struct<{fields}>>"))


def json_scalar(value: str) -> Column:
    """Return a parsed string, number or boolean as text, or null for an object or array."""
    return F.expr(f"if({_is_container(value)}, NULL, {_strip_tags(value)})")


def json_integer(value: str) -> Column:
    """Cast a parsed number or string using ``safe_integer``."""
    return safe_integer(f"replace({value}, '{_NUMBER_TAG}')")


def json_decimal(value: str) -> Column:
    """Cast a parsed number or string from its original digits using ``safe_decimal``."""
    return safe_decimal(f"replace({value}, '{_NUMBER_TAG}')")


def json_subtree(value: str, payload: str, path: str) -> Column:
    """Return a parsed value as JSON text, or null if it is missing or null.

    Parsing strips the quotes from strings, so scalars, which are rare, are reread from ``path``.
    """
    return F.expr(_to_json_sql(value, payload, f"'{path}'"))


def json_elements(values: str, payload: str, path: str) -> Column:
    """Return the JSON text of each element of the ``array<string>`` parsed from ``path``."""
    element_sql = _to_json_sql("element", payload, f"concat('{path}[', i, ']')")
    return F.expr(
        f"transform({values}, (element, i) -> coalesce({element_sql}, 'null'))"
    )


def variant_to_json(value: str) -> Column:
    """Serialize a ``variant`` field to JSON, distinguishing a JSON null from a missing key."""
    return F.expr(_restore_json(f"to_json({value})"))


def field_count(payload: str) -> Column:
    """Count the top-level keys of a JSON object. Returns 0 for any other value."""
    return F.expr(f"bigint(coalesce(array_size(json_object_keys({payload})), 0))")


def typed_keys(payload: str) -> Column:
    """Return the ``field_name`` and ``json_type`` of each top-level key; null for non-objects."""
    prefix_sql = f"""replace(left(to_json(entry.value), 3), '"{_NUMBER_TAG}')"""
    return F.expr(
        f"""transform(map_entries({_parse_json_sql(payload, "map<string, variant>")}), entry -> struct(
            {_strip_tags("entry.key")} AS field_name,
            coalesce({_JSON_TYPES}[left({prefix_sql}, 1)], 'number') AS json_type
        ))"""
    )


def _parse_json_sql(payload: str, data_type: str) -> str:
    envelope = (
        f"""concat('{{"items":[', {_tag_numbers(payload)}, '],"reached_end":true}}')"""
    )
    schema = f"items array<{data_type}>, reached_end boolean, mistyped string"
    variant_fallback = (
        f"try_variant_get(try_parse_json({envelope}), '$.items', 'array<{data_type}>')"
    )
    # Each lambda binds a value to a name, so it is evaluated once however often it is referenced.
    return f"""transform(
        transform(array(from_json({envelope}, '{schema}', {_STRICT_JSON})), parsed -> CASE
            WHEN parsed.reached_end IS NOT TRUE THEN NULL
            WHEN parsed.mistyped IS NULL THEN parsed.items
            ELSE {variant_fallback}
        END),
        items -> if(size(items) = 1, items[0], NULL)
    )[0]"""


def _to_json_sql(value: str, payload: str, path: str) -> str:
    return f"""CASE
        WHEN {_is_container(value)} THEN {_restore_json(value)}
        WHEN startswith({value}, '{_NUMBER_TAG}') THEN {_strip_tags(value)}
        WHEN {value} IS NOT NULL THEN to_json(try_variant_get(try_parse_json({payload}), {path}))
    END"""


def _is_container(value: str) -> str:
    return f"(startswith({value}, '{{') OR startswith({value}, '['))"


def _tag_numbers(payload: str) -> str:
    escaped_payload = rf"regexp_replace({payload}, r'{_TAG_MARKER}|(?<!\\)(?:\\\\)*+\\u(?i:fdd0)', '$0m')"
    # A closing quote is never followed by an opening bracket, so this only matches strings.
    # Few payloads contain such a string or the marker, and checking is far cheaper than replacing.
    substrings = ('"{', '"[', r"\u", _TAG_MARKER)
    tagged_payload = rf"""if(
        {" OR ".join(f"contains({payload}, r'{substring}')" for substring in substrings)},
        regexp_replace({escaped_payload}, r'"(?=[{{\[]|\\u00[57][bB])', '"{_STRING_TAG}'),
        {payload}
    )"""
    return f"""regexp_replace({tagged_payload}, r'{_NEXT_NUMBER}', '$1"{_NUMBER_TAG}$2"')"""


def _strip_tags(text: str) -> str:
    untagged = f"replace(replace({text}, '{_STRING_TAG}'), '{_NUMBER_TAG}')"
    return f"replace({untagged}, '{_OWN_MARK}', '{_TAG_MARKER}')"


def _restore_json(json_text: str) -> str:
    """Build SQL that unquotes tagged numbers and strips all tags from JSON text."""
    return _strip_tags(
        f"""regexp_replace({json_text}, '"{_NUMBER_TAG}([^"]*+)"', '$1')"""
    )

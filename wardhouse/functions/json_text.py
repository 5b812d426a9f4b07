"""Strict and lossless handling of JSON text.

Spark's parsers accept single quotes and NaN, ignore trailing content after the first value, and
convert fractional numbers to doubles. These functions prevent all of that, so that malformed pages
are rejected and numeric literals are preserved exactly.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process and never persisted, so it cannot collide with input data.
_SENTINEL = "~" + secrets.token_hex(10)

# Group 2 is the next numeric value with a fraction or exponent; group 1 is the text before it.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def first_character(text: Column) -> Column:
    """Return the first non-whitespace character, which indicates the JSON type; empty if blank."""
    return F.regexp_extract(text, r"^\s*(\S)", 1)


def split_json_array(text: Column) -> Column:
    """Split a single JSON array into its elements, unquoting strings; null for any other input."""
    # Filter a single-element array so that validation and the result share one parse.
    parsed = F.array(
        _parse_with_sentinel(preserve_number_precision(text), "array<string>")
    )
    validated = F.filter(parsed, lambda values: F.get(F.get(values, 1), 0) == _SENTINEL)
    return F.transform(F.get(validated, 0)[0], restore_numbers)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value. Never returns null."""
    return F.get(_parse_with_sentinel(text, "string"), 1).eqNullSafe(f'["{_SENTINEL}"]')


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object. Never returns null."""
    return first_character(text).eqNullSafe("{") & is_json(text)


def quote_json_string(text: Column) -> Column:
    """Quote and escape ``text`` as a JSON string."""
    return F.to_json(text.cast("variant"))


def parse_strict_variant(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value."""
    return F.when(is_json(text), F.try_parse_json(text))


def get_variant_string(value: Column, path: str) -> Column:
    """Extract the string at JSON ``path`` from a variant; null if missing or not a string."""
    extracted = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(extracted) == "STRING", extracted.cast("string"))


def preserve_number_precision(text: Column) -> Column:
    """Encode float literals as sentinel-prefixed strings so the parser does not round them."""
    return replace_float_literals(text, f'"{_SENTINEL}$2"')


def restore_numbers(text: Column) -> Column:
    """Undo ``preserve_number_precision`` in any fragment of the encoded text."""
    restored = F.regexp_replace(text, f'"?{_SENTINEL}([0-9.eE+-]++)"?', "$1")
    return F.when(text.contains(_SENTINEL), restored).otherwise(text)


def replace_float_literals(text: Column, replacement: str) -> Column:
    """Replace each float literal. In ``replacement``, ``$2`` refers to the matched literal."""
    return F.regexp_replace(text, _NEXT_FLOAT_PATTERN, f"$1 {replacement}")


def _parse_with_sentinel(text: Column, value_type: str) -> Column:
    """Parse ``text`` and a trailing sentinel as a JSON array.

    The sentinel is the second element only if ``text`` is exactly one complete JSON value.
    """
    array_json = F.concat(F.lit("["), text, F.lit(f',["{_SENTINEL}"]]'))
    return F.from_json(array_json, f"array<{value_type}>", _STRICT_JSON_OPTIONS)

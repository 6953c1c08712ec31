"""Strict parsers for JSON stored in the string columns of listings.

``from_json`` alone is permissive: it ignores trailing text, returns partial results for a
truncated document and coerces numbers to strings. These parsers return null for such input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ELEMENT = rf"(?:{_STRING}|null){_WHITESPACE}"
_STRING_ARRAY = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_ELEMENT}(?:,{_WHITESPACE}{_ELEMENT})*+)?\]{_WHITESPACE}\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_string_set(text: Column) -> Column:
    """Parse a JSON array containing only strings and nulls, and return its distinct non-null strings."""
    strings = F.from_json(F.when(text.rlike(_STRING_ARRAY), text), "array<string>")
    return F.array_except(strings, F.array(F.lit(None).cast("string")))


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse exactly one complete JSON value using ``schema``.

    The text is wrapped in an object with a trailing sentinel field, which the parser only reaches
    if the value is well formed and has no trailing content.
    """
    wrapped = F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}'))
    parsed = F.from_json(
        wrapped, f"document {schema}, complete boolean", _STRICT_JSON_OPTIONS
    )
    return F.when(parsed["complete"], parsed["document"])

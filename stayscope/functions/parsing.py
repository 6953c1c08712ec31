"""Parse raw string fields into typed values.

Every parser returns null for invalid input and never raises, with or without ANSI mode.
Spark's built-in casts are too lenient to use alone: they parse ``7d`` as 7, ``nan`` as NaN
(which compares greater than any other number) and ``2026`` as a date.
"""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used in CSV exports, matched against the entire field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The four canonical room types, mapped to their aliases in the source data.
ROOM_TYPES = {
    "Entire home": ("entire home/apt", "entire home", "entire apartment"),
    "Private room": ("private room",),
    "Shared room": ("shared room",),
    "Hotel room": ("hotel room",),
}

_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))
_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_PADDING = r"\p{IsWhite_Space}*+"


@cache
def _marker_literals() -> list[Column]:
    return [F.lit(marker) for marker in MISSING_MARKERS]


def _as_string_column(field: Column | str) -> Column:
    return (F.col(field) if isinstance(field, str) else field).cast("string")


def _cached_parser(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache a parser's expressions by column name, since building one takes dozens of JVM calls."""
    cached_build = cache(build)

    @wraps(build)
    def wrapper(field: Column | str, *args: str | None, **kwargs: str | None) -> Column:
        return (cached_build if isinstance(field, str) else build)(
            field, *args, **kwargs
        )

    return wrapper


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the value instead of reparsing the text.

    Spark pushes a filter through a projection by inlining the expression, but not through a generator.
    """
    return F.explode(F.array(value))


@_cached_parser
def holds_value(field: Column | str) -> Column:
    """Check that the field is not a missing-value marker."""
    text = _as_string_column(field)
    return (F.octet_length(text) > _MAX_MARKER_LENGTH) | ~text.isin(_marker_literals())


@_cached_parser
def null_if_missing(field: Column | str) -> Column:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return F.when(holds_value(field), _as_string_column(field))


def _parse_finite_double(text: Column, is_valid: Column) -> Column:
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing twice.
    return F.nanvl(
        F.when(is_valid, text.try_cast("double")) % float("inf"), F.lit(None)
    )


@_cached_parser
def parse_number(field: Column | str) -> Column:
    """Parse a decimal as a finite double, allowing a sign, an exponent and surrounding whitespace."""
    text = _as_string_column(field)
    # Every character that can start a number sorts before ":", so words skip the regex.
    return _parse_finite_double(text, (text < ":") & text.rlike(_NUMBER))


@_cached_parser
def parse_integer(field: Column | str) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent; 19-digit ids keep full precision."""
    text = _as_string_column(field)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


@_cached_parser
def parse_money(field: Column | str) -> Column:
    """Parse a number after stripping dollar signs and commas; return null for other currency symbols."""
    text = _as_string_column(field)
    stripped = F.replace(F.replace(text, F.lit("$")), F.lit(","))
    # The cast is strict for strings that start with 1-9 and end with a digit, so typical prices skip the regex.
    use_fast_path = (
        (text >= "$1") & (text < "$:") & text.substr(-1, 1).between("0", "9")
    )
    return _parse_finite_double(stripped, use_fast_path | stripped.rlike(_NUMBER))


@_cached_parser
def parse_percent(field: Column | str) -> Column:
    """Parse a number after stripping percent signs, so ``95%`` becomes 95."""
    return parse_number(F.replace(_as_string_column(field), F.lit("%")))


@_cached_parser
def parse_date(field: Column | str, pattern: str | None = None) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, or with the given Spark datetime pattern."""
    text = _as_string_column(field)
    if pattern:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


@_cached_parser
def parse_flag(field: Column | str) -> Column:
    """Parse ``t`` as true and ``f`` as false, ignoring case. Whitespace is not trimmed."""
    text = _as_string_column(field)
    return F.when(text.isin("t", "T"), True).when(text.isin("f", "F"), False)


@_cached_parser
def parse_bathrooms_text(field: Column | str) -> Column:
    """Parse the first sequence of digits and dots as a number: 1.5 for ``1.5 baths``, null for ``Half-bath``."""
    return parse_number(F.regexp_extract(_as_string_column(field), "[0-9.]+", 0))


@_cached_parser
def normalize_room_type(field: Column | str) -> Column:
    """Return the canonical room type, ignoring case and surrounding whitespace, or null if none matches."""
    text = _as_string_column(field)
    matches = [
        F.when(
            text.rlike(rf"\A{_PADDING}(?i:{'|'.join(aliases)}){_PADDING}\z"), room_type
        )
        for room_type, aliases in ROOM_TYPES.items()
    ]
    return F.coalesce(*matches)

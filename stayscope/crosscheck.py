"""Reference DuckDB SQL for the queries, so tests can cross-check results against a second engine.

Each statement is stored in ``sql/<query>.sql`` next to the query's code and favours readability over
speed. It may use the tables in ``plans/sql/_star_schema.sql`` and the ``as_<type>(column)``
parsing macros defined below.
"""

import re
from pathlib import Path

from stayscope.functions.parsing import MISSING_MARKERS

_PACKAGE = Path(__file__).parent
_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def _parse_number_sql(expr: str) -> str:
    pattern = rf"{_WHITESPACE_PATTERN}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WHITESPACE_PATTERN}"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


# In each template, @ is the placeholder for the column.
_SQL_PARSE_TEMPLATES = {
    "text": f"CASE WHEN @ NOT IN ({_MISSING_MARKERS_SQL}) THEN @ END",
    "number": _parse_number_sql("@"),
    "money": _parse_number_sql("translate(@, '$,', '')"),
    "percent": _parse_number_sql("translate(@, '%', '')"),
    "integer": f"CASE WHEN regexp_full_match(@, '{_WHITESPACE_PATTERN}[+-]?[0-9]+{_WHITESPACE_PATTERN}') THEN try_cast(@ AS BIGINT) END",
    "date": r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') AND @ >= '0001' THEN try_cast(@ AS DATE) END",
    "flag": "CASE lower(@) WHEN 't' THEN true WHEN 'f' THEN false END",
    "room_type": r"""CASE lower(regexp_replace(@, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        WHEN 'entire home/apt' THEN 'Entire home' WHEN 'entire home' THEN 'Entire home'
        WHEN 'entire apartment' THEN 'Entire home' WHEN 'private room' THEN 'Private room'
        WHEN 'shared room' THEN 'Shared room' WHEN 'hotel room' THEN 'Hotel room' END""",
}


def expand_sql(statement: str) -> str:
    """Prepend the star schema definitions and expand parsing macros so a statement can run on the landed tables."""
    schema_sql = (_PACKAGE / "plans/sql/_star_schema.sql").read_text(encoding="utf-8")
    sql = f"{schema_sql}SELECT * FROM (\n{statement})"
    return re.sub(
        r"\bas_(\w+)\(([\w.]+)\)",
        lambda match: f"({_SQL_PARSE_TEMPLATES[match[1]].replace('@', match[2])})",
        sql,
    )


def load_crosscheck_sql() -> dict[str, str]:
    """Return the expanded SQL for every query that has a SQL equivalent, keyed by query name."""
    files = sorted(_PACKAGE.glob("*/sql/[a-z]*.sql"))
    return {file.stem: expand_sql(file.read_text(encoding="utf-8")) for file in files}

"""Test column expressions on edge-case inputs."""

import itertools
import math
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stayscope.functions import parsing
from stayscope.functions.arithmetic import round_half_away, round_half_even
from stayscope.functions.json_text import parse_strict_json, parse_string_set
from stayscope.functions.times import (
    format_compact_timestamp,
    hour_start,
    seconds_between,
    timestamp_ntz_literal,
)

CASES = {
    parsing.parse_money: {
        "$1,234.50": 1234.5,
        "-$5.00": -5.0,
        "$0.00": 0.0,
        "1e3": 1000.0,
        " $64 ": 64.0,
        "€9": None,
        "1d": None,
        "nan": None,
        "inf": None,
        "$": None,
        "$0x1p3": None,
        "$1e999": None,
    },
    parsing.parse_number: {
        "2.": 2.0,
        ".5": 0.5,
        "\t+2e2\v": 200.0,
        "4,8": None,
        "1e999": None,
        "1\u0085": None,
    },
    parsing.parse_integer: {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        " -7 ": -7,
        "12.0": None,
        "1e3": None,
    },
    parsing.parse_percent: {"100%": 100.0, "95": 95.0, "150%": 150.0, "n.a.": None},
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-1-05": None,
        "2025-01-05\n": None,
        "2025": None,
        "01/05/2025": None,
        "0000-01-01": None,
    },
    parsing.parse_flag: {
        "t": True,
        "T": True,
        "f": False,
        "true": None,
        "1": None,
        " t": None,
    },
    parsing.parse_bathrooms_text: {
        "1.5 shared baths": 1.5,
        "0 baths": 0.0,
        "Half-bath": None,
        "1.2.3": None,
    },
    parsing.normalize_room_type: {
        "Entire home/apt": "Entire home",
        "\tENTIRE APARTMENT ": "Entire home",
        "private ROOM": "Private room",
        "Entire  home": None,
        "Tent": None,
    },
    parsing.null_if_missing: {
        "": None,
        "N/A": None,
        "-1.#QNAN": None,
        "N/a": "N/a",
        " NA": " NA",
    },
    parse_string_set: {
        '["a", null, "a", "\\u00e9"]': ["a", "é"],
        "[]": [],
        '["a", 1]': None,
        '["a",]': None,
        '["a"] x': None,
        "[" + '"a\\"", ' * 20_000 + '"b"]': ['a"', "b"],
    },
}


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parser_handles_edge_cases(spark, parser):
    cases = CASES[parser] | {None: None}
    assert evaluate(spark, parser, cases) == list(cases.values())


def test_parse_money_matches_reference_on_all_short_strings(spark):
    def reference_parse_money(text):
        stripped = re.sub("[$,]", "", text)
        if re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", stripped, re.ASCII
        ):
            return float(stripped) if math.isfinite(float(stripped)) else None
        return None

    fragments = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("09$,.e-xpd \x01", repeat=length)
    ]
    texts = fragments + [f"$0{fragment}" for fragment in fragments]
    assert evaluate(spark, parsing.parse_money, texts) == list(
        map(reference_parse_money, texts)
    )


def test_parse_date_accepts_custom_format(spark):
    parsed = evaluate(
        spark,
        lambda text: parsing.parse_date(text, "dd/MM/yyyy"),
        ["05/01/2025", "31/02/2025"],
    )
    assert parsed == [date(2025, 1, 5), None]


def test_parse_strict_json_returns_null_for_malformed_input(spark):
    texts = ['{"a": "x"}', '{"a": "x"', '{"a": "x"} y', '{"a": "x"}}', "{'a': 'x'}"]
    assert evaluate(
        spark, lambda text: parse_strict_json(text, "struct<a: string>")["a"], texts
    ) == ["x", *[None] * 4]


def test_doubles_are_scaled_before_rounding(spark):
    values = [50.125, 50.375, -0.125, 1.005]
    assert evaluate(spark, round_half_even, values, "double") == [
        50.12,
        50.38,
        -0.12,
        1.0,
    ]
    assert evaluate(spark, round_half_away, values, "double") == [
        50.13,
        50.38,
        -0.13,
        1.0,
    ]


def test_timestamp_ntz_ignores_daylight_saving(spark):
    dst_gap_ts = timestamp_ntz_literal(datetime(2026, 3, 8, 2, 30, 15, 250))
    elapsed = seconds_between(
        timestamp_ntz_literal(datetime(2026, 3, 8, 1, 30)), dst_gap_ts
    )
    row = (
        spark.range(1)
        .select(hour_start(dst_gap_ts), format_compact_timestamp(dst_gap_ts), elapsed)
        .first()
    )
    assert tuple(row) == (datetime(2026, 3, 8, 2), "20260308T023015", 3615.00025)

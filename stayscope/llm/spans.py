"""Column expressions for locating regex match spans, using only built-in Spark functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array in a logarithmic number of passes.

    ``combine`` must be associative, with 0 as its identity.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not produce empty matches.

    Each match has ``start`` and ``end`` in code points, the matched text as ``surface``, and ``before`` and
    ``after`` context, truncated at adjacent matches. Offsets are cumulative sums of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("surface"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)

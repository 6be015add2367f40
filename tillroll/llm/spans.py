"""Finding, listing and masking spans of a text with built-in functions.

A span is a struct with a `start` and an `end` in code points, from 0 and without the end.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillroll.llm.columns import let, prefix_scan, sort_by

CONTEXT_CHARACTERS = 32


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match nothing; none in a null text.

    Each span also has its `value` and some of the text `before` and `after` it, up to the neighbouring match.
    Positions are sums of the lengths of matches and gaps, so the text is never searched anew per match.
    """

    def locate(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            prefix_scan(steps, lambda one, other: one + other),
            lambda end, at: struct(
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                right(gaps[at], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[at + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_if_any(values: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_any)


def flag_nested_spans(spans: Column) -> Column:
    """The spans by start, longer ones first, each saying whether it is `nested` in an earlier one.

    Equal spans keep their order, so all but the first of them are nested.
    """

    def mark(ordered: Column) -> Column:
        def against(reached: Column) -> Column:
            def marked(span: Column, at: Column) -> Column:
                return span.withField(
                    "nested", span["end"] <= coalesce(get(reached, at - 1), lit(0))
                )

            return transform(ordered, marked)

        return let(prefix_scan(ordered["end"], greatest), against)

    return let(sort_by(spans, lambda span: [span["start"], -span["end"]]), mark)


def format_spans(spans: Column) -> Column:
    """Spans that have a `kind` as the text `kind:start:end`, joined by commas."""
    listed = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(listed, ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its `kind` in capitals and brackets. Spans may overlap.

    Pieces are cut from a fixed-width encoding, where reaching a position takes no scan of the text before it.
    """

    def piece(wide: Column, start: Column, end: Column) -> Column:
        # The decoder drops a leading byte order mark, so each piece is given one that it may drop.
        return decode(
            concat(
                lit(codecs.BOM_UTF32_BE), wide.substr(4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    def mask(outer: Column, wide: Column) -> Column:
        def masked(span: Column, at: Column) -> Column:
            resumed = coalesce(get(outer, at - 1)["end"], lit(0))
            return concat(
                piece(wide, resumed, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )

        rest = piece(wide, element_at(outer, -1)["end"], length(text))
        return concat(array_join(transform(outer, masked), ""), rest)

    outermost = F.filter(flag_nested_spans(spans), lambda span: ~span["nested"])
    redacted = let(
        outermost,
        lambda outer: let(encode(text, "UTF-32"), lambda wide: mask(outer, wide)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)

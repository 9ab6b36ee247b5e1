"""Array expressions for the operators that run on built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    cbrt,
    concat,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortsmith.llm.documents import sanitize_text

# Kana and CJK ideographs. They are written without spaces, so each counts as a word.
_CJK_RANGES = r"\x{3041}-\x{30FA}\x{3400}-\x{9FFF}"
_WORD_PATTERN = (
    rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]])++|[{_CJK_RANGES}]"
)


def hash_words(text: Column | str) -> Column:
    """A hash of each run of letters and digits, without regard to case."""
    words = regexp_extract_all(lower(sanitize_text(text)), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often a lambda in the body reads it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_columns_evaluated_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    The optimizer copies a projected expression into the filters and lambdas that read it, but not
    the output of a generator.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def indices(count: Column) -> Column:
    """The integers from 0 to ``count - 1``; none if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array_repeat(lit(0), 0)
    )


def scan(
    items: Column, first: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """``first``, followed by ``step(previous value, item)`` for each item in turn.

    Appending to an array copies it, so the values are gathered in short strips and then joined.
    """

    def advance(values: Column, item: Column) -> Column:
        return concat(values, array(step(element_at(values, -1), item)))

    def in_strips(items: Column) -> Column:
        width = cbrt(size(items).cast("double")).cast("int") + 8

        def add_strip(strips: Column, start: Column) -> Column:
            latest = F.slice(element_at(strips, -1), -1, 1)
            strip = aggregate(F.slice(items, start + 1, width), latest, advance)
            return concat(strips, array(F.slice(strip, 2, width)))

        starts = sequence(lit(0), size(items), width)
        return flatten(aggregate(starts, array(array(first)), add_strip))

    return let(items, in_strips)

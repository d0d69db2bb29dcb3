"""Positions of pattern matches inside text, as Spark SQL expressions.

Spark returns the texts of a pattern's matches and the pieces between them,
but no offsets.  Laying the pieces end to end gives them: a match starts after
everything before it.  Offsets count code points and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,hit:string,before:string>>"
CONTEXT = 48
#: Numbers that are combined one after another at a time.
CHUNK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column], zero: int = 0) -> Column:
    """What ``combine`` makes of the first 0, 1, 2, ... numbers of an array.

    An aggregate copies its whole state at every step.  Numbers are therefore
    combined in chunks, and chunks with what came before them, so that time
    stays in proportion to the length of the array.  ``combine`` must be
    associative, with ``zero`` as its neutral number.
    """

    def scan(items: Column) -> Column:
        def extend(done: Column, x: Column) -> Column:
            return F.concat(done, F.array(combine(F.element_at(done, -1), x)))

        return F.aggregate(items, F.array(F.lit(zero)), extend)

    def chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK))
        return F.transform(starts, lambda at: scan(F.slice(items, at, CHUNK)))

    def together(parts: Column) -> Column:
        before = scan(F.transform(parts, lambda part: F.element_at(part, -1)))
        later = F.zip_with(
            parts,
            F.slice(before, F.lit(1), F.size(parts)),
            lambda part, so_far: F.transform(F.slice(part, 2, CHUNK), lambda x: combine(so_far, x)),
        )
        return F.concat(F.array(F.lit(zero)), F.flatten(later))

    return let(let(numbers, chunks), together)


def find(text: Column, pattern: str, worth_trying: Column) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in order.

    Each is a struct of start, end, the matched text and up to CONTEXT
    characters that precede it since the last match.  The pattern must not
    match empty text.  Where ``worth_trying``, a cheap necessary condition,
    does not hold, there are none.
    """

    def lay(matches: Column) -> Column:
        # The last gap has no match after it.
        gaps = F.slice(matches["gaps"], F.lit(1), F.size(matches["hits"]))
        ends = running(F.zip_with(gaps, matches["hits"], lambda gap, hit: F.length(gap) + F.length(hit)), lambda a, b: a + b)
        placed = F.arrays_zip(matches["hits"].alias("hit"), gaps.alias("gap"), F.slice(ends, F.lit(2), F.size(gaps)).alias("end"))
        return F.transform(
            placed,
            lambda m: F.struct(
                (m["end"] - F.length(m["hit"])).alias("start"),
                m["end"].alias("end"),
                m["hit"].alias("hit"),
                F.right(m["gap"], F.lit(CONTEXT)).alias("before"),
            ),
        )

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")
    found = let(F.struct(hits, F.split(text, pattern, -1).alias("gaps")), lay)
    return F.when(worth_trying, found).otherwise(F.array().cast(SPAN))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_order(spans: Column) -> Column:
    """Spans by start, then by their kind's ``rank``."""
    return F.array_sort(
        spans,
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"]),
    )

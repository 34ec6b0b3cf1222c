"""Places of pattern matches in a text, found with built-in functions only.

A span is a struct of ``kind``, ``start`` and ``end`` (code points, end
exclusive), ``hit`` (the matched text) and ``before`` (the text just ahead).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 30
PIECE = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """For each number the sum of those before it.

    Adding to an array copies it, so totals are formed in short pieces first
    and the pieces are then moved by the totals ahead of them.
    """

    def totals(items: Column, of: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(items, start, lambda s, x: F.struct(
            (s["sum"] + of(x)).alias("sum"), F.concat(s["before"], F.array(s["sum"])).alias("before")
        ))

    def joined(all_: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(PIECE))
        pieces = F.transform(starts, lambda at: totals(F.slice(all_, at, F.lit(PIECE)), lambda x: x))
        return bound(pieces, lambda p: F.flatten(F.zip_with(
            p, totals(p, lambda piece: piece["sum"])["before"],
            lambda piece, ahead: F.transform(piece["before"], lambda x: x + ahead),
        )))

    return bound(numbers, joined)


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` (a Java regex) in order.

    Splitting at the matches gives the gaps between them; running lengths of
    gaps and hits are the positions.  ``pattern`` must not match empty text.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["hit"]))

        def span(pair: Column, ahead: Column) -> Column:
            begin = ahead + F.length(pair["gap"])
            return F.struct(
                F.lit(kind).alias("kind"), begin.alias("start"), (begin + F.length(pair["hit"])).alias("end"), pair["hit"].alias("hit"),
                F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).alias("before"),
            )

        return F.zip_with(pairs, running_totals(lengths), span)

    # The last gap has no hit behind it.
    pairs = F.filter(
        F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))), lambda pair: pair["hit"].isNotNull()
    )
    return F.when(text.rlike(pattern), bound(pairs, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


SPAN = "struct<kind:string,start:int,end:int,hit:string,before:string>"


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def in_order(spans: Column, kinds: list[str], by_kind: bool) -> Column:
    """Spans sorted by kind then start (``by_kind``), or by start then kind, kinds as listed."""
    place = F.create_map(*[F.lit(x) for pair in zip(kinds, range(len(kinds))) for x in pair])

    def keyed(s: Column) -> Column:
        keys = [place[s["kind"]].alias("a"), s["start"].alias("b")]
        return F.struct(*(keys if by_kind else keys[::-1]), s["end"].alias("c"), s.alias("span"))

    return F.transform(F.sort_array(F.transform(spans, keyed)), lambda x: x["span"])

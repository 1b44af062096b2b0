"""Where patterns occur in whole texts, as arrays of spans built by column functions alone.

A span is a struct (start, order, end, kind, value): code points from 0, end exclusive; ``order`` ranks
kinds that start at the same place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"


def plain(text: Column) -> Column:
    """The text with the two control characters that mark matches replaced; null is empty. Lengths stay."""
    marked = text.contains(_OPEN) | text.contains(_CLOSE)
    return F.coalesce(F.when(marked, F.translate(text, _OPEN + _CLOSE, _OTHER * 2)).otherwise(text), F.lit(""))


def find(text: Column, kind: str, order: int, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in a ``plain`` text."""
    parts = F.split(F.regexp_replace(text, f"(?:{pattern})", f"{_OPEN}$0{_CLOSE}"), f"[{_OPEN}{_CLOSE}]")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"),
                     F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string,value:string>>)")
                     .alias("found"))

    def step(seen: Column, part: Column) -> Column:
        end = seen.at + F.length(part)
        span = F.struct(seen.at.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
                        part.alias("value"))
        return F.struct(end.alias("at"), (~seen.inside).alias("inside"),
                        F.when(seen.inside, F.concat(seen.found, F.array(span))).otherwise(seen.found).alias("found"))
    return F.aggregate(parts, start, step, lambda seen: seen.found)


def overlaps(span: Column, others: str) -> Column:
    """Whether a span shares a character with any of the spans in the column ``others``."""
    return F.exists(others, lambda x: (x.start < span.end) & (span.start < x.end))


def written(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, divided by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def counts(spans: str, kinds: Sequence[str]) -> list[Column]:
    found = F.transform(spans, lambda x: x.kind)
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def replaced(text: Column, found: Column, by: str) -> Column:
    """The text with ``by`` in place of every span; spans that overlap are replaced as one."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(seen: Column, span: Column) -> Column:
        new = F.array(F.substr(text, seen.at + 1, F.greatest(span.start - seen.at, F.lit(0))), F.lit(by))
        return F.struct(F.greatest(seen.at, span.end).alias("at"),
                        F.concat(seen.parts, F.when(span.start >= seen.at, new).otherwise(F.expr("cast(array() as array<string>)")))
                        .alias("parts"))
    return F.aggregate(F.sort_array(found), start, step,
                       lambda seen: F.concat(F.array_join(seen.parts, ""), F.substr(text, seen.at + 1)))

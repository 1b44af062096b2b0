"""Document fingerprints by winnowing.

Runs of GRAM words are hashed at every position, and of every WINDOW neighbouring hashes the smallest is kept,
the rightmost of equal ones. So any passage of GRAM + WINDOW - 1 words that two texts share leaves at least one
common hash in both fingerprints, while most hashes are never stored. In scripts that are written without
blanks, and in unbroken strings of more than LONGEST characters, every character counts as a word, so a passage
gives the same hashes wherever it begins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW, LONGEST = 4, 8, 40
_UNBROKEN = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_LETTER = rf"[^\s{_UNBROKEN}]"
WORD = rf"(?<!{_LETTER}){_LETTER}{{1,{LONGEST}}}+(?!{_LETTER})|\S"
#: A mark holds 44 bits of the hash above 20 bits of the position, counted down: the least mark is the rightmost one.
_PLACES = 1 << 20


def marks(text: Column) -> Column:
    """The chosen hashes with their positions, in the order of the text; null and blank texts have none."""
    def choose(words: Column) -> Column:
        n = F.size(words)

        def mark(i: Column) -> Column:
            high = F.shiftleft(F.shiftright(F.xxhash64(F.slice(words, i, GRAM)), 20), 20)
            return high.bitwiseOR(F.lit(_PLACES - 1) - i % _PLACES)
        hashes = F.transform(F.sequence(F.lit(1), F.greatest(n - GRAM + 1, F.lit(1))), mark)

        def windows(h: Column) -> Column:
            last = F.greatest(F.size(h) - WINDOW + 1, F.lit(1))
            return F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(h, i, WINDOW)))
        least = F.element_at(F.transform(F.array(hashes), windows), 1)
        return F.when(n > 0, F.array_distinct(least)).otherwise(F.expr("cast(array() as array<bigint>)"))
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.element_at(F.transform(F.array(pieces), choose), 1)


def hashes(marks: Column) -> Column:
    """The distinct hashes of ``marks`` without their positions."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 20)))


def written(marks: Column) -> Column:
    """``position:hash`` of all marks, divided by blanks; positions count words from 1."""
    return F.array_join(F.transform(marks, lambda m: F.concat_ws(
        ":", F.lit(_PLACES - 1) - m.bitwiseAND(F.lit(_PLACES - 1)), F.hex(F.shiftrightunsigned(m, 20)))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes in common, 0 to 1: twice the common ones by all; two empty sets are alike."""
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / both)

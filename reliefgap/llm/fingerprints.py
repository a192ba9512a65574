"""Document fingerprints that compare texts of very unequal length.

A text's word shingles are hashed, and every hash below a fixed fraction of
the hash range is retained.  Two such sketches agree on which hashes they
retain, so their overlap estimates how much of one text the other contains,
whatever their lengths, and the sketch of two texts together is made from
their sketches alone.  The smallest few hashes are retained in any case, as
short texts would often have none.

Words are compared as they are.  A text with fewer words than a shingle is
one shingle; a text without words, or NULL, has an empty sketch, which is
like another empty one and unlike all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefgap.llm.text import whole

LOWEST, HIGHEST = -2 ** 63, 2 ** 63 - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _last(one_in: int) -> int:
    """The largest of the lowest ``one_in``-th of all 64-bit hashes."""
    return LOWEST + 2 ** 64 // one_in - 1


def _retain(hashes: Column, one_in: int, fewest: int) -> Column:
    """The sketch that an array of hashes leaves, in ascending order."""
    def chosen(every: Column) -> Column:
        low = F.filter(every, lambda h: h <= F.lit(_last(one_in)))
        return _once(low, lambda some: F.when(F.size(some) >= fewest, F.sort_array(some)).otherwise(F.slice(F.sort_array(every), 1, fewest)))
    return _once(F.array_distinct(hashes), chosen)


def sketch(text: str | Column, words: int = 5, one_in: int = 8, fewest: int = 32) -> Column:
    """The retained hashes of a text's shingles of ``words`` words."""
    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0)))
        return F.when(F.size(w) == 0, F.expr("cast(array() as array<bigint>)")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(words)])))
    found = F.filter(F.split(whole(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _retain(_once(found, hashes), one_in, fewest)


def merge(a: str | Column, b: str | Column, one_in: int = 8, fewest: int = 32) -> Column:
    """The sketch of the shingles of two texts, from their sketches."""
    return _retain(F.concat(a, b), one_in, fewest)


def containment(a: str | Column, b: str | Column, one_in: int = 8, fewest: int = 32) -> Column:
    """The estimated share of the text with fewer shingles that the other
    contains, from 0 to 1.  Hashes count up to the largest that both
    sketches would have retained."""
    def limit(s: Column) -> Column:
        return F.when(F.size(s) < fewest, F.lit(HIGHEST)).otherwise(F.greatest(F.lit(_last(one_in)), F.get(s, F.size(s) - 1)))

    def share(pair: Column) -> Column:
        fewer = F.least(F.size(pair["a"]), F.size(pair["b"]))
        return F.when(fewer > 0, F.size(F.array_intersect(pair["a"], pair["b"])) / fewer).otherwise(0.0)
    def both(most: Column) -> Column:
        return F.struct(F.filter(a, lambda h: h <= most).alias("a"), F.filter(b, lambda h: h <= most).alias("b"))
    a, b = [F.col(s) if isinstance(s, str) else s for s in (a, b)]
    return F.when(a == b, 1.0).otherwise(_once(_once(F.least(limit(a), limit(b)), both), share))


def as_text(retained: str | Column) -> Column:
    """A sketch as text: 16 lowercase hex digits for each hash."""
    return F.array_join(F.transform(retained, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")

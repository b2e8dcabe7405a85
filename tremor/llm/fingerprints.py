"""Threshold-scaled fingerprints of texts.

A fingerprint keeps every hash of a text's five-word shingles that lies below a fixed fraction of the
hash range. Its size follows the text, so fingerprints of very unequal texts compare fairly, and two
fingerprints merge into the one of both texts' shingles together. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: One shingle hash in so many is kept. Short texts have few shingles, so a smaller share would miss what they have in common.
SCALE = 2
#: Hashes are whole numbers below this, so each takes eight hexadecimal digits.
HASHES = 2**32


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, parted by white space, in small letters; none for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def _below_threshold(found: Column, scale: int) -> Column:
    """Hashes below the threshold; if there are none, the lowest stands in. Its value shows that it does."""
    limit = F.greatest(F.lit(HASHES // scale - 1), F.array_min(found))
    return _once(limit, lambda most: F.filter(found, lambda value: value <= most))


def fingerprint(text: Column, scale: int = SCALE) -> Column:
    """Distinct hashes of a text's shingles below the threshold, sorted; null has none.

    Up to five words are one shingle. If a text has shingles but none below the threshold, its lowest hash
    stands for it.
    """
    def shingles(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda at: F.shiftrightunsigned(
            F.xxhash64(*(F.get(words, at + k) for k in range(SHINGLE))), 32))

    kept = lambda words: F.array_sort(F.array_distinct(_once(shingles(words), lambda found: _below_threshold(found, scale))))
    return _once(word_hashes(text), lambda words: F.when(F.size(words) > 0, kept(words)).otherwise(F.array().cast("array<bigint>")))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The fingerprint of all shingles of two texts, from their fingerprints.

    A hash that only stood in for its text goes as soon as the other text has one below the threshold.
    """
    return F.array_sort(_once(F.array_union(a, b), lambda found: _below_threshold(found, scale)))


def as_text(kept: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(kept, lambda value: F.lpad(F.hex(value), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles in all shingles of two texts.

    Equal fingerprints give 1, empty ones too; an empty and another one give 0.
    """
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; null for an empty fingerprint."""
    return F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part))


def compare(documents: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Add the ``fingerprint`` of a text column and how it compares with other text columns of the same row.

    Each other column ``x`` gives ``x_fingerprint``, ``near_x`` (likeness) and ``in_x`` (containment of the
    text in it). Columns of those names are replaced. A null text counts as an empty one.
    """
    kept = documents.withColumns({"_kept": fingerprint(F.col(text)), **{f"_kept_{name}": fingerprint(F.col(name)) for name in others}})
    found = {"fingerprint": as_text(F.col("_kept"))}
    for name in others:
        other = F.col(f"_kept_{name}")
        found |= {f"{name}_fingerprint": as_text(other), f"near_{name}": likeness(F.col("_kept"), other),
                  f"in_{name}": containment(F.col("_kept"), other)}
    return kept.withColumns(found).drop("_kept", *(f"_kept_{name}" for name in others))

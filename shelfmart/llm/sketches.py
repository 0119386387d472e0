"""Fingerprints of documents: the smallest hashes of their word shingles.

A sketch is a sorted array of the ``size`` smallest distinct 64-bit hashes of runs of
five words. The sketch of a union is the smallest hashes of both sketches, so parts can
be sketched apart and merged. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5


def shingle_hashes(text: Column, shingle: int = SHINGLE) -> Column:
    """A hash for each run of ``shingle`` words between ASCII white space.

    A text with fewer words has one hash of them all; a null text or one without words none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def of_words(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - shingle),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle)]))
        return F.when(F.size(h) >= shingle, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
            F.array().cast("array<bigint>"))

    # The array is bound to a name, or each use of it would split the text again.
    return F.element_at(F.transform(F.array(hashes), of_words), 1)


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    return smallest(shingle_hashes(text, shingle), size)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of both texts' shingles together; both sketches must have this size."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of both texts' distinct shingles that they have in common; 1 if neither has any."""
    union = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact if the sketch isn't full."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")

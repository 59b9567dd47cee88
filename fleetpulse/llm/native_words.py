"""Word hashes and runs of them as column expressions, all evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once even if it is read inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_hashes(text: Column) -> Column:
    """Hashes of the runs of letters and digits of a text, lower-cased; null gives none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def runs(hashes: Column, offsets: list[int], span: int, salt: int = 0) -> Column:
    """One hash of the words at i + offsets for every i that leaves span words."""
    at_each = F.transform(F.sequence(F.lit(0), F.size(hashes) - span), lambda i: F.xxhash64(
        F.lit(salt), *(F.get(hashes, i + o) for o in offsets)))
    return F.when(F.size(hashes) >= span, at_each).otherwise(F.array().cast("array<bigint>"))

"""Word shingles as hashes, computed by Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where the optimizer copies the expression into filters."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_shingles(df: DataFrame, short_texts: bool = False) -> DataFrame:
    """Adds ``shingles``, the hashes of every five words in a row of ``text``.

    Words are runs of letters and digits, in lower case. A text of fewer than
    five words has no shingle, or with ``short_texts`` one of all its words.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda word: word != "")

    def shingles(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(0)))
        found = F.transform(starts, lambda first, i: F.xxhash64(
            first, *[F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS)]))
        if not short_texts:
            return found
        return F.when(F.size(hashes).between(1, SHINGLE_WORDS - 1), F.array(F.xxhash64(hashes))).otherwise(found)

    return df.withColumn("shingles", _bound(F.transform(words, lambda word: F.xxhash64(word)), shingles))

"""Column expressions over the words and word windows of a text.

A word is a run of characters other than ASCII white space (U+0020 and U+0009
to U+000D). All of it runs inside Spark, without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word, as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"

_ALL = 1 << 30


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    for c in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    # A single plain character splits without the regular-expression engine.
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def window_hashes(words_: Column, n: int) -> Column:
    """Hash of each window of ``n`` consecutive words, in order; none if there are fewer.

    The windows grow by joining two shorter ones, so the cost per word rises
    with the logarithm of ``n`` only.
    """

    def grow(have: int, hashes: Column) -> Column:
        if have == n:
            return hashes
        step = min(have, n - have)
        joined = bind(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, _ALL), lambda a, b: F.xxhash64(a, b)))
        return grow(have + step, joined)

    single = F.transform(words_, lambda w: F.xxhash64(w))
    return F.slice(grow(1, single), 1, F.greatest(F.size(words_) - (n - 1), F.lit(0)))

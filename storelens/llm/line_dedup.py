"""Removal of lines that repeat earlier text, found as windows of three lines.

One line often repeats by chance or by convention; three in a row seldom do.
Every window of three consecutive lines is hashed, windows that occur more than
once anywhere in the corpus are found, and all but the first occurrence are
removed. Overlapping windows merge, so a long repeated passage goes as a whole.

Texts are lined up in two ways. Once by their own line feeds, which finds lists and
notices of short lines. And once wrapped anew, whatever line feeds there are: lines of
five words each then start wherever the nearest words say so, so a copied passage is
wrapped alike wherever it stands, be it several lines or the middle of one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.words import WORD, bind

LINES = 3
#: Words of a wrapped line, and of a window of them.
LINE_WORDS = 5
WINDOW_WORDS = LINES * LINE_WORDS
#: Wrapped lines start behind a word whose hash is the least among this many words on either side.
REACH = 2
#: Repeated windows are picked out in so many shares of all windows, one after the other. Only one is shuffled at a time.
SHARES = 2

#: Rows equal in doc_id and text are one document.
_KEY = ["its_id", "its_hash"]
_SPACE = r"\x20\x09\x0B-\x0D"


def _plain(text: Column) -> Column:
    """The text with single spaces for all white space but line feeds."""
    # Splitting at a plain character finds it much faster than a pattern does.
    odd = F.contains(text, F.lit("  "))
    for c in "\t\x0b\x0c\r":
        odd |= F.size(F.split(text, c, 2)) > 1
    return F.when(odd, F.regexp_replace(text, f"[{_SPACE}]+", " ")).otherwise(text)


def _hashes(strings: Column) -> Column:
    """Hashes of all strings that are not empty."""
    return F.array_remove(F.transform(strings, lambda s: F.xxhash64(s)), F.xxhash64(F.lit("")))


def line_windows(documents: DataFrame) -> DataFrame:
    """One row for each window: its document, two hashes that tell windows apart at any corpus size, how the
    text was lined up, and where the window starts: the number of its first line, or of its first word if wrapped.

    Lines are equal if their words are. Lines without a word are skipped and not
    numbered. A text of one or two lines of its own is one window; wrapped ones have
    to be full. The first and the last words of a text are a wrapped window in any case.
    """
    plain = documents.select(*tables.document_key(), _plain(F.col("text")).alias("plain"))
    lines = _hashes(F.transform(F.split("plain", "\n"), lambda line: F.trim(line)))
    words = _hashes(F.split(F.replace("plain", F.lit("\n"), F.lit(" ")), " "))
    hashed = plain.select(*_KEY, lines.alias("lines"), words.alias("words"))
    # The words follow the lines in one array, so each window is a place in it.
    hashed = hashed.select(*_KEY, F.size("lines").alias("n"), F.concat("lines", "words").alias("all"))
    n, place, last = F.col("n"), F.col("place"), F.size("all") - WINDOW_WORDS
    # The outer form keeps Spark from hashing all texts once more to leave out those without a word.
    places = hashed.select("*", F.explode_outer(F.when(n > 0, F.sequence(F.lit(0), F.greatest(last, n - 1)))).alias("place"))

    near = lambda k: F.get("all", place + k)
    wrapped = place >= n
    starts = place > n + REACH
    for k in range(1, REACH + 1):
        starts &= (near(-1) < near(-1 - k)) & (near(-1) <= near(k - 1))
    windows = places.where((place <= F.greatest(n - LINES, F.lit(0))) | (wrapped & (starts | (place == n) | (place == last))))
    its = [F.when(wrapped | (place + k < n) if k < LINES else wrapped, near(k)) for k in range(WINDOW_WORDS)]
    at = place - F.when(wrapped, n).otherwise(0)
    return windows.select(*_KEY, F.xxhash64(*its).alias("hash"), F.hash(*its).alias("check"), wrapped.alias("wrapped"), at.alias("at"))


def _repeated_windows(documents: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``line_windows`` whose first hash occurs more than once, written by ``store``.

    Very few of them are windows that occur once; the second hash tells these later, among far fewer rows.
    """
    with tables.passing(documents.sparkSession) as store_here:
        windows = store_here(line_windows(documents), "line-windows")
        several = store_here(windows.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
        shares = [windows.where(F.pmod("hash", F.lit(SHARES)) == i) for i in range(SHARES)]
        return reduce(DataFrame.union, [store(share.join(tables.growing(several), "hash", "left_semi"), "repeated-windows") for share in shares])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per document with repeated text, the numbers of its own lines and of its wrapped words to remove.

    The occurrence that stays is the one with the smallest ``doc_id`` (null last), then
    the earliest in its text. Finding it is an aggregate that combines before the
    shuffle, so a passage found in a third of all documents loads no single task.
    """
    place = F.struct(F.col("its_id").isNull(), *_KEY, "at")
    of_kind = lambda wrapped: F.sort_array(F.collect_set(F.when(F.col("wrapped") == wrapped, F.col("at"))))

    def covered(name: str, n: int) -> Column:
        """The numbers in windows of ``n``, each once: a window ends early where the next one starts."""

        def numbers(starts: Column) -> Column:
            end = lambda at, i: F.least(at + (n - 1), F.get(starts, i + 1) - 1)
            return F.flatten(F.transform(starts, lambda at, i: F.sequence(at, end(at, i))))

        # Bound, so that the starts are not sorted again for each of them.
        return bind(F.col(name), numbers).alias(name)

    # Tables are stored before they are joined, so that Spark knows their sizes and can split a skewed join.
    with tables.passing(documents.sparkSession) as store:
        found = _repeated_windows(documents, store)
        first = store(found.groupBy("hash", "check").agg(F.min(place).alias("first")), "first-places")
        later = found.join(tables.growing(first), ["hash", "check"]).where(~place.eqNullSafe(F.col("first")))
        starts = later.groupBy(*_KEY).agg(of_kind(False).alias("own"), of_kind(True).alias("wrapped"))
        return tables.stored(starts.select(*_KEY, covered("own", LINES), covered("wrapped", WINDOW_WORDS)), "repeated-lines")


def _pieces(text: Column) -> Column:
    """The text as ``array<struct<line,piece,word>>``: each word with the white space around it, and lines without one."""

    def of_line(line: Column, i: Column) -> Column:
        found = F.regexp_extract_all(line, F.lit(rf"[{_SPACE}]*+{WORD}+[{_SPACE}]*+"), 0)
        pieces = F.transform(found, lambda p: F.struct(i.alias("line"), p.alias("piece"), F.lit(True).alias("word")))
        blank = F.array(F.struct(i.alias("line"), line.alias("piece"), F.lit(False).alias("word")))
        return bind(pieces, lambda p: F.when(F.size(p) > 0, p).otherwise(blank))

    return F.flatten(F.transform(F.split(text, "\n"), of_line))


def _without(text: Column, own: Column, wrapped: Column) -> Column:
    """The text without some of its own lines and some of its words, both given by number.

    A word takes the white space behind it along, the first of a line also that before it.
    A line feed goes with the last word of its line. A text without a word left is empty.
    """

    def rest(pieces: Column) -> Column:
        words = F.array_compact(F.transform(pieces, lambda p, i: F.when(p["word"], i)))
        opens = lambda p, i: p["word"] & ~F.get(pieces, i - 1)["line"].eqNullSafe(p["line"])
        starts = F.array_compact(F.transform(pieces, lambda p, i: F.when(opens(p, i), i)))

        def of_lines(starts: Column) -> Column:
            after = lambda n: F.coalesce(F.get(starts, n + 1), F.size(pieces))
            return F.flatten(F.transform(F.filter(own, lambda n: n < F.size(starts)), lambda n: F.sequence(F.get(starts, n), after(n) - 1)))

        def gone(at: Column) -> Column:
            of_own = F.when(F.size(own) > 0, F.array_intersect(at, bind(starts, of_lines))).otherwise(F.array().cast("array<int>"))
            return F.concat(of_own, F.transform(wrapped, lambda n: F.get(at, n)))

        kept = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), bind(words, gone))

        def with_end(kept: Column) -> Column:
            def piece(i: Column, k: Column) -> Column:
                here, after = F.get(pieces, i), F.get(pieces, F.get(kept, k + 1))
                return F.concat(here["piece"], F.when(after["line"] != here["line"], "\n").otherwise(""))

            return F.array_join(F.transform(kept, piece), "")

        return bind(kept, with_end)

    some = bind(bind(_pieces(text), rest), lambda found: F.when(found.rlike(WORD), found).otherwise(""))
    # Whole copies are common, and need no putting together.
    return F.when(F.size(own) >= F.size(F.split(text, "\n")), "").otherwise(some)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines: all columns, the cleaned ``text`` and ``n_removed_lines``.

    One row for each input row. A text made of repeated lines only becomes empty; a null
    text stays null. Words that stay keep the white space around them. Removed lines are
    counted as they stood in the text or as wrapped, whichever are more.
    """
    repeated = repeated_lines(documents)
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("its_id")) & (F.xxhash64("row.text") == F.col("its_hash"))
    text = F.when(F.col("own").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("own"), F.col("wrapped")))
    removed = F.coalesce(F.greatest(F.size("own"), F.ceil(F.size("wrapped") / LINE_WORDS).cast("int")), F.lit(0))
    others = [c for c in documents.columns if c not in ("text", "n_removed_lines")]
    cleaned = rows.join(tables.growing(repeated), same, "left").select("row", text.alias("rest"), removed.alias("n"))
    return cleaned.select(*(F.col("row")[c].alias(c) for c in others), F.col("rest").alias("text"), F.col("n").alias("n_removed_lines"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove text that repeats across all documents: each document's remaining text and its removed lines."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)

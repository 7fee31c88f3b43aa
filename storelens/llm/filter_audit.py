"""How filters of a corpus overlap, and what each removes in every order they can be applied.

Each document gets one bit per filter that it fails. Four filters look at the text alone;
the fifth fails copies of an earlier document. All other figures follow from the number of
documents per part of the corpus and set of bits, whatever the size of the corpus.

Copies are found without moving unique texts. A counting Bloom filter is made of a few cells
per text, counted over the whole corpus; counts of different tasks simply add up. Cells
with a single text are cleared. A text with a cleared cell is unique, and only the rest is
grouped by its full text.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.words import bind, words

FILTERS = "ABCDE"
LEAST_WORDS = 200

#: Cells of a text, all in one word of 64 cells, and texts per word.
CELLS, TEXTS_PER_WORD = 3, 4
#: Words of the filter at most, which bounds what is broadcast. With more texts than it is
#: made for, it clears fewer of them; the result does not change.
MOST_WORDS = 1 << 23


def text_faults(text: Column) -> Column:
    """Bits of the filters that look at one text (null counts as empty).

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of the characters
    are capitals A-Z. D: has one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))

    def bits(w: Column) -> Column:
        few, repeated = F.size(w) < LEAST_WORDS, 100 * F.size(F.array_distinct(w)) < 50 * F.size(w)
        found = [few, repeated, 100 * capitals > 2 * F.length(text), text.rlike(r"[#$%&*|]")]
        return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(found)), F.lit(0))

    return bind(words(text), bits)


def _word(text: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(n_words))


def _cells(text: Column) -> Column:
    """The different cells of a text in its word."""
    mixed = F.xxhash64(F.lit(1), text)
    return bind(mixed, lambda m: F.array_distinct(F.array(*[F.shiftrightunsigned(m, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(CELLS)])))


def _bit(cell: Column) -> Column:
    """A cell as a bit of a long."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), cell)


def repeated_cells(texts: DataFrame, n_words: int) -> DataFrame:
    """Words of the counting Bloom filter, with the cells (``shared``) that two texts or more have."""
    text = F.col("text")
    cells = texts.select(_word(text, n_words).alias("word"), F.explode(_cells(text)).alias("cell"))
    counts = cells.groupBy("word", "cell").agg(F.count(F.lit(1)).alias("n"))
    return counts.where("n > 1").groupBy("word").agg(F.bit_or(_bit(F.col("cell"))).alias("shared"))


def _maybe_repeated(texts: DataFrame, shared: DataFrame, n_words: int) -> DataFrame:
    """Adds ``maybe``: whether all cells of the text are shared. ``shared`` has at most ``MOST_WORDS`` rows."""
    mine = F.aggregate(_cells(F.col("text")), F.lit(0).cast("long"), lambda a, c: a.bitwiseOR(_bit(c)))
    joined = texts.withColumn("its_word", _word(F.col("text"), n_words)).join(F.broadcast(shared), F.col("its_word") == F.col("word"), "left")
    return joined.select(*texts.columns, F.coalesce(mine.bitwiseAND(F.col("shared")) == mine, F.lit(False)).alias("maybe"))


def _digest(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))


def fault_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, faults, n, good, toxic.

    ``part`` is the source, empty for null. ``good`` and ``toxic`` count documents with a label
    row of quality 1 or toxic 1. A document is a copy (filter E) if a smaller doc_id has its
    text; null counts as an empty text. Rows without a doc_id neither are copies nor make others so.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    n_words = min(MOST_WORDS, max(1, docs.count() // TEXTS_PER_WORD))
    shared = tables.stored(repeated_cells(texts, n_words), "repeated-cells")
    marked = _maybe_repeated(texts, shared, n_words)

    firsts = marked.where("maybe").groupBy("text").agg(F.min("doc_id").alias("first_id"))
    firsts = firsts.select(F.col("first_id"), _digest(F.col("text")).alias("its_digest"), F.lit(True).alias("is_first"))
    facts = marked.select("doc_id", "part", text_faults(F.col("text")).alias("faults"), F.when(F.col("maybe"), _digest(F.col("text"))).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    joined = facts.join(marks, F.col("doc_id") == F.col("labelled_id"), "left").join(
        firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("its_digest")), "left"
    )
    copy = F.col("doc_id").isNotNull() & F.col("digest").isNotNull() & F.col("is_first").isNull()
    faults = F.col("faults") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return joined.groupBy("part", faults.alias("faults")).agg(
        F.count(F.lit(1)).alias("n"), count("quality").alias("good"), count("toxic").alias("toxic")
    )


def audit(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part; ``counts`` comes from ``fault_counts``.

    kept: documents left after the step; removed: those it takes; redundant: those it would
    take, had earlier filters not; unique_fails: those no other filter takes; good_lost and
    toxic_lost: labelled documents among the removed; shapley: the filter's removed documents,
    summed over all orders. A part is there if it has a document.
    """
    # Documents that pass every filter of a set, for all sets.
    passing = lambda c: F.array(*[F.sum(F.when(F.col("faults").bitwiseAND(F.lit(s)) == 0, F.col(c)).otherwise(0)) for s in range(1 << len(FILTERS))])
    sets = counts.groupBy("part").agg(*[passing(c).alias(c) for c in ("n", "good", "toxic")])

    def shapley(bit: int) -> Column:
        others = [s for s in range(1 << len(FILTERS)) if not s & bit]
        orders = lambda s: factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count())
        return sum((orders(s) * (F.col("n")[s] - F.col("n")[s | bit]) for s in others), F.lit(0))

    all_bits = (1 << len(FILTERS)) - 1
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    rows = sets.withColumn("shares", F.array(*[shapley(1 << i) for i in range(len(FILTERS))])).select("*", F.explode(orders).alias("filter_order"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    earlier = F.substr("filter_order", F.lit(1), F.col("step") - 1)
    before = sum((F.when(earlier.contains(letter), 1 << i).otherwise(0) for i, letter in enumerate(FILTERS)), F.lit(0))
    place = F.instr(F.lit(FILTERS), F.substr("filter_order", F.col("step"), F.lit(1))) - 1
    rows = rows.withColumns({"before": before, "place": place}).withColumn("bit", F.element_at(F.array(*[F.lit(1 << i) for i in range(len(FILTERS))]), F.col("place") + 1))
    after = F.col("before") + F.col("bit")
    lost = lambda c: F.col(c)[F.col("before")] - F.col(c)[after]
    n = F.col("n")
    return rows.select(
        "part", "filter_order", "step",
        n[after].alias("kept"),
        lost("n").alias("removed"),
        (n[0] - n[F.col("bit")] - lost("n")).alias("redundant"),
        (n[F.lit(all_bits) - F.col("bit")] - n[all_bits]).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("shares")[F.col("place")].alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    docs, labels = tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels")
    return audit(fault_counts(docs, labels))

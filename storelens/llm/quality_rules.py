"""Quality rules whose thresholds follow the text of each language and source.

What is odd for one source is usual for another: a forum shouts more than an
encyclopedia. So no cutoff is fixed. For every language and source a quantile
sketch is kept of each signal, and a document fails when one of its signals
lies far outside the spread of its own group. The sketches merge: a group too
small to tell uses the merged sketches of its language.

A second kind of rule is the same for all: a document fails with fewer than
20 words, or when windows of eight words found more than once hold over 30 % of
its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.words import WORD, bind, window_hashes, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

#: Signals of a document, and the least distance from its group's median that
#: counts as odd. It keeps a group whose texts are all alike from rejecting
#: every small difference.
TOLERANCE = {
    "symbols_per_word": 0.2,
    "exclamations_per_word": 0.3,
    "word_length": 1.5,
    "repeated_lines": 0.3,
}
#: A signal is odd beyond this many interquartile ranges from the median.
SPREADS = 6.0
#: Groups with fewer documents use the thresholds of their language.
MIN_GROUP = 100


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window found twice or more, given the hashes of all windows in order.

    Sorting the windows by hash brings equal ones together. The starts of these,
    back in order, each add the words up to the next start, at most a window.
    """
    found = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = bind(
        found,
        lambda s: F.filter(
            F.transform(
                s,
                lambda x, i: F.when(
                    x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"]), x["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        ),
    )
    new_words = bind(
        F.array_sort(starts),
        lambda s: F.zip_with(s, F.slice(s, 2, 1 << 30), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
    )
    count = F.aggregate(new_words, F.lit(0), lambda n, x: n + x)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count).otherwise(0)


def measure(documents: DataFrame) -> DataFrame:
    """Counts per document, next to ``doc_id``, ``lang``, ``source`` and the whole row in ``document``.

    A null text has no words. ``n_dup_lines`` counts the lines with a word that
    equal an earlier line of the same text.
    """
    text = F.coalesce("text", F.lit(""))
    parts = documents.select(
        F.struct(*documents.columns).alias("document"),
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    without = lambda characters: F.length("text") - F.length(F.regexp_replace("text", characters, ""))
    return parts.select(
        "document",
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).alias("n_exclamations"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        window_hashes(F.col("words"), WINDOW).alias("windows"),
    ).select("*", _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words")).drop("windows")


def _signals() -> dict[str, Column]:
    return {
        "symbols_per_word": F.col("n_symbols") / F.col("n_words"),
        "exclamations_per_word": F.col("n_exclamations") / F.col("n_words"),
        "word_length": F.col("word_chars") / F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"),
    }


def thresholds(counts: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each signal, for every language and source.

    One pass builds the sketches, which combine before the shuffle. Texts
    shorter than the least length say little about their group and are left out.
    """
    sketched = (
        counts.where(F.col("n_words") >= MIN_WORDS)
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(s).alias(name) for name, s in _signals().items()))
    )
    sketched = tables.stored(sketched, "quality-sketches")
    by_language = sketched.groupBy(F.col("lang").alias("its_lang")).agg(
        *(F.kll_merge_agg_double(name).alias(f"{name}_merged") for name in TOLERANCE)
    )
    joined = sketched.join(by_language, F.col("lang").eqNullSafe(F.col("its_lang")))
    limits = []
    for name, tolerance in TOLERANCE.items():
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(name)).otherwise(F.col(f"{name}_merged"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        reach = F.greatest(F.lit(tolerance), SPREADS * (high - low))
        limits += [(middle - reach).alias(f"{name}_low"), (middle + reach).alias(f"{name}_high")]
    return joined.select(F.col("lang").alias("its_lang"), F.col("source").alias("its_source"), *limits)


def judge(documents: DataFrame) -> DataFrame:
    """The counts of each document with ``base_failed`` and ``kept``, one row for each input row.

    A group none of whose documents is long enough has no thresholds; all its
    documents fail the rule on length anyway. Null languages and sources are
    groups like any other. Extra columns are not looked at.
    """
    limits = tables.stored(thresholds(measure(documents)), "quality-thresholds")
    same_group = F.col("lang").eqNullSafe(F.col("its_lang")) & F.col("source").eqNullSafe(F.col("its_source"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name, signal in _signals().items():
        usual &= signal.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    judged = measure(documents).join(limits, same_group, "left").withColumn("base_failed", base_failed)
    # Only a document with words has signals, so their division comes second.
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(usual, F.lit(True))))


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns and without a shuffle of their texts."""
    return judge(documents).where("kept").select("document.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against the usual values of its language and source."""
    return judge(tables.read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

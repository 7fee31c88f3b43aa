"""Benchmark items that stand in training documents, word for word or nearly.

A document leaks an item when one of its windows, as long as the item, is at
least 0.8 similar to it. A document shorter than the item is one window as a
whole. Similarity is that of the weighted sets of five-word shingles: shared
occurrences over all occurrences.

The search narrows in three steps, none of which loses a leak:

1. Two texts that are 0.8 similar share at least 0.8/1.8 of the sum of their
   shingles. So only windows that hold that many shingles of one item are looked at.
2. Each such window gets a SimHash fingerprint. Items are indexed by blocks of
   their fingerprint's bits, each block under every value that differs in up to
   two bits. Whatever lies within the radius agrees with its item in a block.
3. The exact similarity decides about the pairs that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.words import bind, window_hashes, words

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
#: Bits by which a block may differ from the item's.
FLIPS = 2
#: With 8 blocks that may each differ in 2 bits, all fingerprints within 23 bits
#: are found: more differences put at least 3 into every block. Texts that are
#: 0.8 similar differ in about 9 bits, give or take 3.
RADIUS = BLOCKS * (FLIPS + 1) - 1


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash of an array of 64-bit hashes: a bit is 1 if it is set in over half of them."""

    def bit(i: Column) -> Column:
        set_ = F.size(F.filter(hashes, lambda h: F.getbit(h, i) == 1))
        return F.when(2 * set_ > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, i: out.bitwiseOR(bit(i)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays: every element counts as often as it occurs."""
    times = lambda all_, x: F.size(F.filter(all_, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(print_: Column) -> Column:
    """The bits of a fingerprint as ``BLOCKS`` numbers."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BLOCKS - 1)),
        lambda i: F.call_function("shiftrightunsigned", print_, i * BLOCK_BITS).bitwiseAND(F.lit(2**BLOCK_BITS - 1)),
    )


def _shingles(text: str = "text") -> Column:
    return window_hashes(words(F.lower(text)), SHINGLE)


def index_items(items: DataFrame) -> DataFrame:
    """Items with their shingles and fingerprint. Items of fewer than five words have no shingle and are left out."""
    hashed = items.select("item_id", _shingles().alias("item_shingles")).where(F.size("item_shingles") > 0)
    return hashed.withColumns(
        {"n": F.size("item_shingles"), "item_print": bind(F.col("item_shingles"), fingerprint)}
    )


def _promising_windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, the windows that hold enough shingles of an item: the item's size and their starts."""
    shingles = items.select("item_id", "n", F.explode(F.array_distinct("item_shingles")).alias("shingle"))
    placed = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _shingles().alias("all_shingles"))
        .withColumn("n_all", F.size("all_shingles"))
        .select("doc_id", "text_hash", "n_all", F.posexplode("all_shingles").alias("at", "found"))
    )
    hits = placed.join(shingles, F.col("found") == F.col("shingle"))
    per_item = hits.groupBy("doc_id", "text_hash", "n_all", "item_id", "n").agg(F.sort_array(F.collect_list("at")).alias("at"))
    width = F.least("n_all", "n")
    # J = shared / (width + n - shared) >= SIMILARITY
    least = F.ceil((width + F.col("n")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9).cast("int")
    starts = F.flatten(
        F.transform(
            "at",
            lambda first, i: bind(
                F.get("at", i + least - 1),
                lambda last: F.when(
                    last - first < F.col("n"),
                    F.sequence(F.greatest(F.lit(0), last - F.col("n") + 1), F.least(first, F.col("n_all") - width)),
                ).otherwise(F.array().cast("array<int>")),
            ),
        )
    )
    windows = per_item.withColumn("starts", F.array_distinct(F.filter(starts, lambda x: x.isNotNull())))
    return (
        windows.where(F.size("starts") > 0)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("n", "starts")).alias("windows"))
        .select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash"), "windows")
    )


def _leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The best window of each document and item that it holds: its_id, its_hash, item_id, best."""
    items = tables.stored(index_items(items), "benchmark-items")
    promising = tables.stored(_promising_windows(documents, items), "benchmark-windows")
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.xxhash64("text") == F.col("its_hash"))
    windows = (
        documents.select("doc_id", "text")
        .join(tables.growing(promising), same)
        .dropDuplicates(["its_id", "its_hash"])
        .select("its_id", "its_hash", "windows", _shingles().alias("all_shingles"))
        .select("its_id", "its_hash", "all_shingles", F.explode("windows").alias("w"))
        .select("its_id", "its_hash", "all_shingles", F.col("w.n").alias("size"), F.explode("w.starts").alias("start"))
        .select("its_id", "its_hash", "size", "start", F.slice("all_shingles", F.col("start") + 1, F.col("size")).alias("shingles"))
        .dropDuplicates(["its_id", "its_hash", "size", "start"])
        .withColumn("print", bind(F.col("shingles"), fingerprint))
    )
    flips = [m for m in range(2**BLOCK_BITS) if m.bit_count() <= FLIPS]
    indexed = items.select(
        "item_id", "n", "item_shingles", "item_print", F.posexplode(_blocks(F.col("item_print"))).alias("its_block", "bits")
    ).select(
        "item_id", "n", "item_shingles", "item_print", "its_block",
        F.explode(F.transform(F.array(*map(F.lit, flips)), lambda m: F.col("bits").bitwiseXOR(m))).alias("its_bits"),
    )
    found = windows.select("*", F.posexplode(_blocks(F.col("print"))).alias("block", "bits")).join(
        indexed,
        (F.col("size") == F.col("n")) & (F.col("block") == F.col("its_block")) & (F.col("bits") == F.col("its_bits")),
    )
    near = found.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    # A pair may meet in several blocks; the first one it agrees in speaks for it.
    agrees = F.zip_with(_blocks(F.col("print")), _blocks(F.col("item_print")), lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= FLIPS)
    exact = near.where(F.array_position(agrees, True) == F.col("block") + 1).withColumn(
        "similarity", similarity(F.col("shingles"), F.col("item_shingles"))
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return exact.where(F.col("similarity") >= SIMILARITY).groupBy("its_id", "its_hash", "item_id").agg(best)


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and benchmark item that it holds.

    ``similarity`` is that of the best window and ``first_word`` its position.
    Null texts and texts of fewer than five words hold nothing; items with the
    same text are all named.
    """
    best = _leaks(documents, items).groupBy(F.col("its_id").alias("doc_id"), "item_id").agg(F.max("best").alias("best"))
    return best.select("doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.back")).alias("first_word"))


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Documents with one id are told apart by their texts."""
    return tables.without_documents(documents, tables.stored(_leaks(documents, items).select("its_id", "its_hash").distinct(), "leaks"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search every document for every benchmark item."""
    return find_leaks(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))

"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints link when they differ in at most ``max_bits`` bits, and documents
connected through links form a component.

The top of the index splits the 64 bits into ``max_bits + 1`` blocks, one node
for each value of each block. Two fingerprints that link agree in a whole block,
so they meet in a node. Spark deals the nodes over its tasks. Within a node the
fingerprints are sorted by Gray rank, which puts those with few differences side
by side. Runs of neighbours share a pattern of masked bits, runs of runs a
shorter one, and so on up. Two groups whose shared patterns already differ in
too many bits are pruned as a whole.

A node of thousands of copies does not give all its pairs: it gives one link for
each fingerprint, to the first of its local component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables

SHINGLE = 3
MAX_BITS = 3
SEED = 42

#: Fingerprints in a lowest group of the index, and groups in the group above.
FAN = 16
#: Pairs of groups compared at once; it bounds the memory of a search.
PAIRS_AT_ONCE = 1 << 18
#: Shingles whose bits are counted at once.
_SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles, 0 without a word.

    A to Z become lower case and white space between words one space. Fewer
    words than a shingle make one shingle. A bit is 1 if it is set in over half
    of the shingles' hashes, each counted as often as it occurs.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(spans), _SHINGLES_AT_ONCE):
        part = spans[i : i + _SHINGLES_AT_ONCE]
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(spans), bitorder="little")
    return int(bits.view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, the key of each row and its fingerprint ``print``, a long that holds the 64 bits."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        out = np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64)
        return pa.array(out.view(np.int64))

    return documents.select("doc_id", *tables.document_key(), prints("text").alias("print"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Components:
    """Components of numbered items; each is known by its smallest member."""

    def __init__(self, n: int):
        self.first = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        first = self.first
        while True:
            x, y = first[a], first[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(first, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (first[first] != first).any():
                first[:] = first[first]


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the codes up to one root: the shared bits of each group and the mask of which bits are shared."""
    ones, any_ = codes, codes
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(ones) > 1:
        at = np.arange(0, len(ones), FAN)
        ones, any_ = np.bitwise_and.reduceat(ones, at), np.bitwise_or.reduceat(any_, at)
        levels.append((ones, ~(ones ^ any_)))
    return levels


def local_components(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct codes in Gray order, the position of the first member of each one's component."""
    levels, found = _levels(codes), _Components(len(codes))
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        bits, mask = levels[level]
        shared = mask[a] & mask[b]
        near = np.bitwise_count((bits[a] ^ bits[b]) & shared) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            found.link(a, b)
        elif len(a):
            # The pairs of the groups' members, each pair once.
            below, step = len(levels[level - 1][0]), np.arange(FAN)
            x = (a[:, None] * FAN + step)[:, :, None]
            y = (b[:, None] * FAN + step)[:, None, :]
            x, y = (z.ravel() for z in np.broadcast_arrays(x, y))
            real = (x <= y) & (y < below) if level > 1 else (x < y) & (y < below)
            waiting.append((level - 1, x[real], y[real]))
    return found.first


def _links_of_nodes(max_bits: int):
    """Links within each node, for a partition sorted by node."""

    def links(codes: np.ndarray) -> pd.DataFrame:
        codes = codes[np.argsort(gray_rank(codes))]
        first = local_components(codes, max_bits)
        linked = first != np.arange(len(codes))
        return pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[first[linked]].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A node may go on in the next batch, so its parts wait until another one begins.
        parts: list[np.ndarray] = []
        node = None
        for batch in batches:
            nodes, codes = batch["node"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(nodes)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                if a < b and nodes[a] != node:
                    if sum(map(len, parts)) > 1:
                        out.append(links(np.concatenate(parts)))
                    parts, node = [], nodes[a]
                parts.append(codes[a:b])
            if out:
                yield pd.concat(out)
        if sum(map(len, parts)) > 1:
            yield links(np.concatenate(parts))

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) that connect all within ``max_bits`` bits.

    The result has columns ``a`` and ``b``. It holds fewer than ``max_bits + 1``
    links for each fingerprint, and the same components as all links.
    """
    width = 64 // (max_bits + 1)
    nodes = [
        F.struct(
            F.lit(i).alias("block"),
            F.call_function("shiftrightunsigned", F.col("print"), F.lit(i * width))
            .bitwiseAND(F.lit((1 << width) - 1))
            .alias("value"),
        )
        for i in range(max_bits + 1)
    ]
    dealt = prints.select("print", F.explode(F.array(*nodes)).alias("n")).select(
        "print", (F.col("n.value") * (max_bits + 1) + F.col("n.block")).alias("node")
    )
    sorted_ = dealt.repartition("node").sortWithinPartitions("node")
    return sorted_.mapInPandas(_links_of_nodes(max_bits), "a long, b long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """Components of a graph of links: ``node`` with ``root``, the same for all nodes of a component.

    Every round each node takes the smallest root among its neighbours, then
    that root's own root, so the number of rounds follows the logarithm of a
    component's extent. It goes on until nothing changes. Each round is stored,
    so that a lost executor costs no more than the round at hand.
    """
    both = tables.stored(links.union(links.select("b", "a")).toDF("node", "to"), "links")
    roots = both.groupBy("node").agg(F.least("node", F.min("to")).alias("root"))
    roots = tables.stored(roots, "roots")
    while True:
        seen = both.join(roots.toDF("to", "its_root"), "to").groupBy("node").agg(F.min("its_root").alias("near"))
        nearer = roots.join(seen, "node").select("node", "root", F.least("root", "near").alias("new"))
        # The old root hears of the new one as well, so whole trees move at once.
        heard = nearer.select("node", "new").union(nearer.select("root", "new")).groupBy("node").agg(F.min("new").alias("new"))
        jumped = heard.join(roots.toDF("new", "its_root"), "new").select("node", F.least("new", "its_root").alias("new"))
        moved = tables.stored(
            roots.join(jumped, "node").select("node", F.col("new").alias("root"), (F.col("new") != F.col("root")).alias("moved")),
            "roots",
        )
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def _with_components(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Fingerprints with ``root``, which names the component, and ``component_id``, its smallest ``doc_id``."""
    prints = tables.stored(with_fingerprints(documents, shingle), "fingerprints")
    distinct = tables.stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connect(link_fingerprints(distinct.select("print"), max_bits)).toDF("print", "root")
    rooted = distinct.join(roots, "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = tables.stored(rooted.join(smallest, "root").select("print", "root", "component_id"), "components")
    return prints.join(components, "print")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row, its ``fingerprint`` in hexadecimal and ``component_id``, the smallest ``doc_id`` of its component.

    Texts without a word, null ones included, have fingerprint 0 and link like
    any other. Exact copies share a fingerprint and are one node of the graph.
    """
    return _with_components(documents, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with all its columns: that with the smallest ``doc_id``, null last.

    Documents with one id are told apart by their texts. Of rows equal in both, one stays.
    """
    rows = tables.stored(_with_components(documents, shingle, max_bits).select("root", "its_id", "its_hash"), "component-rows")
    place = F.struct(F.col("its_id").isNull(), "its_id", "its_hash")
    first = rows.groupBy("root").agg(F.min(place).alias("first")).withColumnRenamed("root", "its_root")
    judged = rows.groupBy("root", "its_id", "its_hash").agg(F.count(F.lit(1)).alias("times")).join(first, F.col("root") == F.col("its_root"))
    leaves = tables.stored(
        judged.select("its_id", "its_hash", place.eqNullSafe(F.col("first")).alias("stays"), "times").where("NOT stays OR times > 1"), "copies"
    )
    repeated = leaves.where("stays").select("its_id", "its_hash")
    one_row = tables.without_documents(documents, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return tables.without_documents(documents, leaves.select("its_id", "its_hash")).unionByName(one_row)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are connected by links of at most 3 bits."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))

"""Toxic texts, told by a linear classifier over character n-grams.

Insults are recognised by pieces of words, so misspelt and inflected forms count
as well. A text's features are the distinct n-grams of its UTF-8 bytes. Each is
scaled by its naive Bayes log-count ratio, how much more often toxic texts hold it
than others, and a logistic regression on the scaled features is trained.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables

#: Lengths of the n-grams in bytes.
LENGTHS = (5, 7, 9)
#: N-grams are hashed into two to this power of features.
HASH_BITS = 20
#: The classifier is fitted on at most so many labelled documents of each class.
MAX_DOCUMENTS = 2500
#: Passes over the training documents, and the pull of the weights towards their start.
EPOCHS = 8
DECAY = 1e-3
#: Added to every count, so that rare n-grams say little.
SMOOTHING = 1.0
#: Log-count ratios below this are chance and count as 0.
LEAST_RATIO = 0.7


def features(text: str | None) -> np.ndarray:
    """Numbers of the text's distinct n-grams, in order. Letters count as lower case, words are set apart by spaces."""
    data = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode(), np.uint8).astype(np.uint32)
    seen = np.zeros(1 << HASH_BITS, bool)
    for n in LENGTHS:
        if len(data) < n:
            continue
        hashes = np.full(len(data) - n + 1, n, np.uint32)
        for i in range(n):
            hashes = (hashes ^ data[i : len(data) - n + 1 + i]) * np.uint32(0x01000193)
        seen[(hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - HASH_BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


class Model:
    """Weights of all features, and a bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, found: list[np.ndarray], toxic: list[bool]) -> Model:
        """Train on the features of texts. Without texts of both classes every score is the share of toxic ones."""
        counts = np.full((2, 1 << HASH_BITS), SMOOTHING)
        for ids, label in zip(found, toxic):
            counts[int(label)][ids] += 1
        n_toxic = sum(toxic)
        share = (n_toxic + 0.5) / (len(toxic) + 1) if toxic else 0.0
        if n_toxic in (0, len(toxic)):
            return cls(np.zeros(1 << HASH_BITS, np.float32), float(np.log(max(share, 1e-6) / (1 - share))))
        totals = np.array([len(toxic) - n_toxic, n_toxic]) + 2 * SMOOTHING
        ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
        # One-sided: what toxic texts lack is no proof of innocence.
        ratio[ratio < LEAST_RATIO] = 0
        found = [ids[ratio[ids] > 0] for ids in found]
        weights, bias = np.zeros(1 << HASH_BITS), 0.0
        # Both classes weigh the same, however few texts are toxic.
        weight = len(toxic) / (2 * np.array([len(toxic) - n_toxic, n_toxic]))
        order = np.random.default_rng(0)
        for epoch in range(EPOCHS):
            for i in order.permutation(len(found)):
                ids = found[i]
                x = ratio[ids]
                wrong = float(toxic[i]) - 1 / (1 + np.exp(-np.clip((weights[ids] * x).sum() + bias, -30, 30)))
                rate = 0.5 / (1 + epoch)
                weights[ids] += rate * (weight[int(toxic[i])] * wrong * x / (1 + (x * x).sum()) ** 0.75 - DECAY * weights[ids])
                bias += 0.1 * rate * weight[int(toxic[i])] * wrong
        return cls((weights * ratio).astype(np.float32), bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features(text)].sum(dtype=float) + self.bias, -30, 30))))


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on ``labels`` (``doc_id``, ``toxic``), a bounded number of each class.

    Which ones is settled by a hash of their ids. Only their features come to the driver.
    """
    spark = documents.sparkSession
    chosen: list[tuple[int, bool]] = []
    for toxic in (True, False):
        of_class = labels.where((F.col("toxic") == 1) == toxic).select("doc_id").distinct()
        chosen += [(r.doc_id, toxic) for r in of_class.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_DOCUMENTS).collect()]
    picked = spark.createDataFrame(chosen, "its_id long, is_toxic boolean")

    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    # The chosen labels are bounded by MAX_DOCUMENTS, so every task can hold them.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(picked), F.col("doc_id") == F.col("its_id"))
        .select("doc_id", "is_toxic", found("text").alias("found"))
        .toArrow()
    )
    # Sorting the places and not the table keeps a single copy of the features.
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable").tolist()
    found_in, toxic = rows["found"], rows["is_toxic"].to_pylist()
    return Model.fit([found_in[i].values.to_numpy() for i in order], [toxic[i] for i in order])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` with a ``score`` from 0 to 1, one row for each input row. Null and empty texts have a score too."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.score, na_action=None).astype(float)

    return documents.select("doc_id", scores(F.coalesce("text", F.lit(""))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, having learnt from four fifths of the labelled ones."""
    documents = tables.read(spark, tables_dir, "documents")
    labels = tables.read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(documents, labels.where(~held_out & F.col("toxic").isNotNull()))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

"""Readers and working folders shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import job_folder, prepare

#: Rows that Arrow hands to Python at once. Documents can be long, so this is
#: far below Spark's default: a thousand of them fit any worker's memory.
ARROW_ROWS = 1000

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, with the session set up for text work."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    This cuts the lineage, survives the loss of an executor, and gives Spark
    the exact size of the data for its choice of joins.
    """
    return _written(df, job_folder(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    # Else the shuffle files of every step stay on disk until the driver happens to collect its garbage.
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored``, for results that only the steps inside need: at the end the folders it made go."""
    made = []

    def store(df: DataFrame, name: str) -> DataFrame:
        made.append(job_folder(spark, name))
        return _written(df, made[-1])

    try:
        yield store
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def growing(df: DataFrame) -> DataFrame:
    """Marks the smaller side of a join whose size follows the corpus.

    Spark then shuffles both sides at every size, and hashes this one, so that
    the texts on the other side need no sorting.
    """
    return df.hint("shuffle_hash")


def document_key() -> list[Column]:
    """What tells documents apart, as ``its_id`` and ``its_hash``: rows equal in doc_id and text are one document."""
    return [F.col("doc_id").alias("its_id"), F.xxhash64("text").alias("its_hash")]


def without_documents(documents: DataFrame, gone: DataFrame, how: str = "left_anti") -> DataFrame:
    """The rows of ``documents``, with all their columns, whose ``document_key`` is not in ``gone``.

    With ``how="left_semi"`` those whose key is.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("its_id")) & (F.xxhash64("row.text") == F.col("its_hash"))
    return rows.join(growing(gone), same, how).select("row.*")

"""What text operators leave on disk. All texts are made up for the tests."""

import os
import time

from storelens.llm import line_dedup, tables
from storelens.session import checkpoint_root


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_stored_results_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = shuffle_files(spark), spark.conf.get(setting)
    kept = tables.stored(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    assert sorted(r["count"] for r in kept.collect()) == [142] + [143] * 6
    end = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(setting) == was


def test_line_removal_keeps_only_what_its_result_reads(spark):
    docs = spark.createDataFrame([(i, "a b\nc d\ne f\ng h") for i in range(3)], "doc_id long, text string")
    # Spark makes the folder when it first writes there.
    tables.stored(docs, "made-first")
    folders = lambda: set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    before = folders()
    cleaned = line_dedup.remove_repeated_lines(docs)
    assert [name.rpartition("-")[0] for name in folders() - before] == ["repeated-lines"]
    assert {r.doc_id: r.text for r in cleaned.collect()} == {0: "a b\nc d\ne f\ng h", 1: "", 2: ""}

"""Current state of a shop table rebuilt from its change log.

Each row image is keyed by the row id (the after image's id for inserts and
updates, the before image's id for deletes) and ordered by
(executed_at, entry_id, row_index). The state of an id is its last image;
a delete leaves a tombstone so that a later rerun can tell what was applied.
The merge is one grouped ``max_by``, partially aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.change_log import row_images, select_entries
from storelens.sources.loads import complete_loads, next_load, write_load

STATE_COLUMNS = ["id", "executed_at", "entry_id", "row_index", "deleted", "img"]


def table_changes(binlog: DataFrame, table: str) -> DataFrame:
    """Keyed row images of one shop table, in the state layout."""
    rows = row_images(select_entries(binlog, tables=[table]))
    is_delete = F.col("event_type") == "DELETE"
    key = F.when(is_delete, F.col("before")["id"]).otherwise(F.col("after")["id"])
    return rows.where(F.col("event_type").isin("INSERT", "UPDATE", "DELETE")).select(
        key.alias("id"), "executed_at", "entry_id", "row_index",
        is_delete.alias("deleted"),
        F.when(~is_delete, F.col("after")).alias("img"),
    ).where(F.col("id").isNotNull())


def merge_state(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Last image per id over the old state and the new changes."""
    both = changes if state is None else state.select(*STATE_COLUMNS).unionByName(changes.select(*STATE_COLUMNS))
    order = F.struct("executed_at", "entry_id", "row_index")
    last = F.max_by(F.struct(*STATE_COLUMNS[1:]), order).alias("_last")
    return both.groupBy("id").agg(last).select("id", *[F.col(f"_last.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def after_mark(changes: DataFrame, state: DataFrame) -> DataFrame:
    """The changes behind the last one applied, by execution time and then entry id."""
    last = state.agg(F.max(F.struct(F.unix_micros("executed_at").alias("us"), "entry_id"))).first()[0]
    if last is None:
        return changes
    at = F.timestamp_micros(F.lit(last.us))
    newer = (F.col("executed_at") > at) | ((F.col("executed_at") == at) & (F.col("entry_id") > F.lit(last.entry_id)))
    # The plain bound on the time reaches the scan.
    return changes.where((F.col("executed_at") >= at) & newer)


def refresh_replica(spark: SparkSession, binlog: DataFrame, table: str, state_dir: str) -> str:
    """Apply the entries newer than the stored state and write the next version.

    Replayed entries change nothing. A version whose write broke off is passed
    over. Returns the folder of the new version.
    """
    changes, prev = table_changes(binlog, table), None
    done = complete_loads(spark, state_dir)
    if done:
        prev = spark.read.parquet(f"{state_dir}/load={done[-1]}")
        changes = after_mark(changes, prev)
    number = next_load(spark, state_dir)
    write_load(merge_state(prev, changes), state_dir, number)
    return f"{state_dir}/load={number}"


def current_rows(state: DataFrame) -> DataFrame:
    """Rows present at the end: last images that are not deletes."""
    return state.where(~F.col("deleted")).select("id", "img", F.col("entry_id").alias("last_entry_id"))


def versions(changes: DataFrame) -> DataFrame:
    """One row per image that an id took on, numbered from 1, valid until its next change.

    A delete ends a version and starts none.
    """
    in_order = Window.partitionBy("id").orderBy("executed_at", "entry_id", "row_index")
    number = F.count_if(~F.col("deleted")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return changes.select(
        "id", number.cast("int").alias("version"), F.col("executed_at").alias("valid_from"),
        F.lead("executed_at").over(in_order).alias("valid_to"), "entry_id", "img", "deleted",
    ).where(~F.col("deleted")).drop("deleted")

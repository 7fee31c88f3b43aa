"""Flatten the database change log into row images.

An entry carries a list of changed rows, each with a before and an after
image made of (name, value, is_null, updated) columns. Replayed entries are
identical rows with the same ``entry_id``; they are dropped after filtering,
so the dedupe shuffle only carries the entries a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWDATA = "ROWDATA"


def image_map(image: Column) -> Column:
    """Column name -> value, null where ``is_null``; an empty image gives an empty map."""
    entries = F.transform(
        F.coalesce(image, F.array().cast(image_type())),
        lambda c: F.struct(c["name"].alias("key"), F.when(~c["is_null"], c["value"]).alias("value")),
    )
    return F.map_from_entries(entries)


def image_type() -> str:
    return "array<struct<name:string,value:string,is_null:boolean,updated:boolean>>"


def select_entries(
    binlog: DataFrame,
    tables: list[str] | None = None,
    events: list[str] | None = None,
    schema_name: str | None = "shop",
    distinct: bool = True,
) -> DataFrame:
    """Row-data entries of some tables and operations, each ``entry_id`` once.

    ``distinct=False`` keeps replayed copies, for callers that drop them later:
    a stream within its watermark, or a job that first selects the fields it needs.
    """
    cond = F.col("entry_type") == ROWDATA
    if schema_name is not None:
        cond = cond & (F.col("schema_name") == schema_name)
    if tables is not None:
        cond = cond & F.col("table_name").isin(*tables)
    if events is not None:
        cond = cond & F.col("event_type").isin(*events)
    kept = binlog.where(cond)
    return kept.dropDuplicates(["entry_id"]) if distinct else kept


def row_images(entries: DataFrame) -> DataFrame:
    """One row per changed row: entry fields, row_index, before and after maps.

    The maps are built inside the generator's input, once per changed row;
    filters on fields derived from them then stay above the generator instead
    of being inlined (and the maps rebuilt) in every predicate.
    """
    images = F.transform(
        "rows",
        lambda r: F.struct(
            image_map(r["before"]).alias("before"),
            image_map(r["after"]).alias("after"),
            r["after"].alias("_after_cols"),
        ),
    )
    return entries.select(
        "entry_id", "executed_at", "schema_name", "table_name", "event_type",
        F.posexplode(images).alias("row_index", "r"),
    ).select(
        "entry_id", "executed_at", "schema_name", "table_name", "event_type",
        F.col("row_index").cast("int").alias("row_index"),
        F.col("r.before").alias("before"),
        F.col("r.after").alias("after"),
        F.col("r._after_cols").alias("_after_cols"),
    )


def change_rows(binlog: DataFrame) -> DataFrame:
    """Every row-data entry flattened to one record per changed row.

    ``changed`` lists the after-image names flagged as updated, sorted.
    """
    entries = binlog.where(F.col("entry_type") == ROWDATA).dropDuplicates(["entry_id"])
    return row_images(entries).select(
        "entry_id", "row_index", "executed_at", "schema_name", "table_name", "event_type",
        "before", "after",
        F.array_sort(
            F.transform(
                F.filter(F.coalesce("_after_cols", F.array().cast(image_type())), lambda c: c["updated"]),
                lambda c: c["name"],
            )
        ).alias("changed"),
    )

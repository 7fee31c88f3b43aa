"""Sale rows as ampersand-separated text lines, and back.

A line holds the 19 columns in table order joined by '&', nulls as empty
strings, with no header and no quoting. A value holding '&', a carriage
return or a line feed cannot be written that way; such rows are reported
instead. Lines that do not split into exactly 19 fields on reading are
quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import whole_number
from storelens.operators.sales import SALE_COLUMNS

SEPARATOR = "&"
FORBIDDEN = r"[&\r\n]"


def _as_text(df: DataFrame) -> list:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in SALE_COLUMNS]


def split_writable(day_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines to write, rows that cannot be written)."""
    text = day_rows.select(*_as_text(day_rows))
    bad = F.lit(False)
    for c in SALE_COLUMNS:
        bad = bad | F.col(c).rlike(FORBIDDEN)
    tagged = text.withColumn("_bad", bad)
    lines = tagged.where(~F.col("_bad")).select(F.concat_ws(SEPARATOR, *SALE_COLUMNS).alias("value"))
    rejected = tagged.where(F.col("_bad")).drop("_bad")
    return lines, rejected


def write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, lines that do not split into 19 fields)."""
    raw = spark.read.text(path).select(F.col("value"), F.split("value", SEPARATOR, -1).alias("f"))
    good = raw.where(F.size("f") == len(SALE_COLUMNS))
    bad = raw.where(F.size("f") != len(SALE_COLUMNS)).select("value")
    fields = {c: F.when(F.col("f")[i] != "", F.col("f")[i]) for i, c in enumerate(SALE_COLUMNS)}
    money = "decimal(18,2)"
    typed = good.select(
        *[
            (
                whole_number(fields[c], "int") if c == "user_age"
                else whole_number(fields[c], "bigint") if c in ("sku_num", "order_count")
                else fields[c].try_cast(money) if c in ("sku_price", "order_amount")
                else fields[c].try_cast("date") if c == "dt"
                else fields[c]
            ).alias(c)
            for c in SALE_COLUMNS
        ]
    )
    return typed, bad

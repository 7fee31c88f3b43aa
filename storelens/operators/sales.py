"""Warehouse sale tables: building, typing, exporting and reporting.

``sale_detail_daycount`` has one row per user, SKU and day. The serving
``sales`` table holds the same 19 columns with typed age, money and date,
partitioned by ``dt`` so that a day's search reads only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.text import whole_number, whole_years
from storelens.session import checkpoint_root

SALE_COLUMNS = [
    "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name",
    "sku_tm_id", "sku_category1_id", "sku_category2_id", "sku_category3_id",
    "sku_category1_name", "sku_category2_name", "sku_category3_name", "spu_id",
    "sku_num", "order_count", "order_amount", "dt",
]

SERVING_SCHEMA = (
    "user_id string, sku_id string, user_gender string, user_age int, user_level string, "
    "sku_price decimal(18,2), sku_name string, sku_tm_id string, sku_category1_id string, "
    "sku_category2_id string, sku_category3_id string, sku_category1_name string, "
    "sku_category2_name string, sku_category3_name string, spu_id string, sku_num bigint, "
    "order_count bigint, order_amount decimal(18,2), dt date"
)

VOLUME_FIELDS = ["sku_category1_name", "sku_category2_name", "sku_category3_name", "sku_name", "sku_tm_id", "spu_id"]


def on_day(sales: DataFrame, day: str) -> DataFrame:
    """Rows of one ``dt``; a plain equality, so Parquet can prune by it."""
    return sales.where(F.col("dt") == F.lit(day))


def conform(sales: DataFrame) -> DataFrame:
    """Type the 19 columns for serving: int age, decimal(18,2) money, bigint counts, date dt."""
    return sales.select(
        "user_id", "sku_id", "user_gender",
        whole_number(F.col("user_age")).alias("user_age"),
        "user_level",
        F.col("sku_price").cast("decimal(18,2)").alias("sku_price"),
        "sku_name", "sku_tm_id", "sku_category1_id", "sku_category2_id", "sku_category3_id",
        "sku_category1_name", "sku_category2_name", "sku_category3_name", "spu_id",
        F.col("sku_num").cast("bigint").alias("sku_num"),
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("order_amount").cast("decimal(18,2)").alias("order_amount"),
        F.col("dt").cast("date").alias("dt"),
    )


def write_day_partition(typed_day: DataFrame, table_dir: str, day: str) -> None:
    """Replace one day's partition of the serving table.

    The write goes to the partition's own folder in overwrite mode, so a rerun
    or a day that became empty leaves exactly the new rows, and other days are
    not touched.
    """
    typed_day.drop("dt").write.mode("overwrite").parquet(f"{table_dir}/dt={day}")


def replace_days(rows: DataFrame, table_dir: str) -> None:
    """Make the table hold exactly these rows: their days are replaced together, all other days emptied.

    ``rows`` has the serving columns. A run that broke off can be repeated; a day is either
    as before or new.
    """
    spark = rows.sparkSession
    rows.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(table_dir)
    # At most one entry per stored day.
    gone = read_serving(spark, table_dir).select("dt").distinct().join(rows.select("dt").distinct(), "dt", "left_anti")
    for day in gone.collect():
        write_day_partition(rows.limit(0), table_dir, day.dt.isoformat())


def refresh_serving(built: DataFrame, table_dir: str, aside_dir: str) -> DataFrame:
    """Replace the serving table by freshly built sale detail; rows without a product name are set aside.

    Returns one row per day of ``built``, counted in the two tables after the write.
    """
    checkpoint_root(built.sparkSession)
    as_text = ["user_id", "sku_id", "user_age", "sku_tm_id", "spu_id", *(f"sku_category{n}_id" for n in (1, 2, 3))]
    typed = conform(built.withColumns({c: F.col(c).cast("string") for c in as_text})).checkpoint(eager=True)
    replace_days(typed.where("sku_name IS NOT NULL"), table_dir)
    replace_days(typed.where("sku_name IS NULL"), aside_dir)
    stored = read_serving(built.sparkSession, table_dir).groupBy("dt").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("sku_num").alias("units"),
        F.sum("order_amount").alias("order_amount"),
    )
    aside = read_serving(built.sparkSession, aside_dir).groupBy("dt").agg(F.count(F.lit(1)).alias("set_aside"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return stored.join(aside, "dt", "full").select(
        "dt", number("stored"), number("set_aside"), number("buyers"), number("units"),
        F.coalesce("order_amount", F.lit(0)).cast("decimal(28,2)").alias("order_amount"),
    )


def read_serving(spark, table_dir: str) -> DataFrame:
    return spark.read.schema(SERVING_SCHEMA).parquet(table_dir)


def volume_by(sales_day: DataFrame, field: str) -> DataFrame:
    if field not in VOLUME_FIELDS:
        raise ValueError(f"field must be one of {VOLUME_FIELDS}, got {field!r}")
    return (
        sales_day.where(F.col(field).isNotNull())
        .groupBy(F.col(field).cast("string").alias("name"))
        .agg(F.sum("sku_num").alias("num"))
    )


def leaderboard(sales: DataFrame, top: int = 5) -> DataFrame:
    """Top SKUs by amount per (dt, top-level category).

    SKUs are aggregated first, so each window partition holds at most one row
    per SKU of the category, and the rank filter lets Spark keep only the top
    rows per partition before the window's shuffle.
    """
    per_sku = sales.groupBy("dt", "sku_category1_name", "sku_id").agg(
        F.sum("order_amount").cast("decimal(18,2)").alias("amount"), F.sum("sku_num").alias("units")
    )
    w = Window.partitionBy("dt", "sku_category1_name").orderBy(F.col("amount").desc(), F.col("sku_id").asc())
    return per_sku.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "dt", "sku_category1_name", F.col("rank").cast("int"), "sku_id", "amount", "units"
    )


def validation_report(sales_day: DataFrame) -> DataFrame:
    """Rows of a day that break expectations: bad_age, bad_gender, repeated_row."""
    counted = sales_day.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    age = F.col("user_age")
    bad_age = age.isNotNull() & whole_number(age).isNull()
    bad_gender = ~F.coalesce(F.col("user_gender").isin("M", "F"), F.lit(False))
    rules = F.array(
        F.when(bad_age, F.struct(F.lit("bad_age").alias("rule"), age.alias("detail"))),
        F.when(bad_gender, F.struct(F.lit("bad_gender").alias("rule"), F.col("user_gender").alias("detail"))),
        F.when(F.col("n") > 1, F.struct(F.lit("repeated_row").alias("rule"), F.lit(None).cast("string").alias("detail"))),
    )
    return (
        counted.select("user_id", "sku_id", "n", F.explode(rules).alias("r"))
        .where(F.col("r").isNotNull())
        .select(F.col("r.rule").alias("rule"), "user_id", "sku_id", F.col("r.detail").alias("detail"), "n")
    )


def build_daycount(order_detail: DataFrame, user_info: DataFrame, sku_info: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Daily user-by-SKU sale detail from order lines and dimension tables.

    Lines are aggregated to (user, SKU, day) before any join, so the joins
    carry one row per group instead of one per line, and a user with a large
    share of all lines is collapsed map-side.
    """
    lines = order_detail.select(
        "user_id", "sku_id", F.to_date("create_time").alias("dt"), "order_id",
        (F.col("order_price") * F.col("sku_num")).alias("_line_amount"), "sku_num",
    )
    # Distinct orders per group: first reduce to (group, order) then count.
    per_order = lines.groupBy("user_id", "sku_id", "dt", "order_id").agg(
        F.sum("sku_num").alias("sku_num"), F.sum("_line_amount").alias("_amount")
    )
    groups = per_order.groupBy("user_id", "sku_id", "dt").agg(
        F.sum("sku_num").alias("sku_num"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(18,2)").alias("order_amount"),
    )
    users = user_info.select(
        F.col("id").alias("user_id"), F.col("gender").alias("user_gender"), "birthday", "user_level"
    )
    skus = sku_info.select(
        F.col("id").alias("sku_id"), F.col("price").alias("sku_price"), F.col("sku_name"),
        F.col("tm_id").alias("sku_tm_id"), "spu_id", "category3_id",
    )
    cats = category_tree.select(
        "category3_id",
        F.col("category1_id").alias("sku_category1_id"),
        F.col("category2_id").alias("sku_category2_id"),
        F.col("category3_id").alias("sku_category3_id"),
        F.col("category1_name").alias("sku_category1_name"),
        F.col("category2_name").alias("sku_category2_name"),
        F.col("category3_name").alias("sku_category3_name"),
    )
    j = groups.join(users, "user_id", "left").join(skus, "sku_id", "left").join(cats, "category3_id", "left")
    return j.select(
        "user_id", "sku_id", "dt", "user_gender",
        whole_years(F.col("birthday"), F.col("dt")).alias("user_age"),
        "user_level", "sku_price", "sku_name", "sku_tm_id", "spu_id",
        "sku_category1_id", "sku_category2_id", "sku_category3_id",
        "sku_category1_name", "sku_category2_name", "sku_category3_name",
        "sku_num", "order_count", "order_amount",
    )


def revenue_by_category_day(order_detail: DataFrame, sku_info: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per (dt, top-level category)."""
    skus = sku_info.select(F.col("id").alias("sku_id"), "category3_id")
    cats = category_tree.select("category3_id", "category1_id", "category1_name")
    lines = (
        order_detail.select(
            F.to_date("create_time").alias("dt"), "order_id", "sku_id", "sku_num",
            (F.col("order_price") * F.col("sku_num")).alias("_line_amount"),
        )
        .join(skus, "sku_id", "left")
        .join(cats, "category3_id", "left")
    )
    per_order = lines.groupBy("dt", "category1_id", "category1_name", "order_id").agg(
        F.sum("_line_amount").alias("_rev"), F.sum("sku_num").alias("_units")
    )
    return per_order.groupBy("dt", "category1_id", "category1_name").agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.sum("_units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def search_across_days(sales: DataFrame, keyword: str) -> DataFrame:
    from storelens.operators.search import matching

    return matching(sales, keyword).groupBy("dt").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("sku_num").alias("units"),
        F.sum("order_amount").cast("decimal(18,2)").alias("amount"),
    )



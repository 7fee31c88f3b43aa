"""Queries over the warehouse sale table: export, keyword search, reports,
facets, validation and the table's own build from order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dictionary import dictionary_pattern, tokenize_with
from storelens.functions.text import AGE_BANDS, whole_number
from storelens.operators import sales as S
from storelens.operators import search as Q
from storelens.operators.baskets import bought_together
from storelens.operators.ranking import global_row_number
from storelens.plans.common import DEFAULT_DAY, at_least
from storelens.session import job_folder, prepare
from storelens.sources import sale_text
from storelens.sources.tables import read_table

DEFAULT_KEYWORD = "gaming phone"


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(prepare(spark), base_dir, "sale_detail_daycount")


def _day(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return S.on_day(_sales(spark, base_dir), day)


def export_sale_day(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, table_dir: str | None = None) -> DataFrame:
    """Replace one day of the serving sales table with the typed warehouse day."""
    table = table_dir or job_folder(spark, "sales")
    S.write_day_partition(S.conform(_day(spark, base_dir, day)), table, day)
    return S.read_serving(spark, table).where(F.col("dt") == F.lit(day).cast("date"))


def sales_table_refresh(spark: SparkSession, base_dir: str, table_dir: str | None = None, aside_dir: str | None = None) -> DataFrame:
    """Rebuild every day of the sales table from the order lines and report each day's stored and set-aside rows."""
    prepare(spark)
    built = S.build_daycount(*(read_table(spark, base_dir, t) for t in ("order_detail", "user_info", "sku_info", "category_tree")))
    return S.refresh_serving(built, table_dir or job_folder(spark, "sales"), aside_dir or job_folder(spark, "sales_aside"))


def sku_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of SKUs held by common orders, and how much more often than by chance."""
    return bought_together(read_table(prepare(spark), base_dir, "order_detail"))


def sale_search_summary(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matching rows of a keyword search on one day, with gender and age-band shares."""
    return Q.summary(Q.matching(_day(spark, base_dir, day), keyword))


def _ranked_page(spark, base_dir, day, keyword, page_no, page_size) -> DataFrame:
    """The rows of one page. Every task keeps only its best rows up to the end of the page."""
    at_least("page_no", page_no, 1)
    at_least("page_size", page_size, 1)
    scored = Q.scored_matches(_day(spark, base_dir, day), keyword)
    skip = (page_no - 1) * page_size
    best = scored.orderBy(*Q.rank_order()).limit(skip + page_size)
    return Q.top_k_ranked(best, Q.rank_order(), "rank").where(F.col("rank") > skip)


DEFAULT_KEYWORDS = ("gaming phone", "手机", "Nuvora", "x9 pro")


def sale_search_multi_keyword(
    spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, keywords: tuple[str, ...] = DEFAULT_KEYWORDS,
    page_no: int = 1, page_size: int = 10, table_dir: str | None = None,
) -> DataFrame:
    """The full answer to several keywords over one day of the stored sales table, which the day is exported to first."""
    at_least("page_no", page_no, 1)
    at_least("page_size", page_size, 1)
    return Q.search_keywords(export_sale_day(spark, base_dir, day, table_dir), list(keywords), page_no, page_size)


PAGE_COLUMNS = ["user_id", "sku_id", "sku_name", "user_gender", "user_age", "sku_price", "sku_num", "order_amount"]


def sale_search_page(
    spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
    page_no: int = 1, page_size: int = 10,
) -> DataFrame:
    """One page of a day's matching rows, ordered by BM25 relevance of the product name."""
    page = _ranked_page(spark, base_dir, day, keyword, page_no, page_size)
    return page.select(
        "rank", "score", "user_id", "sku_id", "sku_name", "user_gender",
        whole_number(F.col("user_age")).alias("user_age"),
        F.col("sku_price").cast("decimal(18,2)").alias("sku_price"),
        "sku_num",
        F.col("order_amount").cast("decimal(18,2)").alias("order_amount"),
    )


def sale_relevance_ranking(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every match of the day ranked by BM25, then user_id and sku_id."""
    scored = Q.scored_matches(_day(spark, base_dir, day), keyword).select("score", "user_id", "sku_id", "sku_name")
    ranked = global_row_number(scored, Q.rank_order(), "rank")
    return ranked.select("rank", "score", "user_id", "sku_id", "sku_name")


def sale_report_json(
    spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
    page_no: int = 1, page_size: int = 10,
) -> DataFrame:
    """The search answer as one JSON document: total, share groups and one page."""
    summ = sale_search_summary(spark, base_dir, day, keyword)
    page = sale_search_page(spark, base_dir, day, keyword, page_no, page_size)
    # The page holds at most page_size rows, gathered into one array in rank order.
    detail = page.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.struct(*PAGE_COLUMNS).alias("row")))),
            lambda e: e["row"],
        ).alias("detail")
    )

    def option(name: str, col: str):
        return F.struct(F.lit(name).alias("name"), F.col(col).alias("value"))

    stat = F.array(
        F.struct(F.lit("gender").alias("title"), F.array(option("M", "gender_m"), option("F", "gender_f")).alias("options")),
        F.struct(
            F.lit("age").alias("title"),
            F.array(*[option(b, f"age_{b}") for b in AGE_BANDS]).alias("options"),
        ),
    )
    doc = F.struct(
        F.col("total").alias("total"),
        stat.alias("stat"),
        F.coalesce(detail.scalar(), F.array()).alias("detail"),
    )
    return summ.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def sale_facet_counts(
    spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
    field: str = "sku_category1_name", k: int = 5,
) -> DataFrame:
    """The largest buckets of matching rows per value of a chosen field."""
    at_least("k", k, 1)
    sales = _day(spark, base_dir, day)
    if field not in sales.columns:
        raise ValueError(f"unknown field {field!r}")
    return Q.facet(Q.matching(sales, keyword), field, k)


def sale_age_shares_top_ages(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Age-band shares where only the two most frequent ages enter the numerators."""
    return Q.age_shares_top_ages(Q.matching(_day(spark, base_dir, day), keyword), 2)


def sale_text_round_trip(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Write a day as '&'-separated lines, report unwritable rows, read the lines back."""
    root = job_folder(spark, "sale_text")
    lines, rejected = sale_text.split_writable(_day(spark, base_dir, day))
    sale_text.write_lines(lines, f"{root}/lines")
    rejected.write.parquet(f"{root}/unwritable")
    typed, bad = sale_text.read_lines(spark, f"{root}/lines")
    bad.write.parquet(f"{root}/quarantine")
    return typed


def sku_name_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search tokens of every SKU name, keeping the analyzer dictionary's words whole."""
    prepare(spark)
    skus = read_table(spark, base_dir, "sku_info")
    pattern = dictionary_pattern(read_table(spark, base_dir, "analyzer_words"))
    return skus.select(F.col("id").alias("sku_id"), tokenize_with(F.col("sku_name"), pattern.scalar()).alias("tokens"))


def build_sale_detail_daycount(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the table and write it by dt, replacing only the rebuilt days."""
    prepare(spark)
    t = {n: read_table(spark, base_dir, n) for n in ["order_detail", "user_info", "sku_info", "category_tree"]}
    built = S.build_daycount(t["order_detail"], t["user_info"], t["sku_info"], t["category_tree"])
    table = table_dir or job_folder(spark, "sale_detail_daycount")
    (
        built.hint("rebalance", "dt").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(table)
    )
    cols = [c for c in built.columns]
    return spark.read.schema(built.schema).parquet(table).select(*cols)


def sale_day_validation(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Rows of one warehouse day that break the table's expectations, written beside the export."""
    root = job_folder(spark, "sale_validation")
    S.validation_report(_day(spark, base_dir, day)).write.parquet(root)
    return spark.read.schema("rule string, user_id string, sku_id string, detail string, n bigint").parquet(root)


def sale_search_across_days(spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Keyword hit counts, units and amount per day over the whole sale table."""
    return S.search_across_days(_sales(spark, base_dir), keyword)


def sale_volume_by_category(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, field: str = "sku_category1_name") -> DataFrame:
    """Units sold per value of a category or name field on one day."""
    return S.volume_by(_day(spark, base_dir, day), field)


def sku_sales_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five SKUs by amount per day within each top-level category."""
    return S.leaderboard(_sales(spark, base_dir))


def sku_revenue_by_category_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue, units and distinct orders per top-level category from order lines."""
    prepare(spark)
    t = {n: read_table(spark, base_dir, n) for n in ["order_detail", "sku_info", "category_tree"]}
    return S.revenue_by_category_day(t["order_detail"], t["sku_info"], t["category_tree"])

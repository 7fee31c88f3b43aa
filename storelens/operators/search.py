"""Keyword search over one day of sale detail.

Matching, counting, shares, facets and BM25 ranking are all column
arithmetic over one scan of the day. Corpus statistics (row count, mean
length, rows holding each keyword token) come from one grouped aggregate per
``dt`` and are joined back on ``dt``; that side has one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.text import AGE_BANDS, age_band, matches_all, percent, tokenize, whole_number

BM25_K1 = 1.2
BM25_B = 0.75
SCORE_DECIMALS = 6


def keyword_tokens(keyword: str) -> Column:
    """The keyword's tokens as a constant column (folded once by the optimizer)."""
    return tokenize(F.lit(keyword))


def with_tokens(sales: DataFrame) -> DataFrame:
    return sales.withColumn("_tokens", tokenize(F.col("sku_name")))


def matching(sales: DataFrame, keyword: str) -> DataFrame:
    """Rows whose product name holds every keyword token."""
    return with_tokens(sales).where(matches_all(F.col("_tokens"), keyword_tokens(keyword)))



def summary(matches: DataFrame, *by: str) -> DataFrame:
    """Total, gender shares and age-band shares of the matches: one row, or one per value of ``by``."""
    age = whole_number(F.col("user_age").cast("string"))
    band = age_band(age)
    total = F.count(F.lit(1))
    agg = matches.groupBy(*by).agg(
        total.alias("total"),
        F.count_if(F.col("user_gender") == "M").alias("_m"),
        F.count_if(F.col("user_gender") == "F").alias("_f"),
        *[F.count_if(band == b).alias(f"_{b}") for b in AGE_BANDS],
    )
    t = F.col("total")
    return agg.select(
        *by,
        "total",
        percent(F.col("_m"), t).alias("gender_m"),
        percent(F.col("_f"), t).alias("gender_f"),
        percent(F.col("_under_20"), t).alias("age_under_20"),
        percent(F.col("_20_to_30"), t).alias("age_20_to_30"),
        percent(F.col("_over_30"), t).alias("age_over_30"),
    )


def tokens_by_keyword(spark: SparkSession, keywords: list[str]) -> dict[str, list[str]]:
    """The distinct tokens of each distinct keyword. The few keywords are split without a Spark job."""
    given = spark.createDataFrame([(k,) for k in dict.fromkeys(keywords)], "keyword string")
    return {r.keyword: r.tokens for r in given.select("keyword", F.array_distinct(tokenize(F.col("keyword"))).alias("tokens")).collect()}


def day_statistics(day_rows: DataFrame, tokens: list[str]) -> DataFrame:
    """Per dt, in one scan: number of rows, mean token count and the rows that hold each of some tokens (a map)."""
    holding = [F.count_if(F.array_contains("_tokens", t)) for t in tokens]
    pairs = [x for t, n in zip(tokens, holding) for x in (F.lit(t), n)]
    return with_tokens(day_rows).groupBy("dt").agg(
        F.count(F.lit(1)).alias("_n_rows"),
        F.avg(F.size("_tokens")).alias("_avgdl"),
        (F.create_map(*pairs) if pairs else F.create_map().cast("map<string,bigint>")).alias("_dfs"),
    )


def bm25(tokens: Column, query: Column) -> Column:
    """BM25 of a token list for the distinct tokens of a query, given day statistics."""
    dl = F.size(tokens).cast("double")
    n_rows = F.col("_n_rows").cast("double")
    norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * dl / F.col("_avgdl"))

    def term(acc: Column, t: Column) -> Column:
        n = F.coalesce(F.col("_dfs")[t], F.lit(0)).cast("double")
        tf = F.size(F.filter(tokens, lambda x: x == t)).cast("double")
        idf = F.log(F.lit(1.0) + (n_rows - n + 0.5) / (n + 0.5))
        return acc + idf * tf * F.lit(BM25_K1 + 1) / (tf + norm)

    return F.aggregate(query, F.lit(0.0), term)


def keyword_matches(day_rows: DataFrame, queries: dict[str, list[str]]) -> DataFrame:
    """Each row once for every keyword it matches, with ``keyword`` and ``_query``. More keywords add no scan."""
    listed = [F.struct(F.lit(k).alias("keyword"), F.array(*map(F.lit, q)).cast("array<string>").alias("query")) for k, q in queries.items()]
    held = F.filter(F.array(*listed), lambda k: matches_all(F.col("_tokens"), k["query"]))
    return with_tokens(day_rows).select("*", F.explode(held).alias("_k")).select(
        *day_rows.columns, "_tokens", F.col("_k.keyword").alias("keyword"), F.col("_k.query").alias("_query")
    )


def scored_matches(day_rows: DataFrame, *keywords: str) -> DataFrame:
    """Matching rows of the day by ``keyword``, with ``score`` (rounded to 6 places)."""
    queries = tokens_by_keyword(day_rows.sparkSession, list(keywords))
    stats = day_statistics(day_rows, sorted(set().union(*queries.values())))
    # One statistics row per dt: a bounded side.
    j = keyword_matches(day_rows, queries).join(F.broadcast(stats), "dt")
    return j.withColumn("score", F.round(bm25(F.col("_tokens"), F.col("_query")), SCORE_DECIMALS)).drop(
        "_tokens", "_query", "_n_rows", "_avgdl", "_dfs"
    )


def search_keywords(day_rows: DataFrame, keywords: list[str], page_no: int = 1, page_size: int = 10) -> DataFrame:
    """Per distinct keyword: total, gender and age shares, and one page of rows by relevance.

    Every task keeps only the best rows of a keyword up to the end of the page.
    """
    spark = day_rows.sparkSession
    queries = tokens_by_keyword(spark, keywords)
    counted = summary(keyword_matches(day_rows, queries), "keyword")
    by_rank = Window.partitionBy("keyword").orderBy(*rank_order())
    ranked = scored_matches(day_rows, *queries).withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= page_no * page_size)
    row = F.struct("user_id", "sku_id", "sku_name")
    pages = ranked.where(F.col("rank") > (page_no - 1) * page_size).groupBy("keyword").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", row.alias("row")))), lambda e: e["row"]).alias("page")
    )
    wanted = spark.createDataFrame([(k,) for k in queries], "keyword string")
    shares = ["gender_m", "gender_f", "age_under_20", "age_20_to_30", "age_over_30"]
    return wanted.join(counted, "keyword", "left").join(pages, "keyword", "left").select(
        "keyword",
        F.coalesce("total", F.lit(0)).alias("total"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in shares],
        F.coalesce("page", F.array()).alias("page"),
    )


def rank_order() -> list[Column]:
    """Score descending, then user_id, sku_id and sku_name ascending by code point."""
    return [F.col("score").desc(), F.col("user_id").asc(), F.col("sku_id").asc(), F.col("sku_name").asc()]


def facet(matches: DataFrame, field: str, k: int) -> DataFrame:
    """The k largest buckets of a field's non-null text values: (rank, value, n)."""
    counts = (
        matches.select(F.col(field).cast("string").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)
    return top_k_ranked(top, [F.col("n").desc(), F.col("value").asc()], "rank").select(
        F.col("rank").cast("int"), "value", "n"
    )


def top_k_ranked(limited: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Number an already limited (small) frame 1..k in the given order."""
    # The frame holds at most k rows after the limit.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def age_shares_top_ages(matches: DataFrame, top_ages: int = 2) -> DataFrame:
    """Age-band shares where only the most frequent ages enter the numerators."""
    ages = matches.select(whole_number(F.col("user_age")).alias("age"))
    total = ages.agg(F.count(F.lit(1)).alias("total"))
    top = (
        ages.where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("age").asc())
        .limit(top_ages)
    )
    bands = top.groupBy(age_band(F.col("age")).alias("band")).agg(F.sum("n").alias("n"))
    labels = matches.sparkSession.createDataFrame(
        [(i + 1, b) for i, b in enumerate(AGE_BANDS)], "position int, band string"
    )
    # ``total`` is a one-row aggregate; join it as a column through a scalar subquery.
    out = labels.join(bands, "band", "left")
    return out.select(
        "position", "band",
        percent(F.coalesce(F.col("n"), F.lit(0)), total.select("total").scalar()).alias("value"),
    )

"""Scalar helpers: masking, rounding, bands, parsing and tokens."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.functions.text import (
    age_band, mask_phone, matches_all, percent, tokenize, whole_number, whole_years,
)


def _col(spark, values, type_name, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mask_phone_keeps_four_and_adds_seven(spark):
    got = _col(spark, ["55500001111", "12", "", None, "+1 5550001"], "string", mask_phone)
    assert got == ["5550*******", "12*******", "*******", None, "+1 5*******"]


def test_percent_rounds_halves_up(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (23, 80), (0, 0), (1, 8)], "n long, t long")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("t"))).collect()]
    assert got == [33.3, 66.7, 28.8, 0.0, 12.5]


def test_age_band_edges(spark):
    got = _col(spark, [19, 20, 30, 31, None], "int", age_band)
    assert got == ["under_20", "20_to_30", "20_to_30", "over_30", None]


def test_whole_number_strips_white_space(spark):
    got = _col(spark, [" 27", "27 ", "\t5\n", "n/a", "", None, "27.5", "-3"], "string", whole_number)
    assert got == [27, 27, 5, None, None, None, None, -3]


def test_whole_years_counts_completed_birthdays(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2026, 2, 28)), (dt.date(2000, 2, 29), dt.date(2026, 3, 1)),
         (dt.date(1990, 12, 15), dt.date(2026, 12, 15)), (dt.date(1990, 12, 16), dt.date(2026, 12, 15))],
        "b date, d date",
    )
    got = [r[0] for r in df.select(whole_years(F.col("b"), F.col("d"))).collect()]
    assert got == [25, 26, 36, 35]


def test_tokenize_mixed_script_name(spark):
    got = _col(spark, ["星河X9 Pro 8GB+128GB 游戏手机", None, "--"], "string", tokenize)
    assert got == [["星", "河", "x9", "pro", "8gb", "128gb", "游", "戏", "手", "机"], [], []]


def test_matches_all_needs_every_keyword_token(spark):
    name = "星河X9 Pro 8GB+128GB 游戏手机"
    df = spark.createDataFrame([(name, k) for k in ["手机 PRO", "pro max", "128", "", "  "]], "n string, k string")
    got = [r[0] for r in df.select(matches_all(tokenize(F.col("n")), tokenize(F.col("k")))).collect()]
    assert got == [True, False, False, False, False]


def test_camel_keys(spark):
    from storelens.functions.text import camel_keys

    df = spark.createDataFrame([({"create_time": "1", "id": "2", "consignee_tel": None},)], "m map<string,string>")
    assert df.select(camel_keys(F.col("m"))).first()[0] == {"createTime": "1", "id": "2", "consigneeTel": None}

"""Column functions on small hand-built rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import (COUNTRY, ERP_GENDER, MARITAL_STATUS, decode_codes, fold,
                                 int_to_date, is_padded, normalize_country, null_future_date,
                                 prefer_source, repair_price, repair_sales, split_composite_key,
                                 strip_prefix, whole_years)


def _one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {type_name}")


def test_decode_marital_status(spark):
    df = _one_col(spark, [" m", "S", "Married", "", None])
    got = [r[0] for r in df.select(decode_codes("c", MARITAL_STATUS)).collect()]
    assert got == ["MARRIED", "SINGLE", "N/A", "N/A", "N/A"]


def test_decode_erp_gender_accepts_words(spark):
    df = _one_col(spark, ["male ", " f", "FEMALE", "X", None, "   "])
    got = [r[0] for r in df.select(decode_codes("c", ERP_GENDER)).collect()]
    assert got == ["Male", "Female", "Female", "N/A", "N/A", "N/A"]


def test_normalize_country_keeps_unknown_values_untrimmed(spark):
    df = _one_col(spark, [" de", "USA", "  ", None, " Peru", "us "])
    got = [r[0] for r in df.select(normalize_country("c", COUNTRY)).collect()]
    assert got == ["Germany", "United States", "N/A", "N/A", " Peru", "United States"]


def test_split_composite_key(spark):
    df = _one_col(spark, ["AA-BB-CC-1", "AA-BB"])
    cat, num = split_composite_key("c")
    assert [tuple(r) for r in df.select(cat, num).collect()] == [("AA_BB", "CC-1"), ("AA_BB", "")]


def test_strip_prefix_any_case_without_trimming(spark):
    df = _one_col(spark, ["NASX1", "nasX1", "NASNAS1", " NASX1"])
    got = [r[0] for r in df.select(strip_prefix("c")).collect()]
    assert got == ["X1", "X1", "NAS1", " NASX1"]


def test_int_to_date(spark):
    values = [20240229, 0, -2024010, 5489, 20230229, 20231301, 20230431, 99991231, None]
    df = _one_col(spark, values, "int")
    got = [r[0] for r in df.select(int_to_date("c")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None,
                   dt.date(9999, 12, 31), None]


def test_int_to_date_strict_raises(spark):
    df = _one_col(spark, [20230229], "int")
    with pytest.raises(Exception):
        df.select(int_to_date("c", strict=True)).collect()


def test_int_to_date_matches_text_parsing(spark):
    """The arithmetic parser agrees with Spark's own text parser on a sweep of
    eight-digit values."""
    df = spark.range(10_000_000, 100_000_000, 997).select(F.col("id").cast("int").alias("c"))
    text = F.try_to_date(F.col("c").cast("string"), "yyyyMMdd")
    assert df.where(~int_to_date("c").eqNullSafe(text)).count() == 0


def test_null_future_date(spark):
    df = _one_col(spark, [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(1900, 1, 1)], "date")
    got = [r[0] for r in df.select(null_future_date("c", "2026-01-01 00:00:00")).collect()]
    assert got == [dt.date(2026, 1, 1), None, dt.date(1900, 1, 1)]


def test_prefer_source(spark):
    df = spark.createDataFrame([("MALE", "Female"), ("N/A", "Female"), ("N/A", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == ["MALE", "Female", "N/A"]


REPAIRS = [  # raw sales, quantity, raw price -> sales, price
    (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (-20, 2, 10, 20, 10), (25, 2, 10, 20, 10),
    (20, 2, -10, 20, 10), (25, 2, None, 25, 12), (30, 2, -10, 20, 15), (None, 2, -10, 20, None),
    (-7, 2, None, None, -3), (20, 2, 0, 0, 10), (20, 0, None, 20, None), (20, 0, 10, 0, 10),
    (20, None, 10, 20, 10), (20, -2, 10, -20, 10), (None, 2, None, None, None),
]


def test_repair_sales_and_price(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "s int, q int, p int")
    got = [tuple(r) for r in df.select(repair_sales("s", "q", "p"), repair_price("s", "q", "p")).collect()]
    assert got == [r[3:] for r in REPAIRS]


def test_fold_and_padding(spark):
    # Tabs and non-breaking spaces are data: only U+0020 is trimmed.
    df = _one_col(spark, [" a", "a ", None, "a\t", "b\u00a0", "c  "])
    got = [tuple(r) for r in df.select(fold("c"), is_padded("c"), is_padded("c", "leading")).collect()]
    assert got == [(" A", True, True), ("A", True, False), (None, False, False),
                   ("A\t", False, False), ("B\u00a0", False, False), ("C", True, False)]


def test_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),), (dt.date(1960, 2, 29),)], "b date")
    got = [r[0] for r in df.select(whole_years("b", F.to_date(F.lit("2026-01-01")))).collect()]
    assert got == [26, 25, 65]

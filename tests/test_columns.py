"""Single-value cases of the shared column rules."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from clvforge.functions import cap_count, cap_money, consistent_sign, invoice_day, line_amount, md5_fold, round_money


def _one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text,day",
    [
        ("12/01/95 00:00", dt.date(1995, 12, 1)),
        ("12/01/68 00:00", dt.date(2068, 12, 1)),
        ("12/01/69 00:00", dt.date(1969, 12, 1)),
        ("02/29/96 00:00", dt.date(1996, 2, 29)),
        ("12/1/10 8:26", dt.date(2010, 12, 1)),
        ("12/01/10 08:26", dt.date(2010, 12, 1)),
        (None, None),
    ],
)
def test_invoice_day(spark, text, day):
    assert _one(spark, invoice_day("s"), "s string", text) == day


def test_unparseable_prefix_fails_or_is_null(spark):
    df = spark.createDataFrame([("1/4/11 10:00",)], "s string")
    with pytest.raises(Exception):
        df.select(invoice_day("s")).collect()
    assert df.select(invoice_day("s", strict=False).alias("d")).first()["d"] is None


def test_feb_29_only_in_leap_years(spark):
    with pytest.raises(Exception):
        spark.createDataFrame([("02/29/97 00:00",)], "s string").select(invoice_day("s")).collect()


@pytest.mark.parametrize("value,rounded", [(1.005, 1.01), (-0.125, -0.13), (2.8050000000000006, 2.81)])
def test_round_half_away_from_zero(spark, value, rounded):
    df = spark.createDataFrame([(value, 1)], "p double, q bigint")
    assert float(df.select(round_money(line_amount("p", "q")).alias("v")).first()["v"]) == rounded


def test_price_is_rounded_to_four_places_before_multiplying(spark):
    df = spark.createDataFrame([(2.8050000000000006, 3)], "p double, q bigint")
    assert float(df.select(line_amount("p", "q").alias("v")).first()["v"]) == 8.415


@pytest.mark.parametrize("value,capped", [(600, 600), (601, 600), (None, None)])
def test_count_cap_keeps_null(spark, value, capped):
    assert _one(spark, cap_count("x", 600), "x bigint", value) == capped


@pytest.mark.parametrize("value,capped", [(100000.004, 100000.0), (100000.01, 100000.0), (12.345, 12.35), (None, None)])
def test_money_cap(spark, value, capped):
    assert _one(spark, cap_money("x", 100000.0), "x double", value) == capped


@pytest.mark.parametrize("v,q,ok", [(1.0, 1, True), (-1.0, -2, True), (0.0, 1, False), (1.0, -1, False), (None, 1, False)])
def test_consistent_sign(spark, v, q, ok):
    df = spark.createDataFrame([(v, q)], "v double, q bigint")
    assert df.select(consistent_sign("v", "q").alias("ok")).first()["ok"] is ok


@pytest.mark.parametrize("key", ["10000488", "10000488.0", "10000488 ", "Ö-1"])
def test_md5_fold_matches_python(spark, key):
    want = int(hashlib.md5(key.encode("utf-8")).hexdigest()[:8], 16) % 5
    assert _one(spark, md5_fold("k"), "k string", key) == want


def test_fold_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.f for r in df.select("k", md5_fold("k").alias("f")).collect()}
    b = {r.k: r.f for r in df.repartition(7).select("k", md5_fold("k").alias("f")).collect()}
    assert a == b

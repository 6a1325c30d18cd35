import datetime as dt

import pytest

from tickertide.functions import created_date, created_ts, extract_tickers, sentiment_label, strip_whitespace


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("Buy GME", ["BUY", "GME"]),
        ("straße", []),
        ("ß GRÜN", ["SS", "GR", "N"]),
        ("café X1 AB_C", ["CAF"]),
        ("BRK.B don't", ["BRK", "B", "DON", "T"]),
        ("GOOGLE goog", ["GOOG"]),
        ("", []),
        ("ﬁ x", ["FI", "X"]),
    ],
)
def test_extract_tickers(spark, text, tokens):
    got = spark.createDataFrame([(text,)], "t string").select(extract_tickers("t").alias("x")).first().x
    assert got == tokens


@pytest.mark.parametrize(
    "text, label",
    [
        ("sell or buy", "POSITIVE"),
        ("Panic selling", "NEGATIVE"),
        ("buyers", "NEUTRAL"),
        ("not bullish", "POSITIVE"),
        ("CRASH!", "NEGATIVE"),
        ("buy_now", "NEUTRAL"),
        ("ébuy", "POSITIVE"),
        (None, "NEUTRAL"),
    ],
)
def test_sentiment_label(spark, text, label):
    got = spark.createDataFrame([(text,)], "t string").select(sentiment_label("t").alias("x")).first().x
    assert got == label


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1704153599.5,), (1704153599.49,), (None,), (float("nan"),), (-0.5,)], "x double")
    rows = df.select(created_ts("x").alias("ts"), created_date("x").alias("d")).collect()
    assert rows[0].d == dt.date(2024, 1, 2)
    assert rows[1].d == dt.date(2024, 1, 1)
    assert rows[2].ts is None and rows[2].d is None
    assert rows[3].ts is None
    assert rows[4].ts == dt.datetime(1969, 12, 31, 23, 59, 59)


def test_strip_whitespace(spark):
    df = spark.createDataFrame([("\tab1\r",), ("  ",), (" x　",), ("a b",)], "s string")
    got = [r.x for r in df.select(strip_whitespace("s").alias("x")).collect()]
    assert got == ["ab1", "", "x", "a b"]


def test_hour_start_truncates_to_the_utc_hour(spark):
    from tickertide.functions import hour_start

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 59, 59, 999999, tzinfo=dt.timezone.utc),),
         (dt.datetime(2024, 1, 1, 11, 0, 0, tzinfo=dt.timezone.utc),),
         (dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)],
        "ts timestamp",
    )
    got = [r.h for r in df.select(hour_start("ts").alias("h")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11), dt.datetime(1969, 12, 31, 23)]

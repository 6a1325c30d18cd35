import datetime as dt

from tickertide import schemas
from tickertide.operators import reports as r

D1, D2, D9 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 9)


def _mart(spark, rows):
    return spark.createDataFrame(rows, schemas.MART)


def test_top_tickers_breaks_ties_by_ticker_and_counts_null_days(spark):
    mart = _mart(spark, [("B", D1, 2, 0.0, 1), ("A", D1, 1, 0.0, 1), ("A", None, 1, 0.0, 1), ("C", D2, 1, 0.0, 1)])
    got = [(x.ticker, x.mentions, x.rank) for x in r.top_tickers(mart, k=2).orderBy("rank").collect()]
    assert got == [("A", 2, 1), ("B", 2, 2)]
    assert r.top_tickers(mart, k=10).count() == 3


def test_daily_volume_keeps_a_null_day(spark):
    mart = _mart(spark, [("A", D1, 2, 0.0, 1), ("B", D1, 3, 0.0, 1), ("A", None, 4, 0.0, 1)])
    assert {(x.date, x.mentions) for x in r.daily_volume(mart).collect()} == {(D1, 5), (None, 4)}


def test_sentiment_vs_price_weights_by_mentions_and_keeps_missing_prices(spark):
    mart = _mart(spark, [("A", D1, 3, 1 / 3, 1), ("B", D1, 1, -1.0, 1), ("A", D2, 2, 1.0, 1), ("A", None, 5, 1.0, 1)])
    prices = spark.createDataFrame([(D1, None), (D9, 5.0)], schemas.PRICES)
    got = {x.date: (round(x.avg_sentiment, 9), x.close) for x in r.sentiment_vs_price(mart, prices).collect()}
    assert got == {D1: (0.0, None), D2: (1.0, None)}


def test_ticker_trend_counts_calendar_days(spark):
    mart = _mart(spark, [("A", D1, 2, 1.0, 1), ("A", D2, 2, -1.0, 1), ("A", D9, 1, 0.0, 1)])
    got = {x.date: (x.mentions_7d, x.avg_sentiment_7d) for x in r.ticker_trend(mart, 7).collect()}
    assert got[D2] == (4, 0.0)
    assert got[D9] == (1, 0.0)


def test_ticker_first_seen(spark):
    mart = _mart(spark, [("A", D2, 2, 0.0, 1), ("A", D1, 3, 0.0, 1), ("A", None, 9, 0.0, 1)])
    row = r.ticker_first_seen(mart).first()
    assert (row.first_date, row.first_day_mentions, row.total_mentions) == (D1, 3, 5)

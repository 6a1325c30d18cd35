import datetime as dt
import math

from pyspark.sql import functions as F

from fixtures import GOLDEN_MART, GOLDEN_RAW, raw_df
from tickertide.operators import models as m


def test_golden_models(spark):
    raw = raw_df(spark, GOLDEN_RAW)
    posts = m.stg_posts(raw)
    assert posts.count() == 6
    a4 = posts.where("reddit_id = 'a4'").first()
    assert a4.title == "GME crash"
    a3 = posts.where("reddit_id = 'a3'").first()
    assert a3.created_date == dt.date(2024, 1, 2)
    assert a3.created_ts == dt.datetime(2024, 1, 2, 0, 0, 0)
    tickers = m.stg_tickers(posts)
    assert tickers.count() == 12
    mart = {(r.ticker, r.date): (r.mentions, r.avg_sentiment, r.total_engagement) for r in m.stock_mentions(raw).collect()}
    assert set(mart) == set(GOLDEN_MART)
    for key, (mentions, avg, eng) in GOLDEN_MART.items():
        got = mart[key]
        assert got[0] == mentions and got[2] == eng and math.isclose(got[1], avg)


def test_mentions_sum_to_occurrences(spark):
    raw = raw_df(spark, GOLDEN_RAW)
    occurrences = m.stg_tickers(m.stg_posts(raw)).count()
    total = m.stock_mentions(raw).agg(F.sum("mentions")).first()[0]
    assert total == occurrences


def test_dedup_latest_null_ids_one_group_and_idempotent(spark):
    rows = GOLDEN_RAW + [
        (None, "x", "n1", None, 1, 1, 2, 5.0, dt.date(2024, 1, 1)),
        (None, "x", "n2", None, 1, 1, 2, 6.0, dt.date(2024, 1, 1)),
        ("a7", "x", None, None, None, None, None, None, dt.date(2024, 1, 1)),
        ("a7", "x", "z", None, None, None, None, None, dt.date(2024, 1, 1)),
    ]
    raw = raw_df(spark, rows).drop("ingest_date")
    once = m.dedup_latest(raw, "id")
    got = {r.id: r for r in once.collect()}
    assert got[None].title == "n2"
    assert got["a7"].title == "z"
    twice = m.dedup_latest(once, "id")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_result_independent_of_partitioning(spark):
    raw = raw_df(spark, GOLDEN_RAW * 3)
    a = sorted(map(tuple, m.stock_mentions(raw.repartition(1)).collect()))
    b = sorted(map(tuple, m.stock_mentions(raw.repartition(7, "title")).collect()))
    assert a == b


def test_explode_positions_follow_text_order(spark):
    raw = raw_df(spark, [("p", "s", "Buy GME", "GME mooning", 1, 0, 1, 0.0, dt.date(2024, 1, 1))])
    rows = m.explode_tickers(raw).orderBy("pos").collect()
    assert [(r.pos, r.ticker) for r in rows] == [(1, "BUY"), (2, "GME"), (3, "GME")]


def test_ticker_posts_counts_distinct_posts(spark):
    raw = raw_df(spark, GOLDEN_RAW)
    tickers = m.stg_tickers(m.stg_posts(raw))
    rows = {(r.ticker, r.date): (r.posts, r.mentions) for r in m.ticker_posts_daily(tickers).collect()}
    assert rows[("GME", dt.date(2024, 1, 1))] == (2, 3)
    approx = {(r.ticker, r.date): (r.posts, r.mentions) for r in m.approx_ticker_posts_daily(tickers).collect()}
    assert approx == rows

"""Dashboard reports over the mart and the staged posts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.text import extract_tickers, post_text
from tickertide.functions.time import created_date

DEFAULT_TOP_K = 10


def daily_volume(mart: DataFrame) -> DataFrame:
    """Total mentions per day over all tickers (a null day included if present)."""
    return mart.groupBy("date").agg(F.sum("mentions").cast("long").alias("mentions"))


def top_tickers(mart: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most mentioned tickers over all days, ties by ticker, with rank 1..k.

    The per-ticker sums come from a partial aggregation; ordering and the
    limit run as a single top-k (``TakeOrderedAndProject``) over the sums.
    """
    totals = mart.groupBy("ticker").agg(F.sum("mentions").cast("long").alias("mentions"))
    top = totals.orderBy(F.desc("mentions"), F.asc("ticker")).limit(k)
    w = Window.orderBy(F.desc("mentions"), F.asc("ticker"))
    return top.select("ticker", "mentions", F.row_number().over(w).cast("int").alias("rank"))


def top_posts(posts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most engaging staged posts (nulls last, ties by id), with rank 1..k."""
    order = [F.desc_nulls_last("engagement"), F.asc_nulls_first("reddit_id")]
    top = posts.select("reddit_id", "subreddit", "title", "engagement").orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "reddit_id", "subreddit", "title", "engagement")


def sentiment_vs_price(mart: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily mention-weighted sentiment beside the closing price of that day.

    Weighted mean: sum(avg_sentiment * mentions) / sum(mentions), i.e. the
    mean score over all occurrences of the day.  Each mart row's product is
    rounded to the nearest whole number because it is a sum of +1/-1/0
    scores, which removes the float error of the per-ticker mean.  The daily
    series is a left join to prices, so days without a price keep a null.
    """
    daily = mart.where(F.col("date").isNotNull()).groupBy("date").agg(
        (F.sum(F.round(F.col("avg_sentiment") * F.col("mentions"))) / F.sum("mentions")).alias("avg_sentiment")
    )
    px = prices.select("date", "close")
    return daily.join(px, "date", "left").select("date", "avg_sentiment", "close")


def created_days_per_ingest_day(raw: DataFrame) -> DataFrame:
    """Raw rows per (load day, creation day): which mart days each load day touches."""
    return raw.groupBy("ingest_date", created_date("created_utc").alias("created_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def ticker_trend(mart: DataFrame, days: int = 7) -> DataFrame:
    """Per ticker and mart day: mentions plus trailing ``days``-day mentions and weighted sentiment.

    The trailing window covers calendar days (a day without mentions counts
    as zero), so it is a range frame over the day number.  Each ticker's
    window holds one row per day it was mentioned, however many mentions
    that ticker has.
    """
    day_no = F.unix_date("date")
    w = Window.partitionBy("ticker").orderBy(day_no).rangeBetween(-(days - 1), 0)
    score_sum = F.round(F.col("avg_sentiment") * F.col("mentions"))
    dated = mart.where(F.col("date").isNotNull())
    return dated.select(
        "ticker",
        "date",
        "mentions",
        F.sum("mentions").over(w).cast("long").alias("mentions_7d"),
        (F.sum(score_sum).over(w) / F.sum("mentions").over(w)).alias("avg_sentiment_7d"),
    )


def community_mentions(tickers: DataFrame) -> DataFrame:
    """Mentions and mean sentiment per (community, ticker, creation day).

    ``tickers`` are the ticker occurrences with the ``subreddit`` of their post.
    """
    return tickers.groupBy("subreddit", "ticker", F.col("created_date").alias("date")).agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("sentiment_score").alias("avg_sentiment")
    )


def ticker_first_seen(mart: DataFrame) -> DataFrame:
    """Per ticker: the first creation day it was mentioned, mentions that day and in total.

    One aggregation: ``min_by`` takes the mentions of the earliest day without
    joining back to the mart.  Rows without a day are left out.
    """
    dated = mart.where(F.col("date").isNotNull())
    return dated.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.min_by("mentions", "date").cast("long").alias("first_day_mentions"),
        F.sum("mentions").cast("long").alias("total_mentions"),
    )


def mention_surges(mart: DataFrame, days: int = 14) -> DataFrame:
    """Each ticker's mentions per day beside what the ``days`` calendar days before let expect.

    The expectation is the ticker's share of all mentions in those days, times all
    mentions of the day, so a day on which less was collected does not look
    quiet.  It is null if nothing was mentioned before.  A surge well above 1 is
    news.  Mart rows without a day are left out.
    """
    dated = mart.where(F.col("date").isNotNull()).select("ticker", "date", "mentions")
    frame = lambda window: window.orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    # One row per day: few, so one task orders them all.
    totals = dated.groupBy("date").agg(F.sum("mentions").alias("all"))
    totals = totals.withColumn("all_before", F.sum("all").over(frame(Window.partitionBy())))
    before = F.coalesce(F.sum("mentions").over(frame(Window.partitionBy("ticker"))), F.lit(0))
    expected = F.try_divide(F.col("before") * F.col("all"), F.col("all_before"))
    rated = dated.withColumn("before", before).join(totals, "date").withColumn("expected", expected)
    return rated.select("ticker", "date", "mentions", "expected", ((F.col("mentions") + 1) / (F.col("expected") + 1)).alias("surge"))


def symbol_comentions(posts: DataFrame, symbols: DataFrame, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Pairs of listed symbols that staged posts name together, with how much oftener than by chance.

    The days bound the posts' creation day, both inclusive; without them posts
    without a day count too.  Naming a symbol again adds nothing.  lift is 1 if
    two symbols meet as often as chance would have it.
    """
    if first_day is not None:
        posts = posts.where(F.col("created_date") >= F.lit(first_day))
    if last_day is not None:
        posts = posts.where(F.col("created_date") <= F.lit(last_day))
    tickers = posts.select(F.struct("reddit_id").alias("post"), F.explode(F.array_distinct(extract_tickers(post_text("title", "selftext")))).alias("ticker"))
    named = tickers.join(symbols, F.col("ticker") == F.col("symbol"), "left_semi")
    # A post names few listed symbols, so its pairs are made in place.
    together = named.groupBy("post").agg(F.array_sort(F.collect_set("ticker")).alias("named"))
    other = F.explode(F.expr("slice(named, at + 2, size(named))")).alias("symbol_b")
    pairs = together.select("named", F.posexplode("named").alias("at", "symbol_a")).select("symbol_a", other)
    each = named.groupBy("ticker").agg(F.count(F.lit(1)).alias("posts"))
    a, b = (each.select(F.col("ticker").alias(f"symbol_{side}"), F.col("posts").alias(f"posts_{side}")) for side in "ab")
    found = pairs.groupBy("symbol_a", "symbol_b").agg(F.count(F.lit(1)).alias("posts")).join(a, "symbol_a").join(b, "symbol_b")
    found = found.crossJoin(F.broadcast(posts.agg(F.count(F.lit(1)).alias("all"))))  # one row
    lift = F.col("posts").cast("double") * F.col("all") / (F.col("posts_a").cast("double") * F.col("posts_b"))
    return found.select("symbol_a", "symbol_b", "posts", "posts_a", "posts_b", lift.alias("lift"))

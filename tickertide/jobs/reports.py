"""Dashboard jobs over the mart and the staged posts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertide.jobs.common import table
from tickertide.operators import models as m
from tickertide.operators import reports as r


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.stock_mentions(table(spark, tables_dir, "raw_posts"))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total ticker mentions per creation day, for the volume chart."""
    return r.daily_volume(_mart(spark, tables_dir))


def top_tickers(spark: SparkSession, tables_dir: str, k: int = r.DEFAULT_TOP_K) -> DataFrame:
    """The k most mentioned tickers over all days."""
    return r.top_tickers(_mart(spark, tables_dir), k)


def top_posts(spark: SparkSession, tables_dir: str, k: int = r.DEFAULT_TOP_K) -> DataFrame:
    """The k most engaging deduplicated posts, for a digest."""
    return r.top_posts(m.stg_posts(table(spark, tables_dir, "raw_posts")), k)


def sentiment_vs_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mention-weighted sentiment beside the reference coin's close."""
    return r.sentiment_vs_price(_mart(spark, tables_dir), table(spark, tables_dir, "prices"))


def created_days_per_ingest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per (load day, creation day): the mart days each load day touches."""
    return r.created_days_per_ingest_day(table(spark, tables_dir, "raw_posts"))


def ticker_trend_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and day: mentions with trailing seven-day mentions and weighted sentiment."""
    return r.ticker_trend(_mart(spark, tables_dir), 7)


def community_ticker_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and mean sentiment per community, ticker and creation day."""
    posts = m.stg_posts(table(spark, tables_dir, "raw_posts"))
    return r.community_mentions(m.stg_tickers(posts, keep=["subreddit"]))


def ticker_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First creation day of each ticker, with its mentions that day and in total."""
    return r.ticker_first_seen(_mart(spark, tables_dir))


def mention_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's mentions of a ticker against what the two weeks before let expect."""
    return r.mention_surges(_mart(spark, tables_dir))


def symbol_comentions(spark: SparkSession, tables_dir: str, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Listed symbols that posts name together, over any range of days."""
    posts = m.stg_posts(table(spark, tables_dir, "raw_posts"))
    return r.symbol_comentions(posts, table(spark, tables_dir, "symbols"), first_day, last_day)

"""Jobs over raw posts: the three models, their parts and the mart's grain check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide import schemas
from tickertide.jobs.common import table, work_dir
from tickertide.operators import history
from tickertide.operators import models as m
from tickertide.operators.quality import mart_grain_violations
from tickertide.plans.models import ModelStore
from tickertide.plans.models import build_models as build
from tickertide.sources.raw_table import materialize, read_model


def stock_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ticker mentions, mean keyword sentiment and engagement: the mart."""
    return m.stock_mentions(table(spark, tables_dir, "raw_posts"))


def mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of the mart with the load day on which it became known, for backtests."""
    return history.mart_history(table(spark, tables_dir, "raw_posts"))


def stg_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned raw posts, one row per post id, with creation time and day."""
    return m.stg_posts(table(spark, tables_dir, "raw_posts"))


def stg_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ticker occurrence in each staged post, with its sentiment."""
    return m.stg_tickers(m.stg_posts(table(spark, tables_dir, "raw_posts")))


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the id renamed and missing text filled, numbers untouched."""
    return m.clean_posts(table(spark, tables_dir, "raw_posts"))


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest sighting of each post id over all loaded history, as stored."""
    return m.dedup_latest(table(spark, tables_dir, "raw_posts").drop("ingest_date"), "id")


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation instant and UTC day of each raw row."""
    raw = table(spark, tables_dir, "raw_posts").select("id", "created_utc")
    return m.with_event_time(raw, keep_source=True)


def explode_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ticker-like token occurrence of each raw row, with its position."""
    return m.explode_tickers(table(spark, tables_dir, "raw_posts"))


def extract_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker-like tokens of each raw row, in text order."""
    return m.tickers_per_row(table(spark, tables_dir, "raw_posts"))


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword sentiment label and score of each raw row."""
    return m.sentiment_per_row(table(spark, tables_dir, "raw_posts"))


def ticker_posts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and occurrences per ticker and creation day."""
    return m.ticker_posts_daily(stg_tickers(spark, tables_dir))


def approx_ticker_posts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct posts (HyperLogLog++) and exact occurrences per ticker and day."""
    return m.approx_ticker_posts_daily(stg_tickers(spark, tables_dir))


def check_mart_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grain violations of the stored mart: repeated (ticker, date) keys and null tickers."""
    mart_root = work_dir(spark, "mart") + "/mart"
    materialize(stock_mentions(spark, tables_dir), mart_root, "date", ["ticker"])
    return mart_grain_violations(read_model(spark, mart_root, schemas.MART))


def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise and test the three models in order; one row per test."""
    root = work_dir(spark, "models")
    store = ModelStore(f"{root}/stg_posts", f"{root}/stg_tickers", f"{root}/mart")
    return build(spark, table(spark, tables_dir, "raw_posts"), store)

"""Jobs that watch posts, loads and sentiment over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.jobs.common import table
from tickertide.jobs.reports import sentiment_vs_price
from tickertide.operators import monitor as op
from tickertide.operators.entities import company_mentions as daily_companies
from tickertide.operators.entities import recognise_names
from tickertide.operators.models import stg_posts


def post_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each post stays listed and how fast its engagement grows."""
    return op.post_growth(table(spark, tables_dir, "listings"))


def raw_load_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load days whose volume or missing values depart from the two weeks before."""
    return op.raw_load_anomalies(table(spark, tables_dir, "raw_posts"))


def engagement_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each load day's votes and comments are distributed unlike the two weeks before."""
    return op.engagement_drift(table(spark, tables_dir, "raw_posts"))


def sentiment_leads_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether daily sentiment runs ahead of the reference coin's price, by lag."""
    return op.sentiment_leads_price(sentiment_vs_price(spark, tables_dir), table(spark, tables_dir, "prices"))


def model_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post sentiment from the weights of a trained text model instead of keywords."""
    return op.model_sentiment(stg_posts(table(spark, tables_dir, "raw_posts")), table(spark, tables_dir, "sentiment_model"))


def ticker_entity_recognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of listed symbols and companies in the staged posts, told from ordinary words by a trained model."""
    posts = stg_posts(table(spark, tables_dir, "raw_posts"))
    return recognise_names(posts, table(spark, tables_dir, "symbols"), table(spark, tables_dir, "entity_model"))


def company_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mentions and model sentiment of listed companies, all share classes together."""
    posts = stg_posts(table(spark, tables_dir, "raw_posts"))
    return daily_companies(posts, ticker_entity_recognition(spark, tables_dir), model_sentiment(spark, tables_dir))

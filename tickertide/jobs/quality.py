"""Data-quality jobs: single checks and the ingest suite report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.jobs.common import table
from tickertide.operators import ingest as op
from tickertide.operators import quality as q
from tickertide.plans.ingest import batch_records


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose post id is missing; empty means pass."""
    return q.check_not_null(table(spark, tables_dir, "raw_posts"), "id")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids on more than one raw row, with their row counts; empty means pass."""
    return q.check_unique(table(spark, tables_dir, "raw_posts"), "id")


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured rows whose engagement is below 0; empty means pass."""
    rows = op.with_engagement(table(spark, tables_dir, "listings"))
    return q.check_range(rows, "engagement", low=0).select("run_id", "fetch_seq", "id", "engagement")


def check_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether id, subreddit and title of the listings are strings."""
    listing = table(spark, tables_dir, "listings")
    return q.check_type(listing, {"id": "STRING", "subreddit": "STRING", "title": "STRING"})


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing communities outside the configured list (exact case), with row counts."""
    communities = table(spark, tables_dir, "communities")
    return q.check_accepted_values(table(spark, tables_dir, "listings"), "subreddit", communities)


def check_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored manifest lines that are not exactly a post id."""
    return q.check_pattern(table(spark, tables_dir, "manifests"), "line", q.POST_ID_SHAPE)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest check suite over the extracted batch, one row per check."""
    records = batch_records(table(spark, tables_dir, "listings"), table(spark, tables_dir, "communities"))
    return q.quality_report(records, q.INGEST_CHECKS)

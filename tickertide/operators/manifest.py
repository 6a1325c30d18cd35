"""Manifest operators: the per-hour sets of post ids already landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.text import strip_whitespace
from tickertide.operators.common import numbered


def manifest_ids(lines: DataFrame) -> DataFrame:
    """Distinct ids per (ingest_date, hour) from stored manifest lines.

    Lines are stripped of surrounding white space (spaces, tabs, carriage
    returns and other Unicode white space) and blank lines are skipped.
    """
    ids = lines.select("ingest_date", "hour", strip_whitespace("line").alias("id"))
    return ids.where(F.col("id").isNotNull() & (F.col("id") != "")).distinct()


def merge_manifest(existing_ids: DataFrame, landed: DataFrame) -> DataFrame:
    """Set union of each hour's manifest ids and the ids newly landed in that hour."""
    new = landed.select("ingest_date", "hour", "id").where(F.col("id").isNotNull())
    return existing_ids.select("ingest_date", "hour", "id").unionByName(new).distinct()


def sort_manifest(ids: DataFrame) -> DataFrame:
    """1-based position of each id within its hour, ascending by code point.

    Spark compares strings by UTF-8 bytes, which orders exactly like Unicode
    code points.  A long hour is spread over several tasks.
    """
    placed = numbered(ids.select("ingest_date", "hour", "id"), ["ingest_date", "hour"], ["id"], "position")
    return placed.withColumn("position", F.col("position").cast("int"))


def touched_hours(landed: DataFrame) -> DataFrame:
    """Distinct (ingest_date, hour) in which records were landed."""
    return landed.select("ingest_date", "hour").distinct()


def reconcile_manifest(landed_ids: DataFrame, ids: DataFrame) -> DataFrame:
    """Ids landed without a manifest entry ('unlisted') and entries never landed ('unlanded')."""
    keys = ["ingest_date", "hour", "id"]
    a = landed_ids.select(*keys).distinct().withColumn("_landed", F.lit(True))
    b = ids.select(*keys).distinct().withColumn("_listed", F.lit(True))
    both = a.join(b, keys, "full_outer")
    return both.where(F.col("_landed").isNull() | F.col("_listed").isNull()).select(
        *keys, F.when(F.col("_listed").isNull(), F.lit("unlisted")).otherwise(F.lit("unlanded")).alias("status")
    )

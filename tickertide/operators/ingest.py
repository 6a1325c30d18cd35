"""Ingest operators: from captured listings to landing records.

The order mirrors the collector: community selection, the per-list limit
(which runs before the filters, so pinned and low-engagement posts still use
a position), the engagement and pinned-post filters, first capture per run,
then records with their landing partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.functions.records import DEFAULT_HOST, absolute_url, engagement
from tickertide.functions.time import epoch_seconds, ingest_date, ingest_hour
from tickertide.schemas import LISTING_COLUMNS, RAW_COLUMNS

DEFAULT_LIMIT = 50
DEFAULT_MIN_ENGAGEMENT = 0


def community_names(spark: SparkSession, communities: DataFrame | Iterable[str], column: str = "name") -> DataFrame:
    """The distinct configured community names, as a table of any length."""
    if not isinstance(communities, DataFrame):
        communities = spark.createDataFrame([(n,) for n in communities], f"{column} string")
    return communities.select(F.col(column).alias("name")).where("name is not null").distinct()


def select_communities(df: DataFrame, communities: DataFrame | Iterable[str]) -> DataFrame:
    """Keep rows whose subreddit equals a configured name, both sides lower-cased; no trimming.

    A left-semi join, so listing rows are never multiplied; adaptive execution
    broadcasts the names when they are few.
    """
    lowered = community_names(df.sparkSession, communities).select(F.lower("name").alias("_name")).distinct()
    return df.join(lowered, F.lower(df["subreddit"]) == lowered["_name"], "left_semi")


def limit_per_community(df: DataFrame, n: int = DEFAULT_LIMIT) -> DataFrame:
    """First ``n`` positions of each run's list for each community, in the API's order."""
    return df.where(F.col("listing_rank") <= n)


def with_engagement(df: DataFrame) -> DataFrame:
    """Add ``engagement`` = score + num_comments, nulls as 0."""
    return df.withColumn("engagement", engagement("score", "num_comments"))


def filter_min_engagement(df: DataFrame, minimum: int = DEFAULT_MIN_ENGAGEMENT) -> DataFrame:
    """Drop rows whose engagement is below ``minimum``; equal is kept."""
    if "engagement" not in df.columns:
        df = with_engagement(df)
    return df.where(F.col("engagement") >= minimum)


def drop_stickied(df: DataFrame) -> DataFrame:
    """Drop pinned posts; a missing flag counts as not pinned."""
    return df.where(~F.coalesce(F.col("stickied"), F.lit(False)))


def first_per_key(df: DataFrame, keys: list[str], order: str = "fetch_seq") -> DataFrame:
    """Per ``keys``, keep the row with the least ``order`` value.

    ``min`` over a struct led by ``order`` picks that row as an aggregate, so
    each partition reduces its rows before the shuffle on ``keys``.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(*[F.col(c) for c in [order] + rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def dedup_first(df: DataFrame) -> DataFrame:
    """Keep the first capture (least fetch_seq) of each post within each collector run."""
    return first_per_key(df, ["run_id", "id"], "fetch_seq")


def to_record(df: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Landing records from captured rows, carrying run_id, fetched_at and fetch_seq.

    ups is the net score and num_comments the count, both null as 0; the body
    defaults to ''; the URL is absolute; a missing creation time is the fetch
    time.  The title is kept as it is.
    """
    return df.select(
        "id",
        "subreddit",
        "title",
        F.coalesce(F.col("selftext"), F.lit("")).alias("selftext"),
        F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("ups"),
        F.coalesce(F.col("num_comments"), F.lit(0)).cast("long").alias("num_comments"),
        engagement("score", "num_comments").alias("engagement"),
        absolute_url("permalink", host).alias("permalink"),
        F.coalesce(F.col("created_utc"), epoch_seconds("fetched_at")).alias("created_utc"),
        "run_id",
        "fetched_at",
        "fetch_seq",
    )


def with_ingest_partition(df: DataFrame, ts_col: str = "fetched_at") -> DataFrame:
    """Add the UTC landing day ``ingest_date`` and two-digit ``hour`` of ``ts_col``."""
    return df.withColumn("ingest_date", ingest_date(ts_col)).withColumn("hour", ingest_hour(ts_col))


def drop_seen(df: DataFrame, manifest_ids: DataFrame) -> DataFrame:
    """Drop rows whose id is already in the manifest of their own (ingest_date, hour).

    An equi anti-join: matching is exact, and the same id in another hour is
    kept.  Adaptive execution picks broadcast or sort-merge from runtime sizes.
    """
    seen = manifest_ids.select("ingest_date", "hour", "id")
    return df.join(seen, ["ingest_date", "hour", "id"], "left_anti").select(*df.columns)


def conform_raw(records: DataFrame) -> DataFrame:
    """The raw table's eight columns plus the load day; ``permalink`` is dropped."""
    return records.select(*RAW_COLUMNS, "ingest_date")


def union_listings(*dfs: DataFrame) -> DataFrame:
    """Concatenate captured listings, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def extract_batch(
    listing: DataFrame,
    communities: DataFrame | Iterable[str],
    limit: int = DEFAULT_LIMIT,
    min_engagement: int = DEFAULT_MIN_ENGAGEMENT,
) -> DataFrame:
    """Selection of the hourly ingest: communities, list limit, filters, first capture per run."""
    selected = limit_per_community(select_communities(listing.select(*LISTING_COLUMNS), communities), limit)
    kept = drop_stickied(filter_min_engagement(selected, min_engagement)).drop("engagement")
    return dedup_first(kept)


def missing_communities_per_run(listing: DataFrame, communities: DataFrame | Iterable[str]) -> DataFrame:
    """Configured communities with no row in a collector run, one row per (run_id, name).

    Each run is expanded to all configured names, then present (run,
    community) pairs are removed with an anti-join.
    """
    names = community_names(listing.sparkSession, communities).agg(F.collect_set("name")).scalar()
    expected = listing.select("run_id").distinct().select("run_id", F.explode(names).alias("name")).withColumn("_name", F.lower("name"))
    present = listing.select("run_id", F.lower("subreddit").alias("_name")).distinct()
    return expected.join(present, ["run_id", "_name"], "left_anti").select("run_id", "name")


def run_health(
    listing: DataFrame,
    communities: DataFrame | Iterable[str],
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Per collector run: what was captured and how much of it the ingest would drop.

    rows and posts (distinct ids) captured; configured communities present
    and missing (names compared ignoring case); the shares of pinned rows and
    of rows with negative engagement; rows at positions past ``limit``.  One
    aggregation per run, plus the missing-community anti-join.
    """
    names = community_names(listing.sparkSession, communities)
    lowered = names.select(F.lower("name").alias("_name")).distinct()
    present = listing.select("run_id", F.lower("subreddit").alias("_name")).distinct().join(lowered, "_name", "left_semi")
    present = present.groupBy("run_id").agg(F.count(F.lit(1)).alias("communities_present"))
    eng = engagement("score", "num_comments")
    per_run = listing.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("posts"),
        (F.count_if(F.coalesce(F.col("stickied"), F.lit(False))) / F.count(F.lit(1))).alias("pinned_share"),
        (F.count_if(eng < 0) / F.count(F.lit(1))).alias("negative_share"),
        F.count_if(F.col("listing_rank") > limit).alias("past_limit"),
    )
    missing = missing_communities_per_run(listing, names).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("communities_missing")
    )
    return per_run.join(present, "run_id", "left").join(missing, "run_id", "left").select(
        "run_id",
        "rows",
        "posts",
        F.coalesce(F.col("communities_present"), F.lit(0)).cast("long").alias("communities_present"),
        F.coalesce(F.col("communities_missing"), F.lit(0)).cast("long").alias("communities_missing"),
        "pinned_share",
        "negative_share",
        "past_limit",
    )

"""Maintain the daily ticker mart while raw rows arrive as a stream.

Posts are deduplicated over all history seen so far, so a later row of an
id replaces its earlier contribution, possibly on another day.  The latest
sighting is a maximum, so the winner over all history is the maximum of the
previous winner and the new rows: the stream keeps winners, not the history.
Three stores are kept:

- winners: the winning rows of each batch, bucketed by a hash of the id.  A post's
  winner is the greatest of its rows; superseded rows go when the store is compacted;
- occurrences: the ticker occurrences of the winners, partitioned by creation day;
- the mart, partitioned by day.

A micro-batch appends the winners of its own posts and rewrites only the days
that those posts leave or enter.  It reads the stored winners of the buckets it
touches; a large batch touches all of them.  The stores are written occurrences first, mart second and
winners last, so a batch replayed after a crash starts again from the same
winners and rewrites the same days.  There is no cutoff for late creation
days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide import schemas
from tickertide.operators.models import clean_posts, daily_mentions, dedup_latest, stg_tickers, with_event_time
from tickertide.plans.models import clear_day, clear_mart_day
from tickertide.session import shared_dir
from tickertide.sources.raw_table import overwrite_partition, read_model
from tickertide.streaming.common import file_stream, run_batches

DEFAULT_BUCKETS = 64
DEFAULT_COMPACT_EVERY = 24  # micro-batches

_WINNER = T.StructType(
    [
        T.StructField("reddit_id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("ups", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("engagement", T.LongType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class MartStore:
    """Locations of the stream's winners, occurrences and mart, and the two day-partitioned tables."""

    winners: str
    occurrences: str
    occurrences_table: str
    mart: str
    mart_table: str


def ensure_store(spark: SparkSession, store: MartStore) -> None:
    """Register the occurrence and mart tables (used to clear days that end up empty)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store.occurrences_table} (reddit_id STRING, ticker STRING, engagement BIGINT, "
        f"sentiment_label STRING, sentiment_score DOUBLE, created_date DATE) USING parquet "
        f"PARTITIONED BY (created_date) LOCATION '{store.occurrences}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store.mart_table} (ticker STRING, mentions BIGINT, avg_sentiment DOUBLE, "
        f"total_engagement BIGINT, date DATE) USING parquet PARTITIONED BY (date) LOCATION '{store.mart}'"
    )


def _bucket(col: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def apply_batch(spark: SparkSession, raw_rows: DataFrame, store: MartStore, buckets: int = DEFAULT_BUCKETS) -> None:
    """Fold one batch of raw rows into the winners, occurrences and mart."""
    shared_dir(spark)
    rows = clean_posts(raw_rows).withColumn("bucket", _bucket("reddit_id", buckets)).checkpoint(eager=True)
    # At most ``buckets`` values reach the driver; they prune the winner folders read below.
    touched_buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
    if not touched_buckets:
        return
    ids = rows.select(F.col("reddit_id").alias("_id")).distinct()
    winners = _read(spark, store.winners, _WINNER).where(F.col("bucket").isin(touched_buckets))
    old = dedup_latest(winners.join(ids, winners["reddit_id"].eqNullSafe(ids["_id"]), "left_semi"), "reddit_id")
    new = dedup_latest(old.unionByName(rows), "reddit_id").checkpoint(eager=True)

    old_days = with_event_time(old).select(F.col("created_date").alias("day"))
    new_posts = with_event_time(new)
    days = old_days.unionByName(new_posts.select(F.col("created_date").alias("day"))).distinct().checkpoint(eager=True)
    # Creation days touched by one batch: bounded by the calendar, used to prune day folders.
    day_list = [r[0] for r in days.collect()]

    # Occurrences of the affected days: drop the touched posts' rows, add their new ones.
    occ_schema = schemas.STG_TICKERS
    current = _read(spark, store.occurrences, occ_schema).where(
        F.col("created_date").isin([d for d in day_list if d is not None])
        | (F.col("created_date").isNull() if None in day_list else F.lit(False))
    )
    kept = current.join(ids, current["reddit_id"].eqNullSafe(ids["_id"]), "left_anti")
    fresh = stg_tickers(new_posts.select(*schemas.STG_POSTS.fieldNames())).select(*occ_schema.fieldNames())
    occurrences = kept.select(*occ_schema.fieldNames()).unionByName(fresh).checkpoint(eager=True)
    overwrite_partition(occurrences, store.occurrences, "created_date")
    present = {r[0] for r in occurrences.select("created_date").distinct().collect()}  # a subset of day_list
    occ_columns = "CAST(NULL AS STRING), CAST(NULL AS STRING), CAST(NULL AS BIGINT), CAST(NULL AS STRING), CAST(NULL AS DOUBLE)"
    for day in day_list:
        if day not in present:
            clear_day(spark, store.occurrences_table, "created_date", day, occ_columns)
            clear_mart_day(spark, store.mart_table, day)

    overwrite_partition(daily_mentions(occurrences), store.mart, "date")

    # Winners last.  A replay may append them twice, which changes no maximum.
    new.select(*_WINNER.fieldNames()).hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(store.winners)


def compact_winners(spark: SparkSession, store: MartStore) -> None:
    """Reduce the stored winners to one row per post."""
    shared_dir(spark)
    overwrite_partition(dedup_latest(_read(spark, store.winners, _WINNER), "reddit_id").checkpoint(eager=True), store.winners, "bucket")


def run_mart_stream(
    spark: SparkSession,
    src: str,
    store: MartStore,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
    extra_schema: list | None = None,
    buckets: int = DEFAULT_BUCKETS,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> DataFrame:
    """Keep the mart at ``store.mart`` equal to the mart of all raw rows seen; returns it.

    The stored winners are compacted after every ``compact_every`` micro-batches.
    """
    ensure_store(spark, store)
    schema = T.StructType(list(schemas.RAW.fields) + list(extra_schema or []))
    cols = schemas.RAW.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch.select(*cols), store, buckets)
        if (batch_id + 1) % compact_every == 0:
            compact_winners(spark, store)

    stream = file_stream(spark, src, schema, fmt, max_files_per_trigger)
    run_batches(stream, handle, checkpoint)
    return read_model(spark, store.mart, schemas.MART)

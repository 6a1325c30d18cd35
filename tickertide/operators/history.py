"""The mart as it was known on each load day, built from what each load changed.

A post counts with its latest sighting so far.  When a load brings a later one,
the post's old occurrences are taken back and its new ones added on that day, so
the work grows with the changes and not with days times posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.operators.models import LATEST_ORDER, clean_posts, stg_tickers, with_event_time


def post_versions(raw: DataFrame) -> DataFrame:
    """One row per state of a cleaned post, valid from load day known_from until before known_to (null: still).

    A repeated or earlier sighting makes no new state.  Null ids form one post.
    """
    posts = clean_posts(raw, keep=["ingest_date"]).withColumnRenamed("ingest_date", "known_from")
    days = posts.groupBy("reddit_id", "known_from").agg(F.max(F.struct(*LATEST_ORDER)).alias("post"))
    # A post has one row per load day here, so a group stays small however often the post was seen.
    by_day = Window.partitionBy("reddit_id").orderBy("known_from")
    before = F.max("post").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    changed = days.withColumn("before", before).where("before is null or post > before")
    return changed.select("reddit_id", "post.*", "known_from", F.lead("known_from").over(by_day).alias("known_to"))


def mart_changes(versions: DataFrame) -> DataFrame:
    """What each load day adds to or takes from every (ticker, date): occurrences, scores and engagement."""
    found = stg_tickers(with_event_time(versions), keep=["known_from", "known_to"])
    sums = found.groupBy("ticker", F.col("created_date").alias("date"), "known_from", "known_to").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.sum(F.col("sentiment_score").cast("long")).alias("score"),
        F.count("engagement").alias("engaged"),
        F.coalesce(F.sum("engagement"), F.lit(0)).alias("engagement"),
    )
    parts = ["mentions", "score", "engaged", "engagement"]
    came = F.struct(F.col("known_from").alias("day"), *parts)
    went = F.struct(F.col("known_to").alias("day"), *[(-F.col(c)).alias(c) for c in parts])
    both = sums.select("ticker", "date", F.inline(F.array(came, went))).where("day is not null")
    return both.groupBy("ticker", "date", "day").agg(*[F.sum(c).alias(c) for c in parts])


def mart_history(raw: DataFrame) -> DataFrame:
    """Every state of each mart row with known_from, the load day on which it became known.

    A row that vanishes gives a state of 0 mentions without sentiment and engagement.
    The mart as known on a day is the latest state per (ticker, date) up to it,
    without those of 0 mentions.
    """
    by_day = Window.partitionBy("ticker", "date").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    sums = mart_changes(post_versions(raw)).select("ticker", "date", "day", *[total(c).alias(c) for c in ("mentions", "score", "engaged", "engagement")])
    state = F.struct(
        "mentions",
        F.try_divide(F.col("score").cast("double"), "mentions").alias("avg_sentiment"),
        F.when(F.col("engaged") > 0, F.col("engagement")).alias("total_engagement"),
    )
    states = sums.withColumn("state", state).withColumn("before", F.lag("state").over(by_day))
    # Before its first state a mart row has no mentions.
    new = F.when(F.col("before").isNull(), F.col("mentions") > 0).otherwise(~F.col("state").eqNullSafe(F.col("before")))
    return states.where(new).select("ticker", "date", F.col("day").alias("known_from"), "state.*")

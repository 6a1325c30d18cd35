"""The three models: staged posts, ticker occurrences and the daily mart.

raw_posts -> stg_posts (one row per post id) -> stg_tickers (one row per
ticker occurrence) -> mart (one row per ticker and creation day).

The plan has two shuffles: one on the post id to keep each post's latest
sighting, one on (ticker, date) for the mart.  Both aggregate partially before
the shuffle, so a hot post id or a very common token is reduced on the map
side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.text import extract_tickers, post_text, sentiment_label, sentiment_score
from tickertide.functions.time import created_date, created_ts
from tickertide.operators.common import spread

# Order that picks the latest sighting of a post, every column descending with
# nulls last.  Creation time alone ties for every sighting of one post, so
# the remaining columns make the choice total.
LATEST_ORDER = ["created_utc", "engagement", "ups", "num_comments", "title", "selftext", "subreddit"]


def clean_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename ``id`` to ``reddit_id`` and turn a missing title or body into ''.

    Numbers and creation time are kept as they are, nulls included.  ``keep``
    names further columns to carry along.
    """
    return raw.select(
        F.col("id").cast("string").alias("reddit_id"),
        F.col("subreddit"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("selftext"), F.lit("")).alias("selftext"),
        F.col("ups").cast("long").alias("ups"),
        F.col("num_comments").cast("long").alias("num_comments"),
        F.col("engagement").cast("long").alias("engagement"),
        F.col("created_utc").cast("double").alias("created_utc"),
        *keep,
    )


def dedup_latest(df: DataFrame, key: str, order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """Keep, per ``key`` value, the row greatest by ``order`` (each descending, nulls last).

    Null keys form one group.  The remaining columns break any tie, so rows
    tied on the whole order are equal and the result is fixed.

    The row is chosen with ``max`` over a struct that leads with the order
    columns: struct comparison puts nulls first, so the maximum is exactly the
    "descending, nulls last" winner.  Being an aggregate, it is computed
    partially on each partition before the shuffle on ``key``.
    """
    order = list(order)
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    best = df.groupBy(key).agg(F.max(packed).alias("_row"))
    return best.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def with_event_time(df: DataFrame, source: str = "created_utc", keep_source: bool = False) -> DataFrame:
    """Replace float epoch ``created_utc`` with ``created_ts`` and its UTC day ``created_date``.

    The time is rounded half away from zero to whole seconds first.
    """
    cols = [c for c in df.columns if keep_source or c != source]
    return df.select(*cols, created_ts(source).alias("created_ts"), created_date(source).alias("created_date"))


def stg_posts(raw: DataFrame) -> DataFrame:
    """Cleaned posts, one row per post id (one for null ids), with creation time and day."""
    latest = dedup_latest(clean_posts(raw), "reddit_id")
    return with_event_time(latest).select(
        "reddit_id",
        "subreddit",
        "title",
        "selftext",
        "ups",
        "num_comments",
        "engagement",
        "created_ts",
        "created_date",
    )


def stg_tickers(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per ticker occurrence in each staged post, with the post's sentiment.

    Labelling and tokenising happen once per post, before the explode, so the
    text is scanned once and dropped before rows multiply.  A post without a
    token disappears; repeated tokens are kept.  ``keep`` names further columns of
    the post to carry along.
    """
    text = post_text("title", "selftext")
    per_post = posts.select(
        "reddit_id",
        "created_date",
        "engagement",
        sentiment_label(text).alias("sentiment_label"),
        extract_tickers(text).alias("_tickers"),
        *keep,
    )
    # explode_outer plus a null filter: a plain explode makes the optimizer add a
    # "tokens not empty" filter below the projection, which runs the token
    # regex a second time per post.  Tokens are never null, so only posts
    # without a token are removed.
    exploded = per_post.select(
        "reddit_id",
        "created_date",
        F.explode_outer("_tickers").alias("ticker"),
        "engagement",
        "sentiment_label",
        *keep,
    )
    return exploded.where(F.col("ticker").isNotNull()).select(
        "reddit_id",
        "created_date",
        "ticker",
        "engagement",
        "sentiment_label",
        sentiment_score("sentiment_label").alias("sentiment_score"),
        *keep,
    )


def daily_mentions(tickers: DataFrame) -> DataFrame:
    """Aggregate occurrences per (ticker, creation day): the mart.

    mentions counts occurrences, avg_sentiment is the mean post score over
    occurrences and total_engagement adds a post once per occurrence (null
    when every input is null).
    """
    return tickers.groupBy("ticker", F.col("created_date").alias("date")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.sum("engagement").alias("total_engagement"),
    )


def stock_mentions(raw: DataFrame) -> DataFrame:
    """The mart from raw posts: staged posts, ticker occurrences, daily aggregate."""
    return daily_mentions(stg_tickers(stg_posts(raw)))


def explode_tickers(raw: DataFrame) -> DataFrame:
    """One row per token occurrence in each raw row, with its 1-based position in the text."""
    per_row = spread(raw).select("id", "ingest_date", extract_tickers(post_text("title", "selftext")).alias("_tickers"))
    exploded = per_row.select("id", "ingest_date", F.posexplode_outer("_tickers").alias("_pos", "ticker"))
    return exploded.where(F.col("ticker").isNotNull()).select(
        "id", "ingest_date", (F.col("_pos") + 1).cast("int").alias("pos"), "ticker"
    )


def tickers_per_row(raw: DataFrame) -> DataFrame:
    """The token list of each raw row in text order, empty when there is none."""
    return spread(raw).select("id", "ingest_date", extract_tickers(post_text("title", "selftext")).alias("tickers"))


def sentiment_per_row(raw: DataFrame) -> DataFrame:
    """Keyword sentiment label and score of each raw row."""
    label = sentiment_label(post_text("title", "selftext"))
    return spread(raw).select("id", "ingest_date", label.alias("sentiment_label")).withColumn(
        "sentiment_score", sentiment_score("sentiment_label")
    )


def ticker_posts_daily(tickers: DataFrame) -> DataFrame:
    """Distinct posts and occurrences per (ticker, day), from ticker occurrences.

    Distinct posts are counted by first reducing occurrences to one row per
    (ticker, date, post) with its occurrence count, a shuffle that partial
    aggregation keeps small, then counting those rows per (ticker, date).
    """
    per_post = tickers.groupBy("ticker", F.col("created_date").alias("date"), "reddit_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_post.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("_n").cast("long").alias("mentions"),
    )


# Stands for the post without an id, which counts as one post; ids are printable.
_NO_ID = "\x00"


def approx_ticker_posts_daily(tickers: DataFrame, log_size: int = 13) -> DataFrame:
    """Approximate distinct posts per (ticker, day) with HyperLogLog sketches, exact mentions.

    One aggregation without a shuffle per post.  A sketch of few posts is a
    short list, so the many small keys stay small; it has at most
    2 ** ``log_size`` cells.
    """
    post = F.coalesce("reddit_id", F.lit(_NO_ID))
    return tickers.groupBy("ticker", F.col("created_date").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(post, log_size)).alias("posts"),
        F.count(F.lit(1)).alias("mentions"),
    )

"""Declared schemas of every dataset the pipeline reads or writes.

Every reader takes one of these explicitly: nothing is inferred, so a
changed upstream shape fails loudly instead of silently shifting types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Captured API listings: the post fields plus the capture columns that make
# the collector run, clock and list order explicit.
LISTING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("stickied", T.BooleanType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("listing_rank", T.IntegerType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTING.fields]

# One landed JSON record (one line of a landing file).
LANDING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("ups", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("engagement", T.LongType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING.fields]
LANDING_TEXT_FIELDS = ["id", "subreddit", "title", "selftext", "permalink"]
LANDING_COUNT_FIELDS = ["ups", "num_comments", "engagement"]
LANDING_NUMBER_FIELDS = ["created_utc"]

# Landing folders: ingest_date=YYYY-MM-DD/hour=HH.  The hour is a string so
# that "05" keeps its leading zero.
PARTITION_FIELDS = [
    T.StructField("ingest_date", T.DateType()),
    T.StructField("hour", T.StringType()),
]

# The raw table: eight nullable columns, partitioned by the load day.
RAW_COLUMNS = [
    "id",
    "subreddit",
    "title",
    "selftext",
    "ups",
    "num_comments",
    "engagement",
    "created_utc",
]
RAW = T.StructType(
    [f for f in LANDING.fields if f.name in RAW_COLUMNS]
    + [T.StructField("ingest_date", T.DateType())]
)
RAW_PARTITION = "ingest_date"

MANIFEST_LINES = T.StructType(
    [T.StructField("ingest_date", T.DateType()), T.StructField("hour", T.StringType()), T.StructField("line", T.StringType())]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("ingest_date", T.DateType()),
        T.StructField("hour", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# One loaded landing file with its valid and its invalid lines.
LOAD_LEDGER = T.StructType(
    LANDING_LINES.fields[:3] + [T.StructField("loaded", T.LongType()), T.StructField("quarantined", T.LongType())]
)

STG_POSTS = T.StructType(
    [
        T.StructField("reddit_id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("ups", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("engagement", T.LongType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("created_date", T.DateType()),
    ]
)

STG_TICKERS = T.StructType(
    [
        T.StructField("reddit_id", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("engagement", T.LongType()),
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
    ]
)

MART = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("avg_sentiment", T.DoubleType()),
        T.StructField("total_engagement", T.LongType()),
    ]
)

PRICES = T.StructType([T.StructField("date", T.DateType()), T.StructField("close", T.DoubleType())])
COMMUNITIES = T.StructType([T.StructField("name", T.StringType())])
SENTIMENT_MODEL = T.StructType(
    [T.StructField("term", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("negative", "neutral", "positive")]
)
SYMBOLS = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("company", T.StringType())])
ENTITY_MODEL = T.StructType([T.StructField("feature", T.StringType()), T.StructField("weight", T.LongType())])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)

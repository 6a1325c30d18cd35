"""tickertide: stock chatter analytics on Spark.

Captured forum listings are filtered, deduplicated, validated and landed as
JSON lines; landed records are loaded into a day-partitioned raw table; three
models turn raw posts into a daily mart of ticker mentions, keyword sentiment
and engagement, with reports on top.  Everything is expressed with the
DataFrame, Spark SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"

"""Column expressions shared by the operators: text, time and record rules."""

from tickertide.functions.records import absolute_url, engagement
from tickertide.functions.text import (
    NEGATIVE_PATTERN,
    POSITIVE_PATTERN,
    TICKER_PATTERN,
    extract_tickers,
    post_text,
    sentiment_label,
    sentiment_score,
    strip_whitespace,
)
from tickertide.functions.time import (
    created_date,
    created_ts,
    epoch_seconds,
    hour_start,
    ingest_date,
    ingest_hour,
    rounded_epoch_seconds,
)

__all__ = [
    "NEGATIVE_PATTERN",
    "POSITIVE_PATTERN",
    "TICKER_PATTERN",
    "absolute_url",
    "created_date",
    "created_ts",
    "engagement",
    "epoch_seconds",
    "extract_tickers",
    "hour_start",
    "ingest_date",
    "ingest_hour",
    "post_text",
    "rounded_epoch_seconds",
    "sentiment_label",
    "sentiment_score",
    "strip_whitespace",
]

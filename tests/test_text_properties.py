"""Spark's token and sentiment rules against a plain Python version of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tickertide.functions import NEGATIVE_PATTERN, POSITIVE_PATTERN, TICKER_PATTERN, extract_tickers, sentiment_label

# Made-up post fragments: keywords, near-misses and characters that stress case mapping and boundaries.
PIECES = [
    "buy", "Buy", "BUY", "buyers", "rebuy", "bullish", "rally", "mooning", "sell", "SELL", "selling",
    "crash", "panic", "bearish", "GME", "$TSLA", "AAPL", "BRK.B", "don't", "GOOGLE", "x1", "a_b",
    "straße", "ß", "ﬁ", "café", "É", "naïve", "ı", "ǆ", "🚀", "42", "_", "-", ".", " ", "\n", "\t",
]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=40)


def brute_tokens(text):
    return re.findall(TICKER_PATTERN, text.upper())


def brute_label(text):
    low = text.lower()
    if re.search(POSITIVE_PATTERN, low):
        return "POSITIVE"
    if re.search(NEGATIVE_PATTERN, low):
        return "NEGATIVE"
    return "NEUTRAL"


@settings(max_examples=8, deadline=None)
@given(texts)
def test_rules_match_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    rows = df.select("t", extract_tickers("t").alias("tokens"), sentiment_label("t").alias("label")).collect()
    for r in rows:
        assert r.tokens == brute_tokens(r.t), r.t
        assert r.label == brute_label(r.t), r.t

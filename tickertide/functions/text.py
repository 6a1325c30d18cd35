"""Text rules: ticker tokens, keyword sentiment and white-space stripping.

A "word match" has no ASCII letter, digit or underscore on either side.
Java's ``\\b`` would also treat accented letters as word characters, so the
boundaries are spelled out as lookarounds over the ASCII word class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = "A-Za-z0-9_"

# A ticker-like token: 1 to 5 capitals between word boundaries, matched on
# the upper-cased text.
TICKER_PATTERN = rf"(?<![{_WORD}])[A-Z]{{1,5}}(?![{_WORD}])"

# Sentiment keywords, matched as whole words on the lower-cased text.
POSITIVE_WORDS = ["bullish", "buy", "rally", "mooning"]
NEGATIVE_WORDS = ["bearish", "sell", "crash", "panic"]

POSITIVE_PATTERN = rf"(?<![{_WORD}])(?:{'|'.join(POSITIVE_WORDS)})(?![{_WORD}])"
NEGATIVE_PATTERN = rf"(?<![{_WORD}])(?:{'|'.join(NEGATIVE_WORDS)})(?![{_WORD}])"

SENTIMENT_LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL"]

# White space removed around manifest lines: Unicode White_Space plus the
# ASCII separator controls that Python's str.strip() also removes.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def post_text(title: Column | str = "title", selftext: Column | str = "selftext") -> Column:
    """Title, a space and body; a missing part counts as the empty string."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(selftext), F.lit("")))


def extract_tickers(text: Column | str) -> Column:
    """Ticker-like tokens of the upper-cased text, in text order, repeats kept.

    Upper-casing uses the full Unicode mapping (``ß`` becomes ``SS``), and an
    empty array is returned when there is no token.
    """
    return F.regexp_extract_all(F.upper(_col(text)), F.lit(TICKER_PATTERN), 0)


def sentiment_label(text: Column | str) -> Column:
    """POSITIVE if a positive keyword occurs, else NEGATIVE for a negative one, else NEUTRAL.

    Positive wins over negative, negation is ignored, and a null text is NEUTRAL.
    """
    lowered = F.lower(_col(text))
    return (
        F.when(lowered.rlike(POSITIVE_PATTERN), F.lit("POSITIVE"))
        .when(lowered.rlike(NEGATIVE_PATTERN), F.lit("NEGATIVE"))
        .otherwise(F.lit("NEUTRAL"))
    )


def sentiment_score(label: Column | str) -> Column:
    """1.0 for POSITIVE, -1.0 for NEGATIVE and 0.0 for anything else."""
    lab = _col(label)
    return (
        F.when(lab == "POSITIVE", F.lit(1.0))
        .when(lab == "NEGATIVE", F.lit(-1.0))
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and carriage returns."""
    return F.regexp_replace(_col(c), rf"^{_SPACE}+|{_SPACE}+$", "")

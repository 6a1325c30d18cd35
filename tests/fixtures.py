"""Small hand-made inputs for the tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from tickertide import schemas

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


# Golden raw posts: expected models are derived by hand from the model rules.
GOLDEN_RAW = [
    ("a1", "stocks", "Buy GME", "GME mooning", 10, 0, 10, 1704067200.0, dt.date(2024, 1, 1)),
    ("a2", "stocks", "Panic selling", None, 4, 0, 4, 1704070800.0, dt.date(2024, 1, 1)),
    ("a3", "stocks", "sell $GME", "buy BRK.B", 6, 0, 6, 1704153599.5, dt.date(2024, 1, 2)),
    ("a4", "stocks", "AMC crash", "", 1, 0, 1, 1704074400.0, dt.date(2024, 1, 1)),
    ("a4", "stocks", "GME crash", "", 2, 0, 2, 1704078000.0, dt.date(2024, 1, 1)),
    ("a5", "stocks", None, None, 0, 0, 0, 1704081600.0, dt.date(2024, 1, 1)),
    ("a6", "stocks", "Buyers", "café X1 AB_C", 3, 0, 3, 1704160800.0, dt.date(2024, 1, 2)),
]

GOLDEN_MART = {
    ("BUY", dt.date(2024, 1, 1)): (1, 1.0, 10),
    ("CRASH", dt.date(2024, 1, 1)): (1, -1.0, 2),
    ("GME", dt.date(2024, 1, 1)): (3, 1 / 3, 22),
    ("PANIC", dt.date(2024, 1, 1)): (1, -1.0, 4),
    ("B", dt.date(2024, 1, 2)): (1, 1.0, 6),
    ("BRK", dt.date(2024, 1, 2)): (1, 1.0, 6),
    ("BUY", dt.date(2024, 1, 2)): (1, 1.0, 6),
    ("CAF", dt.date(2024, 1, 2)): (1, 0.0, 3),
    ("GME", dt.date(2024, 1, 2)): (1, 1.0, 6),
    ("SELL", dt.date(2024, 1, 2)): (1, 1.0, 6),
}


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def listing_row(
    id,
    subreddit="stocks",
    score=1,
    num_comments=0,
    stickied=False,
    run_id=1,
    fetched_at="2024-01-01T10:05:00",
    fetch_seq=0,
    listing_rank=1,
    title="t",
    selftext="s",
    permalink="/r/stocks/comments/x",
    created_utc=1704067200.0,
):
    return (
        id,
        subreddit,
        title,
        selftext,
        score,
        num_comments,
        stickied,
        permalink,
        created_utc,
        run_id,
        ts(fetched_at),
        fetch_seq,
        listing_rank,
    )


def listing_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTING)

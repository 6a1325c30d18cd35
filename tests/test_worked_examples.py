"""Reports and loads whose expected rows are worked out by hand.  All rows are made up."""

import datetime as dt

from fixtures import listing_df, listing_row, raw_df
from tickertide import schemas
from tickertide.operators import reports
from tickertide.operators.models import stg_posts, stg_tickers
from tickertide.operators.quality import mart_grain_violations
from tickertide.plans.ingest import batch_records, new_records, run_counts
from tickertide.plans.load import load_lines_to_raw
from tickertide.plans.models import ModelStore
from tickertide.sources import raw_table as rt
from tickertide.streaming.load import run_load_stream
from tickertide.streaming.mart import MartStore, _read, _WINNER, apply_batch, compact_winners, ensure_store

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T1, T2 = 1704067200.0, 1704153600.0  # midnight of the two days


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _line(id, title, time):
    return f'{{"id": "{id}", "subreddit": "s", "title": "{title}", "ups": 1, "num_comments": 0, "engagement": 1, "created_utc": {time}}}'


def test_grain_violations(spark):
    rows = [("A", D1, 1, 0.0, 1), ("A", D1, 2, 0.0, 1), ("A", D2, 1, 0.0, 1), ("B", None, 1, 0.0, 1), ("B", None, 1, 0.0, 1), (None, D1, 1, 0.0, 1)]
    assert _rows(mart_grain_violations(spark.createDataFrame(rows, schemas.MART))) == [("A", D1, 2), ("B", None, 2), (None, D1, 1)]


def test_reports_on_posts(spark):
    raw = raw_df(
        spark,
        [
            ("a", "x", "buy GME", "", 5, 0, 5, T1, D1),
            ("a", "y", "sell GME", "", 5, 0, 5, T2, D2),
            ("b", "x", "GME GME", "", 9, 0, 9, T2, D2),
            ("c", "x", "...", "", None, 0, None, None, D2),
        ],
    )
    posts = stg_posts(raw)
    assert [tuple(r) for r in reports.top_posts(posts, 2).orderBy("rank").collect()] == [(1, "b", "x", "GME GME", 9), (2, "a", "y", "sell GME", 5)]
    assert _rows(reports.created_days_per_ingest_day(raw)) == sorted([(D1, D1, 1), (D2, D2, 2), (D2, None, 1)], key=repr)
    mentions = reports.community_mentions(stg_tickers(posts, keep=["subreddit"]))
    assert _rows(mentions) == [("x", "GME", D2, 2, 0.0), ("y", "GME", D2, 1, -1.0), ("y", "SELL", D2, 1, -1.0)]


def test_counts_per_run(spark):
    rows = [
        listing_row("a", run_id=1, fetch_seq=1),
        listing_row("b", run_id=1, fetch_seq=2),
        listing_row("a", run_id=2, fetch_seq=3),
        listing_row("c", run_id=3, fetch_seq=4, stickied=True),
    ]
    listing = listing_df(spark, rows)
    records = batch_records(listing, ["stocks"])
    seen = spark.createDataFrame([(D1, "10", "b")], schemas.MANIFEST_LINES)
    assert _rows(run_counts(records, new_records(records, seen), listing)) == [(1, 2, 1), (2, 1, 0), (3, 0, 0)]


def test_load_replaces_the_days_with_valid_lines(spark, scratch):
    raw = f"{scratch}/raw"
    rt.overwrite_partition(raw_df(spark, [("old", "s", "t", "", 1, 0, 1, T1, day) for day in (D1, D2)]), raw)
    lines = [(D1, "10", "f", 1, _line("a", "GME", T1)), (D1, "11", "f", 1, _line("a", "GME", T1)), (D2, "10", "f", 1, "{broken")]
    loaded = load_lines_to_raw(spark, spark.createDataFrame(lines, schemas.LANDING_LINES), raw, f"{scratch}/bad")
    assert _rows(loaded.select("id", "ingest_date")) == [("a", D1), ("a", D1), ("old", D2)]
    assert [r.line for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["{broken"]


def test_models_follow_arriving_files(spark, scratch):
    lines = spark.createDataFrame([(_line("a", "GME", T1), D1, "10"), (_line("b", "GME", T2), D1, "10")], "value string, ingest_date date, hour string")
    lines.write.partitionBy("ingest_date", "hour").text(f"{scratch}/landing")
    models = ModelStore(f"{scratch}/posts", f"{scratch}/tickers", f"{scratch}/mart")
    rt.overwrite_partition(raw_df(spark, [("old", "s", "AMC", "", 1, 0, 1, T1, D2)]), f"{scratch}/raw")
    places = [f"{scratch}/{name}" for name in ("landing", "raw", "staging", "bad", "progress")]
    run_load_stream(spark, *places, models=models, results_root=f"{scratch}/results")
    mart = rt.read_model(spark, models.mart, schemas.MART).select("ticker", "date", "mentions")
    assert _rows(mart) == [("AMC", D1, 1), ("GME", D1, 1), ("GME", D2, 1)]
    assert spark.read.parquet(f"{scratch}/results").where("status = 'fail'").count() == 0


def test_mart_stream_appends_winners_until_compaction(spark, scratch):
    store = MartStore(f"{scratch}/winners", f"{scratch}/occurrences", "occurrences_w", f"{scratch}/mart", "mart_w")
    ensure_store(spark, store)
    for title, time in (("GME", T1), ("AMC", T2), ("BB", T1)):
        apply_batch(spark, raw_df(spark, [("a", "s", title, "", 1, 0, 1, time, D1)]), store)
    stored = lambda: sorted(r.title for r in _read(spark, store.winners, _WINNER).collect())
    assert stored() == ["AMC", "AMC", "GME"]
    compact_winners(spark, store)
    assert stored() == ["AMC"]
    assert [(r.ticker, r.date) for r in rt.read_model(spark, store.mart, schemas.MART).collect()] == [("AMC", D2)]

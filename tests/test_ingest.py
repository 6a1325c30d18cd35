import datetime as dt

import pytest
from pyspark.sql import Observation

from fixtures import listing_df, listing_row
from tickertide import schemas
from tickertide.operators import ingest as op
from tickertide.operators.quality import QualityError
from tickertide.plans.ingest import IngestStore, ingest_batch, new_records, batch_records
from tickertide.sources.landing import read_landing
from tickertide.sources.manifest import read_manifest_lines
from tickertide.sources.raw_table import read_raw


def test_filter_boundaries_and_slots(spark):
    rows = [
        listing_row("kept", score=-3, num_comments=3, listing_rank=2, fetch_seq=1),
        listing_row("low", score=-4, num_comments=3, listing_rank=3, fetch_seq=2),
        listing_row("pin", stickied=True, listing_rank=1, fetch_seq=0),
        listing_row("late", listing_rank=4, fetch_seq=3),
        listing_row("nulls", score=None, num_comments=None, stickied=None, listing_rank=2, fetch_seq=4),
    ]
    df = listing_df(spark, rows)
    out = op.extract_batch(df, ["STOCKS"], limit=3)
    assert sorted(r.id for r in out.collect()) == ["kept", "nulls"]


def test_select_communities_ignores_case_without_trimming(spark):
    df = listing_df(spark, [listing_row("a", subreddit="TickerPit"), listing_row("b", subreddit=" tickerpit")])
    communities = spark.createDataFrame([("tickerpit",)], "name string")
    assert [r.id for r in op.select_communities(df, communities).collect()] == ["a"]


def test_dedup_first_keeps_least_fetch_seq(spark):
    df = listing_df(
        spark,
        [listing_row("a", fetch_seq=5, score=1), listing_row("a", fetch_seq=2, score=9), listing_row("a", run_id=2, fetch_seq=7)],
    )
    got = sorted((r.run_id, r.fetch_seq, r.score) for r in op.dedup_first(df).collect())
    assert got == [(1, 2, 9), (2, 7, 1)]


def test_to_record_defaults(spark):
    df = listing_df(spark, [listing_row("a", score=None, num_comments=None, selftext=None, permalink=None, created_utc=None)])
    r = op.to_record(df).first()
    assert (r.ups, r.num_comments, r.engagement, r.selftext) == (0, 0, 0, "")
    assert r.permalink == "https://forum.example"
    assert r.created_utc == pytest.approx(dt.datetime(2024, 1, 1, 10, 5, tzinfo=dt.timezone.utc).timestamp())


def test_ingest_partition_is_utc(spark):
    df = listing_df(spark, [listing_row("a", fetched_at="2024-01-01T05:59:59.999999")])
    r = op.with_ingest_partition(df).first()
    assert (r.ingest_date, r.hour) == (dt.date(2024, 1, 1), "05")


def _runs(spark):
    # Four collector runs on one day: 10:05, 10:35, 10:50 and 11:05.
    seq = iter(range(100))
    rows = []
    for run, at, ids in [
        (1, "2024-01-01T10:05:00", ["a", "b", "a"]),
        (2, "2024-01-01T10:35:00", ["b", "c"]),
        (3, "2024-01-01T10:50:00", ["a", "c"]),
        (4, "2024-01-01T11:05:00", ["a", "d"]),
    ]:
        for rank, i in enumerate(ids, 1):
            rows.append(listing_row(i, run_id=run, fetched_at=at, fetch_seq=next(seq), listing_rank=rank))
    return listing_df(spark, rows)


def test_four_runs_scenario(spark, scratch):
    store = IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    empty_manifest = spark.createDataFrame([], schemas.MANIFEST_LINES)
    listing = _runs(spark)
    observed = Observation("ingest")
    landed = ingest_batch(spark, listing, ["stocks"], empty_manifest, store, observation=observed)
    assert observed.get["records"] == 5 and observed.get["first_day"] == dt.date(2024, 1, 1)
    got = sorted((r.hour, r.id, r.run_id) for r in landed.collect())
    assert got == [("10", "a", 1), ("10", "b", 1), ("10", "c", 2), ("11", "a", 4), ("11", "d", 4)]
    manifest = read_manifest_lines(spark, store.manifest_root)
    by_hour = {}
    for r in manifest.collect():
        by_hour.setdefault(r.hour, []).append(r.line)
    assert {h: sorted(v) for h, v in by_hour.items()} == {"10": ["a", "b", "c"], "11": ["a", "d"]}
    raw = read_raw(spark, store.raw_root)
    assert sorted(r.id for r in raw.collect()) == ["a", "a", "b", "c", "d"]
    # A rerun over the same input with the extended manifest lands nothing.
    again = ingest_batch(spark, listing, ["stocks"], manifest, store)
    assert again.count() == 0
    assert read_landing(spark, store.landing_root).count() == 5


def test_failed_gate_writes_nothing(spark, scratch):
    store = IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    bad = listing_df(spark, [listing_row(None, fetch_seq=1), listing_row("x", fetch_seq=2)])
    with pytest.raises(QualityError):
        ingest_batch(spark, bad, ["stocks"], spark.createDataFrame([], schemas.MANIFEST_LINES), store)
    import os

    assert not os.path.exists(store.landing_root)
    assert not os.path.exists(store.manifest_root)


def test_empty_batch_writes_nothing(spark, scratch):
    import os

    store = IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    empty = listing_df(spark, [listing_row("x", subreddit="elsewhere")])
    out = ingest_batch(spark, empty, ["stocks"], spark.createDataFrame([], schemas.MANIFEST_LINES), store)
    assert out.count() == 0
    assert not os.path.exists(store.landing_root)


def test_drop_seen_is_per_hour_and_exact(spark):
    listing = _runs(spark)
    manifest = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "10", " a\t"), (dt.date(2024, 1, 1), "10", "B"), (dt.date(2024, 1, 1), "10", "")],
        schemas.MANIFEST_LINES,
    )
    records = batch_records(listing, ["stocks"])
    got = sorted((r.hour, r.id) for r in new_records(records, manifest).collect())
    assert got == [("10", "b"), ("10", "c"), ("11", "a"), ("11", "d")]



def test_union_listings_keeps_duplicates(spark):
    a = listing_df(spark, [listing_row("a"), listing_row("a")])
    b = listing_df(spark, [listing_row("a")])
    assert op.union_listings(a, b).count() == 3

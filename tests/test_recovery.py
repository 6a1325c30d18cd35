"""Jobs stopped between two writes and run again end like an undisturbed run."""

import datetime as dt

import pytest

from fixtures import listing_df, listing_row, raw_df
from tickertide import schemas
from tickertide.functions.time import created_date, created_ts
from tickertide.operators import ingest as op
from tickertide.operators.models import approx_ticker_posts_daily, stg_posts, stg_tickers, stock_mentions
from tickertide.plans import cycle as cycle_plan
from tickertide.plans import ingest as ingest_plan
from tickertide.plans import load as load_plan
from tickertide.plans import models as model_plan
from tickertide.plans.recover import recover_ingest
from tickertide.sources import landing as lz
from tickertide.sources import raw_table as rt
from tickertide.sources.manifest import read_manifest_lines, write_manifest

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


class Stop(Exception):
    """The stop put between two writes."""


def _stop(*args, **kwargs):
    raise Stop


def _rows(df):
    return sorted(map(repr, df.collect()))


def _line(id, created_utc, title="BUY GME"):
    return f'{{"id": "{id}", "subreddit": "s", "title": "{title}", "selftext": "", "ups": 1, "num_comments": 0, "engagement": 1, "created_utc": {created_utc}}}'


@pytest.mark.parametrize("write", ["write_manifest", "overwrite_partition"])
def test_ingest_finishes_after_a_stop(spark, scratch, monkeypatch, write):
    listing = listing_df(spark, [listing_row("a", fetch_seq=1), listing_row("b", fetch_seq=2, listing_rank=2)])
    store = ingest_plan.IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    with monkeypatch.context() as patch:
        patch.setattr(ingest_plan, write, _stop)
        with pytest.raises(Stop):
            ingest_plan.ingest_batch(spark, listing, ["stocks"], read_manifest_lines(spark, store.manifest_root), store)
    ingest_plan.ingest_batch(spark, listing, ["stocks"], read_manifest_lines(spark, store.manifest_root), store)
    assert {r.id for r in rt.read_raw(spark, store.raw_root).collect()} == {"a", "b"}
    assert sorted(r.line for r in read_manifest_lines(spark, store.manifest_root).collect()) == ["a", "b"]


def _mart(spark, scratch, name, rows):
    raw, mart = f"{scratch}/raw", f"{scratch}/mart"
    rt.overwrite_partition(raw_df(spark, rows), raw)
    model_plan.ensure_mart_table(spark, name, mart)
    rt.materialize(stock_mentions(rt.read_raw(spark, raw)), mart, "date")
    return raw, mart


def test_mart_upsert_finishes_after_a_stop(spark, scratch, monkeypatch):
    raw, mart = _mart(spark, scratch, "mart_stop", [("p", "s", "TSLA", "", 1, 0, 1, 1704067200.0, D1)])
    lines = spark.createDataFrame([(D2, "10", "f", 1, _line("p", 1704153600.0))], schemas.LANDING_LINES)
    write = model_plan.overwrite_partition
    with monkeypatch.context() as patch:
        patch.setattr(model_plan, "overwrite_partition", lambda df, to, *key: _stop() if to == raw else write(df, to, *key))
        with pytest.raises(Stop):
            model_plan.upsert_mart_days(spark, raw, lines, "mart_stop", mart)
    stored = model_plan.upsert_mart_days(spark, raw, lines, "mart_stop", mart)
    assert _rows(stored) == _rows(stock_mentions(rt.read_raw(spark, raw)))
    assert {(r.ticker, r.date) for r in stored.collect()} == {("BUY", D2), ("GME", D2)}


def test_a_post_that_gains_its_time_leaves_the_null_day(spark, scratch):
    raw, mart = _mart(spark, scratch, "mart_null_day", [("p", "s", "GME", "", 1, 0, 1, None, D1)])
    assert [r.date for r in rt.read_model(spark, mart, schemas.MART).collect()] == [None]
    lines = spark.createDataFrame([(D2, "10", "f", 1, _line("p", 1704153600.0, "GME"))], schemas.LANDING_LINES)
    stored = model_plan.upsert_mart_days(spark, raw, lines, "mart_null_day", mart)
    assert [(r.ticker, r.date, r.mentions) for r in stored.collect()] == [("GME", D2, 1)]


def test_records_without_a_finite_time_are_landed(spark, scratch):
    records = op.with_ingest_partition(op.to_record(listing_df(spark, [listing_row(i, fetch_seq=n) for n, i in enumerate("abc")])))
    odd = records.selectExpr("* except (created_utc)", "CASE id WHEN 'a' THEN double('NaN') WHEN 'b' THEN double('Infinity') ELSE created_utc END AS created_utc")
    lz.write_landing(odd, f"{scratch}/landing")
    back = {r.id: r.created_utc for r in lz.read_landing(spark, f"{scratch}/landing").collect()}
    assert set(back) == {"a", "b", "c"} and back["a"] is None and back["b"] is None and back["c"] is not None


def test_times_beyond_the_timestamp_range_are_null(spark):
    row = spark.createDataFrame([(1e13,)], "t double").select(created_ts("t"), created_date("t")).first()
    assert tuple(row) == (None, None)


def test_long_community_lists(spark):
    names = spark.range(10_001).selectExpr("concat('Group', id) AS name")
    listing = listing_df(spark, [listing_row("a", subreddit="group7"), listing_row("b", subreddit="other", listing_rank=60)])
    missing = op.missing_communities_per_run(listing, names)
    assert missing.count() == 10_000 and missing.where("name = 'Group7'").count() == 0
    health = op.run_health(listing, names).first()
    assert (health["rows"], health.communities_present, health.communities_missing, health.past_limit) == (2, 1, 10_000, 1)


def test_approximate_posts_count_the_one_without_an_id(spark):
    rows = [(i, "s", "GME", "", 1, 0, 1, 1704067200.0, D1) for i in (None, "p")]
    row = approx_ticker_posts_daily(stg_tickers(stg_posts(raw_df(spark, rows)))).first()
    assert (row.ticker, row.posts, row.mentions) == ("GME", 2, 2)


def _listed(spark, root):
    return sorted((r.hour, r.line) for r in read_manifest_lines(spark, root).collect() if r.line)


def test_recovery_follows_the_landed_lines(spark, scratch):
    raw, manifests = f"{scratch}/raw", f"{scratch}/manifests"
    rt.overwrite_partition(raw_df(spark, [("old", "s", "t", "", 1, 0, 1, 0.0, day) for day in (D1, D2)]), raw)
    stored = [(D1, "10", "a"), (D1, "10", "gone"), (D1, "11", "gone"), (D2, "09", "gone")]
    write_manifest(spark.createDataFrame(stored, "ingest_date date, hour string, id string"), manifests)
    texts = [_line("a", 0.0), _line("b", 0.0), "{broken"]
    lines = spark.createDataFrame([(D1, "10", "f", n, text) for n, text in enumerate(texts, 1)], schemas.LANDING_LINES)
    report = recover_ingest(spark, lines, manifests, raw, f"{scratch}/bad")
    assert sorted(map(tuple, report.collect())) == [(D1, 1, 2, 1, 2), (D2, 0, 1, 1, 1)]
    assert _listed(spark, manifests) == [("10", "a"), ("10", "b")]
    assert spark.read.parquet(f"{scratch}/bad").count() == 1
    again = recover_ingest(spark, lines, manifests, raw, f"{scratch}/bad")
    assert sorted(map(tuple, again.collect())) == [(D1, 0, 0, 2, 2), (D2, 0, 0, 1, 1)]


@pytest.mark.parametrize("write", ["load_new_landings", "rebuild_models"])
def test_hourly_cycle_finishes_after_a_stop(spark, scratch, monkeypatch, write):
    listing = listing_df(spark, [listing_row("a", title="GME", selftext="", fetch_seq=1)])
    store = ingest_plan.IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    models = model_plan.ModelStore(f"{scratch}/posts", f"{scratch}/tickers", f"{scratch}/mart")
    run = lambda: cycle_plan.run_hourly_cycle(spark, listing, ["stocks"], store, f"{scratch}/ledger", f"{scratch}/bad", models, f"{scratch}/results")
    with monkeypatch.context() as patch:
        patch.setattr(cycle_plan, write, _stop)
        with pytest.raises(Stop):
            run()
    assert [(r.ticker, r.date, r.mentions) for r in run().collect()] == [("GME", D1, 1)]
    assert [r.id for r in rt.read_raw(spark, store.raw_root).collect()] == ["a"]


def test_recovery_of_an_ingest_that_stopped_before_its_first_raw_write(spark, scratch):
    lines = spark.createDataFrame([(D1, "10", "f", 1, _line("a", 0.0))], schemas.LANDING_LINES)
    report = recover_ingest(spark, lines, f"{scratch}/manifests", f"{scratch}/raw")
    assert [tuple(row) for row in report.collect()] == [(D1, 1, 0, 0, 1)]
    assert [row.id for row in rt.read_raw(spark, f"{scratch}/raw").collect()] == ["a"]


def test_cycles_over_quiet_hours_and_broken_lines(spark, scratch, monkeypatch):
    store = ingest_plan.IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    models = model_plan.ModelStore(f"{scratch}/posts", f"{scratch}/tickers", f"{scratch}/mart")

    def run(rows):
        mart = cycle_plan.run_hourly_cycle(
            spark, listing_df(spark, rows), ["stocks"], store, f"{scratch}/ledger", f"{scratch}/bad", models, f"{scratch}/results"
        )
        return sorted((r.ticker, r.mentions) for r in mart.collect())

    # The very first hour has no posts: nothing is landed or loaded.
    assert run([]) == []
    broken = spark.createDataFrame([(D1, "09", "f", 1, "{broken"), (D1, "09", "f", 2, _line("old", 0.0, "AMC"))], schemas.LANDING_LINES)
    lz.write_landing_lines(broken, store.landing_root)
    first = listing_row("a", title="GME", selftext="", fetch_seq=1)
    for _ in range(3):
        assert run([first]) == [("AMC", 1), ("GME", 1)]
        assert spark.read.parquet(f"{scratch}/bad").count() == 1
    parsed = []
    parse = load_plan.parse_landing
    monkeypatch.setattr(load_plan, "parse_landing", lambda lines: parsed.append({r[0] for r in lines.select("ingest_date").collect()}) or parse(lines))
    later = listing_row("b", title="TSLA", selftext="", fetch_seq=2, fetched_at="2024-01-02T08:00:00")
    assert run([later]) == [("AMC", 1), ("GME", 1), ("TSLA", 1)]
    assert run([later]) == [("AMC", 1), ("GME", 1), ("TSLA", 1)]
    assert parsed == [{D2}]

import datetime as dt
import os

from fixtures import GOLDEN_RAW, raw_df
from tickertide import schemas
from tickertide.operators.models import stock_mentions
from tickertide.plans.models import ModelStore, build_models, ensure_mart_table, upsert_mart_days
from tickertide.sources import raw_table as rt

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _store(scratch):
    return ModelStore(f"{scratch}/stg_posts", f"{scratch}/stg_tickers", f"{scratch}/mart")


def test_build_models_all_pass(spark, scratch):
    results = build_models(spark, raw_df(spark, GOLDEN_RAW), _store(scratch)).collect()
    assert len(results) == 7 and all(r.status == "pass" for r in results)
    mart = rt.read_model(spark, f"{scratch}/mart", schemas.MART)
    assert mart.count() == 10


def test_build_models_failure_stops_later_models(spark, scratch):
    rows = GOLDEN_RAW + [(None, "s", "x", "y", 1, 1, 2, 1704067200.0, D1)]
    results = {(r.model, r.test, r.column_name): (r.failures, r.status) for r in build_models(spark, raw_df(spark, rows), _store(scratch)).collect()}
    assert results[("stg_posts", "not_null", "reddit_id")] == (1, "fail")
    assert results[("stg_tickers", "pattern", "ticker")] == (None, "skipped")
    assert not os.path.exists(f"{scratch}/stg_tickers") and not os.path.exists(f"{scratch}/mart")


def _line(id, title, created_utc):
    return f'{{"id": "{id}", "subreddit": "s", "title": "{title}", "selftext": "", "ups": 1, "num_comments": 0, "engagement": 1, "created_utc": {created_utc}}}'


def test_upsert_equals_rebuild_and_keeps_other_days(spark, scratch):
    raw_location, mart_location = f"{scratch}/raw", f"{scratch}/mart"
    rt.ensure_table(spark, "raw_u1", raw_location)
    rt.overwrite_partition(raw_df(spark, GOLDEN_RAW), raw_location)
    ensure_mart_table(spark, "mart_u1", mart_location)
    rt.materialize(stock_mentions(rt.read_raw(spark, raw_location)), mart_location, "date")
    untouched = sorted(os.listdir(f"{mart_location}/date=2024-01-01"))
    # Reload day 2024-01-02: a3 moves to 2024-01-05 and a6 is gone, so day 2024-01-02 empties.
    lines = spark.createDataFrame(
        [(D2, "10", "f", 1, _line("a3", "SELL GME", 1704412800.0)), (D2, "10", "f", 2, "{broken")],
        schemas.LANDING_LINES,
    )
    stored = upsert_mart_days(spark, raw_location, lines, "mart_u1", mart_location, f"{scratch}/q")
    expected = stock_mentions(rt.read_raw(spark, raw_location))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(os.listdir(f"{mart_location}/date=2024-01-01")) == untouched
    assert not any(r.date == D2 for r in stored.collect())
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_identical_reload_rewrites_no_mart_day(spark, scratch):
    import json

    raw_location, mart_location = f"{scratch}/raw", f"{scratch}/mart"
    rt.ensure_table(spark, "raw_u2", raw_location)
    rt.overwrite_partition(raw_df(spark, GOLDEN_RAW), raw_location)
    ensure_mart_table(spark, "mart_u2", mart_location)
    rt.materialize(stock_mentions(rt.read_raw(spark, raw_location)), mart_location, "date")
    before = {d: sorted(os.listdir(f"{mart_location}/{d}")) for d in os.listdir(mart_location) if d.startswith("date=")}
    names = ["id", "subreddit", "title", "selftext", "ups", "num_comments", "engagement", "created_utc"]
    day2 = [r for r in GOLDEN_RAW if r[-1] == D2]
    lines = spark.createDataFrame(
        [(D2, "10", "f", i + 1, json.dumps(dict(zip(names, r[:-1])), ensure_ascii=False)) for i, r in enumerate(day2)],
        schemas.LANDING_LINES,
    )
    stored = upsert_mart_days(spark, raw_location, lines, "mart_u2", mart_location)
    after = {d: sorted(os.listdir(f"{mart_location}/{d}")) for d in os.listdir(mart_location) if d.startswith("date=")}
    assert after == before
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, stock_mentions(raw_df(spark, GOLDEN_RAW)).collect()))

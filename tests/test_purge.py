import datetime as dt
import json

import pytest

from fixtures import raw_df
from tickertide import schemas
from tickertide.operators.models import stg_posts, stg_tickers, stock_mentions
from tickertide.plans import purge
from tickertide.plans.ingest import IngestStore
from tickertide.plans.models import ModelStore
from tickertide.sources.landing import read_landing_lines, write_landing_lines
from tickertide.sources.manifest import read_manifest, write_manifest
from tickertide.sources.raw_table import overwrite_partition, read_model, read_raw

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
CONFIGURED = ["Stocks"]


def _line(id, subreddit):
    return json.dumps({"id": id, "subreddit": subreddit, "title": "GME"})


def _raw(id, subreddit, day):
    return (id, subreddit, "BUY GME", "", 1, 0, 1, 86400.0, day)


@pytest.fixture()
def store(spark, scratch):
    """Made-up layers: 'moved' is outside in the raw table only, 'gone' in the landing zone only."""
    old = IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    lines = [_line("kept", "STOCKS"), _line("gone", "memes"), _line("moved", "stocks"), _line(None, "memes"), _line(None, None), '{"id": "gone"', " "]
    write_landing_lines(spark.createDataFrame([(D1, "05", line) for line in lines], "ingest_date date, hour string, line string"), old.landing_root)
    ids = [(D1, "05", i) for i in ("kept", "gone", "moved", "GONE")] + [(D2, "06", "gone")]
    write_manifest(spark.createDataFrame(ids, "ingest_date date, hour string, id string"), old.manifest_root)
    rows = [_raw("kept", "stocks", D1), _raw("gone", None, D1), _raw("moved", "stocks", D1), _raw("moved", "memes", D2), _raw(None, "memes", D2)]
    overwrite_partition(raw_df(spark, rows), old.raw_root)
    return old


def _clean(root):
    return IngestStore(f"{root}/landing", f"{root}/manifests", f"{root}/raw"), ModelStore(f"{root}/posts", f"{root}/tickers", f"{root}/mart"), f"{root}/results"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_posts_leave_every_layer_and_a_second_purge_removes_nothing(spark, scratch, store):
    clean, models, results = _clean(f"{scratch}/clean")
    report = {tuple(r) for r in purge.purge_communities(spark, CONFIGURED, store, clean, models, results).collect()}
    assert report == {("landing", D1, 3, 3), ("manifest", D1, 2, 2), ("manifest", D2, 1, 0), ("raw", D1, 2, 1), ("raw", D2, 2, 0)}
    lines = {r.line for r in read_landing_lines(spark, clean.landing_root).collect()}
    assert lines == {_line("kept", "STOCKS"), _line(None, None), '{"id": "gone"', " "}
    assert {r.id for r in read_manifest(spark, clean.manifest_root).collect()} == {"kept", "GONE"}
    raw = read_raw(spark, clean.raw_root)
    assert [r.id for r in raw.collect()] == ["kept"]
    assert _rows(read_model(spark, models.stg_posts, schemas.STG_POSTS)) == _rows(stg_posts(raw))
    assert _rows(read_model(spark, models.stg_tickers, schemas.STG_TICKERS)) == _rows(stg_tickers(stg_posts(raw)))
    assert _rows(read_model(spark, models.mart, schemas.MART)) == _rows(stock_mentions(raw))
    again = purge.purge_communities(spark, CONFIGURED, clean, *_clean(f"{scratch}/again"))
    assert {tuple(r) for r in again.collect()} == {("landing", D1, 0, 3), ("manifest", D1, 0, 2), ("raw", D1, 0, 1)}


@pytest.mark.parametrize("write", ["write_manifest", "overwrite_partition", "rebuild_models"])
def test_a_stopped_purge_runs_again(spark, scratch, store, monkeypatch, write):
    def stop(*args, **kwargs):
        raise InterruptedError

    clean, models, results = _clean(f"{scratch}/clean")
    with monkeypatch.context() as patch:
        patch.setattr(purge, write, stop)
        with pytest.raises(InterruptedError):
            purge.purge_communities(spark, CONFIGURED, store, clean, models, results)
    purge.purge_communities(spark, CONFIGURED, store, clean, models, results)
    assert read_landing_lines(spark, clean.landing_root).count() == 4
    assert read_manifest(spark, clean.manifest_root).count() == 2 and read_raw(spark, clean.raw_root).count() == 1


def test_the_old_layers_are_never_overwritten(spark, store):
    with pytest.raises(ValueError):
        purge.purge_communities(spark, CONFIGURED, store, store, ModelStore("", "", ""), "")

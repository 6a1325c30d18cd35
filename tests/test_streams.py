import datetime as dt
import os
import time

from fixtures import GOLDEN_RAW, listing_df, listing_row, raw_df
from tickertide import schemas
from tickertide.operators.models import stock_mentions
from tickertide.plans.ingest import IngestStore, ingest_batch
from tickertide.streaming.dedup import run_dedup_stream
from tickertide.streaming.ingest import run_ingest_stream
from tickertide.streaming.load import run_load_stream
from tickertide.streaming.mart import MartStore, run_mart_stream
from tickertide.sources import raw_table as rt


def _mart_store(scratch, name):
    return MartStore(f"{scratch}/winners", f"{scratch}/occurrences", f"occurrences_{name}", f"{scratch}/mart", f"mart_{name}")


def _write_in_order(parts, root, fmt="parquet"):
    """Write each DataFrame as one file in its own folder, oldest first."""
    base = time.time() - 1000
    for k, df in enumerate(parts):
        folder = f"{root}/part{k:03d}"
        df.coalesce(1).write.format(fmt).save(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (base + k, base + k))


def _capture_runs(spark):
    seq = iter(range(100))
    runs = []
    for run, at, ids in [
        (1, "2024-01-01T10:05:00", ["a", "b", "a"]),
        (2, "2024-01-01T10:35:00", ["b", "c"]),
        (3, "2024-01-01T11:50:00", ["a", "c"]),
        (4, "2024-01-01T14:05:00", ["a", "d"]),
    ]:
        rows = [listing_row(i, run_id=run, fetched_at=at, fetch_seq=next(seq), listing_rank=r) for r, i in enumerate(ids, 1)]
        runs.append(listing_df(spark, rows))
    return runs


def test_dedup_stream_hourly_and_restart(spark, scratch):
    runs = _capture_runs(spark)
    src = f"{scratch}/src"
    _write_in_order(runs[:2], src)
    out = run_dedup_stream(spark, src + "/*", f"{scratch}/out", f"{scratch}/ck")
    assert sorted((r.id, r.hour_start.hour) for r in out.collect()) == [("a", 10), ("b", 10), ("c", 10)]
    _write_in_order(runs[2:], f"{scratch}/src2")
    for d in os.listdir(f"{scratch}/src2"):
        os.rename(f"{scratch}/src2/{d}", f"{src}/late{d}")
    out = run_dedup_stream(spark, src + "/*", f"{scratch}/out", f"{scratch}/ck")
    keys = [(r.id, r.hour_start.hour) for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == [("a", 10), ("a", 11), ("a", 14), ("b", 10), ("c", 10), ("c", 11), ("d", 14)]


def test_ingest_stream_equals_batch(spark, scratch):
    runs = _capture_runs(spark)
    _write_in_order(runs, f"{scratch}/src")
    store = IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    streamed = run_ingest_stream(spark, f"{scratch}/src/*", ["stocks"], store, f"{scratch}/ck")
    batch_store = IngestStore(f"{scratch}/b_landing", f"{scratch}/b_manifests", f"{scratch}/b_raw")
    all_runs = runs[0].unionByName(runs[1]).unionByName(runs[2]).unionByName(runs[3])
    batch = ingest_batch(spark, all_runs, ["stocks"], spark.createDataFrame([], schemas.MANIFEST_LINES), batch_store)
    cols = ["id", "ingest_date", "hour", "ups"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def _lines_df(spark, rows):
    return spark.createDataFrame(rows, "value string, ingest_date date, hour string")


def test_load_stream_equals_batch_load(spark, scratch):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    line = '{{"id": "{0}", "title": "GME", "ups": 1, "num_comments": 0, "engagement": 1, "created_utc": 1704067200.0}}'
    src = f"{scratch}/landing"
    for k, rows in enumerate([[(line.format("x1"), d1, "10")], [(line.format("x2"), d1, "11"), ("{bad", d2, "01")]]):
        _lines_df(spark, rows).write.mode("append").partitionBy("ingest_date", "hour").text(src)
    location = f"{scratch}/raw"
    rt.ensure_table(spark, "raw_s1", location)
    rt.overwrite_partition(raw_df(spark, GOLDEN_RAW), location)
    out = run_load_stream(spark, src, location, f"{scratch}/staging", f"{scratch}/q", f"{scratch}/ck", max_files_per_trigger=1)
    rows = out.collect()
    assert sorted(r.id for r in rows if r.ingest_date == d1) == ["x1", "x2"]
    assert sum(r.ingest_date == d2 for r in rows) == 2
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_mart_stream_equals_batch(spark, scratch):
    raw = raw_df(spark, GOLDEN_RAW)
    days = sorted({r[-1] for r in GOLDEN_RAW})
    _write_in_order([raw.where(raw.ingest_date == d) for d in days], f"{scratch}/src")
    out = run_mart_stream(spark, f"{scratch}/src/*", _mart_store(scratch, "s1"), f"{scratch}/ck")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, stock_mentions(raw).collect()))


def test_ingest_stream_restart_loses_no_run(spark, scratch):
    runs = _capture_runs(spark)
    _write_in_order(runs[:2], f"{scratch}/src")
    store = IngestStore(f"{scratch}/landing", f"{scratch}/manifests", f"{scratch}/raw")
    first = run_ingest_stream(spark, f"{scratch}/src/*", ["stocks"], store, f"{scratch}/ck")
    assert first.count() == 3
    # The rest of the runs arrive after a stop; the same checkpoint resumes after the first two.
    base = time.time() + 10
    for k, df in enumerate(runs[2:]):
        folder = f"{scratch}/src/part{k + 2:03d}"
        df.coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (base + k, base + k))
    again = run_ingest_stream(spark, f"{scratch}/src/*", ["stocks"], store, f"{scratch}/ck")
    got = sorted((r.hour, r.id) for r in again.collect())
    assert got == [("10", "a"), ("10", "b"), ("10", "c"), ("11", "a"), ("11", "c"), ("14", "a"), ("14", "d")]


def test_load_stream_restart_neither_loses_nor_repeats(spark, scratch):
    d1 = dt.date(2024, 1, 1)
    line = '{{"id": "{0}", "title": "GME", "ups": 1, "num_comments": 0, "engagement": 1, "created_utc": 1704067200.0}}'
    src, location = f"{scratch}/landing", f"{scratch}/raw"
    rt.ensure_table(spark, "raw_s2", location)
    _lines_df(spark, [(line.format("y1"), d1, "10")]).write.mode("append").partitionBy("ingest_date", "hour").text(src)
    args = (spark, src, location, f"{scratch}/staging", f"{scratch}/q", f"{scratch}/ck")
    assert [r.id for r in run_load_stream(*args).collect()] == ["y1"]
    _lines_df(spark, [(line.format("y2"), d1, "11")]).write.mode("append").partitionBy("ingest_date", "hour").text(src)
    out = run_load_stream(*args).collect()
    assert sorted(r.id for r in out) == ["y1", "y2"]


def test_mart_stream_resumes_with_later_days(spark, scratch):
    # The second load day adds posts and a later sighting of a1 created on another day, which
    # must move a1's mentions off 2024-01-01; the mart must end equal to the batch mart.
    later_a1 = ("a1", "stocks", "Sell TSLA", "", 5, 0, 5, 1704240000.0, dt.date(2024, 1, 2))
    raw = raw_df(spark, GOLDEN_RAW + [later_a1])
    days = sorted({r[-1] for r in GOLDEN_RAW})
    args = (spark, f"{scratch}/src/*", _mart_store(scratch, "s2"), f"{scratch}/ck")
    _write_in_order([raw.where(raw.ingest_date == days[0])], f"{scratch}/src")
    first = run_mart_stream(*args).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, stock_mentions(raw.where(raw.ingest_date == days[0])).collect()))
    folder = f"{scratch}/src/late"
    raw.where(raw.ingest_date == days[1]).coalesce(1).write.parquet(folder)
    later = time.time() + 10
    for f in os.listdir(folder):
        os.utime(os.path.join(folder, f), (later, later))
    final = run_mart_stream(*args).collect()
    assert sorted(map(tuple, final)) == sorted(map(tuple, stock_mentions(raw).collect()))


def test_mart_batches_replayed_give_the_same_mart(spark, scratch):
    from tickertide.streaming.mart import apply_batch, ensure_store

    later_a1 = ("a1", "stocks", "Sell TSLA", "", 5, 0, 5, 1704240000.0, dt.date(2024, 1, 2))
    raw = raw_df(spark, GOLDEN_RAW + [later_a1])
    store = _mart_store(scratch, "s3")
    ensure_store(spark, store)
    first, second = raw.where(raw.ingest_date == dt.date(2024, 1, 1)), raw.where(raw.ingest_date == dt.date(2024, 1, 2))
    apply_batch(spark, first, store, buckets=4)
    apply_batch(spark, second, store, buckets=4)
    # A replay of the last batch, as after a crash before its progress was committed.
    apply_batch(spark, second, store, buckets=4)
    got = spark.read.parquet(store.mart).select("ticker", "date", "mentions", "avg_sentiment", "total_engagement")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, stock_mentions(raw).collect()))

"""Incremental loads of landing files: any order, any stops, one outcome."""

import datetime as dt
import itertools

import pytest

from fixtures import raw_df
from tickertide import schemas
from tickertide.plans import load as load_plan
from tickertide.plans.load import LoadStore, load_lines_to_raw, load_new_files, load_new_landings
from tickertide.sources import landing as lz
from tickertide.sources import raw_table as rt

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
_GOOD = '{"id": "%s", "title": "t"}'
# Lines broken on purpose, a blank one and a file with nothing to load.
_LINES = [
    (D1, "10", "f", 1, _GOOD % "a"),
    (D1, "10", "f", 2, "{broken"),
    (D1, "11", "f", 1, _GOOD % "b"),
    (D1, "11", "f", 2, "  "),
    (D2, "10", "g", 1, "broken too"),
    (D2, "23", "h", 1, _GOOD % "c"),
    (D2, "23", "h", 2, _GOOD % "c"),
]
_LEDGER = [(D1, "10", "f", 1, 1), (D1, "11", "f", 1, 0), (D2, "10", "g", 0, 1), (D2, "23", "h", 2, 0)]


def _store(folder):
    return LoadStore(f"{folder}/raw", f"{folder}/ledger", f"{folder}/bad")


def _load(spark, store, rows):
    lines = spark.createDataFrame(rows, schemas.LANDING_LINES)
    return sorted(map(tuple, load_new_files(spark, lines, lines.select("ingest_date", "hour", "file_name").distinct(), store).collect()))


def _seed(spark, location):
    rt.overwrite_partition(raw_df(spark, [("old", "s", "t", "", 1, 0, 1, 0.0, day) for day in (D1, D2, D3)]), location)


def _raw(spark, location):
    return sorted((row.ingest_date, row.id) for row in rt.read_raw(spark, location).collect())


def test_files_in_any_order_over_runs(spark, scratch):
    _seed(spark, f"{scratch}/whole")
    load_lines_to_raw(spark, spark.createDataFrame(_LINES, schemas.LANDING_LINES), f"{scratch}/whole")
    want = _raw(spark, f"{scratch}/whole")
    assert want == [(D1, "a"), (D1, "b"), (D2, "c"), (D2, "c"), (D3, "old")]
    for n, order in enumerate(itertools.islice(itertools.permutations([0, 2, 4, 5]), 0, 24, 7)):
        store = _store(f"{scratch}/{n}")
        _seed(spark, store.raw_root)
        landed = []
        for first in order:
            landed += [row for row in _LINES if row[:3] == _LINES[first][:3]]
            ledger = _load(spark, store, landed)
        assert ledger == _LEDGER and _raw(spark, store.raw_root) == want
        assert spark.read.parquet(store.quarantine_root).count() == 2


@pytest.mark.parametrize("stopped", ["raw", "bad", "ledger"])
def test_files_of_a_stopped_run_are_loaded_again(spark, scratch, monkeypatch, stopped):
    store, write = _store(scratch), load_plan.overwrite_partition

    def stop(df, location):
        if location.endswith(stopped):
            raise InterruptedError
        write(df, location)

    _load(spark, store, _LINES[:2])
    with monkeypatch.context() as patch:
        patch.setattr(load_plan, "overwrite_partition", stop)
        with pytest.raises(InterruptedError):
            _load(spark, store, _LINES)
    assert len(rt.read_or_empty(spark, store.ledger_root, schemas.LOAD_LEDGER).collect()) == 1
    assert _load(spark, store, _LINES) == _LEDGER
    assert _raw(spark, store.raw_root) == [(D1, "a"), (D1, "b"), (D2, "c"), (D2, "c")]
    assert spark.read.parquet(store.quarantine_root).count() == 2


def test_a_landing_folder(spark, scratch):
    store = _store(scratch)
    assert load_new_landings(spark, f"{scratch}/landing", store).count() == 0
    lz.write_landing_lines(spark.createDataFrame(_LINES[:4], schemas.LANDING_LINES), f"{scratch}/landing")
    first = {tuple(row) for row in load_new_landings(spark, f"{scratch}/landing", store).collect()}
    assert sorted((row[1], *row[3:]) for row in first) == [("10", 1, 1), ("11", 1, 0)]
    lz.write_landing_lines(spark.createDataFrame(_LINES[4:], schemas.LANDING_LINES), f"{scratch}/landing")
    again = {tuple(row) for row in load_new_landings(spark, f"{scratch}/landing", store).collect()}
    assert first < again and len(again) == 4
    assert _raw(spark, store.raw_root) == [(D1, "a"), (D1, "b"), (D2, "c"), (D2, "c")]

import datetime as dt

import pytest

from fixtures import listing_df, listing_row
from tickertide import schemas
from tickertide.operators import ingest as op
from tickertide.operators import landing as ld
from tickertide.sources import landing as lz

D = dt.date(2024, 1, 1)

# Made-up landing lines, one per kind of defect.
LINES = [
    ('{"id": "a", "ups": 5, "num_comments": 1, "engagement": 6, "created_utc": 1.5, "title": "x"}', True),
    ('{"id": "b", "ups": "5"}', False),
    ('{"id": "c", "ups": 5.5}', False),
    ('{"id": "d", "flair": "x"}', False),
    ('{"id": "e", "ups": null, "title": null}', True),
    ('{"id": "f", "title": "cut', False),
    ('{"id": "g", "created_utc": 1712000000}', True),
    ('[1, 2]', False),
    ('{"id": 7}', False),
    ('{"id": "h"} trailing', False),
    ('{"id": "é\\u00e9", "title": "żółw 🚀"}', True),
    ('{"id": "i", "id": "j"}', False),
]


def _lines(spark, extra=()):
    rows = [(D, "05", "f1", i + 1, line) for i, (line, _) in enumerate(LINES)]
    rows += [(D, "05", "f1", len(rows) + 1 + i, line) for i, line in enumerate(extra)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


def test_valid_and_quarantined(spark):
    lines = _lines(spark, extra=["", "   \t"])
    valid = {r.line_no for r in ld.valid_records(lines).collect()}
    expected = {i + 1 for i, (_, ok) in enumerate(LINES) if ok}
    assert valid == expected
    bad = {r.line_no for r in ld.quarantine(lines).collect()}
    assert bad == {i + 1 for i, (_, ok) in enumerate(LINES) if not ok}


def test_values_are_typed(spark):
    rows = {r.id: r for r in ld.valid_records(_lines(spark)).collect()}
    assert rows["a"].ups == 5 and rows["a"].created_utc == 1.5
    assert rows["g"].created_utc == 1712000000.0
    assert rows["éé"].title == "żółw 🚀"
    assert rows["e"].ups is None and rows["e"].title is None


def test_counts(spark):
    lines = _lines(spark, extra=[""])
    row = ld.landing_counts(lines).first()
    assert (row.files, row.lines, row.valid, row.ids) == (1, len(LINES), 4, 4)


def test_write_read_round_trip(spark, scratch):
    rows = [
        listing_row("a", title="żółw ß", selftext=None, fetched_at="2024-01-01T05:10:00", fetch_seq=1),
        listing_row("b", title=None, score=None, fetched_at="2024-01-01T23:10:00", fetch_seq=2),
    ]
    records = op.with_ingest_partition(op.to_record(listing_df(spark, rows)))
    root = f"{scratch}/landing"
    lz.write_landing(records, root)
    lz.write_landing(records.where("id = 'a'"), root)
    back = lz.read_landing(spark, root)
    assert back.count() == 3
    got = {(r.id, r.hour, r.title) for r in back.collect()}
    assert got == {("a", "05", "żółw ß"), ("b", "23", None)}
    raw_text = spark.read.text(root).collect()
    assert all("\\u" not in r.value for r in raw_text)
    assert any('"title":null' in r.value for r in raw_text)


def test_recompress_round_trip(spark, scratch):
    # Made-up damaged lines: a trailing and an inner carriage return stay inside their line.
    lines = _lines(spark, extra=["", '{"id": "z"}\r', "{broken\rline"])
    src = f"{scratch}/src"
    lz.write_landing_lines(lines, src)
    back = lz.recompress_landing(spark, src, f"{scratch}/gz", "gzip")
    assert sorted((r.hour, r.line) for r in back.collect()) == sorted(("05", r.line) for r in lines.collect())
    import glob

    assert glob.glob(f"{scratch}/gz/ingest_date=2024-01-01/hour=05/*.gz")


@pytest.mark.parametrize("codec", ["snappy", "gzip"])
def test_landing_codecs(spark, scratch, codec):
    records = op.with_ingest_partition(op.to_record(listing_df(spark, [listing_row("a")])))
    lz.write_landing(records, f"{scratch}/{codec}", codec)
    assert lz.read_landing(spark, f"{scratch}/{codec}").count() == 1

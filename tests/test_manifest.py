import datetime as dt
import glob

from tickertide import schemas
from tickertide.operators import manifest as mf
from tickertide.sources import manifest as ms

D = dt.date(2024, 1, 1)


def test_ids_sort_and_round_trip(spark, scratch):
    lines = spark.createDataFrame(
        [(D, "05", " b\r"), (D, "05", "a"), (D, "05", "\t"), (D, "05", "B"), (D, "05", "a"), (D, "06", "z")],
        schemas.MANIFEST_LINES,
    )
    ids = mf.manifest_ids(lines)
    assert sorted((r.hour, r.id) for r in ids.collect()) == [("05", "B"), ("05", "a"), ("05", "b"), ("06", "z")]
    pos = {(r.hour, r.id): r.position for r in mf.sort_manifest(ids).collect()}
    assert pos[("05", "B")] == 1 and pos[("05", "b")] == 3
    root = f"{scratch}/manifests"
    ms.write_manifest(ids, root)
    back = ms.read_manifest_numbered(spark, root).collect()
    assert sorted((r.hour, r.line_no, r.id) for r in back) == [("05", 1, "B"), ("05", 2, "a"), ("05", 3, "b"), ("06", 1, "z")]
    # Replacing one hour leaves the other hour untouched.
    ms.write_manifest(spark.createDataFrame([(D, "05", "q")], "ingest_date date, hour string, id string"), root)
    assert sorted((r.hour, r.line) for r in ms.read_manifest_lines(spark, root).collect()) == [("05", "q"), ("06", "z")]


def test_missing_store_is_empty(spark, scratch):
    assert ms.read_manifest_lines(spark, f"{scratch}/absent").count() == 0


def test_reconcile(spark):
    landed = spark.createDataFrame([(D, "05", "a"), (D, "05", "b")], "ingest_date date, hour string, id string")
    listed = spark.createDataFrame([(D, "05", "b"), (D, "05", "c")], "ingest_date date, hour string, id string")
    got = sorted((r.id, r.status) for r in mf.reconcile_manifest(landed, listed).collect())
    assert got == [("a", "unlisted"), ("c", "unlanded")]


def test_read_one_hour(spark, scratch):
    root = f"{scratch}/m"
    ids = spark.createDataFrame([(D, "05", "a"), (D, "06", "b")], "ingest_date date, hour string, id string")
    ms.write_manifest(ids, root)
    got = ms.read_manifest_lines(spark, root, ingest_date="2024-01-01", hour="06").collect()
    assert [(r.hour, r.line) for r in got] == [("06", "b")]


def test_read_manifest_ids(spark, scratch):
    root = f"{scratch}/m2"
    ms.write_manifest(spark.createDataFrame([(D, "05", "a"), (D, "05", "b")], "ingest_date date, hour string, id string"), root)
    assert sorted(r.id for r in ms.read_manifest(spark, root, hour="05").collect()) == ["a", "b"]


def test_one_long_hour_is_spread_over_tasks(spark, scratch):
    ids = spark.range(1_000_000).selectExpr("DATE'2024-01-01' AS ingest_date", "'05' AS hour", "lower(hex(id * 7919 % 1000000)) AS id")
    ids = ids.unionByName(spark.createDataFrame([(D, "04", "z"), (D, "06", "a")], ids.schema))
    placed = mf.sort_manifest(ids).where("hour = '05'")
    root = f"{scratch}/long"
    ms.write_manifest(ids, root)
    stored = ms.read_manifest_numbered(spark, root)
    assert len(glob.glob(f"{root}/ingest_date=2024-01-01/hour=05/*.txt")) > 1
    want = sorted(format(n, "x") for n in range(1_000_000))
    for found in (placed.select("position", "id"), stored.where("hour = '05'").select("line_no", "id")):
        rows = found.toPandas().sort_values(found.columns[0])
        assert rows.iloc[:, 0].tolist() == list(range(1, 1_000_001)) and rows["id"].tolist() == want
    assert sorted((row.hour, row.line_no) for row in stored.where("hour <> '05'").collect()) == [("04", 1), ("06", 1)]

import datetime as dt

import pytest

from fixtures import GOLDEN_RAW, listing_df, listing_row, raw_df
from tickertide.sources import raw_table as rt
from tickertide.sources.tables import SchemaMismatch, read_listing


def test_ensure_overwrite_and_describe(spark, scratch):
    location = f"{scratch}/raw"
    desc = {r.column_name: (r.data_type, r.is_partition) for r in rt.ensure_table(spark, "raw_t1", location).collect()}
    assert desc["ingest_date"] == ("DATE", True) and desc["ups"] == ("BIGINT", False)
    rt.overwrite_partition(raw_df(spark, GOLDEN_RAW), location)
    before = rt.read_raw(spark, location).count()
    rt.ensure_table(spark, "raw_t1", location)
    assert rt.read_raw(spark, location).count() == before
    day2 = [r for r in GOLDEN_RAW if r[-1] == dt.date(2024, 1, 2)][:1]
    rt.overwrite_partition(raw_df(spark, day2), location)
    rows = rt.read_raw(spark, location).collect()
    assert sum(r.ingest_date == dt.date(2024, 1, 2) for r in rows) == 1
    assert sum(r.ingest_date == dt.date(2024, 1, 1) for r in rows) == 5
    rt.overwrite_partition(raw_df(spark, []), location)
    assert rt.read_raw(spark, location).count() == 6


def test_read_listing_rejects_other_schema(spark, scratch):
    good = f"{scratch}/good"
    listing_df(spark, [listing_row("a")]).write.parquet(good)
    assert read_listing(spark, good).count() == 1
    bad = f"{scratch}/bad"
    listing_df(spark, [listing_row("a")]).withColumn("score", __import__("pyspark.sql.functions", fromlist=["col"]).col("score").cast("int")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_listing(spark, bad)


def test_read_listing_json_fails_fast(spark, scratch):
    good = f"{scratch}/captures"
    listing_df(spark, [listing_row("a"), listing_row("b")]).write.json(good)
    assert read_listing(spark, good, fmt="json").count() == 2
    bad = f"{scratch}/bad_captures"
    import os

    os.makedirs(bad)
    # Made-up capture line whose score is not a number.
    with open(os.path.join(bad, "part.json"), "w") as f:
        f.write('{"id": "a", "score": "many"}\n')
    with pytest.raises(Exception):
        read_listing(spark, bad, fmt="json").collect()


def test_scan_table_by_path_and_name(spark, scratch):
    from tickertide import schemas
    from tickertide.sources.tables import scan_table

    location = f"{scratch}/raw_scan"
    rt.overwrite_partition(raw_df(spark, GOLDEN_RAW), location)
    assert scan_table(spark, location).count() == len(GOLDEN_RAW)
    rt.ensure_table(spark, "raw_scan_t", location)
    assert scan_table(spark, "raw_scan_t").count() == len(GOLDEN_RAW)
    rt.overwrite_partition(raw_df(spark, GOLDEN_RAW[:1]), location)
    rt.refresh_table(spark, "raw_scan_t")
    assert scan_table(spark, "raw_scan_t").count() == rt.read_raw(spark, location).count()
    with pytest.raises(SchemaMismatch):
        scan_table(spark, location, declared=schemas.LISTING)

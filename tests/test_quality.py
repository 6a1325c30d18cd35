import pytest
from pyspark.sql import types as T

from tickertide.operators import quality as q


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_not_null(spark):
    assert q.check_not_null(_col(spark, ["a", None]), "c").count() == 1


def test_unique_both_forms(spark):
    df = _col(spark, ["a", "a", "a", "b", None, None])
    dup = q.check_unique(df, "c").collect()
    assert [(r.c, r.n) for r in dup] == [("a", 3)]
    report = q.quality_report(df, [q.Check("unique", "c")]).first()
    assert report.failures == 3 and not report.passed


def test_range(spark):
    assert q.check_range(_col(spark, [-1, 0, 5, None], "bigint"), "c", low=0).count() == 1


def test_type(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    row = q.check_type(df, {"id": "STRING"}).first()
    assert (row.actual, row.passed) == ("BIGINT", False)
    report = q.quality_report(df, [q.Check("type", "id", dtype="STRING")]).first()
    assert report.failures == 1


def test_accepted_values(spark):
    df = _col(spark, ["POSITIVE", "positive", "MIXED", "MIXED", None])
    got = {(r.value, r.rows) for r in q.check_accepted_values(df, "c", ["POSITIVE", "NEGATIVE", "NEUTRAL"]).collect()}
    assert got == {("positive", 1), ("MIXED", 2)}
    accepted = spark.createDataFrame([("POSITIVE",)], "name string")
    assert q.check_accepted_values(df, "c", accepted).count() == 2


def test_ticker_pattern(spark):
    df = _col(spark, ["GME", "gme", "GOOGLE", "", "GME\n", None])
    assert q.check_pattern(df, "c", q.TICKER_SHAPE).count() == 4


def test_require_raises_and_empty_passes(spark):
    df = _col(spark, [None])
    with pytest.raises(q.QualityError):
        q.require(q.quality_report(df, [q.Check("not_null", "c")]))
    empty = spark.createDataFrame([], T.StructType([T.StructField("c", T.StringType())]))
    rows = q.require(q.quality_report(empty, [q.Check("not_null", "c"), q.Check("unique", "c")]))
    assert all(r.passed for r in rows)


def test_ingest_suite_counts_rows_sharing_a_run_and_id(spark):
    df = spark.createDataFrame(
        [(1, "a", "s", "t", 0), (1, "a", "s", "t", 1), (2, "a", "s", "t", -1), (2, None, "s", "t", 0)],
        "run_id bigint, id string, subreddit string, title string, engagement bigint",
    )
    got = {(x.check, x.column_name): (x.failures, x.passed) for x in q.quality_report(df, q.INGEST_CHECKS).collect()}
    assert got[("unique", "id")] == (2, False)
    assert got[("not_null", "id")] == (1, False)
    assert got[("range", "engagement")] == (1, False)
    assert got[("type", "title")] == (0, True)

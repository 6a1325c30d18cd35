"""Materialise and test the three models in order.

stg_posts is written and tested first; a failing test stops the models
after it.  stg_tickers is built from the stored stg_posts and tested; the
mart is written only when every test passed.  Each model replaces its whole
table, partitioned by its date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions.text import SENTIMENT_LABELS
from tickertide.functions.time import created_date
from tickertide.operators.ingest import conform_raw
from tickertide.operators.landing import parse_landing
from tickertide.operators.models import daily_mentions, stg_posts, stg_tickers
from tickertide.operators.quality import TICKER_SHAPE
from tickertide.session import shared_dir
from tickertide.sources.raw_table import materialize, overwrite_partition, read_model, read_raw


@dataclass(frozen=True)
class ModelTest:
    """A model test: not_null and pattern count rows, unique and accepted_values count values."""

    test: str
    column: str
    pattern: str | None = None
    values: tuple = ()


STG_POSTS_TESTS = (
    ModelTest("not_null", "reddit_id"),
    ModelTest("unique", "reddit_id"),
    ModelTest("not_null", "created_ts"),
    ModelTest("not_null", "created_date"),
)
STG_TICKERS_TESTS = (
    ModelTest("not_null", "ticker"),
    ModelTest("pattern", "ticker", pattern=TICKER_SHAPE),
    ModelTest("accepted_values", "sentiment_label", values=tuple(SENTIMENT_LABELS)),
)

_RESULT_SCHEMA = "model string, test string, column_name string, failures bigint, status string"


def run_tests(df: DataFrame, model: str, tests: tuple[ModelTest, ...]) -> DataFrame:
    """One row per test with its failure count and status 'pass' or 'fail'.

    Row-counting tests share one aggregation; each value-counting test is
    one grouping on its column.
    """
    parts = []
    row_tests = [t for t in tests if t.test in ("not_null", "pattern")]
    if row_tests:
        aggs = []
        for i, t in enumerate(row_tests):
            c = F.col(t.column)
            bad = c.isNull() if t.test == "not_null" else (c.isNotNull() & ~c.rlike(t.pattern))
            aggs.append(F.count_if(bad).alias(f"_t{i}"))
        agg = df.agg(*aggs)
        stack = [
            F.struct(F.lit(t.test).alias("test"), F.lit(t.column).alias("column_name"), F.col(f"_t{i}").alias("failures"))
            for i, t in enumerate(row_tests)
        ]
        parts.append(agg.select(F.explode(F.array(*stack)).alias("r")).select("r.*"))
    for t in tests:
        c = F.col(t.column)
        if t.test == "unique":
            bad = df.where(c.isNotNull()).groupBy(c).count().where("count > 1")
        elif t.test == "accepted_values":
            bad = df.where(c.isNotNull() & ~c.isin(list(t.values))).select(c).distinct()
        else:
            continue
        parts.append(
            bad.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(t.test).alias("test"), F.lit(t.column).alias("column_name"), "failures"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(model).alias("model"),
        "test",
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def skipped(spark: SparkSession, model: str, tests: tuple[ModelTest, ...]) -> DataFrame:
    """Rows for tests that did not run because an earlier model failed."""
    return spark.createDataFrame([(model, t.test, t.column, None, "skipped") for t in tests], _RESULT_SCHEMA)


@dataclass(frozen=True)
class ModelStore:
    """Locations of the three materialised models."""

    stg_posts: str
    stg_tickers: str
    mart: str


def build_models(spark: SparkSession, raw: DataFrame, store: ModelStore) -> DataFrame:
    """Build and test stg_posts, stg_tickers and the mart; return the test results.

    The results of each model's tests are collected (a handful of rows)
    to decide whether the next model is built.
    """
    materialize(stg_posts(raw), store.stg_posts, "created_date", ["reddit_id"])
    posts = read_model(spark, store.stg_posts, schemas.STG_POSTS)
    posts_results = run_tests(posts, "stg_posts", STG_POSTS_TESTS)
    rows = posts_results.collect()
    results = spark.createDataFrame(rows, _RESULT_SCHEMA)
    if any(r["status"] != "pass" for r in rows):
        return results.unionByName(skipped(spark, "stg_tickers", STG_TICKERS_TESTS))
    materialize(stg_tickers(posts), store.stg_tickers, "created_date", ["ticker"])
    tickers = read_model(spark, store.stg_tickers, schemas.STG_TICKERS)
    ticker_rows = run_tests(tickers, "stg_tickers", STG_TICKERS_TESTS).collect()
    results = results.unionByName(spark.createDataFrame(ticker_rows, _RESULT_SCHEMA))
    if all(r["status"] == "pass" for r in ticker_rows):
        materialize(daily_mentions(tickers), store.mart, "date", ["ticker"])
    return results


def rebuild_models(spark: SparkSession, raw: DataFrame, store: ModelStore, results_path: str) -> None:
    """Rebuild all three models whatever their tests say, and store the test results."""
    materialize(stg_posts(raw), store.stg_posts, "created_date", ["reddit_id"])
    posts = read_model(spark, store.stg_posts, schemas.STG_POSTS)
    materialize(stg_tickers(posts), store.stg_tickers, "created_date", ["ticker"])
    tickers = read_model(spark, store.stg_tickers, schemas.STG_TICKERS)
    materialize(daily_mentions(tickers), store.mart, "date", ["ticker"])
    results = run_tests(posts, "stg_posts", STG_POSTS_TESTS).unionByName(run_tests(tickers, "stg_tickers", STG_TICKERS_TESTS))
    results.write.mode("overwrite").parquet(results_path)


def changed_post_ids(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Post ids whose raw rows differ between two versions of the same raw days.

    Rows are compared as a multiset: an id is changed when one of its rows
    occurs a different number of times in the two versions.  Both sides are
    counted with a partial aggregation before the full outer join.
    """
    cols = schemas.RAW.fieldNames()
    a = old_rows.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_old"))
    b = new_rows.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_new"))
    cond = [a[c].eqNullSafe(b[c]) for c in cols]
    diff = a.join(b, cond, "full_outer").where(
        ~F.coalesce(F.col("_old"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_new"), F.lit(0)))
    )
    return diff.select(F.coalesce(a["id"], b["id"]).alias("id")).distinct()


def _rows_of_ids(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Raw rows of the given post ids (null ids match null)."""
    keyed = ids.select(F.col("id").alias("_id")).distinct()
    return raw.join(keyed, raw["id"].eqNullSafe(keyed["_id"]), "left_semi")


def _latest_times(raw: DataFrame) -> DataFrame:
    """Creation time of each post's latest sighting: the largest, as it leads the order of sightings.

    Reads ids and times only, no texts.
    """
    return raw.groupBy("id").agg(F.max("created_utc").alias("created_utc"))


def post_dates(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Creation days of the given posts as the models see them (latest sighting wins)."""
    return _latest_times(_rows_of_ids(raw, ids)).select(created_date("created_utc").alias("date")).distinct()


def mart_for_dates(raw: DataFrame, dates: DataFrame) -> DataFrame:
    """The mart rows of the given creation days only.

    A narrow scan finds the posts of those days and the load days that hold
    their latest sightings; texts are read from those load days only.
    """
    days = dates.select(F.col("date").alias("_date")).distinct()
    times = _latest_times(raw).withColumn("_day", created_date("created_utc"))
    posts = times.join(days, times["_day"].eqNullSafe(days["_date"]), "left_semi")
    posts = posts.select(F.col("id").alias("_id"), F.col("created_utc").alias("_time")).checkpoint(eager=True)
    latest = raw["id"].eqNullSafe(posts["_id"]) & raw["created_utc"].eqNullSafe(posts["_time"])
    # Load days are bounded by the calendar.
    load_days = [r[0] for r in raw.join(posts, latest, "left_semi").select("ingest_date").distinct().collect()]
    return daily_mentions(stg_tickers(stg_posts(raw.where(F.col("ingest_date").isin(load_days)).join(posts, latest, "left_semi"))))


def upsert_mart_days(
    spark: SparkSession,
    raw_location: str,
    lines: DataFrame,
    mart_table: str,
    mart_location: str,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Load landing lines into the raw table, then rewrite only the mart days that can change.

    The changed posts are found by comparing the reloaded raw days before
    and after the load; their creation days before and after are the days
    rewritten.  Days that end up without rows are cleared through the
    table, every other mart day is left untouched.  Returns the stored mart.
    """
    shared_dir(spark)
    parsed = parse_landing(lines).checkpoint(eager=True)
    new_rows = conform_raw(parsed.where("_valid").select(*schemas.LANDING_COLUMNS, "ingest_date"))
    # Loaded days are bounded by the batch's time span.
    load_days = [r[0] for r in new_rows.select("ingest_date").distinct().collect()]
    old_raw = read_raw(spark, raw_location)
    old_rows = old_raw.where(F.col("ingest_date").isin(load_days)).checkpoint(eager=True)
    changed = changed_post_ids(old_rows, new_rows).checkpoint(eager=True)
    old_dates = post_dates(old_raw, changed).checkpoint(eager=True)
    if quarantine_root is not None:
        parsed.where("not _blank and not _valid").select(*lines.columns).write.mode("append").parquet(quarantine_root)
    # The raw table as it will be.  It is written last: after a stop between the
    # writes, a rerun still finds the same posts changed and rewrites their days.
    new_raw = old_raw.where(~F.col("ingest_date").isin(load_days)).unionByName(new_rows.select(*old_raw.columns))
    dates = old_dates.unionByName(post_dates(new_raw, changed)).distinct().checkpoint(eager=True)
    fresh = mart_for_dates(new_raw, dates).checkpoint(eager=True)
    overwrite_partition(fresh, mart_location, "date")
    present = fresh.select(F.col("date").alias("_d")).distinct()
    # Days left without any row: a handful at most, each cleared by a static overwrite.
    emptied = dates.join(present, dates["date"].eqNullSafe(present["_d"]), "left_anti").collect()
    for row in emptied:
        clear_mart_day(spark, mart_table, row["date"])
    overwrite_partition(new_rows, raw_location)
    return read_model(spark, mart_location, schemas.MART)


def clear_mart_day(spark: SparkSession, mart_table: str, day) -> None:
    """Remove every row of one mart day; None is the day of posts without a creation time."""
    clear_day(spark, mart_table, "date", day, "CAST(NULL AS STRING), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT)")


def clear_day(spark: SparkSession, table: str, column: str, day, columns: str) -> None:
    """Remove one day of a day-partitioned table through a static overwrite with no rows."""
    value = "NULL" if day is None else f"DATE'{day.isoformat()}'"
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {value}) SELECT {columns} WHERE false")


def ensure_mart_table(spark: SparkSession, name: str, location: str) -> None:
    """Register the date-partitioned mart table at ``location`` when absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (ticker STRING, mentions BIGINT, avg_sentiment DOUBLE, "
        f"total_engagement BIGINT, date DATE) USING parquet PARTITIONED BY (date) LOCATION '{location}'"
    )

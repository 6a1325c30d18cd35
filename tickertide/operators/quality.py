"""Data-quality checks.

Row checks return the offending rows or keys, so an empty result means the
check passed.  ``quality_report`` runs a suite as one aggregation per input
and ``require`` stops a batch when any check fails, before anything is
written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ticker shape: the whole value is 1 to 5 capitals A-Z.
TICKER_SHAPE = r"\A[A-Z]{1,5}\z"
# Post id shape: the whole value is 1 to 12 characters from 0-9 and a-z.
POST_ID_SHAPE = r"\A[0-9a-z]{1,12}\z"


class QualityError(RuntimeError):
    """Raised when a quality gate fails; the batch must not be written."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, unchanged and with repeats."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str | Sequence[str]) -> DataFrame:
    """Each non-null key on more than one row, with ``n`` its row count.

    The row-count form of the check is the sum of ``n``.  Counting is a
    partial aggregation, so a hot key is summed per partition first.
    """
    cols = [column] if isinstance(column, str) else list(column)
    nonnull = df
    for c in cols:
        nonnull = nonnull.where(F.col(c).isNotNull())
    return nonnull.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose ``column`` is below ``low`` or above ``high`` (both inclusive bounds)."""
    cond = F.lit(False)
    if low is not None:
        cond = cond | (F.col(column) < low)
    if high is not None:
        cond = cond | (F.col(column) > high)
    return df.where(cond)


def type_name(dtype: T.DataType) -> str:
    """Spark type name in upper case, e.g. STRING or BIGINT."""
    return dtype.simpleString().upper()


def check_type(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per checked column: expected and actual type names and whether they agree.

    Only the schema is consulted; no data is read.
    """
    spark = SparkSession.getActiveSession() or df.sparkSession
    schema = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, expected in columns.items():
        actual = type_name(schema[name]) if name in schema else None
        rows.append((name, expected.upper(), actual, actual == expected.upper()))
    return spark.createDataFrame(
        rows, "column_name string, expected string, actual string, passed boolean"
    )


def check_accepted_values(df: DataFrame, column: str, values: DataFrame | Iterable[str]) -> DataFrame:
    """Each non-null value outside the accepted set, with ``rows`` its row count.

    Matching is exact and case-sensitive.  A table of accepted
    values is applied with an anti-join.
    """
    present = df.where(F.col(column).isNotNull())
    if isinstance(values, DataFrame):
        accepted = values.select(F.col(values.columns[0]).alias(column)).distinct()
        outside = present.join(accepted, column, "left_anti")
    else:
        outside = present.where(~F.col(column).isin(list(values)))
    return outside.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def check_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-null ``column`` does not match ``pattern`` (anchor it to test the whole value)."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.rlike(pattern))


@dataclass(frozen=True)
class Check:
    """One check of a suite: kind is not_null, unique, range, type, accepted_values or pattern."""

    kind: str
    column: str
    low: object = None
    high: object = None
    dtype: str | None = None
    values: tuple = ()
    pattern: str | None = None
    within: tuple = ()


_REPORT_SCHEMA = "check string, column_name string, failures bigint, passed boolean"


def mart_grain_violations(mart: DataFrame) -> DataFrame:
    """Keys on more than one mart row with their row count ``n``, and each row without a ticker."""
    repeated = mart.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    null_tickers = mart.where(F.col("ticker").isNull()).select("ticker", "date", F.lit(1).cast("long").alias("n"))
    return repeated.where(F.col("ticker").isNotNull()).unionByName(null_tickers)


def quality_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run a suite: one row per check with ``failures`` and ``passed``.

    Row checks share one aggregation of ``count_if``; each uniqueness check is
    one grouping whose failures are the rows sharing a key.  A type check
    counts 1 when it fails.  An empty input passes every check.
    """
    spark = df.sparkSession
    row_checks = [c for c in checks if c.kind in ("not_null", "range", "accepted_values", "pattern")]
    parts: list[DataFrame] = []
    if row_checks:
        aggs = []
        for i, c in enumerate(row_checks):
            col = F.col(c.column)
            if c.kind == "not_null":
                bad = col.isNull()
            elif c.kind == "range":
                bad = F.lit(False)
                if c.low is not None:
                    bad = bad | (col < c.low)
                if c.high is not None:
                    bad = bad | (col > c.high)
            elif c.kind == "accepted_values":
                bad = col.isNotNull() & ~col.isin(list(c.values))
            else:
                bad = col.isNotNull() & ~col.rlike(c.pattern)
            aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"_c{i}"))
        agg = df.agg(*aggs)
        stack = [
            F.struct(F.lit(c.kind).alias("check"), F.lit(c.column).alias("column_name"), F.col(f"_c{i}").alias("failures"))
            for i, c in enumerate(row_checks)
        ]
        parts.append(agg.select(F.explode(F.array(*stack)).alias("r")).select("r.*"))
    for c in checks:
        if c.kind == "unique":
            keys = list(c.within) + [c.column]
            dup = check_unique(df, keys)
            parts.append(
                dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures")).select(
                    F.lit("unique").alias("check"), F.lit(c.column).alias("column_name"), "failures"
                )
            )
    type_rows = []
    schema = {f.name: f.dataType for f in df.schema.fields}
    for c in checks:
        if c.kind == "type":
            ok = c.column in schema and type_name(schema[c.column]) == c.dtype.upper()
            type_rows.append(("type", c.column, 0 if ok else 1))
    if type_rows:
        parts.append(spark.createDataFrame(type_rows, "check string, column_name string, failures bigint"))
    if not parts:
        return spark.createDataFrame([], _REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", "column_name", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))


def require(report: DataFrame) -> list:
    """Collect a (small) report and raise ``QualityError`` if any check failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']}({r['column_name']})={r['failures']}" for r in failed)
        raise QualityError(f"quality gate failed: {detail}")
    return rows


# The suite run on every extracted ingest batch before anything is written.
INGEST_CHECKS = (
    Check("not_null", "id"),
    Check("unique", "id", within=("run_id",)),
    Check("range", "engagement", low=0),
    Check("type", "id", dtype="STRING"),
    Check("type", "subreddit", dtype="STRING"),
    Check("type", "title", dtype="STRING"),
)

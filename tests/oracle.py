"""Compare a Spark job with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["listings", "raw_posts", "landing_lines", "manifests", "prices", "communities", "symbols"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_result, duck_result) -> list[str]:
    """Differences between two (columns, rows) results as multisets; empty when equal."""
    (sc, sr), (dc, dr) = spark_result, duck_result
    problems = []
    if list(sc) != list(dc):
        problems.append(f"columns differ: spark {sc} duckdb {dc}")
    a = Counter(tuple(_norm(v) for v in r) for r in sr)
    b = Counter(tuple(_norm(v) for v in r) for r in dr)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark {len(sr)} duckdb {len(dr)}; only spark {only_s}; only duckdb {only_d}"
        )
    return problems

"""Checked reads of the pipeline's stored tables.

Parquet carries its own schema, so nothing is inferred; the stored schema is
compared with the declared one and a mismatch is rejected before any data
is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickertide import schemas


class SchemaMismatch(ValueError):
    """Stored columns or types differ from the declared schema."""


# Declared schema of each stored table, by table name.
DECLARED = {
    "listings": schemas.LISTING,
    "raw_posts": schemas.RAW,
    "landing_lines": schemas.LANDING_LINES,
    "manifests": schemas.MANIFEST_LINES,
    "prices": schemas.PRICES,
    "communities": schemas.COMMUNITIES,
    "sentiment_model": schemas.SENTIMENT_MODEL,
    "symbols": schemas.SYMBOLS,
    "entity_model": schemas.ENTITY_MODEL,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    # Both timestamp flavours hold instants in these tables.
    ts = (T.TimestampType, T.TimestampNTZType)
    if isinstance(a, ts) and isinstance(b, ts):
        return type(a) is type(b)
    return a == b


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless the columns and types equal the declaration."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want] or not all(
        _same_type(a, b) for (_, a), (_, b) in zip(got, want)
    ):
        raise SchemaMismatch(
            f"stored schema {actual.simpleString()} differs from declared {declared.simpleString()}"
        )


def read_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a Parquet table and reject it if its schema is not the declared one."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the pipeline's tables from a folder of Parquet tables, schema checked."""
    return read_checked(spark, table_path(tables_dir, name), DECLARED[name])


def read_listing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captured listings with the declared 13-column schema.

    Parquet input is checked against the declaration; JSON capture files are
    parsed with the declared schema in fail-fast mode, so a malformed
    capture stops the read instead of becoming nulls.
    """
    if fmt == "parquet":
        return read_checked(spark, path, schemas.LISTING)
    return spark.read.schema(schemas.LISTING).option("mode", "FAILFAST").format(fmt).load(path)


def scan_table(spark: SparkSession, name_or_path: str, declared: T.StructType | None = None) -> DataFrame:
    """Full scan of a catalog table or a Parquet folder, schema-checked when ``declared`` is given."""
    if "/" in name_or_path:
        df = spark.read.parquet(name_or_path)
    else:
        df = spark.table(name_or_path)
    if declared is not None:
        check_schema(df.schema, declared)
    return df

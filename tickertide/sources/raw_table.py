"""The day-partitioned raw posts table and the date-partitioned models."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickertide import schemas


def ensure_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType = schemas.RAW,
    partition_col: str = schemas.RAW_PARTITION,
) -> DataFrame:
    """Create a Parquet table at ``location`` when absent; an existing table is left as it is.

    By default this is the raw posts table, partitioned by its load day.
    Returns one row per column: its type name in upper case and whether it
    is the partition column.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schemas.ddl(schema)}) USING parquet "
        f"PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )
    # Folders already at the location are registered as partitions (metadata only).
    _recover_partitions(spark, name)
    return describe_table(spark, name)


def _recover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition folders found at a table's location; none when it does not exist yet."""
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception as e:
        if "does not exist" not in str(e) and "PATH_NOT_FOUND" not in str(e):
            raise


def refresh_table(spark: SparkSession, name: str) -> None:
    """Bring a catalog table up to date after its files were written by path.

    New partition folders are registered and cached file listings dropped,
    so ``spark.table(name)`` sees the same rows as a read of the location.
    """
    _recover_partitions(spark, name)
    spark.catalog.refreshTable(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names, upper-case type names and partition flags of a catalog table."""
    rows = [(c.name, c.dataType.upper(), bool(c.isPartition)) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")


def read_or_empty(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with its declared columns; one that was never written has no rows."""
    try:
        stored = spark.read.schema(schema).parquet(location)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return stored.select(*schema.fieldNames())


def read_raw(spark: SparkSession, location: str) -> DataFrame:
    """The raw table's rows with the declared schema; none before the first load."""
    return read_or_empty(spark, location, schemas.RAW)


def overwrite_partition(df: DataFrame, location: str, partition_col: str = schemas.RAW_PARTITION) -> None:
    """Replace exactly the ``partition_col`` values present in ``df``; other partitions stay.

    Rows are rebalanced on the partition column, so a day is written as few
    files, while adaptive execution splits a day too large for one task.
    An empty input replaces nothing.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(location)
    )


def materialize(df: DataFrame, location: str, partition_col: str, sort_by: list[str] | None = None) -> None:
    """Replace a whole model with a table partitioned by ``partition_col``.

    With ``sort_by``, rows are sorted within each written file, so Parquet's
    min/max statistics let filters on those columns skip row groups.
    """
    df = df.hint("rebalance", partition_col)
    if sort_by:
        df = df.sortWithinPartitions(partition_col, *sort_by)
    (
        df
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(location)
    )


def read_model(spark: SparkSession, location: str, schema) -> DataFrame:
    """A materialised model with its declared schema and column order."""
    return spark.read.schema(schema).parquet(location).select(*schema.fieldNames())

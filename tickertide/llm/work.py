"""Intermediate tables of long jobs and the division of documents into blocks."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.session import new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    """Change one session setting for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _shuffles_dropped(spark: SparkSession):
    """Let Spark delete the shuffle files of each query as soon as it has ended."""
    return _setting(spark, _CLEANUP, "true")


def arrow_batches(spark: SparkSession, rows: int):
    """Hand Python at most ``rows`` rows at once in what runs meanwhile; for rows that are much larger than usual."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def cut(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The written table replaces the plan behind it, so a lost executor costs
    at most the tasks that were running, and shuffle files of finished steps
    do not pile up.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, label)
    with _shuffles_dropped(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class Slot:
    """A new folder that holds one intermediate table at a time."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._folder = spark, new_work_dir(spark, label)

    def write(self, df: DataFrame) -> DataFrame:
        """Write a table in place of the last one, which ``df`` must not read, and read it back."""
        with _shuffles_dropped(self._spark):
            df.write.mode("overwrite").parquet(self._folder)
        return self._spark.read.schema(df.schema).parquet(self._folder)

    def clear(self) -> None:
        """Give back the room of a table that is no longer needed."""
        self.write(self._spark.range(0))


class Stages:
    """Successive states of one table, of which only the last two take up room."""

    def __init__(self, spark: SparkSession, label: str):
        self._slots = [Slot(spark, label) for _ in range(2)]

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next state, which may read the last one, and read it back; older ones are gone."""
        self._slots.reverse()
        return self._slots[0].write(df)


def block_count(texts: DataFrame, column: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the texts fill; at least one for each shuffle partition."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(total) // block_bytes))

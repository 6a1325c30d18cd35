"""Shared job plumbing: session preparation and checked table reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.session import new_work_dir, prepare
from tickertide.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, read with its declared schema in a UTC session."""
    return read_table(prepare(spark), tables_dir, name)


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one job run inside the shared checkpoint folder."""
    return new_work_dir(prepare(spark), label)

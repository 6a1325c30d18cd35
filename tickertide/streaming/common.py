"""Shared stream plumbing: file sources and running a query to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream over files arriving under ``path``, oldest first, read with ``schema``."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle`` on each micro-batch until every arrived file is processed.

    ``handle`` must be idempotent per batch id: after a failure the last
    batch is run again with the same id.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query

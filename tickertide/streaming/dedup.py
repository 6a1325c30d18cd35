"""Emit each post id once per UTC hour of capture from a stream of listings.

The hour is the keyed state: ``dropDuplicates`` on (id, hour_start) with a
two-hour watermark on hour_start.  State for hours older than the allowance
is dropped, so it stays bounded; an id seen again in a later hour is
emitted again.  (``dropDuplicatesWithinWatermark`` on the id alone would
also drop that later-hour repeat.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.functions.time import hour_start
from tickertide.schemas import LISTING
from tickertide.streaming.common import file_stream

DEFAULT_LATENESS = "2 hours"


def dedup_stream_hourly(stream: DataFrame, ts_col: str = "fetched_at", lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """One row per distinct (id, hour_start); which duplicate row is kept is not fixed."""
    with_hour = stream.withColumn("hour_start", hour_start(F.col(ts_col).cast("timestamp")))
    return with_hour.withWatermark("hour_start", lateness).dropDuplicates(["id", "hour_start"])


def run_dedup_stream(
    spark: SparkSession,
    src: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Deduplicate arriving capture files into a Parquet sink; returns the sink's (id, hour_start).

    The file sink commits each micro-batch in its log, so a restart emits
    no key twice.
    """
    stream = file_stream(spark, src, LISTING, fmt, max_files_per_trigger)
    out = dedup_stream_hourly(stream).select("id", "hour_start")
    query = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select("id", "hour_start")

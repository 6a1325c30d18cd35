"""The landing zone: JSON lines under ingest_date=YYYY-MM-DD/hour=HH folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide.functions.time import finite
from tickertide.operators.landing import quarantine, valid_records
from tickertide.schemas import LANDING_COLUMNS, PARTITION_FIELDS

DEFAULT_CODEC = "snappy"
LANDING_FILES = "ingest_date date, hour string, file_name string"

# Schema used to read landing files as text: the hour folder stays a string.
_TEXT_WITH_PARTITIONS = T.StructType([T.StructField("value", T.StringType())] + PARTITION_FIELDS)


def write_landing(records: DataFrame, root: str, codec: str = DEFAULT_CODEC, observation: Observation | None = None) -> None:
    """Append records as UTF-8 JSON lines, one compressed file set per (ingest_date, hour).

    Explicit nulls are written, also for a creation time that is no finite
    number (JSON has none of those), non-ASCII text is kept unescaped, and earlier
    files stay in place.  Rows are rebalanced on the folder columns, so an
    hour is written by one task (or a few, when it is too large for one)
    instead of every task writing a small file into every hour.  Given an
    ``Observation``, the record count and day range are collected by the
    write itself, with no extra job.  Callers skip the call for an empty batch, so an
    empty batch writes nothing.
    """
    if observation is not None:
        records = records.observe(
            observation,
            F.count(F.lit(1)).alias("records"),
            F.min("ingest_date").alias("first_day"),
            F.max("ingest_date").alias("last_day"),
        )
    (
        records.withColumn("created_utc", finite("created_utc"))
        .select(*LANDING_COLUMNS, "ingest_date", "hour")
        .hint("rebalance", "ingest_date", "hour")
        .write.mode("append")
        .partitionBy("ingest_date", "hour")
        .option("compression", codec)
        .option("ignoreNullFields", "false")
        .json(root)
    )


def _nothing_landed(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of the landing zone by folder and name; none when nothing was ever landed.

    Only the folders are listed: no file is opened.
    """
    try:
        files = spark.read.format("binaryFile").load(root)
    except AnalysisException as e:
        if not _nothing_landed(e):
            raise
        return spark.createDataFrame([], LANDING_FILES)
    path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(path, "/ingest_date=([^/]+)/", 1).cast("date").alias("ingest_date"),
        F.regexp_extract(path, "/hour=([^/]+)/", 1).alias("hour"),
        F.col("_metadata.file_name").alias("file_name"),
    )


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every physical line of the landing files with its folder and file name; none when nothing was ever landed.

    Compressed files are decompressed by their extension.  ``line_no`` is not
    known from a distributed text scan; use the file name for provenance.
    """
    try:
        df = spark.read.schema(_TEXT_WITH_PARTITIONS).text(root, lineSep="\n")
    except AnalysisException as e:
        if not _nothing_landed(e):
            raise
        return spark.createDataFrame([], f"{LANDING_FILES}, line string")
    return df.select("ingest_date", "hour", F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_landing(spark: SparkSession, root: str, ingest_dates: list | None = None) -> DataFrame:
    """Valid landing records with their ingest_date and hour; invalid lines are left out.

    Given ``ingest_dates``, only those day folders are scanned (partition
    pruning on the folder column).
    """
    lines = read_landing_lines(spark, root)
    if ingest_dates is not None:
        lines = lines.where(F.col("ingest_date").isin(list(ingest_dates)))
    return valid_records(lines, keep=["ingest_date", "hour"])


def quarantine_landing(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Invalid non-blank landing lines; written to ``root`` as Parquet when given."""
    bad = quarantine(lines)
    if root is not None:
        bad.write.mode("append").parquet(root)
    return bad


def recompress_landing(spark: SparkSession, src: str, dst: str, codec: str = "gzip") -> DataFrame:
    """Rewrite the landing zone with another codec, same lines and folders; returns the copy.

    Lines are copied as text, blank ones included; the source is only read.
    """
    df = spark.read.schema(_TEXT_WITH_PARTITIONS).text(src, lineSep="\n")
    df.write.mode("append").partitionBy("ingest_date", "hour").option("compression", codec).text(dst)
    back = spark.read.schema(_TEXT_WITH_PARTITIONS).text(dst, lineSep="\n")
    return back.select("ingest_date", "hour", F.col("value").alias("line"))


def write_landing_lines(lines: DataFrame, root: str, codec: str = DEFAULT_CODEC, mode: str = "append") -> None:
    """Write stored landing lines (ingest_date, hour, line) back as files in their folders.

    Lines keep their order within each hour when ``file_name`` and
    ``line_no`` are given.  With mode "overwrite" they replace the whole landing zone.
    """
    order = [c for c in ("ingest_date", "hour", "file_name", "line_no") if c in lines.columns]
    (
        lines.hint("rebalance", "ingest_date", "hour")
        .sortWithinPartitions(*order)
        .select(F.col("line").alias("value"), "ingest_date", "hour")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("ingest_date", "hour")
        .option("compression", codec)
        .text(root)
    )

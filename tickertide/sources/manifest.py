"""The manifest store: a sorted list of ids per landing hour, as text files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide.operators.manifest import manifest_ids
from tickertide.schemas import MANIFEST_LINES, PARTITION_FIELDS

_TEXT_WITH_PARTITIONS = T.StructType([T.StructField("value", T.StringType())] + PARTITION_FIELDS)


def read_manifest_lines(spark: SparkSession, root: str, ingest_date=None, hour: str | None = None) -> DataFrame:
    """Stored manifest lines per (ingest_date, hour); a missing store is empty.

    Given ``ingest_date`` and/or ``hour``, only those folders are scanned.
    """
    try:
        df = spark.read.schema(_TEXT_WITH_PARTITIONS).text(root, lineSep="\n")
        df.schema  # resolves the path now, so a missing store is caught here
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], MANIFEST_LINES)
    if ingest_date is not None:
        df = df.where(F.col("ingest_date") == F.lit(ingest_date).cast("date"))
    if hour is not None:
        df = df.where(F.col("hour") == hour)
    return df.select("ingest_date", "hour", F.col("value").alias("line"))


def read_manifest(spark: SparkSession, root: str, ingest_date=None, hour: str | None = None) -> DataFrame:
    """The ids already landed per (ingest_date, hour): stripped, non-blank, distinct."""
    return manifest_ids(read_manifest_lines(spark, root, ingest_date, hour))


def write_manifest(merged_ids: DataFrame, root: str) -> None:
    """Replace the id list of each hour present in ``merged_ids`` with its sorted ids.

    Only those hours' folders are replaced (dynamic partition overwrite);
    every other hour is untouched.  Ids are dealt out in ranges of their order,
    so a long hour is written by several tasks.  Its files, in the order of their
    names, are then one sorted list with one id per line.
    """
    (
        merged_ids.select("ingest_date", "hour", "id")
        .repartitionByRange("ingest_date", "hour", "id")
        .sortWithinPartitions("ingest_date", "hour", "id")
        .select(F.col("id").alias("value"), "ingest_date", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date", "hour")
        .text(root)
    )


def read_manifest_numbered(spark: SparkSession, root: str) -> DataFrame:
    """Stored manifest lines with their 1-based line number in the hour's list.

    Each file is read whole, so that line positions are observed, not derived.
    The lines of an hour's earlier files are added to them.  A trailing newline
    does not make an extra line.
    """
    files = spark.read.schema(_TEXT_WITH_PARTITIONS).text(root, wholetext=True)
    # Files are numbered by the task that wrote them.
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    lines = F.split(F.regexp_replace("value", r"\n$", ""), "\n")
    files = files.select("ingest_date", "hour", F.struct(task.alias("task"), F.col("_metadata.file_name").alias("name")).alias("file"), lines.alias("ids"))
    earlier = Window.partitionBy("ingest_date", "hour").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    lengths = files.select("ingest_date", "hour", "file", F.size("ids").alias("size"))
    offsets = lengths.select("file", "ingest_date", "hour", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = files.select("ingest_date", "hour", "file", F.posexplode("ids").alias("at", "id")).join(offsets, ["ingest_date", "hour", "file"])
    return placed.select("ingest_date", "hour", (F.col("before") + F.col("at") + 1).cast("int").alias("line_no"), "id")

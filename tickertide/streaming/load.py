"""Load landing files into the raw table as they arrive, and optionally rebuild the models.

Each micro-batch parses its lines once, quarantines the invalid ones and
stages the valid rows under its batch id (a replay overwrites the same
folder, so staging is idempotent).  Every day the batch touches is then
replaced in the raw table by all valid rows staged for that day so far.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide import schemas
from tickertide.operators.ingest import conform_raw
from tickertide.operators.landing import parse_landing
from tickertide.plans.models import ModelStore, rebuild_models
from tickertide.sources.raw_table import overwrite_partition, read_raw
from tickertide.streaming.common import file_stream, run_batches

_LINES = T.StructType([T.StructField("value", T.StringType())] + schemas.PARTITION_FIELDS)


def landing_line_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving landing files as lines with their folder and file."""
    stream = file_stream(spark, src, _LINES, "text", max_files_per_trigger, {"lineSep": "\n"})
    return stream.select(
        "ingest_date", "hour", F.input_file_name().alias("file_name"), F.col("value").alias("line")
    )


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged raw rows under ``root`` (folders batch_id=/ingest_date=); none when absent."""
    schema = T.StructType(list(schemas.RAW.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(root).select(*schemas.RAW.fieldNames())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.RAW)


def run_load_stream(
    spark: SparkSession,
    src: str,
    raw_location: str,
    staging_root: str,
    quarantine_root: str,
    checkpoint: str,
    models: ModelStore | None = None,
    results_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load arriving landing files into the raw table; returns the raw table at the end.

    With ``models``, the three models are rebuilt in full after each
    successful load (a late post updates its creation day, with no
    cutoff) and their tests are recorded under ``results_root``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landing(batch).persist()
        try:
            bad = parsed.where("not _blank and not _valid").select(*batch.columns)
            bad.write.mode("overwrite").parquet(f"{quarantine_root}/batch_id={batch_id}")
            valid = conform_raw(parsed.where("_valid").select(*schemas.LANDING_COLUMNS, "ingest_date"))
            valid.write.mode("overwrite").partitionBy("ingest_date").parquet(f"{staging_root}/batch_id={batch_id}")
        finally:
            parsed.unpersist()
        # The days one batch touches are few; each is rebuilt from the rows staged
        # for it by every batch so far, reading only those day folders.
        days = [r[0] for r in staged_rows(spark, f"{staging_root}/batch_id={batch_id}").select("ingest_date").distinct().collect()]
        if days:
            staged = staged_rows(spark, staging_root).where(F.col("ingest_date").isin(days))
            overwrite_partition(staged, raw_location)
        if models is not None:
            rebuild_models(spark, read_raw(spark, raw_location), models, f"{results_root}/batch_id={batch_id}")

    stream = landing_line_stream(spark, src, max_files_per_trigger)
    run_batches(stream, handle, checkpoint)
    return read_raw(spark, raw_location)

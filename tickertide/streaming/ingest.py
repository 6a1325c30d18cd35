"""The hourly ingest run continuously over arriving capture files.

Each micro-batch goes through the batch ingest with the manifest as
extended by earlier micro-batches.  Capture files must hold whole runs, and
arrive in capture order, so that one run is never split across
micro-batches.  Without a limit of files per trigger, a micro-batch takes
all that has arrived, so a run may then consist of several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide.functions.records import DEFAULT_HOST
from tickertide.operators.ingest import first_per_key
from tickertide.plans.ingest import LANDED_COLUMNS, IngestStore, ingest_batch
from tickertide.schemas import LISTING, LISTING_COLUMNS
from tickertide.sources.landing import read_landing
from tickertide.sources.manifest import read_manifest_lines
from tickertide.streaming.common import file_stream, run_batches


def run_ingest_stream(
    spark: SparkSession,
    src: str,
    communities: DataFrame | list[str],
    store: IngestStore,
    checkpoint: str,
    initial_manifest: DataFrame | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
    host: str = DEFAULT_HOST,
    extra_schema: list | None = None,
) -> DataFrame:
    """Ingest arriving capture files; returns every landed record, each key once.

    Landing is at least once: a micro-batch replayed after a crash between
    its landing and manifest writes lands its records again, and the
    result keeps one row per (ingest_date, hour, id).
    """
    schema = T.StructType(list(LISTING.fields) + list(extra_schema or []))

    def handle(batch: DataFrame, batch_id: int) -> None:
        manifest = read_manifest_lines(spark, store.manifest_root)
        if initial_manifest is not None:
            manifest = manifest.unionByName(initial_manifest.select("ingest_date", "hour", "line"))
        ingest_batch(spark, batch.select(*LISTING_COLUMNS), communities, manifest, store, host=host)

    stream = file_stream(spark, src, schema, fmt, max_files_per_trigger)
    run_batches(stream, handle, checkpoint, None)
    return landed_records(spark, store.landing_root)


def landed_records(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landing zone read back with one row per (ingest_date, hour, id)."""
    landed = read_landing(spark, landing_root)
    ordered = landed.withColumn("_order", F.lit(0))
    return first_per_key(ordered, ["ingest_date", "hour", "id"], "_order").select(*LANDED_COLUMNS)

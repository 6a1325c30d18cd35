"""The hourly ingest as one Spark plan with a gate and three writes.

listing -> communities, list limit, filters, first capture per run -> records
-> quality gate -> drop ids already landed that hour -> land JSON lines ->
extend the hour manifests -> replace each touched raw day with every landed
hour of that day.

The landing write comes before the manifest write: a crash between them
lands a record again next time (at-least-once), and the models remove the
repeat.  The new records are checkpointed to the shared folder before any
write, because the manifest they were filtered against is rewritten later in
the same run.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickertide.functions.records import DEFAULT_HOST
from tickertide.operators.ingest import (
    DEFAULT_LIMIT,
    DEFAULT_MIN_ENGAGEMENT,
    conform_raw,
    drop_seen,
    extract_batch,
    first_per_key,
    to_record,
    with_ingest_partition,
)
from tickertide.operators.manifest import manifest_ids, merge_manifest, touched_hours
from tickertide.operators.quality import INGEST_CHECKS, quality_report, require
from tickertide.session import shared_dir
from tickertide.sources.landing import DEFAULT_CODEC, read_landing, write_landing
from tickertide.sources.manifest import write_manifest
from tickertide.sources.raw_table import overwrite_partition

LANDED_COLUMNS = [
    "id",
    "subreddit",
    "title",
    "selftext",
    "ups",
    "num_comments",
    "engagement",
    "permalink",
    "created_utc",
    "ingest_date",
    "hour",
]


@dataclass(frozen=True)
class IngestStore:
    """Where an ingest run writes: landing zone, manifest store and raw table."""

    landing_root: str
    manifest_root: str
    raw_root: str


def batch_records(
    listing: DataFrame,
    communities: DataFrame | Iterable[str],
    host: str = DEFAULT_HOST,
    limit: int = DEFAULT_LIMIT,
    min_engagement: int = DEFAULT_MIN_ENGAGEMENT,
) -> DataFrame:
    """The extracted batch as landing records with run_id, fetch_seq and landing partition."""
    return with_ingest_partition(to_record(extract_batch(listing, communities, limit, min_engagement), host))


def new_records(records: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Records not yet in their hour's manifest, the first capture per (ingest_date, hour, id).

    Within one hour a later run sees the ids landed by an earlier run, so
    over many runs this keeps the least fetch_seq per (ingest_date, hour, id).
    """
    return first_per_key(drop_seen(records, manifest_ids(manifest_lines)), ["ingest_date", "hour", "id"], "fetch_seq")


def land_batch(
    spark: SparkSession,
    listing: DataFrame,
    communities: DataFrame | Iterable[str],
    manifest_lines: DataFrame,
    store: IngestStore,
    host: str = DEFAULT_HOST,
    limit: int = DEFAULT_LIMIT,
    min_engagement: int = DEFAULT_MIN_ENGAGEMENT,
    codec: str = DEFAULT_CODEC,
    observation: Observation | None = None,
) -> tuple[DataFrame, list]:
    """Check the batch, land its new records and extend the hour manifests.

    Returns the landed records and the landing days of the whole batch.
    """
    shared_dir(spark)
    records = batch_records(listing, communities, host, limit, min_engagement).checkpoint(eager=True)
    require(quality_report(records, INGEST_CHECKS))
    # Only the batch's own landing days can hold a matching manifest entry; a
    # batch spans few days, so the list prunes a partitioned manifest store.
    batch_days = [r[0] for r in records.select("ingest_date").distinct().collect()]
    manifest_lines = manifest_lines.where(F.col("ingest_date").isin(batch_days))
    landed = new_records(records, manifest_lines).checkpoint(eager=True)
    if not landed.isEmpty():
        write_landing(landed, store.landing_root, codec, observation)
        hours = touched_hours(landed)
        previous = manifest_ids(manifest_lines).join(hours, ["ingest_date", "hour"], "left_semi")
        merged = merge_manifest(previous, landed).checkpoint(eager=True)
        write_manifest(merged, store.manifest_root)
    return landed, batch_days


def ingest_batch(
    spark: SparkSession,
    listing: DataFrame,
    communities: DataFrame | Iterable[str],
    manifest_lines: DataFrame,
    store: IngestStore,
    host: str = DEFAULT_HOST,
    limit: int = DEFAULT_LIMIT,
    min_engagement: int = DEFAULT_MIN_ENGAGEMENT,
    codec: str = DEFAULT_CODEC,
    observation: Observation | None = None,
) -> DataFrame:
    """Run one ingest over ``listing`` (any number of runs) and return the landed records.

    Raises ``QualityError`` and writes nothing when the batch fails its
    checks.  An empty batch writes nothing.  A rerun over the same input with
    the extended manifest lands nothing, but rebuilds the batch's raw days, so
    it finishes a run that stopped between its writes.  The returned records keep
    ``run_id`` and ``fetch_seq`` for per-run accounting; an ``Observation``
    receives the landed count and day range from the landing write.
    """
    landed, batch_days = land_batch(spark, listing, communities, manifest_lines, store, host, limit, min_engagement, codec, observation)
    # All days of the batch, not only those that gained records: an earlier run
    # may have stopped after its landing write, and this repairs its raw days.
    if batch_days:
        overwrite_partition(conform_raw(read_landing(spark, store.landing_root, batch_days)), store.raw_root)
    return landed


def run_counts(records: DataFrame, landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Records extracted and newly landed per collector run; zero when none."""
    runs = listing.select("run_id").distinct()
    extracted = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("extracted"))
    new = landed.groupBy("run_id").agg(F.count(F.lit(1)).alias("landed"))
    return runs.join(extracted, "run_id", "left").join(new, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("extracted"), F.lit(0)).cast("long").alias("extracted"),
        F.coalesce(F.col("landed"), F.lit(0)).cast("long").alias("landed"),
    )

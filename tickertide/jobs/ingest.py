"""Jobs over captured listings: the ingest steps, the whole ingest and per-run accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.jobs.common import table, work_dir
from tickertide.session import prepare
from tickertide.operators import ingest as op
from tickertide.operators.manifest import manifest_ids
from tickertide.operators.manifest import merge_manifest as merge
from tickertide.plans.ingest import LANDED_COLUMNS, IngestStore, batch_records, new_records
from tickertide.plans.ingest import ingest_batch as run_ingest
from tickertide.plans.ingest import run_counts as count_runs
from tickertide.schemas import LISTING_COLUMNS
from tickertide.sources.tables import read_listing as read_listing_table
from tickertide.sources.tables import table_path


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "listings")


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured listings with the declared schema; any other shape is rejected."""
    return read_listing_table(prepare(spark), table_path(tables_dir, "listings"))


def select_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows from the configured communities, ignoring case."""
    return op.select_communities(_listing(spark, tables_dir), table(spark, tables_dir, "communities"))


def limit_per_community(spark: SparkSession, tables_dir: str, n: int = op.DEFAULT_LIMIT) -> DataFrame:
    """The first n positions of each run's list for each community."""
    return op.limit_per_community(_listing(spark, tables_dir), n)


def with_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows with engagement, the net score plus comment count."""
    return op.with_engagement(_listing(spark, tables_dir))


def filter_min_engagement(spark: SparkSession, tables_dir: str, minimum: int = op.DEFAULT_MIN_ENGAGEMENT) -> DataFrame:
    """Listing rows whose engagement reaches the threshold."""
    return op.filter_min_engagement(op.with_engagement(_listing(spark, tables_dir)), minimum)


def drop_stickied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows that are not pinned."""
    return op.drop_stickied(_listing(spark, tables_dir))


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first capture of each post within each collector run."""
    return op.dedup_first(_listing(spark, tables_dir).select(*LISTING_COLUMNS))


def to_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing records of every listing row, with run_id, fetched_at and fetch_seq."""
    return op.to_record(_listing(spark, tables_dir))


def with_ingest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC landing day and two-digit hour of each captured row."""
    rows = _listing(spark, tables_dir).select("run_id", "fetch_seq", "id", "fetched_at")
    return op.with_ingest_partition(rows)


def drop_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows whose id was not yet landed in their own UTC hour."""
    rows = op.with_ingest_partition(_listing(spark, tables_dir))
    return op.drop_seen(rows, manifest_ids(table(spark, tables_dir, "manifests")))


def conform_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing row shaped as a raw-table row with its load day."""
    return op.conform_raw(op.with_ingest_partition(op.to_record(_listing(spark, tables_dir))))


def missing_communities_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured communities that returned no rows in each collector run."""
    return op.missing_communities_per_run(_listing(spark, tables_dir), table(spark, tables_dir, "communities"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_records(_listing(spark, tables_dir), table(spark, tables_dir, "communities"))


def merge_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's manifest ids united with the ids the ingest lands in that hour."""
    lines = table(spark, tables_dir, "manifests")
    landed = new_records(_records(spark, tables_dir), lines)
    return merge(manifest_ids(lines), landed)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records extracted and newly landed per collector run."""
    records = _records(spark, tables_dir)
    landed = new_records(records, table(spark, tables_dir, "manifests"))
    return count_runs(records, landed, _listing(spark, tables_dir))


def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole hourly ingest over every captured run; returns the landed records.

    Lands JSON lines, extends the hour manifests and replaces the touched raw
    days in a new folder of the shared checkpoint folder.
    """
    root = work_dir(spark, "ingest")
    store = IngestStore(f"{root}/landing", f"{root}/manifests", f"{root}/raw_posts")
    landed = run_ingest(
        spark,
        _listing(spark, tables_dir),
        table(spark, tables_dir, "communities"),
        table(spark, tables_dir, "manifests"),
        store,
    )
    return landed.select(*LANDED_COLUMNS)




def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector run: rows, posts, communities present and missing, pinned and negative shares."""
    return op.run_health(_listing(spark, tables_dir), table(spark, tables_dir, "communities"))

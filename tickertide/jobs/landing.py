"""Jobs over the landing zone, the manifests and the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.jobs.common import table, work_dir
from tickertide.operators import ingest as op
from tickertide.operators import landing as ld
from tickertide.operators import manifest as mf
from tickertide.operators.models import stock_mentions
from tickertide.plans.cycle import run_hourly_cycle as cycle
from tickertide.plans.ingest import IngestStore, batch_records, new_records
from tickertide.plans.load import LoadStore, load_lines_to_raw, load_new_files
from tickertide.plans.models import ModelStore, ensure_mart_table
from tickertide.plans.models import upsert_mart_days as upsert
from tickertide.plans.purge import purge_communities as purge
from tickertide.plans.recover import recover_ingest as recover
from tickertide.sources import landing as lz
from tickertide.sources import manifest as ms
from tickertide.sources import raw_table as rt

_RAW_TABLE_PREFIX = "raw_posts_"


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landing records with their folder, file and line number; invalid lines go to a quarantine."""
    lines = table(spark, tables_dir, "landing_lines")
    lz.quarantine_landing(lines, work_dir(spark, "read-landing") + "/quarantine")
    return ld.valid_records(lines, keep=["ingest_date", "hour", "file_name", "line_no"])


def quarantine_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that fail to parse against the landing schema."""
    return ld.quarantine(table(spark, tables_dir, "landing_lines"))


def landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, valid records and distinct ids per landing hour."""
    return ld.landing_counts(table(spark, tables_dir, "landing_lines"))


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of ids already landed in each UTC hour."""
    return mf.manifest_ids(table(spark, tables_dir, "manifests"))


def sort_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's landed ids with their position in code-point order."""
    return mf.sort_manifest(mf.manifest_ids(table(spark, tables_dir, "manifests")))


def reconcile_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids landed without a manifest entry and manifest entries never landed, per hour."""
    lines = table(spark, tables_dir, "landing_lines")
    landed = ld.valid_records(lines, keep=["ingest_date", "hour"]).where(F.col("id").isNotNull())
    return mf.reconcile_manifest(landed, mf.manifest_ids(table(spark, tables_dir, "manifests")))


def write_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every listing row as a record, then read the landing folder back."""
    root = work_dir(spark, "landing") + "/landing"
    records = op.with_ingest_partition(op.to_record(table(spark, tables_dir, "listings")))
    lz.write_landing(records, root)
    return lz.read_landing(spark, root)


def recompress_landing(spark: SparkSession, tables_dir: str, codec: str = "gzip") -> DataFrame:
    """Rewrite the landing files with another codec and read the copy back as lines."""
    root = work_dir(spark, "recompress")
    src = f"{root}/landing"
    lz.write_landing_lines(table(spark, tables_dir, "landing_lines"), src)
    return lz.recompress_landing(spark, src, f"{root}/landing_{codec}", codec)


def write_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the merged, sorted id list of each hour the ingest lands in; read it back."""
    work = work_dir(spark, "manifest")
    root = f"{work}/manifests"
    lines = table(spark, tables_dir, "manifests")
    landed = new_records(batch_records(table(spark, tables_dir, "listings"), table(spark, tables_dir, "communities")), lines).checkpoint(eager=True)
    lz.write_landing(landed, f"{work}/landing")
    previous = mf.manifest_ids(lines).join(mf.touched_hours(landed), ["ingest_date", "hour"], "left_semi")
    ms.write_manifest(mf.merge_manifest(previous, landed), root)
    return ms.read_manifest_numbered(spark, root)


def _seed_raw_table(spark: SparkSession, tables_dir: str, label: str) -> str:
    """The location of a raw table, in a new work folder, that holds the stored raw_posts rows."""
    location = f"{work_dir(spark, label)}/raw_posts"
    rt.overwrite_partition(table(spark, tables_dir, "raw_posts"), location)
    return location


def ensure_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the day-partitioned raw table when absent and report its columns."""
    root = work_dir(spark, "ensure")
    return rt.ensure_table(spark, _RAW_TABLE_PREFIX + root.rsplit("-", 1)[-1], f"{root}/raw_posts")


def overwrite_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw days present in the listings' records, leaving other days."""
    location = _seed_raw_table(spark, tables_dir, "overwrite")
    records = op.with_ingest_partition(op.to_record(table(spark, tables_dir, "listings")))
    rt.overwrite_partition(op.conform_raw(records), location)
    return rt.read_raw(spark, location)


def load_landing_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load valid landing lines into the raw table, replacing each loaded day whole."""
    location = _seed_raw_table(spark, tables_dir, "load")
    quarantine_root = location.rsplit("/", 1)[0] + "/quarantine"
    return load_lines_to_raw(spark, table(spark, tables_dir, "landing_lines"), location, quarantine_root)


def load_new_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing files that no earlier run has loaded; returns the ledger of loaded files."""
    location = _seed_raw_table(spark, tables_dir, "load-new")
    root = location.rsplit("/", 1)[0]
    lines = table(spark, tables_dir, "landing_lines")
    files = lines.select("ingest_date", "hour", "file_name").distinct()
    return load_new_files(spark, lines, files, LoadStore(location, f"{root}/ledger", f"{root}/quarantine"))


def upsert_mart_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the mart, load the landing lines into raw, then rewrite only the changed mart days."""
    location = _seed_raw_table(spark, tables_dir, "upsert")
    root = location.rsplit("/", 1)[0]
    mart_location = f"{root}/mart"
    mart_name = "mart_" + root.rsplit("-", 1)[-1]
    ensure_mart_table(spark, mart_name, mart_location)
    rt.materialize(stock_mentions(rt.read_raw(spark, location)), mart_location, "date", ["ticker"])
    lines = table(spark, tables_dir, "landing_lines")
    mart = upsert(spark, location, lines, mart_name, mart_location, f"{root}/quarantine")
    # The files stay at their location; only the name that this run registered goes.
    spark.sql(f"DROP TABLE {mart_name}")
    return mart


def _seed_manifests(spark: SparkSession, tables_dir: str, root: str) -> str:
    ms.write_manifest(table(spark, tables_dir, "manifests").withColumnRenamed("line", "id"), f"{root}/manifests")
    return f"{root}/manifests"


def recover_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the id lists and the raw table back in step with the landed lines; the changes per day."""
    location = _seed_raw_table(spark, tables_dir, "recover")
    root = location.rsplit("/", 1)[0]
    manifests = _seed_manifests(spark, tables_dir, root)
    return recover(spark, table(spark, tables_dir, "landing_lines"), manifests, location, f"{root}/quarantine")


def run_hourly_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the captures, load everything landed, rebuild the models; returns the mart."""
    location = _seed_raw_table(spark, tables_dir, "cycle")
    root = location.rsplit("/", 1)[0]
    store = IngestStore(f"{root}/landing", _seed_manifests(spark, tables_dir, root), location)
    lz.write_landing_lines(table(spark, tables_dir, "landing_lines"), store.landing_root)
    models = ModelStore(f"{root}/stg_posts", f"{root}/stg_tickers", f"{root}/mart")
    captures, names = table(spark, tables_dir, "listings"), table(spark, tables_dir, "communities")
    return cycle(spark, captures, names, store, f"{root}/ledger", f"{root}/quarantine", models, f"{root}/test_results")


def purge_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove posts of communities that are no longer configured from all layers; what went and stayed per day."""
    location = _seed_raw_table(spark, tables_dir, "purge")
    root = location.rsplit("/", 1)[0]
    store = IngestStore(f"{root}/landing", _seed_manifests(spark, tables_dir, root), location)
    lz.write_landing_lines(table(spark, tables_dir, "landing_lines"), store.landing_root)
    clean = IngestStore(f"{root}/clean/landing", f"{root}/clean/manifests", f"{root}/clean/raw_posts")
    models = ModelStore(*(f"{root}/clean/{name}" for name in ("stg_posts", "stg_tickers", "mart")))
    return purge(spark, table(spark, tables_dir, "communities"), store, clean, models, f"{root}/clean/test_results")

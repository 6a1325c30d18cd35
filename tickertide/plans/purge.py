"""Remove the posts of communities that are no longer configured from every layer.

The clean layers are written beside the old ones, which are only read.  So a
purge can stop at any point and simply run again; afterwards the jobs are pointed
to the clean copy and the old one can go.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators.ingest import community_names
from tickertide.operators.landing import parse_landing
from tickertide.operators.manifest import manifest_ids
from tickertide.plans.ingest import IngestStore
from tickertide.plans.models import ModelStore, rebuild_models
from tickertide.schemas import RAW_COLUMNS, RAW_PARTITION
from tickertide.session import shared_dir
from tickertide.sources.landing import read_landing_lines, write_landing_lines
from tickertide.sources.manifest import read_manifest_lines, write_manifest
from tickertide.sources.raw_table import overwrite_partition, read_raw


def outside_communities(df: DataFrame, communities: DataFrame | Iterable[str]) -> DataFrame:
    """Add ``outside``: whether a row's subreddit is given and, ignoring case, none of the configured names."""
    names = community_names(df.sparkSession, communities).select(F.lower("name").alias("_name")).distinct()
    found = df.join(names, F.lower("subreddit") == F.col("_name"), "left")
    return found.withColumn("outside", F.col("subreddit").isNotNull() & F.col("_name").isNull()).drop("_name")


def _marked(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Add ``removed``: the row's post is gone, or it has no id and is itself outside."""
    found = rows.join(gone.select(F.col("id").alias("_gone")), F.col("id") == F.col("_gone"), "left")
    return found.withColumn("removed", F.col("_gone").isNotNull() | (F.col("id").isNull() & F.col("outside"))).drop("_gone", "outside")


def _report(rows: DataFrame, layer: str) -> DataFrame:
    counts = rows.groupBy("ingest_date").agg(F.count_if("removed").alias("removed"), F.count_if(~F.col("removed")).alias("kept"))
    return counts.select(F.lit(layer).alias("layer"), "ingest_date", "removed", "kept")


def purge_communities(
    spark: SparkSession,
    communities: DataFrame | Iterable[str],
    store: IngestStore,
    clean: IngestStore,
    models: ModelStore,
    results_root: str,
) -> DataFrame:
    """Write landing zone, id lists, raw table and models without removed posts; counts per layer and load day.

    A post is removed if any of its valid landed lines or raw rows names a
    community that is not configured, whatever its other rows say.  Invalid
    lines stay.  ``clean`` must differ from ``store``: its landing zone is
    replaced, and so are the hours and days of its other layers.
    """
    if {clean.landing_root, clean.manifest_root, clean.raw_root} & {store.landing_root, store.manifest_root, store.raw_root}:
        raise ValueError("the clean copy needs folders of its own")
    shared_dir(spark)
    # Lines are parsed once, for the decision and for the copy.
    parsed = parse_landing(read_landing_lines(spark, store.landing_root))
    parsed = parsed.select("ingest_date", "hour", "file_name", "line", "_blank", "id", "subreddit").checkpoint(eager=True)
    lines = outside_communities(parsed, communities)
    raw = outside_communities(read_raw(spark, store.raw_root), communities)
    gone = lines.where("outside").select("id").unionByName(raw.where("outside").select("id"))
    gone = gone.where("id is not null").distinct().checkpoint(eager=True)

    lines, raw = _marked(lines, gone), _marked(raw, gone)
    ids = manifest_ids(read_manifest_lines(spark, store.manifest_root)).withColumn("outside", F.lit(False))
    ids = _marked(ids, gone)
    write_landing_lines(lines.where("not removed").select("ingest_date", "hour", "file_name", "line"), clean.landing_root, mode="overwrite")
    write_manifest(ids.where("not removed"), clean.manifest_root)
    overwrite_partition(raw.where("not removed").select(*RAW_COLUMNS, RAW_PARTITION), clean.raw_root)
    rebuild_models(spark, read_raw(spark, clean.raw_root), models, results_root)
    return _report(lines.where("not _blank"), "landing").unionByName(_report(ids, "manifest")).unionByName(_report(raw, "raw"))

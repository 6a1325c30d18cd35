"""Finish an ingest that stopped halfway, starting from what was landed.

The landing zone is written first and holds the truth.  The hourly id lists and
the raw table follow from it, so both can be rebuilt at any time.  Every write
replaces whole hours or days: a recovery that stops is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators.ingest import conform_raw
from tickertide.operators.landing import parse_landing
from tickertide.operators.manifest import manifest_ids
from tickertide.schemas import LANDING_COLUMNS
from tickertide.session import shared_dir
from tickertide.sources.manifest import read_manifest, write_manifest
from tickertide.sources.raw_table import overwrite_partition, read_raw

_HOUR = ["ingest_date", "hour"]


def recover_ingest(
    spark: SparkSession, lines: DataFrame, manifest_root: str, raw_root: str, quarantine_root: str | None = None
) -> DataFrame:
    """Make the id lists and the raw days agree with the landed ``lines``; report the changes per day.

    An hour's list gets exactly the ids landed in that hour, so an id that was
    listed but never landed can land again.  Days with a valid line are
    reloaded from all their lines, other raw days are kept.  A second recovery
    changes nothing.
    """
    shared_dir(spark)
    parsed = parse_landing(lines).checkpoint(eager=True)
    if quarantine_root is not None:
        overwrite_partition(parsed.where("not _blank and not _valid").select(*lines.columns), quarantine_root)
    valid = parsed.where("_valid")

    landed = manifest_ids(valid.select(*_HOUR, F.col("id").alias("line"))).withColumn("landed", F.lit(True))
    listed = read_manifest(spark, manifest_root).withColumn("listed", F.lit(True))
    # Cut from the stored lists, which are rewritten below.
    ids = landed.join(listed, [*_HOUR, "id"], "full_outer").checkpoint(eager=True)
    changed = ids.where("landed is null or listed is null").select(*_HOUR).distinct()
    repaired = ids.join(changed, _HOUR, "left_semi").where("landed")
    # One blank line, which readers skip, replaces the list of an hour without landed ids.
    emptied = changed.join(repaired, _HOUR, "left_anti").withColumn("id", F.lit(""))
    write_manifest(repaired.select(*_HOUR, "id").unionByName(emptied), manifest_root)

    before = _rows_per_day(read_raw(spark, raw_root), "raw_rows_before").checkpoint(eager=True)
    overwrite_partition(conform_raw(valid.select(*LANDING_COLUMNS, "ingest_date")), raw_root)
    after = _rows_per_day(read_raw(spark, raw_root), "raw_rows_after")
    changes = ids.groupBy("ingest_date").agg(
        F.count_if(F.col("listed").isNull()).alias("added_ids"), F.count_if(F.col("landed").isNull()).alias("removed_ids")
    )
    report = changes.join(before, "ingest_date", "full_outer").join(after, "ingest_date", "full_outer")
    counts = ["added_ids", "removed_ids", "raw_rows_before", "raw_rows_after"]
    return report.select("ingest_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def _rows_per_day(raw: DataFrame, name: str) -> DataFrame:
    return raw.groupBy("ingest_date").agg(F.count(F.lit(1)).alias(name))

"""Load landed JSON lines into the day-partitioned raw table, all of them or only what is new.

Every load day with at least one valid line is replaced whole by the valid
lines of that day, from every landed hour, so reloading a day repairs it
instead of keeping only the newest hour.  Invalid lines are quarantined and
never loaded; days without valid lines keep their rows.

A ledger names the files that were loaded.  With it, a load reads only the days
that gained a file, however long the landing zone has grown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators.ingest import conform_raw
from tickertide.operators.landing import parse_landing
from tickertide.schemas import LANDING_COLUMNS, LOAD_LEDGER
from tickertide.session import shared_dir
from tickertide.sources.landing import landed_files, read_landing_lines
from tickertide.sources.raw_table import overwrite_partition, read_or_empty, read_raw

_FILE = ["ingest_date", "hour", "file_name"]


def load_lines_to_raw(
    spark: SparkSession,
    lines: DataFrame,
    raw_root: str,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Parse landing lines once, quarantine the invalid ones and replace the loaded days.

    ``lines`` has ingest_date, hour, file_name, line_no and line.  Returns
    the raw table after the load.
    """
    shared_dir(spark)
    parsed = parse_landing(lines).checkpoint(eager=True)
    if quarantine_root is not None:
        bad = parsed.where("not _blank and not _valid").select(*lines.columns)
        bad.write.mode("append").parquet(quarantine_root)
    valid = parsed.where("_valid").select(*LANDING_COLUMNS, "ingest_date")
    overwrite_partition(conform_raw(valid), raw_root)
    return read_raw(spark, raw_root)


@dataclass(frozen=True)
class LoadStore:
    """Where incremental loads write: raw table, ledger of loaded files and quarantined lines."""

    raw_root: str
    ledger_root: str
    quarantine_root: str


def load_new_files(spark: SparkSession, lines: DataFrame, files: DataFrame, store: LoadStore) -> DataFrame:
    """Load the landing ``files`` that the ledger lacks and return the ledger.

    ``lines`` are the lines of all landing files, ``files`` their names.  Only
    days with a new file are parsed; their raw rows, quarantined lines and ledger
    entries are replaced from all files of the day.  So a rerun after a stop, or
    another order of arrival, ends the same.  The ledger has a row per file with
    its valid and its invalid lines, and is written last.
    """
    shared_dir(spark)
    new = files.join(read_or_empty(spark, store.ledger_root, LOAD_LEDGER), _FILE, "left_anti")
    # Days are bounded by the calendar.
    days = [row[0] for row in new.select("ingest_date").distinct().collect()]
    if days:
        of_days = F.col("ingest_date").isin(days)
        parsed = parse_landing(lines.where(of_days)).checkpoint(eager=True)
        overwrite_partition(conform_raw(parsed.where("_valid").select(*LANDING_COLUMNS, "ingest_date")), store.raw_root)
        overwrite_partition(parsed.where("not _blank and not _valid").select(*lines.columns), store.quarantine_root)
        counts = parsed.groupBy(*_FILE).agg(
            F.count_if("_valid").alias("loaded"), F.count_if(F.expr("not _blank and not _valid")).alias("quarantined")
        )
        # An empty file has no line, but is loaded all the same.
        entries = files.where(of_days).distinct().join(counts, _FILE, "left").na.fill(0, ["loaded", "quarantined"])
        overwrite_partition(entries, store.ledger_root)
    return read_or_empty(spark, store.ledger_root, LOAD_LEDGER)


def load_new_landings(spark: SparkSession, landing_root: str, store: LoadStore) -> DataFrame:
    """Load what was landed under ``landing_root`` since the last load and return the ledger."""
    # Listed before the lines are: a file that arrives in between is then loaded again, never left out.
    files = landed_files(spark, landing_root)
    return load_new_files(spark, read_landing_lines(spark, landing_root), files, store)

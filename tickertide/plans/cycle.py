"""One hourly cycle: ingest the captures, load what was landed, rebuild the models.

The steps are those of the single jobs, in the order in which each can be
repeated: landing, id lists, raw days, models.  A cycle that stopped is run
again over the same captures and completes the writes that are missing.  Only
days with newly landed files are parsed, so a cycle's load does not grow with
the history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickertide.plans.ingest import IngestStore, land_batch
from tickertide.plans.load import LoadStore, load_new_landings
from tickertide.plans.models import ModelStore, rebuild_models
from tickertide.schemas import MART
from tickertide.sources.manifest import read_manifest_lines
from tickertide.sources.raw_table import read_model, read_raw


def run_hourly_cycle(
    spark: SparkSession,
    listing: DataFrame,
    communities: DataFrame | Iterable[str],
    store: IngestStore,
    ledger_root: str,
    quarantine_root: str,
    models: ModelStore,
    results_root: str,
) -> DataFrame:
    """Run the whole cycle over ``listing`` and return the stored mart.

    An hour without posts lands nothing, also when it is the very first.  A batch that fails its checks raises ``QualityError`` before any write.
    Model tests are recorded under ``results_root`` and hold back no model.
    """
    land_batch(spark, listing, communities, read_manifest_lines(spark, store.manifest_root), store)
    load_new_landings(spark, store.landing_root, LoadStore(store.raw_root, ledger_root, quarantine_root))
    rebuild_models(spark, read_raw(spark, store.raw_root), models, results_root)
    return read_model(spark, models.mart, MART)

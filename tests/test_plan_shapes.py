"""Physical plans keep their intended shape: no Python in the hot path, few shuffles, pruned scans."""

import contextlib
import io
import os
import re

import pytest

from tickertide.jobs import ingest, landing, models, quality, reports

READ_ONLY_JOBS = [
    models.stock_mentions,
    models.stg_tickers,
    models.ticker_posts_daily,
    models.explode_tickers,
    models.sentiment_label,
    reports.top_tickers,
    reports.sentiment_vs_price,
    reports.ticker_trend_7d,
    reports.community_ticker_mentions,
    ingest.drop_seen,
    ingest.merge_manifest,
    ingest.run_health,
    quality.quality_report,
    landing.read_landing,
    landing.landing_counts,
    landing.reconcile_manifest,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_flagship_has_two_shuffles_and_a_pruned_scan(spark, data_dir):
    plan = _plan(models.stock_mentions(spark, os.path.join(data_dir, "sf0.001")))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"Exchange", tree)) == 2
    assert "ReadSchema: struct<id:string,subreddit:string,title:string,selftext:string,ups:bigint," in plan
    assert "ingest_date" not in plan.split("ReadSchema:")[1].split("\n")[0]

import os

import pytest

from tickertide.__main__ import find_job, main


def test_cli_writes_a_job_result(spark, data_dir, scratch):
    out = f"{scratch}/top"
    assert main(["top_tickers", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("table")

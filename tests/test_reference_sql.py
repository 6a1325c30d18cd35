"""Every job with reference SQL returns what the SQL returns, over the small tables."""

import os

import pytest

from oracle import compare, duckdb_rows, spark_rows
from tickertide.jobs import ingest, landing, models, monitor, quality, reference_sql, reference_sql_names, reports

MODULES = [models, monitor, reports, ingest, quality, landing]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables in this data folder")
    got = spark_rows(_job(name)(spark, tables))
    want = duckdb_rows(tables, reference_sql(name))
    assert compare(got, want) == []

"""Every job that has a reference SQL statement returns exactly its rows on the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from photoledger.plans import jobs, reference_sql
from tests.compare import diff, duck_rows, spark_rows

TABLES = ("post", "image", "older_image", "crawled_pages", "image_blobs")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, tables_dir, duck, name):
    got = spark_rows(getattr(jobs, name)(spark, tables_dir))
    want = duck_rows(duck, reference_sql.statement(name))
    assert got == want, diff(got, want)

"""Publishing the reports: one table and one view per report, replaced on every publication."""

from __future__ import annotations

import os
import tempfile

from photoledger.plans import reports
from photoledger.sources.store import TableStore


def test_publish_twice_replaces(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    image = spark.read.parquet(os.path.join(folder, "image.parquet"))
    post = spark.read.parquet(os.path.join(folder, "post.parquet"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="reports-"))
    first = {r.report: r.rows for r in reports.publish_reports(image, post, store).collect()}
    assert set(first) == set(reports.DEFAULT_REPORTS)
    for name, n in first.items():
        assert spark.table(name).count() == n
        assert store.read(name).count() == n
    versions = {name: store.version(name) for name in first}
    second = {r.report: r.rows for r in reports.publish_reports(image, post, store).collect()}
    assert second == first
    for name in first:
        assert store.version(name) == versions[name] + 1
        assert len(store.folders(name)) == 1
        assert sorted(map(tuple, spark.table(name).collect()), key=repr) == sorted(
            map(tuple, reports.DEFAULT_REPORTS[name](image, post).collect()), key=repr
        )

"""The versioned table store: replacing some buckets keeps the others; settings stay fixed."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from photoledger.sources.store import BUCKET, TableStore

SCHEMA = "url string, n long"


def test_replace_buckets_keeps_untouched_buckets(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-buckets-"))
    rows = spark.createDataFrame([(f"u{i}", i) for i in range(40)], SCHEMA)
    with_bucket = rows.withColumn(BUCKET, F.pmod(F.col("n"), F.lit(4)).cast("int"))
    store.replace_buckets("t", with_bucket, range(4))
    assert store.read("t", SCHEMA).count() == 40
    before = {f for f in store.folders("t") if f.endswith(f"{BUCKET}=2") or f.endswith(f"{BUCKET}=3")}
    update = spark.createDataFrame([("u0", 100), ("new", 104)], SCHEMA).withColumn(BUCKET, F.lit(0))
    store.replace_buckets("t", update, [0, 1])  # bucket 1 gets no rows: it is emptied
    got = {r.url: r.n for r in store.read("t", SCHEMA).collect()}
    assert got["u0"] == 100 and got["new"] == 104
    assert not any(int(u[1:]) % 4 == 1 for u in got if u.startswith("u") and u != "u0")
    assert {u for u in got if u.startswith("u") and int(u[1:]) % 4 in (2, 3)} == {
        f"u{i}" for i in range(40) if i % 4 in (2, 3)}
    assert before <= set(store.folders("t"))  # untouched buckets keep their folders
    # a touched bucket holds exactly the rows given for it
    assert {r.url for r in store.read("t", SCHEMA, buckets=[0]).collect()} == {"u0", "new"}


def test_setting_is_fixed_after_first_use(spark):
    root = tempfile.mkdtemp(prefix="store-settings-")
    assert TableStore(spark, root).setting("buckets", "16") == "16"
    assert TableStore(spark, root).setting("buckets", "64") == "16"


def test_failed_manifest_write_keeps_the_table(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-fail-"))
    store.replace("t", spark.createDataFrame([("u", 1)], SCHEMA))
    create = store._write_text

    def fails(path, text):
        create(path, text[:5])
        raise OSError("disk full")

    monkeypatch.setattr(store, "_write_text", fails)
    with pytest.raises(OSError):
        store.replace("t", spark.createDataFrame([("v", 2)], SCHEMA))
    monkeypatch.undo()
    assert [tuple(r) for r in store.read("t", SCHEMA).collect()] == [("u", 1)]
    store.replace("t", spark.createDataFrame([("v", 2)], SCHEMA))
    assert [tuple(r) for r in store.read("t", SCHEMA).collect()] == [("v", 2)]


def test_second_writer_does_not_replace_a_manifest(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-race-"))
    store.replace("t", spark.createDataFrame([("u", 1)], SCHEMA))
    with pytest.raises(Exception, match="(?i)exist"):
        store._switch("t", [], 0)
    assert store.read("t", SCHEMA).count() == 1

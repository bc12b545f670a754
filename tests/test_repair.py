"""Repair of stored tables: shared post URLs, images without a post, repeated images."""

from __future__ import annotations

import tempfile

import pytest

from photoledger import schemas
from photoledger.plans.ingest import ConstraintError
from photoledger.plans.profiles import constraint_violations
from photoledger.plans.repair import repair_stored_tables
from photoledger.sources.store import TableStore


def make_store(spark, posts, images):
    """A store with made-up rows, given as ``(id, url)`` and ``(id, post_id, url)``."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="repair-"))
    store.replace("post", spark.createDataFrame([(*p, None, None, None, None) for p in posts], schemas.POST))
    store.replace("image", spark.createDataFrame([(*i, 5, 1, 1) + (None,) * 6 for i in images], schemas.IMAGE))
    return store


def test_repair_moves_and_quarantines(spark):
    store = make_store(
        spark,
        [(1, "a"), (2, "a"), (3, "b"), (4, None)],
        [(10, 1, "x"), (11, 2, "x"), (12, 2, "y"), (13, 9, "x"), (14, 3, "z"), (15, 3, "z"), (16, 4, "w"), (17, 3, None)],
    )
    got = {tuple(r) for r in repair_stored_tables(store).collect()}
    assert got == {
        ("post", 2, "quarantined", "post_url_duplicate", 1),
        ("post", 4, "quarantined", "post_url_null", None),
        ("image", 11, "quarantined", "image_pair_duplicate", 10),
        ("image", 12, "moved", None, 1),
        ("image", 13, "quarantined", "image_orphan", None),
        ("image", 15, "quarantined", "image_pair_duplicate", 14),
        ("image", 16, "quarantined", "image_orphan", None),
        ("image", 17, "quarantined", "image_url_null", None),
    }
    post, image = store.read("post"), store.read("image")
    assert {tuple(r) for r in image.select("id", "post_id", "url").collect()} == {(10, 1, "x"), (12, 1, "y"), (14, 3, "z")}
    assert {r.url for r in post.collect()} == {"a", "b"}
    assert all(r.n == 0 for r in constraint_violations(post, image).collect())
    aside = {r.id: (r.post_id, r.url, r.file_size) for r in store.read("image_quarantine").collect()}
    assert aside[11] == (2, "x", 5) and set(aside) == {11, 13, 15, 16, 17}
    assert repair_stored_tables(store).count() == 0
    assert store.read("image_quarantine").count() == 5


def test_rows_sharing_an_id_stop_the_repair(spark):
    store = make_store(spark, [(1, "a"), (1, "b")], [])
    with pytest.raises(ConstraintError, match="post_id_duplicate=2"):
        repair_stored_tables(store)
    assert store.read("post").count() == 2

"""Later crawls into one store, and what is left to fetch."""

from __future__ import annotations

import os
import tempfile

from photoledger import schemas
from photoledger.plans import ingest
from tests import imagebytes as ib
from tests.test_ingest import T0, listing, page, setup


def test_changes_of_the_next_crawl(spark):
    store_root = tempfile.mkdtemp(prefix="crawls-")
    pages, blobs, post_path, image_path = setup(spark, os.path.join(store_root, "in"))
    root = os.path.join(store_root, "store")
    first = ingest.ingest_and_list_changes(spark, pages, blobs, ingest.open_store(spark, root, post_path, image_path))
    kinds = {(r.table_name, r.post_url[-6:], r.change) for r in first.collect()}
    assert {("post", "1.html", "updated"), ("post", "3.html", "inserted"), ("image", "1.html", "inserted")} <= kinds

    # a later crawl, seen by a new session's store: one edited post, one picture that was missing
    later = T0.replace(month=7)
    more_pages = pages.unionByName(spark.createDataFrame(
        [("http://blog.example/3.html", page("three again", ["http://img.example/missing.jpg"]), later),
         ("http://blog.example/1.html", None, later)], schemas.CRAWLED_PAGES))
    more_blobs = blobs.unionByName(spark.createDataFrame(
        [("http://img.example/missing.jpg", ib.gif(30, 20), later)], schemas.IMAGE_BLOBS))
    store = ingest.open_store(spark, root, post_path, image_path)
    changes = {tuple(r) for r in ingest.ingest_and_list_changes(spark, more_pages, more_blobs, store).collect()}
    three = "http://blog.example/3.html"
    assert changes == {
        ("post", three, None, "updated", "three again", None, None),
        ("image", three, "http://img.example/missing.jpg", "inserted", None, 30, 20),
    }
    assert ingest.ingest_and_list_changes(spark, more_pages, more_blobs, store).count() == 0
    # only the current version of this run's post tables is left
    written = [d for d in os.listdir(os.path.join(root, "post")) if d.startswith("data-")]
    assert len(written) == 2  # the first session's version and the current one
    assert os.path.isdir(post_path)


def test_fetch_worklist(spark):
    site = "http://blog.example"
    pages = spark.createDataFrame([
        (f"{site}/2006/01", listing(f"{site}/1.html", f"{site}/2.html", f"{site}/3.html"), T0),
        (f"{site}/2006/02?skip=5", listing(f"{site}/4.html"), T0),
        (f"{site}/1.html", page("one", ["http://img.example/a.jpg", "http://img.example/stored.jpg"]), T0),
        (f"{site}/2.html", page("two", ["http://img.example/a.jpg", "http://img.example/b.jpg", "http://img.example/c.jpg"]), T0),
        (f"{site}/3.html", None, T0),
        (f"{site}/9.html", page("not linked", ["http://img.example/d.jpg"]), T0),
    ], schemas.CRAWLED_PAGES)
    blobs = spark.createDataFrame([("http://img.example/b.jpg", b"<html>", T0), ("http://img.example/c.jpg", ib.gif(1, 1), T0)],
                                  schemas.IMAGE_BLOBS)
    post = spark.createDataFrame([(1, f"{site}/1.html", None, None, None, None)], schemas.POST)
    image = spark.createDataFrame([(5, 1, "http://img.example/stored.jpg") + (None,) * 9], schemas.IMAGE)
    rows = ingest.fetch_worklist(spark, pages, blobs, post, image).collect()
    months = {r.url for r in rows if r.kind == "month"}
    assert len(months) == 15 * 12 - 1 and f"{site}/2006/02" in months and f"{site}/2020/12" in months
    assert {(r.kind, r.url, r.posts) for r in rows if r.kind != "month"} == {
        ("post", f"{site}/3.html", None), ("post", f"{site}/4.html", None),
        ("image", "http://img.example/a.jpg", 2), ("image", "http://img.example/b.jpg", 1),
    }


def test_new_images_are_worked_out_once(spark, monkeypatch):
    """The key checks and the write read the new rows; neither joins downloads and pages again."""
    root = tempfile.mkdtemp(prefix="crawls-")
    pages, blobs, post_path, image_path = setup(spark, os.path.join(root, "in"))
    plans, check = [], ingest.check_keys

    def seen(post, new_images, stored_images):
        plans.append(new_images._jdf.queryExecution().optimizedPlan().toString())
        check(post, new_images, stored_images)

    monkeypatch.setattr(ingest, "check_keys", seen)
    ingest.ingest(spark, pages, blobs, ingest.open_store(spark, os.path.join(root, "store"), post_path, image_path))
    assert len(plans) == 1 and "Join" not in plans[0]

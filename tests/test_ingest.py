"""Ingest into a store: repeatable runs, last-write-wins posts, append-only images, rejects."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from photoledger import schemas
from photoledger.operators import merge
from photoledger.plans import ingest, profiles
from photoledger.plans.ingest import ConstraintError
from photoledger.sources.store import TableStore
from tests import imagebytes as ib

T0 = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2015, 3, 7, 14, 5, tzinfo=dt.timezone.utc)


def page(title, srcs, date="7 марта 2015, 14:05", tags=("city",)):
    """A made-up post page in the blog's markup."""
    metas = "".join(f'<meta property="article:tag" content="{t}">' for t in tags)
    imgs = "".join(f'<img src="{s}">' for s in srcs)
    title_meta = "" if title is None else f'<meta property="og:title" content="{title}">'
    return (f"<html><head>{title_meta}{metas}</head><body><time itemprop=\"dateCreated\">{date}</time>"
            f'<div id="entrytext">{imgs}</div></body></html>')


def listing(*urls):
    return "".join(f'<a class="j-day-subject-link" href="{u}">x</a>' for u in urls)


@pytest.fixture()
def store_root():
    return tempfile.mkdtemp(prefix="store-")


def write_table(spark, root, name, rows):
    path = os.path.join(root, f"{name}.parquet")
    spark.createDataFrame(rows, schemas.BY_NAME[name]).write.parquet(path)
    return path


def setup(spark, root, extra_pages=(), extra_blobs=()):
    posts = [(1, "http://blog.example/1.html", "old title", OLD, None, ["a"]),
             (2, "http://blog.example/2.html", "kept", OLD, None, ["b"])]
    images = [(10, 1, "http://img.example/kept.jpg", 5, 1, 1, None, None, None, None, None, None),
              (11, 1, "http://img.example/shared.jpg", 5, 1, 1, "Cam", None, None, None, None, None)]
    post_path = write_table(spark, root, "post", posts)
    image_path = write_table(spark, root, "image", images)
    pages = [
        ("http://blog.example/2015/03", listing("http://blog.example/1.html", "http://blog.example/3.html",
                                                 "http://blog.example/4.html", "http://blog.example/5.html",
                                                 "http://blog.example/6.html")),
        # post 1 returns with a new title, an unreadable date and a changed photo set
        ("http://blog.example/1.html", page("new title", ["//img.example/shared.jpg", "http://img.example/new.jpg"], date="вчера, 14:05")),
        ("http://blog.example/3.html", page("three", ["http://img.example/shared.jpg", "http://img.example/missing.jpg",
                                                      "http://img.example/broken.jpg", "a.gif"])),
        ("http://blog.example/4.html", page(None, [])),
        ("http://blog.example/5.html", page("five", []).replace("entrytext", "other")),
        *extra_pages,
    ]
    page_rows = [(u, h, T0 + dt.timedelta(minutes=i)) for i, (u, h) in enumerate(pages)]
    blob_rows = [
        ("http://img.example/new.jpg", ib.jpeg(800, 600, ib.tiff_block("<", model="Cam", exif=ib.six_tags())), T0),
        ("http://img.example/shared.jpg", ib.png(100, 50), T0),
        ("http://img.example/broken.jpg", b"<html>502</html>", T0),
        *extra_blobs,
    ]
    pages_df = spark.createDataFrame(page_rows, schemas.CRAWLED_PAGES)
    blobs_df = spark.createDataFrame(blob_rows, schemas.IMAGE_BLOBS)
    return pages_df, blobs_df, post_path, image_path


def snapshot(result):
    posts = sorted(tuple(r) for r in result.post.collect())
    imgs = sorted(tuple(r) for r in result.image.collect())
    return posts, imgs


def test_archive_ingest_end_to_end(spark, store_root):
    pages, blobs, post_path, image_path = setup(spark, os.path.join(store_root, "in"))
    store = ingest.open_store(spark, os.path.join(store_root, "store"), post_path, image_path)
    first = ingest.ingest(spark, pages, blobs, store)
    posts = {r.url: r for r in first.post.collect()}
    assert posts["http://blog.example/1.html"].id == 1
    assert posts["http://blog.example/1.html"].title == "new title"
    assert posts["http://blog.example/1.html"].date_published is None
    assert posts["http://blog.example/2.html"].title == "kept"
    new_id = posts["http://blog.example/3.html"].id
    assert new_id == spark.range(1).select(merge.url_id(F.lit("http://blog.example/3.html"))).first()[0]
    assert set(posts) == {f"http://blog.example/{i}.html" for i in (1, 2, 3)}

    imgs = {(r.post_id, r.url): r for r in first.image.collect()}
    assert imgs[(1, "http://img.example/kept.jpg")].id == 10  # no longer on the page, stays
    assert imgs[(1, "http://img.example/shared.jpg")].id == 11  # stored pair unchanged, new bytes ignored
    assert imgs[(1, "http://img.example/new.jpg")].width == 800
    assert imgs[(new_id, "http://img.example/shared.jpg")].width == 100  # one url in two posts: two rows
    assert (new_id, "http://img.example/missing.jpg") not in imgs

    rejects = {(r.stage, r.url, r.reason) for r in first.rejects.collect()}
    assert rejects == {
        ("post", "http://blog.example/4.html", "no title"),
        ("post", "http://blog.example/5.html", "no body"),
        ("post", "http://blog.example/6.html", "missing page"),
        ("image", "http://img.example/missing.jpg", "missing bytes"),
        ("image", "http://img.example/broken.jpg", "unreadable image"),
    }

    # a second run on the same snapshot changes nothing
    version = (store.version("post"), store.version("image"))
    second = ingest.ingest(spark, pages, blobs, store)
    assert snapshot(second) == snapshot(first)
    assert store.version("image") == version[1]

    # the missing bytes arrive: the next run retries and appends them
    more = spark.createDataFrame([("http://img.example/missing.jpg", ib.gif(30, 20), T0)], schemas.IMAGE_BLOBS)
    third = ingest.ingest(spark, pages, blobs.unionByName(more), store)
    imgs3 = {(r.post_id, r.url): r for r in third.image.collect()}
    assert imgs3[(new_id, "http://img.example/missing.jpg")].width == 30
    assert len(imgs3) == len(imgs) + 1


def test_upsert_laws(spark):
    stored = spark.createDataFrame([(1, "u1", "a", OLD, None, ["x"]), (5, "u1", "dup", None, None, None),
                                    (2, "u2", "b", OLD, OLD, [])], schemas.POST)
    cols = "url string, title string, date_published timestamp, date_modified timestamp, tags array<string>"
    batch1 = spark.createDataFrame([("u1", "a2", None, None, None), ("u3", "c", OLD, None, ["t"])], cols)
    batch2 = spark.createDataFrame([("u3", "c2", None, OLD, ["t", "t"]), ("u4", None, None, None, [])], cols)
    union = spark.createDataFrame([("u1", "a2", None, None, None), ("u3", "c2", None, OLD, ["t", "t"]),
                                   ("u4", None, None, None, [])], cols)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    once = merge.upsert_posts(stored, batch1)
    got = {r.url: r for r in once.collect()}
    assert got["u1"].id == 1 and got["u1"].title == "a2" and got["u1"].tags is None
    assert got["u2"].title == "b"
    assert rows(merge.upsert_posts(once, batch1)) == rows(once)  # twice equals once
    in_turn = merge.upsert_posts(merge.upsert_posts(stored, batch1), batch2)
    assert rows(in_turn) == rows(merge.upsert_posts(stored, union))

    changes = {r.url: tuple(r)[1:] for r in merge.upsert_changes(stored, batch1).collect()}
    assert changes == {"u1": (False, True, True, False, True), "u3": (True, None, None, None, None)}


def test_constraint_checks(spark):
    post = spark.createDataFrame([(1, "a", None, None, None, None), (2, "a", None, None, None, None),
                                  (3, None, None, None, None, None)], schemas.POST)
    image = spark.createDataFrame([(10, 1, "x", None, None, None, None, None, None, None, None, None),
                                   (11, 1, "x", None, None, None, None, None, None, None, None, None),
                                   (12, 9, "y", None, None, None, None, None, None, None, None, None),
                                   (12, 1, None, None, None, None, None, None, None, None, None, None)], schemas.IMAGE)
    counts = {r.rule: r.n for r in profiles.constraint_violations(post, image).collect()}
    assert counts == {"post_id_null": 0, "post_id_duplicate": 0, "post_url_null": 1, "post_url_duplicate": 2,
                      "image_id_null": 0, "image_id_duplicate": 2, "image_post_id_null": 0, "image_url_null": 1,
                      "image_pair_duplicate": 2, "image_orphan": 1}
    rows = {tuple(r) for r in profiles.constraint_violation_rows(post, image).collect()}
    assert ("post_url_duplicate", "post", 1) in rows and ("post_url_duplicate", "post", 2) in rows
    assert ("image_orphan", "image", 12) in rows
    with pytest.raises(ConstraintError):
        ingest.check_keys(post, image.limit(0), image)


def test_store_never_loses_the_table(spark, store_root):
    store = TableStore(spark, store_root)
    df = spark.createDataFrame([(1, "u", None, None, None, None)], schemas.POST)
    store.replace("post", df)
    bad = df.selectExpr("id", "url", "title", "date_published", "date_modified", "tags",
                        "raise_error('write fails') as boom")
    with pytest.raises(Exception):
        store.replace("post", bad)
    assert [r.id for r in store.read("post").collect()] == [1]

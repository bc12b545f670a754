"""The store of the continuous archive ingest depends on what has arrived, not on the order or on stops."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from photoledger import schemas
from photoledger.functions import repair_url, skip_image_src
from photoledger.operators import merge
from photoledger.operators.markup import parse_html
from photoledger.operators.photos import probe
from photoledger.plans import crawl, ingest, jobs, repair
from photoledger.sources.store import TableStore
from photoledger.streaming import ArchiveStream
from pyspark.sql import functions as F
from tests import imagebytes as ib

BLOG = "http://blog.example"


def at(minutes):
    return dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def post(title, *images, body="entrytext"):
    """A made-up post page."""
    shown = "".join(f'<img src="http://img.example/{i}.png">' for i in images)
    return f'<html><head><meta property="og:title" content="{title}"></head><body><div id="{body}">{shown}</div></body></html>'


def listing(*numbers):
    """A made-up month listing."""
    return "".join(f'<a class="j-day-subject-link" href="{BLOG}/{n}.html">x</a>' for n in numbers)


PAGES = [
    (f"{BLOG}/2016/01", listing(1, 2), at(1)),
    (f"{BLOG}/2016/01", listing(2, 3, 5), at(9)),          # 1 is gone from the later listing and still counts
    (f"{BLOG}/2005/12", listing(4), at(1)),                # before the archive starts
    (f"{BLOG}/1.html", post("one", "a", "b"), at(2)),
    (f"{BLOG}/1.html", post("one, later", "b", "c"), at(5)),
    (f"{BLOG}/1.html", post("lost", "d", body="none"), at(8)),  # without a body: changes nothing
    (f"{BLOG}/2.html", post("two A", "a"), at(3)),
    (f"{BLOG}/2.html", post("two B", "a"), at(3)),         # same time: the greater text counts
    (f"{BLOG}/2.html", None, at(7)),
    (f"{BLOG}/4.html", post("four", "a"), at(3)),
    (f"{BLOG}/5.html", post("five", "a"), at(3)),          # its id is taken by another stored post
]
DOWNLOADS = [
    ("http://img.example/a.png", ib.png(3, 2), at(1)),
    ("http://img.example/a.png", b"<html>", at(6)),        # a later failure changes nothing
    ("http://img.example/b.png", ib.png(4, 4), at(1)),
    ("http://img.example/c.png", None, at(1)),
    ("http://img.example/d.png", ib.png(4, 4), at(1)),
]


def new_archive(spark, folder):
    """A store with made-up posts, one of which has the id that the URL of post 5 would get."""
    taken = spark.range(1).select(merge.url_id(F.lit(f"{BLOG}/5.html"))).first()[0]
    posts = [(7, f"{BLOG}/1.html", "stored", None, None, ["t"]), (taken, f"{BLOG}/90.html", "other", None, None, None), (9, f"{BLOG}/1.html", "again", None, None, None)]
    spark.createDataFrame(posts, schemas.POST).write.parquet(f"{folder}/in/post")
    images = [(1, 7, "http://img.example/a.png", 10, 3, 2, None, None, None, None, None, None), (2, 9, "http://img.example/old.png", 10, 3, 2, None, None, None, None, None, None)]
    spark.createDataFrame(images, schemas.IMAGE).write.parquet(f"{folder}/in/image")
    return ingest.open_store(spark, f"{folder}/store", f"{folder}/in/post", f"{folder}/in/image")


ORDERS = {
    "pages first": [("pages", PAGES), ("downloads", DOWNLOADS)],
    "downloads first": [("downloads", DOWNLOADS), ("pages", PAGES[::-1])],
    "mixed, one batch twice": [
        ("pages", PAGES[3:8]), ("downloads", DOWNLOADS[2:]), ("pages", PAGES[:3]), ("pages", PAGES[:3]), ("downloads", DOWNLOADS[:2]), ("pages", PAGES[8:]),
    ],
}


@pytest.mark.parametrize("order", ORDERS)
def test_any_order_gives_the_same_store(spark, order):
    folder = tempfile.mkdtemp(prefix="archive-")
    store, pages = new_archive(spark, folder), spark.createDataFrame(PAGES, schemas.CRAWLED_PAGES)
    for kind, rows in ORDERS[order]:
        archive = ArchiveStream(TableStore(spark, store.root), pages)  # every batch after a restart
        archive.start()
        if kind == "pages":
            archive.merge_pages(spark.createDataFrame(rows, schemas.CRAWLED_PAGES), 0)
        else:
            archive.merge_downloads(spark.createDataFrame(rows, schemas.IMAGE_BLOBS), 0)
    got = {r["url"].rsplit("/", 1)[1]: (r["title"], r["images"]) for r in archive.posts_with_images().collect()}
    assert got == {"1.html": ("one, later", 3), "2.html": ("two B", 1), "90.html": ("other", 0)}
    assert [r["url"] for r in store.read("post_quarantine").where("rule = 'post_id_duplicate'").collect()] == [f"{BLOG}/5.html"]
    keys = [(r["post_id"], r["url"]) for r in store.read("image").collect()]
    assert len(keys) == len(set(keys)) == 4


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_both_crawls_match_a_plain_reading(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    got = {r["url"]: r for r in jobs.stream_ingest_archive(spark, root).collect()}

    first, second, blobs, more = jobs.tables(spark, root, "crawled_pages", "second_pages", "image_blobs", "second_blobs")
    listed, fetches = set(), defaultdict(list)
    for page in first.unionByName(second).where("html is not null").collect():
        fields = parse_html(page["html"])
        if page["url"].endswith(".html"):
            if fields["has_body"] and fields["has_title"]:
                fetches[page["url"]].append((page["fetched_at"], page["html"], fields))
        elif page["url"] >= f"{BLOG}/2006/01":
            listed |= {link["href"] for link in fields["links"]}
    readable = {b["url"] for b in blobs.unionByName(more).collect() if probe(b["content"])["readable"]}
    sources = sorted({s for url in listed & set(fetches) for _, _, f in fetches[url] for s in f["images"] if s})
    named = spark.createDataFrame([(s,) for s in sources], "src string").where(~skip_image_src(F.col("src")))
    address = {r["src"]: r["url"] for r in named.select("src", repair_url(F.col("src"), crawl.SITE_HOST).alias("url")).collect()}

    seed = ingest.open_store(spark, tempfile.mkdtemp(prefix="archive-"), f"{root}/post.parquet", f"{root}/image.parquet")
    repair.repair_stored_tables(seed)
    ids, images = {r["url"]: r for r in seed.read("post").collect()}, defaultdict(set)
    for row in seed.read("image").collect():
        images[row["post_id"]].add(row["url"])
    assert set(got) == set(ids) | (listed & set(fetches))
    for url, row in got.items():
        assert url not in ids or row["id"] == ids[url]["id"]
        want, title = set(images[row["id"]]), ids[url]["title"] if url in ids else None
        if url in listed and url in fetches:
            title = max(fetches[url], key=lambda f: f[:2])[2]["title"]
            want |= {address[s] for _, _, f in fetches[url] for s in f["images"] if s in address} & (readable | want)
        assert (row["title"], row["images"]) == (title, len(want)), url
    again = {r["url"]: r for r in jobs.stream_ingest_archive(spark, root).collect()}  # nothing new has arrived
    assert again == got

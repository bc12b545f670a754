"""Versions of posts over several crawls, months of undated posts, and pictures stored under several spellings."""

from __future__ import annotations

import datetime as dt

from photoledger import schemas
from photoledger.plans import history, repair
from tests.test_ingest import page
from tests.test_repair import make_store

DAY = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)


def crawl(spark, rows):
    """Made-up fetches, given as the end of the URL, the text and the day."""
    return spark.createDataFrame([(f"http://blog.example/{u}", h, DAY + dt.timedelta(days=d)) for u, h, d in rows], schemas.CRAWLED_PAGES)


def test_versions_of_a_post(spark):
    a, b = "http://img.example/a.jpg", "http://img.example/b.jpg"
    rows = [
        ("1.html", page("one", [a, a]), 0), ("1.html", page("one", [a, "x.svg"]), 1), ("1.html", "<p>error", 2),
        ("1.html", page("two", [b]), 3), ("1.html", page("Two", [a, b]), 3), ("1.html", "zz", 3), ("1.html", None, 4),
        ("1.html", page("one", [a]), 5), ("1.html", page("one", [a]), 5), ("2.html", None, 0), ("2020/06", page("x", []), 0),
    ]
    got = sorted(history.post_versions(crawl(spark, rows)).select(
        "version", "first_seen", "last_seen", "title", "images", "images_added", "images_removed").collect())
    day = lambda n: (DAY + dt.timedelta(days=n)).astimezone().replace(tzinfo=None)
    assert [tuple(r) for r in got] == [
        (1, day(0), day(1), "one", 1, None, None), (2, day(3), day(3), "two", 1, 1, 1), (3, day(5), day(5), "one", 1, 1, 1),
    ]
    assert history.post_versions(crawl(spark, rows).limit(0)).count() == 0


def test_months_of_undated_posts(spark):
    links = lambda *posts: "".join(f'<a class="j-day-subject-link" href="http://blog.example/{p}.html">x</a>' for p in posts)
    pages = crawl(spark, [
        ("2019/05", links(1, 2, 2), 0), ("2019/05?skip=20", links(2), 0), ("2018/12", links(2), 0), ("2005/01", links(2), 0), ("2021/01", links(2), 0),
        ("2018/13", links(2), 0), ("2.html", page("two", [], "soon"), 0), ("1.html", page("one", []), 0),
    ])
    store = make_store(spark, [(7, "http://blog.example/1.html"), (8, "http://blog.example/2.html"), (9, "gone")], [(1, 8, "a"), (2, 8, "a"), (3, 8, "b"), (4, 7, "a")])
    got = history.date_undated_posts(pages, store.read("post"), store.read("image")).collect()
    assert {tuple(r) for r in got} == {(8, "http://blog.example/2.html", 2018, 12, 2, 2), (9, "gone", None, None, 0, 0)}


def test_older_images_merge_once(spark):
    images = [(5, 1, "http://I.example/A.JPG"), (4, 1, "http://i.example/A.jpg"), (6, 2, "http://i.example/A.jpg"), (7, 1, "http://i.example/a.jpg")]
    older = [(1, 1, "http://i.example/A.Jpg"), (3, 3, "b.GIF"), (2, 3, "b.gif")]
    store, other = make_store(spark, [], images), make_store(spark, [], older)
    want = {(4, 2), (6, 0), (7, 0), (2, 1)}
    assert {(r.id, r.merged) for r in repair.merge_older_images(store, other.read("image")).collect()} == want
    assert {r.id: r.file_size for r in store.read("image_merged").collect()} == {1: 5, 3: 5, 5: 5}
    before = {tuple(r) for r in store.read("image").collect()}
    repair.merge_older_images(store, other.read("image"))
    assert {tuple(r) for r in store.read("image").collect()} == before and len(before) == 4

"""Streams over files that arrive out of fetch order, stopped and resumed from their checkpoint,
end in the same tables as the batch jobs over the whole input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from photoledger import schemas
from photoledger.operators import merge
from photoledger.plans import crawl, images, reports
from photoledger.sources.store import TableStore
from photoledger.streaming import IMAGE_METADATA, ImageAppendStream, ImageMetadataStream, PostStream, read_stream, run_stream
from tests import imagebytes as ib

T0 = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def page(title, srcs=(), body=True):
    """A made-up post page."""
    imgs = "".join(f'<img src="{s}">' for s in srcs)
    div = "entrytext" if body else "other"
    return (f'<html><head><meta property="og:title" content="{title}"></head><body>'
            f'<time itemprop="datePublished">2016-01-02T03:04:05Z</time><div id="{div}">{imgs}</div></body></html>')


# fetches in arrival order; later files hold some older fetches, repeats and a page that turns invalid
ARRIVALS = [
    [("http://blog.example/1.html", page("one v2", ["http://img.example/a.jpg"]), at(20)),
     ("http://blog.example/2.html", page("two"), at(5))],
    [("http://blog.example/1.html", page("one v1"), at(10)),              # late and older: ignored
     ("http://blog.example/3.html", page("three", ["http://img.example/b.jpg"]), at(7))],
    [("http://blog.example/2.html", page("two"), at(5)),                  # exact repeat
     ("http://blog.example/3.html", page("three", body=False), at(30)),   # newer page lost its body
     ("http://blog.example/4.html", None, at(3))],
    [("http://blog.example/5.html", page("five"), at(1)),
     ("http://blog.example/5.html", page("five b"), at(1))],              # same time: greater text wins
]


def write_arrivals(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        src = os.path.join(folder, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.replace(os.path.join(src, name), os.path.join(folder, f"{i:03d}.parquet"))


def test_post_stream_matches_batch_merge(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    stored = spark.createDataFrame(
        [(1, "http://blog.example/1.html", "stored", None, None, ["x"]),
         (3, "http://blog.example/3.html", "stored three", None, None, None)], schemas.POST)
    store = TableStore(spark, os.path.join(root, "store"))
    src = os.path.join(root, "in")
    PostStream(store, src, buckets=4).start(stored)
    os.makedirs(src)
    checkpoint = os.path.join(root, "checkpoint")

    write_arrivals(spark, src, ARRIVALS[:2], schemas.CRAWLED_PAGES)
    run_stream(read_stream(spark, src, "crawled_pages", 1), PostStream(store, src, buckets=4), checkpoint)
    write_arrivals(spark, src, ARRIVALS, schemas.CRAWLED_PAGES)  # the stream resumes after a stop
    run_stream(read_stream(spark, src, "crawled_pages", 1), PostStream(store, src, buckets=4), checkpoint)

    everything = spark.createDataFrame([r for b in ARRIVALS for r in b], schemas.CRAWLED_PAGES)
    want = merge.upsert_posts(stored, crawl.incoming_posts(crawl.parsed_posts(everything)))
    got = sorted(tuple(r) for r in store.read("post").collect())
    assert got == sorted(tuple(r) for r in want.collect())
    titles = {r.url: r.title for r in store.read("post").collect()}
    assert titles["http://blog.example/1.html"] == "one v2"
    assert titles["http://blog.example/3.html"] == "stored three"
    greater = max(page("five"), page("five b"))
    assert titles["http://blog.example/5.html"] == ("five" if greater == page("five") else "five b")


def test_image_streams_match_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-img-")
    big, small = ib.jpeg(40, 30), ib.png(10, 10)
    # made-up bytes of one time that differ only after a long shared opening
    low, high = (ib.gif(5, 5) + b"x" * 5000 + end for end in (b"1", b"22"))
    batches = [
        [("http://img.example/t.jpg", high, at(3)), ("http://img.example/u.jpg", low, at(3))],
        [("http://img.example/t.jpg", low, at(3)), ("http://img.example/u.jpg", high, at(3))],
        [("http://img.example/a.jpg", small, at(5)), ("//img.example/c.jpg", ib.gif(7, 7), at(1))],
        [("http://img.example/a.jpg", big, at(2)), ("http://img.example/b.jpg", b"<html>", at(1))],
        [("http://img.example/b.jpg", ib.bmp(3, 3), at(9)), ("http://img.example/a.jpg", small, at(5))],
    ]
    src = os.path.join(root, "in")
    os.makedirs(src)
    write_arrivals(spark, src, batches, schemas.IMAGE_BLOBS)
    store = TableStore(spark, os.path.join(root, "store"))
    run_stream(read_stream(spark, src, "image_blobs", 1), ImageMetadataStream(store, spark.read.parquet(src), buckets=4),
               os.path.join(root, "cp1"))
    everything = spark.createDataFrame([r for b in batches for r in b], schemas.IMAGE_BLOBS)
    want = sorted(tuple(r) for r in images.inspect_images(everything).collect())
    assert sorted(tuple(r) for r in store.read("image_metadata", IMAGE_METADATA).collect()) == want
    assert {r.url for r in store.read("image_metadata", IMAGE_METADATA).collect()} == {
        f"http://img.example/{name}.jpg" for name in "abctu"}

    stored = spark.createDataFrame([(1, 7, "http://img.example/kept.jpg", 1, 1, 1, None, None, None, None, None, None)],
                                   schemas.IMAGE)
    image_seed = os.path.join(root, "image")
    stored.write.parquet(image_seed)
    store.seed("image", image_seed)
    store.replace("post", spark.createDataFrame([(7, "p", None, None, None, None)], schemas.POST))
    pending = spark.createDataFrame([(7, "http://img.example/a.jpg"), (7, "http://img.example/b.jpg"),
                                     (7, "http://img.example/kept.jpg"), (8, "http://img.example/a.jpg")],
                                    "post_id long, url string")
    pending = merge.pending_images(pending, stored)
    run_stream(read_stream(spark, src, "image_blobs", 1), ImageAppendStream(store, pending), os.path.join(root, "cp2"))
    run_stream(read_stream(spark, src, "image_blobs", 1), ImageAppendStream(store, pending), os.path.join(root, "cp2"))
    rows = {(r.post_id, r.url): r for r in store.read("image").collect()}
    assert set(rows) == {(7, "http://img.example/kept.jpg"), (7, "http://img.example/a.jpg"),
                         (8, "http://img.example/a.jpg"), (7, "http://img.example/b.jpg")}
    assert rows[(7, "http://img.example/b.jpg")].width == 3
    assert rows[(7, "http://img.example/a.jpg")].width in (10, 40)  # first readable download wins


@pytest.mark.parametrize("lost", ["page_state", "post"])
def test_replayed_batch_completes_a_crashed_one(spark, monkeypatch, lost):
    """A batch that stops before it writes one of its tables is run again as a whole."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-crash-"))
    stored = spark.createDataFrame([(1, "http://blog.example/1.html", "old", None, None, None)], schemas.POST)
    # two fetches at one time whose texts begin alike for far more than a few hundred characters
    same = "x" * 2000
    first = [("http://blog.example/1.html", page(same + "b"), at(1)), ("http://blog.example/2.html", page("new"), at(1))]
    second = [("http://blog.example/1.html", page(same + "a"), at(1))]
    everything = spark.createDataFrame(first + second, schemas.CRAWLED_PAGES)
    everything.write.parquet(f"{store.root}/arrived")
    sink = PostStream(store, f"{store.root}/arrived", buckets=2)
    sink.start(stored)
    write = store.replace_buckets

    def crash(name, df, buckets):
        if name == lost:
            raise RuntimeError("crash")
        write(name, df, buckets)

    monkeypatch.setattr(store, "replace_buckets", crash)
    with pytest.raises(RuntimeError):
        sink.merge_batch(spark.createDataFrame(first, schemas.CRAWLED_PAGES), 0)
    monkeypatch.undo()
    sink.merge_batch(spark.createDataFrame(first, schemas.CRAWLED_PAGES), 0)
    sink.merge_batch(spark.createDataFrame(second, schemas.CRAWLED_PAGES), 1)
    assert "html" not in store.read("page_state").columns
    want = merge.upsert_posts(stored, crawl.incoming_posts(crawl.parsed_posts(everything)))
    assert sorted(map(tuple, store.read("post").collect())) == sorted(map(tuple, want.collect()))


def test_camera_counts_follow_the_stream(spark, monkeypatch):
    """Each batch adds its rows to stored counts, also when one is replayed after a crash."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-cameras-"))
    cell = (None, None, None, None, None)
    # image 2 repeats image 1; post 9 is unknown
    stored = [(1, 7, "x", 1, 1, 1, "Cam", *cell), (2, 7, "x", 1, 1, 1, "Cam", *cell), (3, 9, "y", 1, 1, 1, "Cam", *cell)]
    store.replace("image", spark.createDataFrame(stored, schemas.IMAGE))
    store.replace("post", spark.createDataFrame([(7, "p", None, at(0), None, None), (8, "q", None, None, None, None)], schemas.POST))
    pending = spark.createDataFrame([(p, f"http://img.example/{i}.jpg") for p in (7, 8) for i in range(400)], "post_id long, url string")
    picture = ib.jpeg(4, 3, ib.tiff_block("<", model="Cam", exif=ib.six_tags()))
    batches = [spark.createDataFrame([(f"http://img.example/{i}.jpg", picture, at(1)) for i in part], schemas.IMAGE_BLOBS)
               for part in (range(100), range(50, 300), range(400))]
    sink = ImageAppendStream(store, pending, keep_cameras_stat=True)
    sink.merge_batch(batches[0], 0)
    with monkeypatch.context() as m:  # the images are written, the counts are not
        m.setattr(sink, "_count_cameras", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sink.merge_batch(batches[1], 1)
    for epoch in (1, 2, 2):
        sink.merge_batch(batches[epoch], epoch)
    want = reports.cameras_stat(merge.stored_images_by_key(store.read("image")), store.read("post")).collect()
    assert [r.total for r in want] == [801] and store.read("cameras_stat").collect() == want

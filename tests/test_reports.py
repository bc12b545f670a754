"""Yearly reports on a small hand-built post and image table with every edge case: NULL and
out-of-range years, one NULL side of a size, repeated tags, NULL tag elements, ties."""

from __future__ import annotations

import datetime as dt

import pytest

from photoledger import schemas
from photoledger.plans import profiles, reports

YEARS = [str(y) for y in range(2008, 2020)]


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


POSTS = [
    (1, "2008-03-01 10:00:00", ["city", "tram", "p-news"]),
    (2, "2008-12-31 23:59:59", ["city", "city"]),
    (3, "2009-01-01 00:00:00", ["a", "b", "c", "d", "e", "city"]),
    (4, "2009-05-05 12:00:00", ["a", "b", "c", "d", "e"]),
    (5, "2010-05-05 12:00:00", ["a", "b", "c", "d", "e", "f"]),
    (6, "2007-06-01 00:00:00", ["old"]),
    (7, None, ["undated", None]),
    (8, "2019-07-07 07:07:00", []),
    (9, "2020-01-01 00:00:00", None),
]

IMAGES = [
    (1, 1000, 667, "Cam A", "100", "2008-02-28 09:00:00"),
    (1, 667, 1000, "Cam A", "100", None),
    (2, 800, 600, "Cam B", "1600", "2005-01-01 00:00:00"),
    (3, 900, 600, "Cam A", "200", "2008-12-30 18:00:00"),
    (3, 800, 600, "Cam B", "200", None),
    (6, 640, 480, "Cam A", "1600", "2007-05-30 08:00:00"),
    (7, None, None, "Cam C", None, None),
    (8, 1500, None, "Cam C", "[100, 100]", None),
    (8, 1500, 1500, None, "[100, 100]", None),
    (9, 100, 50, "Cam D", "50", "2019-12-31 00:00:00"),
]


@pytest.fixture(scope="module")
def post(spark):
    rows = [(i, f"http://blog.example/{i}.html", f"t{i}", ts(d), None, tags) for i, d, tags in POSTS]
    return spark.createDataFrame(rows, schemas.POST)


@pytest.fixture(scope="module")
def image(spark):
    rows = [
        (n + 1, pid, f"http://img.example/{n}.jpg", 1000, w, h, cam, None, None, ts(t), None, iso)
        for n, (pid, w, h, cam, iso, t) in enumerate(IMAGES)
    ]
    return spark.createDataFrame(rows, schemas.IMAGE)


def cells(row, label):
    return {y: row[y] for y in YEARS if row[y]} | {"label": row[label]}


def test_cameras_stat_order_and_totals(image, post):
    out = reports.cameras_stat(image, post, min_count=2).orderBy("position").collect()
    assert [r.exif_camera_model for r in out] == ["Cam B", "Cam A", "Cam C"]
    assert [r.position for r in out] == [1, 2, 3]
    assert [r.total for r in out] == [2, 4, 2]
    assert cells(out[0], "exif_camera_model") == {"2008": 1, "2009": 1, "label": "Cam B"}
    assert cells(out[1], "exif_camera_model") == {"2008": 2, "2009": 1, "label": "Cam A"}
    assert cells(out[2], "exif_camera_model") == {"2019": 1, "label": "Cam C"}


def test_iso_stat_numeric_order(image, post):
    out = reports.iso_stat(image, post, min_count=2).orderBy("position").collect()
    assert [r.exif_iso for r in out] == ["100", "200", "1600", "[100, 100]"]
    assert [r.total for r in out] == [2, 2, 2, 2]
    assert out[0]["2008"] == 2 and out[1]["2009"] == 2 and out[2]["2008"] == 1 and out[3]["2019"] == 2


def test_posts_stat(post, spark):
    (row,) = reports.posts_stat(post).collect()
    assert row.metric == "Posts count"
    assert {y: row[y] for y in YEARS if row[y]} == {"2008": 2, "2009": 2, "2010": 1, "2019": 1}
    empty = spark.createDataFrame([], schemas.POST)
    assert reports.posts_stat(empty).count() == 0


def test_most_popular_dimensions(image, post):
    out = {
        (r.date_published.year if r.date_published else None): (r.image_size, r["count"], r.row_number)
        for r in reports.most_popular_dimensions(image, post).collect()
    }
    assert out == {
        2007: ("640 x 480", 1, 1),
        2008: ("1000 x 667", 2, 1),
        2009: ("800 x 600", 1, 1),
        2019: ("1500 x 1500", 2, 1),
        2020: ("100 x 50", 1, 1),
        None: (" x ", 1, 1),
    }


def test_top_tags_by_year(post):
    out = {r.tag: {y: r[y] for y in YEARS if r[y]} for r in reports.top_tags_by_year(post).collect()}
    for t in "abcde":
        assert out[t] == {"2009": 2, "2010": 1}
    assert out["f"] == {"2010": 1}
    assert out["city"] == {"2008": 3}
    assert out["tram"] == {"2008": 1}
    assert out["old"] == {} and out["undated"] == {}
    assert set(out) == set("abcdef") | {"city", "tram", "old", "undated"}


def test_top_tags_heatmap_colours(post):
    colours = {r.value: r.color for r in reports.top_tags_heatmap_cells(post).collect()}
    assert colours == {0: "#30ff00", 1: "#30ab53", 2: "#3058a6", 3: "#3005fa"}


def test_tag_counts_rank_and_long_form(post):
    ranks = {(r.tag, r.year): (r["count"], r["rank"]) for r in reports.tag_counts_by_year(post).collect()}
    assert ranks[("city", "2008")] == (3, 1)
    assert ranks[("tram", "2008")] == (1, 2)
    assert ranks[("city", "2009")] == (1, 6)
    assert ("p-news", "2008") not in ranks
    long = {(r.tag, r.year): (r.tags_count, r["rank"]) for r in reports.top_tags_long(post).collect()}
    assert long[("city", "2009")] == (0, None)
    assert long[("undated", None)] == (1, 1)
    years = {y for _, y in long}
    tags = {t for t, _ in long}
    assert len(long) == len(years) * len(tags)


def test_empty_tables_give_no_rows(spark):
    post = spark.createDataFrame([], schemas.POST)
    image = spark.createDataFrame([], schemas.IMAGE)
    assert reports.cameras_stat(image, post).count() == 0
    assert reports.iso_stat(image, post).count() == 0
    assert reports.most_popular_dimensions(image, post).count() == 0
    assert reports.top_tags_by_year(post).count() == 0
    assert reports.camera_heatmap_cells(image, post).count() == 0
    assert reports.posts_heatmap_cells(post).count() == 0


def test_thresholds_at_the_boundary(spark):
    post = spark.createDataFrame([(1, "u", None, ts("2010-01-01 00:00:00"), None, [])], schemas.POST)
    rows = [(i, 1, f"x{i}", None, 1, 1, "Cam" if i < 500 else "Other", None, None, None, None, "100" if i < 100 else "200")
            for i in range(999)]
    image = spark.createDataFrame(rows, schemas.IMAGE)
    cams = {r.exif_camera_model: r.total for r in reports.cameras_stat(image, post).collect()}
    assert cams == {"Cam": 500}
    isos = {r.exif_iso: r.total for r in reports.iso_stat(image, post).collect()}
    assert isos == {"100": 100, "200": 899}
    few = image.where("id != 0")
    assert reports.cameras_stat(few, post).count() == 0
    assert {r.exif_iso for r in reports.iso_stat(few, post).collect()} == {"200"}


def test_size_label_ignores_orientation(spark):
    rows = [(1, 1, "a", None, 600, 400, None, None, None, None, None, None),
            (2, 1, "b", None, 400, 600, None, None, None, None, None, None),
            (3, 1, "c", None, None, 600, None, None, None, None, None, None),
            (4, 1, "d", None, None, None, None, None, None, None, None, None)]
    image = spark.createDataFrame(rows, schemas.IMAGE)
    got = {r.id: r.image_size for r in reports.image_size_labels(image).collect()}
    assert got == {1: "600 x 400", 2: "600 x 400", 3: "600 x 600", 4: " x "}


def test_report_changes_mirror_each_other(spark, image, post):
    fewer = post.where("id % 2 = 1")
    there = {tuple(x) for x in reports.report_changes((image, post), (image, fewer)).collect()}
    back = {tuple(x) for x in reports.report_changes((image, fewer), (image, post)).collect()}
    swap = {"row added": "row removed", "row removed": "row added", "cell changed": "cell changed"}
    assert there and back == {(*k, swap[c], col, new, old) for *k, c, col, old, new in there}
    assert reports.report_changes((image, post), (image, post)).count() == 0
    old, new = (reports.posts_stat(p).first() for p in (post, fewer))
    want = {("posts_stat", "Posts count", None, "cell changed", y, str(old[y]), str(new[y]))
            for y in reports.YEAR_COLUMNS if old[y] != new[y]}
    assert {x for x in there if x[0] == "posts_stat"} == want


def test_tag_pairs_and_case_variants_on_odd_rows(spark):
    tags = [["b", "a", "b", None], ["a", "p-news"], None, [], ["A", "a", "b"]]
    rows = spark.createDataFrame([(i, "u", None, None, None, t) for i, t in enumerate(tags)], schemas.POST)
    assert {tuple(x)[:5] for x in reports.tag_pairs(rows).collect()} == {
        ("a", "b", 2, 3, 2), ("A", "a", 1, 1, 3), ("A", "b", 1, 1, 2)}
    urls = ["http://H.x/p/a.JPG?q=A", "http://h.x/p/a.jpg?q=A", "http://h.x/P/a.jpg?q=A", "http://h.x/p.D/a", "http://h.x/p.d/a",
            "no-scheme.JPG", "no-scheme.jpg", None, None]
    images = spark.createDataFrame([(1, u) for u in urls] + [(2, urls[0])], "post_id long, url string")
    assert {tuple(x) for x in profiles.image_url_case_variants(images).collect()} == {
        (1, u, urls[1], 2) for u in urls[:2]} | {(1, u, urls[6], 2) for u in urls[5:7]}

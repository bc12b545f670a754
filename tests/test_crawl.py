"""Crawl extraction on pages built in the test: listings, post pages and their broken variants."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from photoledger import schemas
from photoledger.operators.markup import parse_html
from photoledger.plans import crawl
from photoledger.sources.snapshot import latest_pages

T0 = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)

# Made-up pages in the blog's markup.
LISTING = (
    '<a class="j-day-subject-link" href="http://blog.example/1.html">One</a>\n'
    '<a class="j-day-subject-link extra" href="http://blog.example/2.html">Two</a>'
    '<a class="J-day-subject-link" href="http://blog.example/3.html">Three</a>'
    '<a class="j-day-subject-link">No <b>href</b> &amp; nested</a>'
    '<a class="j-day-subject-link" href="http://blog.example/1.html">One again</a>'
)

POST = """<html><head>
<meta property="og:title" content="Trams &amp; trains">
<meta property="article:tag" content="city"><meta property="article:tag" content="tram">
</head><body>
<time itemprop="dateCreated"><b>7 марта 2015</b>, 14:05</time>
<time itemprop="dateModified">2015-03-08T09:00:00Z</time>
<div id="entrytext"><div><img src="//img.example/a.jpg"></div><p>unclosed
<img src="http://img.example/a.jpg"><img src="x.gif"><img></div>
<img src="http://img.example/outside.jpg">
</body></html>"""


def pages_df(spark, rows):
    return spark.createDataFrame([(u, h, T0 + dt.timedelta(minutes=i)) for i, (u, h) in enumerate(rows)], schemas.CRAWLED_PAGES)


def test_listing_links(spark):
    pages = pages_df(spark, [("http://blog.example/2015/03", LISTING), ("http://blog.example/2015/03?skip=20", LISTING),
                             ("http://blog.example/2015/3", LISTING), ("http://blog.example/1.html", LISTING)])
    got = sorted(tuple(r) for r in crawl.extract_post_links(pages).collect())
    want = []
    for page in ("http://blog.example/2015/03", "http://blog.example/2015/03?skip=20"):
        want += [(page, 0, "http://blog.example/1.html", "One"), (page, 1, None, "No href & nested"),
                 (page, 2, "http://blog.example/1.html", "One again")]
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


def test_post_page_fields(spark):
    pages = pages_df(spark, [("http://blog.example/7.html", POST)])
    (row,) = crawl.extract_posts(pages).collect()
    assert (row.has_body, row.has_title, row.title) == (True, True, "Trams & trains")
    assert (row.published_raw, row.modified_raw) == ("7 марта 2015, 14:05", "2015-03-08T09:00:00Z")
    (tags,) = crawl.extract_tags(pages).collect()
    assert tags.tags == ["city", "tram"]
    refs = crawl.extract_image_refs(pages).orderBy("pos").collect()
    assert [r.src for r in refs] == ["//img.example/a.jpg", "http://img.example/a.jpg", "x.gif", None]
    kept = crawl.repair_image_urls(crawl.filter_image_refs(crawl.extract_image_refs(pages)))
    assert sorted({r.url for r in kept.collect()}) == ["http://img.example/a.jpg"]
    (dates,) = crawl.parse_post_dates(crawl.extract_posts(pages)).collect()
    assert dates.date_published.replace(tzinfo=None) == dt.datetime(2015, 3, 7, 14, 5)
    assert dates.date_modified.replace(tzinfo=None) == dt.datetime(2015, 3, 8, 9, 0)


def test_post_page_variants():
    no_body = POST.replace('id="entrytext"', 'id="other"')
    assert parse_html(no_body)["has_body"] is False
    no_title = POST.replace('property="og:title"', 'property="og:type"')
    assert parse_html(no_title)["has_title"] is False
    no_content = POST.replace('content="Trams &amp; trains"', "")
    got = parse_html(no_content)
    assert got["has_title"] is True and got["title"] is None
    empty_pub = POST.replace("<time itemprop=\"dateCreated\">", '<time itemprop="datePublished"></time><time itemprop="dateCreated">')
    assert parse_html(empty_pub)["published_raw"] == ""
    no_tags = POST.replace('property="article:tag"', 'property="x"')
    assert parse_html(no_tags)["tags"] == []
    tag_without_content = POST.replace('<meta property="article:tag" content="tram">', '<meta property="article:tag">')
    assert parse_html(tag_without_content)["tags"] == ["city", None]
    unclosed = POST.replace("<img></div>", "<img>").replace("</body></html>", "")
    assert len(parse_html(unclosed)["images"]) == 5


def test_valid_posts_and_latest_fetch(spark):
    no_body = POST.replace('id="entrytext"', 'id="other"')
    no_title = POST.replace('property="og:title"', 'property="og:type"')
    rows = [("http://blog.example/1.html", POST), ("http://blog.example/2.html", no_body),
            ("http://blog.example/3.html", no_title), ("http://blog.example/4.html", None),
            ("http://blog.example/5.html", no_title), ("http://blog.example/5.html", POST)]
    pages = pages_df(spark, rows)
    valid = {r.url for r in crawl.valid_posts(crawl.extract_posts(pages)).collect()}
    assert valid == {"http://blog.example/1.html", "http://blog.example/5.html"}
    latest = {r.url: r.html for r in latest_pages(pages).collect()}
    assert latest["http://blog.example/4.html"] is None and latest["http://blog.example/5.html"] == POST


def test_latest_fetch_tie_breaks(spark):
    rows = [("u", None, T0), ("u", "b", T0), ("u", "a", T0), ("v", None, T0), ("w", "x", T0), ("w", None, T0 + dt.timedelta(1))]
    pages = spark.createDataFrame(rows, schemas.CRAWLED_PAGES)
    got = {r.url: r.html for r in latest_pages(pages).collect()}
    assert got == {"u": "b", "v": None, "w": None}


def test_page_text_is_not_shuffled(spark):
    same = POST.replace("</body>", "x" * 3000 + "</body>")  # texts of one time that differ late
    url = "http://blog.example/1.html"
    titled = [same.replace("</head>", '<meta property="article:tag" content="' + t + '"></head>') for t in "ab"]
    pages = spark.createDataFrame([(url, titled[1], T0), (url, titled[0], T0), (url, None, T0)], schemas.CRAWLED_PAGES)
    (row,) = crawl.extract_tags(pages).collect()
    assert row.tags[-1] == "b"
    for found in (crawl.extract_posts, crawl.unlisted_post_pages, crawl.resolve_linked_pages):
        plan = found(pages.limit(1))._jdf.queryExecution().toString()
        assert "Exchange" in plan and not re.search(r"\bhtml#", plan)


def test_resolve_and_unlisted(spark):
    listing = '<a class="j-day-subject-link" href="http://blog.example/1.html">a</a>' \
              '<a class="j-day-subject-link" href="http://blog.example/9.html">b</a>' \
              '<a class="j-day-subject-link extra" href="http://blog.example/2.html">c</a>'
    rows = [("http://blog.example/2014/05", listing), ("http://blog.example/1.html", POST),
            ("http://blog.example/2.html", POST), ("http://blog.example/3.html", None)]
    pages = pages_df(spark, rows)
    resolved = {r.url: r.found for r in crawl.resolve_linked_pages(pages).collect()}
    assert resolved == {"http://blog.example/1.html": True, "http://blog.example/9.html": False}
    unlisted = {r.url: r.has_html for r in crawl.unlisted_post_pages(pages).collect()}
    assert unlisted == {"http://blog.example/2.html": True, "http://blog.example/3.html": False}
    cov = {(r.year, r.month): (r.pages, r.links, r.posts_linked, r.posts_found)
           for r in crawl.archive_month_coverage(spark, pages).collect()}
    assert len(cov) == 180 and cov[(2014, 5)] == (1, 2, 2, 1) and cov[(2014, 6)] == (0, 0, 0, 0)


title_text = st.text(alphabet=st.sampled_from(list("ab &<>\"'é😀") + [" "]), max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(title_text, st.lists(title_text, max_size=4), st.lists(title_text, max_size=4)), min_size=1, max_size=8))
def test_round_trip_of_built_pages(spark, posts):
    """Pages built from known fields parse back to exactly those fields."""
    rows, want = [], {}
    for i, (title, tags, srcs) in enumerate(posts):
        url = f"http://blog.example/{i}.html"
        metas = "".join(f'<meta property="article:tag" content="{htmllib.escape(t)}">' for t in tags)
        imgs = "".join(f'<div><img src="{htmllib.escape(s)}" alt=""></div>' for s in srcs)
        page = (f'<html><head><meta property="og:title" content="{htmllib.escape(title)}">{metas}</head><body>'
                f'<time itemprop="dateCreated">{htmllib.escape(title)}</time><div id="entrytext"><p>{htmllib.escape(title)}</p>'
                f'{imgs}</div><img src="outside.jpg"></body></html>')
        rows.append((url, page))
        want[url] = (title, tags, srcs)
    parsed = crawl.parsed_posts(pages_df(spark, rows)).collect()
    got = {r.url: (r.title, list(r.tags), list(r.images)) for r in parsed}
    assert got == want
    assert all(r.published_raw == want[r.url][0] for r in parsed)

"""Jobs without a SQL statement, checked on the sample tables against plain Python versions.

The Python versions here share no code with the library: they read the Parquet files with
pandas, find the blog's markup with regular expressions, and count with dictionaries.
"""

from __future__ import annotations

import html as htmllib
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from photoledger.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def frame(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def utc_naive(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    ts = pd.Timestamp(v)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def latest(df, key, payload):
    """Latest row per key: greatest fetched_at, then present payload, then greatest payload."""
    best = {}
    for row in df.itertuples(index=False):
        k = getattr(row, key)
        p = getattr(row, payload)
        p = None if p is None or (isinstance(p, float) and pd.isna(p)) else p
        rank = (row.fetched_at, p is not None, p if p is not None else type(p or "")())
        if k not in best or rank > best[k][0]:
            best[k] = (rank, p, row.fetched_at)
    return {k: (v[1], v[2]) for k, v in best.items()}


POST_URL = re.compile(r"http://blog\.example/[0-9]+\.html")


def test_latest_pages(spark, folder):
    want = latest(frame(folder, "crawled_pages"), "url", "html")
    got = {r.url: (r.html, r.fetched_at) for r in jobs.latest_pages(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(got[u][0] == want[u][0] and utc_naive(got[u][1]) == utc_naive(want[u][1]) for u in want)


def regex_fields(page):
    """Fields of the blog's (regular) post markup found with regular expressions."""
    title = re.search(r'<meta property="og:title"( content="([^"]*)")?', page)
    tags = [htmllib.unescape(m.group(2)) if m.group(1) else None
            for m in re.finditer(r'<meta property="article:tag"( content="([^"]*)")?', page)]

    def time_text(prop):
        m = re.search(rf'<time itemprop="{prop}">(.*?)</time>', page, re.S)
        return None if m is None else htmllib.unescape(re.sub(r"<[^>]*>", "", m.group(1)))

    published = time_text("datePublished")
    if published is None:
        published = time_text("dateCreated")
    start = page.find('<div id="entrytext">')
    images = []
    if start >= 0:
        depth = 0
        for m in re.finditer(r"<(/?)div\b|<img\b([^>]*)>", page[start:]):
            if m.group(0).startswith("<img"):
                src = re.search(r'\bsrc="([^"]*)"', m.group(2))
                images.append(htmllib.unescape(src.group(1)) if src else None)
            elif m.group(1):
                depth -= 1
                if depth == 0:
                    break
            else:
                depth += 1
    return {
        "has_body": start >= 0,
        "has_title": title is not None,
        "title": htmllib.unescape(title.group(2)) if title and title.group(1) else None,
        "published_raw": published,
        "modified_raw": time_text("dateModified"),
        "tags": tags,
        "images": images,
    }


@pytest.fixture(scope="module")
def post_pages(folder):
    pages = latest(frame(folder, "crawled_pages"), "url", "html")
    return {u: regex_fields(h) for u, (h, _) in pages.items() if h is not None and POST_URL.fullmatch(u)}


def test_extract_posts_tags_and_images(spark, folder, post_pages):
    got = {r.url: r for r in jobs.extract_posts(spark, folder).collect()}
    assert set(got) == set(post_pages)
    for url, want in post_pages.items():
        row = got[url]
        assert (row.has_body, row.has_title, row.title) == (want["has_body"], want["has_title"], want["title"]), url
        assert (row.published_raw, row.modified_raw) == (want["published_raw"], want["modified_raw"]), url
    tags = {r.url: list(r.tags) for r in jobs.extract_tags(spark, folder).collect()}
    assert tags == {u: w["tags"] for u, w in post_pages.items()}
    refs = defaultdict(dict)
    for r in jobs.extract_image_refs(spark, folder).collect():
        refs[r.post_url][r.pos] = r.src
    want_refs = {u: w["images"] for u, w in post_pages.items() if w["has_body"] and w["images"]}
    assert {u: [v[i] for i in range(len(v))] for u, v in refs.items()} == want_refs


def repair(src):
    if src.startswith("//"):
        src = "http:" + src
    for prefix, repl in (("http:/blog.example", "http://blog.example"), ("http:////", "http://"), ("http:///", "http://")):
        if src.startswith(prefix):
            return src.replace(prefix, repl)
    return src


def test_pending_images(spark, folder, post_pages):
    post = frame(folder, "post")
    stored_id = post.groupby("url")["id"].min().to_dict()
    image = frame(folder, "image")
    stored_pairs = set(zip(image.post_id, image.url))
    ids = {r.url: r.id for r in jobs.post_surrogate_ids(spark, folder).collect()}
    want = set()
    for url, w in post_pages.items():
        if not (w["has_body"] and w["has_title"]):
            continue
        if url in stored_id:
            assert ids[url] == stored_id[url]
        for src in w["images"]:
            if src is None or src == "" or src.endswith((".ico", ".svg", ".gif")):
                continue
            pair = (ids[url], repair(src))
            if pair not in stored_pairs:
                want.add(pair)
    got = {(r.post_id, r.url) for r in jobs.pending_images(spark, folder).collect()}
    assert got == want


def test_duplicate_blob_content(spark, folder):
    newest = latest(frame(folder, "image_blobs"), "url", "content")
    groups = defaultdict(list)
    for url, (content, _) in newest.items():
        if content:
            groups[bytes(content)].append(url)
    want = {u: (min(us), len(us), len(c)) for c, us in groups.items() if len(us) >= 2 for u in us}
    got = {r.url: (r.group_url, r.group_size, r.file_size) for r in jobs.duplicate_blob_content(spark, folder).collect()}
    assert got == want


def test_shared_image_components(spark, folder):
    image = frame(folder, "image")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_post = {}
    for pid, url in zip(image.post_id, image.url):
        find(pid)
        if url in first_post:
            a, b = find(pid), find(first_post[url])
            parent[max(a, b)] = min(a, b)
        else:
            first_post[url] = pid
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.post_id: (r.component, r.component_size) for r in jobs.shared_image_components(spark, folder).collect()}
    assert got == want


def test_approximate_summaries_within_bounds(spark, folder):
    image, post = frame(folder, "image"), frame(folder, "post")
    years = dict(zip(post.id, post.date_published))
    j = image[image.post_id.isin(years)].copy()
    j["year"] = [None if pd.isna(years[p]) else pd.Timestamp(years[p]).tz_convert("UTC").year for p in j.post_id]
    exact = j.groupby(j["year"].astype("object").where(j["year"].notna(), None), dropna=False)["exif_camera_model"].nunique()
    got = {r.year: r.cameras for r in jobs.approx_distinct_cameras_by_year(spark, folder).collect()}
    assert len(got) == len(exact)
    for y, n in exact.items():
        key = None if y is None or pd.isna(y) else int(y)
        assert abs(got[key] - n) <= max(1, 0.05 * n)
    (row,) = jobs.approx_distinct_image_urls(spark, folder).collect()
    assert abs(row.urls - image.url.nunique()) <= 0.02 * image.url.nunique()
    assert abs(row.posts - image.post_id.nunique()) <= 0.02 * image.post_id.nunique()
    sizes = j[j.file_size.notna()]
    for r in jobs.approx_file_size_quantiles(spark, folder).collect():
        vals = sorted(sizes[(sizes.year == r.year) if r.year is not None else sizes.year.isna()].file_size)
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * len(vals) <= q * len(vals) <= hi + 0.01 * len(vals) + 1


LISTING = re.compile(r"http://blog\.example/([0-9]{4})/([0-9]{2})(\?skip=[0-9]+)?")


def regex_links(page):
    """Hrefs of anchors whose class is exactly the listing's link class (blog markup only)."""
    out = []
    for m in re.finditer(r"<a\b([^>]*)>", page):
        attrs = dict(re.findall(r'(\w[\w-]*)="([^"]*)"', m.group(1)))
        if attrs.get("class") == "j-day-subject-link":
            out.append(htmllib.unescape(attrs["href"]) if "href" in attrs else None)
    return out


def test_link_coverage_jobs(spark, folder):
    newest = latest(frame(folder, "crawled_pages"), "url", "html")
    months = {}
    linked = set()
    for url, (page, _) in newest.items():
        m = LISTING.fullmatch(url)
        if page is None or not m:
            continue
        key = (int(m.group(1)), int(m.group(2)))
        links = regex_links(page)
        pages, n, urls = months.get(key, (0, 0, set()))
        months[key] = (pages + 1, n + len(links), urls | {u for u in links if u is not None})
        if (2006, 1) <= key <= (2020, 12):
            linked |= {u for u in links if u is not None}
    found = {u for u, (page, _) in newest.items() if page is not None}
    got = {(r.year, r.month): (r.pages, r.links, r.posts_linked, r.posts_found)
           for r in jobs.archive_month_coverage(spark, folder).collect()}
    for key, row in got.items():
        pages, n, urls = months.get(key, (0, 0, set()))
        assert row == (pages, n, len(urls), len(urls & found)), key
    all_linked = set().union(*(u for _, _, u in months.values())) if months else set()
    resolved = {r.url: r.found for r in jobs.resolve_page_urls(spark, folder).collect()}
    assert resolved == {u: u in found for u in all_linked}
    unlisted = {r.url: r.has_html for r in jobs.unlisted_post_pages(spark, folder).collect()}
    assert unlisted == {u: p is not None for u, (p, _) in newest.items() if POST_URL.fullmatch(u) and u not in linked}


def test_images_no_longer_on_page(spark, folder, post_pages):
    post = frame(folder, "post").sort_values("id")
    first_id = {}
    for row in post.itertuples(index=False):
        first_id.setdefault(row.url, row.id)
    shown = {}
    for url, w in post_pages.items():
        if url in first_id and w["has_body"] and w["has_title"]:
            shown[first_id[url]] = {repair(s) for s in w["images"]
                                    if s is not None and s != "" and not s.endswith((".ico", ".svg", ".gif"))}
    image = frame(folder, "image")
    want = {(i, p, u) for i, p, u in zip(image.id, image.post_id, image.url) if p in shown and u not in shown[p]}
    got = {(r.id, r.post_id, r.url) for r in jobs.images_no_longer_on_page(spark, folder).collect()}
    assert got == want


def test_extract_post_links(spark, folder):
    newest = latest(frame(folder, "crawled_pages"), "url", "html")
    want = set()
    for url, (page, _) in newest.items():
        if page is None or not LISTING.fullmatch(url):
            continue
        pos = 0
        for m in re.finditer(r"<a\b([^>]*)>(.*?)</a>", page, re.S):
            attrs = dict(re.findall(r'(\w[\w-]*)="([^"]*)"', m.group(1)))
            if attrs.get("class") != "j-day-subject-link":
                continue
            href = htmllib.unescape(attrs["href"]) if "href" in attrs else None
            text = htmllib.unescape(re.sub(r"<[^>]*>", "", m.group(2)))
            want.add((url, pos, href, text))
            pos += 1
    got = {tuple(r) for r in jobs.extract_post_links(spark, folder).collect()}
    assert got == want

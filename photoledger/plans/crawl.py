"""Crawl extraction: from the page snapshot to post links, post fields, tags and image references.

Pages are parsed where they are read, once, and become small rows (``page_catalogue``). Choosing each URL's
latest fetch and all later steps move only those; page text is read again only for URLs with different
texts of the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photoledger.functions import parse_post_date, repair_url, skip_image_src
from photoledger.operators.latest import latest_fetches
from photoledger.operators.markup import Selectors, parse_pages
from photoledger.session import work_root
from photoledger.sources.snapshot import archive_month_of, archive_months, is_archive_url, is_post_url

SITE_HOST = "blog.example"
FIRST_MONTH, LAST_MONTH = (2006, 1), (2020, 12)


def _month_key(ym: tuple[int, int]) -> int:
    return ym[0] * 100 + ym[1]


# ---------------------------------------------------------------- page selection


def in_archive_months(url, months: tuple[tuple[int, int], tuple[int, int]] | None = None):
    """True for month listing URLs, optionally only those of months in a range."""
    cond = is_archive_url(url)
    if months is not None:
        cond = cond & archive_month_of(url).between(_month_key(months[0]), _month_key(months[1]))
    return cond


def page_catalogue(
    pages: DataFrame, selectors: Selectors = Selectors(), parse: Column | None = None, with_digest: bool = False
) -> DataFrame:
    """The latest fetch of every URL: ``fetched_at``, ``found`` (whether it has a text) and the fields that
    ``parse_pages`` finds, the latter only for URLs where ``parse`` holds (default: all)."""
    work_root(pages.sparkSession)
    html = F.col("html") if parse is None else F.when(parse, F.col("html"))
    fetches = pages.select(
        "url", "fetched_at", F.col("html").isNotNull().alias("found"), F.sha2("html", 256).alias("digest"), html.alias("html")
    )
    parsed = parse_pages(fetches, selectors, keep=("fetched_at", "found", "digest")).checkpoint()
    return latest_fetches(parsed, lambda: pages, "html", "found").drop(*([] if with_digest else ["digest"]))


def parsed_listings(pages: DataFrame, selectors: Selectors = Selectors(), months=None) -> DataFrame:
    """The parse of every month listing's latest fetch, optionally only of months in a range."""
    return page_catalogue(pages.where(in_archive_months(F.col("url"), months)), selectors).where("found")


def parsed_posts(pages: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """The parse of every post page's latest fetch."""
    return page_catalogue(pages.where(is_post_url(F.col("url"))), selectors).where("found")


# ---------------------------------------------------------------- extraction


def links_of(parsed_archive: DataFrame) -> DataFrame:
    """``(page_url, pos, url, link_text)`` from parsed listing pages."""
    return parsed_archive.select(F.col("url").alias("page_url"), F.posexplode("links").alias("pos", "_l")).select(
        "page_url", F.col("pos").cast("int"), F.col("_l.href").alias("url"), F.col("_l.text").alias("link_text")
    )


def extract_post_links(
    pages: DataFrame, selectors: Selectors = Selectors(), months=None
) -> DataFrame:
    """Post links listed on month listing pages, in document order; repeats kept."""
    return links_of(parsed_listings(pages, selectors, months))


def posts_of(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", "has_body", "has_title", "title", "published_raw", "modified_raw")


def extract_posts(pages: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """Raw title, date texts and structure flags of every post page."""
    return posts_of(parsed_posts(pages, selectors))


def extract_tags(pages: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """Ordered tag list of every post page (``[]`` when it declares none)."""
    return parsed_posts(pages, selectors).select("url", "tags")


def image_refs_of(parsed: DataFrame) -> DataFrame:
    """``(post_url, pos, src)`` for every image in the body of parsed post pages."""
    return parsed.where(F.col("has_body")).select(
        F.col("url").alias("post_url"), F.posexplode("images").alias("pos", "src")
    ).select("post_url", F.col("pos").cast("int"), "src")


def extract_image_refs(pages: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """Every image reference inside the body of each post page, in document order."""
    return image_refs_of(parsed_posts(pages, selectors))


def valid_posts(extracted: DataFrame) -> DataFrame:
    """Post pages that can become posts: those with a body and a title element."""
    return extracted.where(F.col("has_body") & F.col("has_title")).select(
        "url", "title", "published_raw", "modified_raw"
    )


def filter_image_refs(refs: DataFrame) -> DataFrame:
    """Image references worth fetching: no empty sources, icons, vector images or ``.gif``."""
    return refs.where(~skip_image_src(F.col("src")))


def repair_image_urls(refs: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Filtered references with ``url``, the repaired image URL used as the stored key."""
    return refs.withColumn("url", repair_url(F.col("src"), site_host))


def parse_post_dates(extracted: DataFrame) -> DataFrame:
    """``(url, date_published, date_modified)`` parsed from the raw date texts."""
    return extracted.select(
        "url",
        parse_post_date(F.col("published_raw")).alias("date_published"),
        parse_post_date(F.col("modified_raw")).alias("date_modified"),
    )


def incoming_posts(parsed: DataFrame, *more: str) -> DataFrame:
    """Post rows as the crawl states them: ``(url, title, date_published, date_modified, tags)``
    for every valid post page, from one parse of each page, and the columns ``more`` of ``parsed``."""
    return parsed.where(F.col("has_body") & F.col("has_title")).select(
        "url",
        "title",
        parse_post_date(F.col("published_raw")).alias("date_published"),
        parse_post_date(F.col("modified_raw")).alias("date_modified"),
        "tags",
        *more,
    )


# ---------------------------------------------------------------- coverage


def distinct_links(parsed_listings: DataFrame) -> DataFrame:
    """Every URL that parsed listings link to, once."""
    return links_of(parsed_listings).where(F.col("url").isNotNull()).select("url").distinct()


def resolve_page_urls(wanted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each of the ``wanted`` URLs with whether the crawl has its page, and when it was fetched."""
    status = catalogue.where("found").select("url", "found", "fetched_at")
    return wanted.join(status, "url", "left").select("url", F.coalesce("found", F.lit(False)).alias("found"), "fetched_at")


def resolve_linked_pages(pages: DataFrame, selectors: Selectors = Selectors(), months=None) -> DataFrame:
    """``resolve_page_urls`` for the links of the month listings. Page text is read once."""
    listing = in_archive_months(F.col("url"), months)
    catalogue = page_catalogue(pages, selectors, parse=listing)
    return resolve_page_urls(distinct_links(catalogue.where(listing)), catalogue)


def unlisted_post_pages(pages: DataFrame, selectors: Selectors = Selectors(), months=(FIRST_MONTH, LAST_MONTH)) -> DataFrame:
    """Post pages that no month listing links to, with whether their latest fetch has a text."""
    listing = in_archive_months(F.col("url"), months)
    catalogue = page_catalogue(pages, selectors, parse=listing)
    posts = catalogue.where(is_post_url(F.col("url"))).select("url", F.col("found").alias("has_html"), "fetched_at")
    return posts.join(distinct_links(catalogue.where(listing)), "url", "left_anti")


def archive_month_coverage(
    spark: SparkSession, pages: DataFrame, selectors: Selectors = Selectors(), months=(FIRST_MONTH, LAST_MONTH)
) -> DataFrame:
    """Per archive month: listing pages found, links listed, distinct linked posts, and how many
    of those the crawl has."""
    listing = in_archive_months(F.col("url"), months)
    catalogue = page_catalogue(pages, selectors, parse=listing)
    parsed = catalogue.where(listing & F.col("found")).withColumn("_month", archive_month_of(F.col("url")))
    page_counts = parsed.groupBy("_month").agg(F.count(F.lit(1)).alias("pages"), F.sum(F.size("links")).alias("links"))
    linked = (
        parsed.select("_month", F.explode("links").alias("_l"))
        .select("_month", F.col("_l.href").alias("url"))
        .where(F.col("url").isNotNull())
        .distinct()
    )
    found = linked.join(catalogue.select("url", "found"), "url", "left")
    post_counts = found.groupBy("_month").agg(
        F.count(F.lit(1)).alias("posts_linked"), F.count_if(F.coalesce(F.col("found"), F.lit(False))).alias("posts_found")
    )
    grid = archive_months(spark, from_year=months[0][0], from_month=months[0][1], to_year=months[1][0], to_month=months[1][1])
    grid = grid.select("year", "month", (F.col("year") * 100 + F.col("month")).alias("_month"))
    out = grid.join(page_counts, "_month", "left").join(post_counts, "_month", "left")
    return out.select(
        "year",
        "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("pages", "links", "posts_linked", "posts_found")],
    )

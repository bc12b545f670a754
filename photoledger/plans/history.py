"""What two or more crawls say about posts over time: their versions, and the months of posts without a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photoledger.functions import repair_url, skip_image_src
from photoledger.operators.latest import latest_fetches
from photoledger.operators.markup import Selectors, parse_pages
from photoledger.operators.merge import upsert_posts
from photoledger.plans import crawl
from photoledger.session import work_root
from photoledger.sources.snapshot import archive_month_of, is_post_url


def post_fetches(pages: DataFrame, selectors: Selectors = Selectors(), site_host: str = crawl.SITE_HOST) -> DataFrame:
    """``(url, fetched_at, title, date_published, date_modified, tags, images)`` of every fetch of a valid post page.

    ``images`` are its distinct repaired image URLs, sorted. Of several fetches at one time the one with the greatest
    text counts. Pages are parsed where they are read; their text is read again only for such ties.
    """
    work_root(pages.sparkSession)
    pages = pages.where(is_post_url(F.col("url")) & F.col("html").isNotNull())
    at_once = F.concat_ws(" ", "url", F.unix_micros("fetched_at").cast("string"))
    fetches = pages.select("url", "fetched_at", F.lit(True).alias("found"), F.sha2("html", 256).alias("digest"), "html")
    parsed = parse_pages(fetches, selectors, keep=("fetched_at", "found", "digest")).where("has_body and has_title")
    parsed = parsed.select(F.struct("url").alias("page"), "*").withColumn("url", at_once).checkpoint()
    single = latest_fetches(parsed, lambda: pages.withColumn("url", at_once), "html", "found")
    wanted = F.filter("images", lambda src: ~skip_image_src(src))
    images = F.array_sort(F.array_distinct(F.transform(wanted, lambda src: repair_url(src, site_host))))
    return crawl.incoming_posts(single.withColumn("url", F.col("page.url")).withColumn("images", images), "fetched_at", "images")


def post_versions(pages: DataFrame) -> DataFrame:
    """Every version of each post in ``pages``, numbered from 1 by ``url``, with when it was first and last seen.

    Fetches in a row with the same title, dates, tags and images are one version; content that comes back after a change
    is a new one. ``images_added`` and ``images_removed`` compare with the version before, and are NULL for the first.
    """
    content = ("title", "date_published", "date_modified", "tags", "images")
    in_order = Window.partitionBy("url").orderBy("fetched_at")
    fetches = post_fetches(pages).select("url", "fetched_at", F.struct(*content).alias("now"))
    changed = ~F.lag("now").over(in_order).eqNullSafe(F.col("now"))
    numbered = fetches.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_order).cast("int"))
    versions = numbered.groupBy("url", "version").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.first("now").alias("now")
    )
    before = F.lag("now.images").over(Window.partitionBy("url").orderBy("version"))
    count = lambda urls: F.when(F.col("before").isNotNull(), F.size(urls).cast("long"))
    return versions.withColumn("before", before).select(
        "url", "version", "first_seen", "last_seen", "now.title", "now.date_published", "now.date_modified", "now.tags",
        F.size("now.images").cast("long").alias("images"),
        count(F.array_except("now.images", "before")).alias("images_added"),
        count(F.array_except("before", "now.images")).alias("images_removed"),
    )


def date_undated_posts(pages: DataFrame, post: DataFrame, image: DataFrame, to_year: int | None = None) -> DataFrame:
    """``(id, url, year, month, months, images)`` of every post without a publication date once ``pages`` are merged.

    ``year`` and ``month`` are the earliest archive month that links to the post, from 2006-01 through December of
    ``to_year`` (default: the year of the latest fetch), and ``months`` is the number of months that do. ``images`` counts
    the different stored image URLs of the post.
    """
    if to_year is None:
        latest = pages.agg(F.year(F.max("fetched_at"))).first()[0]
        to_year = latest or crawl.LAST_MONTH[0]
    undated = upsert_posts(post, crawl.incoming_posts(crawl.parsed_posts(pages))).where("date_published is null").select("id", "url")
    undated = undated.checkpoint()
    listings = crawl.parsed_listings(pages, months=(crawl.FIRST_MONTH, (to_year, 12)))
    links = crawl.links_of(listings).select("url", archive_month_of(F.col("page_url")).alias("at")).where((F.col("at") % 100).between(1, 12))
    listed = links.distinct().groupBy("url").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("months"))
    urls = image.join(undated.select(F.col("id").alias("post_id")).distinct(), "post_id").groupBy("post_id").agg(F.count_distinct("url").alias("images"))
    found = undated.join(listed, "url", "left").join(urls.withColumnRenamed("post_id", "id"), "id", "left")
    return found.select(
        "id", "url", F.floor(F.col("at") / 100).cast("int").alias("year"), (F.col("at") % 100).cast("int").alias("month"),
        F.coalesce("months", F.lit(0)).alias("months"), F.coalesce("images", F.lit(0)).alias("images"),
    )

"""Ingest: merge a crawl snapshot into the stored ``post`` and ``image`` tables, repeatably.

The run, in order:

1. Resolve the wanted post URLs (links found on month listings, or a given list) against the
   latest page fetches, and parse each wanted page once. The parse is checkpointed because it
   feeds the posts, the image references and the reject list.
2. Upsert the posts and check the key rules on the merged table; only then switch the stored
   post table to the new version. Posts are written before the images that refer to them.
3. Find pending images (references of the ingested posts whose ``(post_id, url)`` is not stored),
   read bytes only for those URLs, and append rows for the readable ones. Stored image rows are
   never rewritten; missing and unreadable images add no row, so the next run retries them.
4. Write the reject list: missing pages, pages without body or title, missing or unreadable bytes.

Running again on the same snapshot changes nothing; a run stopped midway and restarted ends in
the same tables, because every step is recomputed from the stored state and the snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photoledger import schemas
from photoledger.operators import merge
from photoledger.operators.markup import Selectors
from photoledger.operators.photos import latest_probes
from photoledger.plans import crawl, runs
from photoledger.plans.images import clean_metadata
from photoledger.plans.profiles import constraint_violations
from photoledger.sources.snapshot import archive_months, is_post_url
from photoledger.sources.store import TableStore

# Hash slots that narrow the blob scan; the broadcast side never holds more than this many integers.
URL_SLOTS = 1 << 22

class ConstraintError(RuntimeError):
    """The merged tables break a key rule; nothing was switched."""


REJECTS = "stage string, url string, post_url string, reason string"
CHANGES = (
    "table_name string, post_url string, image_url string, change string, title string, width int, height int"
)


@dataclass
class IngestResult:
    post: DataFrame
    image: DataFrame
    rejects: DataFrame


def post_urls_of_crawl(pages: DataFrame) -> DataFrame:
    """Every distinct post page URL of the snapshot."""
    return pages.where(is_post_url(F.col("url"))).select("url").distinct()


def page_rejects(resolved: DataFrame, parsed: DataFrame) -> DataFrame:
    """``(stage, url, post_url, reason)`` for wanted pages that cannot become posts."""
    missing = resolved.where(~F.col("found")).select("url", F.lit("missing page").alias("reason"))
    bad = parsed.where(~F.col("has_body") | ~F.col("has_title")).select(
        "url", F.when(~F.col("has_body"), "no body").otherwise("no title").alias("reason")
    )
    return missing.unionByName(bad).select(
        F.lit("post").alias("stage"), "url", F.lit(None).cast("string").alias("post_url"), "reason"
    )


def image_rejects(pending_with_page: DataFrame, latest: DataFrame) -> DataFrame:
    """``(stage, url, post_url, reason)`` for pending images without readable bytes."""
    status = latest.select("url", "any_content", "readable")
    j = merge.attach_by_url(pending_with_page, status)
    reason = F.when(~F.coalesce(F.col("any_content"), F.lit(False)), "missing bytes").when(
        ~F.col("readable"), "unreadable image"
    )
    return j.select(F.lit("image").alias("stage"), "url", "post_url", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def check_keys(post: DataFrame, new_images: DataFrame, stored_images: DataFrame) -> None:
    """Raise ``ConstraintError`` when the merged posts or the new image rows break a rule."""
    broken = constraint_violations(post, new_images).where(F.col("n") > 0).collect()  # at most ten rows
    problems = [f"{r['rule']}={r['n']}" for r in broken]
    again = new_images.join(stored_images.select("id"), "id", "left_semi").count()
    if again:
        problems.append(f"image_id_duplicate={again} with stored rows")
    if problems:
        raise ConstraintError("key rules broken: " + ", ".join(problems))


def latest_probes_of(blobs: DataFrame, urls: DataFrame) -> DataFrame:
    """Latest-download metadata of the given URLs only. Bytes are never shuffled.

    The URLs' hash slots, at most ``URL_SLOTS`` integers however many URLs there are, are broadcast to
    the blob scan, so downloads of other URLs are dropped before they are decoded. The few that
    share a slot with a wanted URL go by an exact join of the small metadata rows.
    """
    slot = F.pmod(F.xxhash64("url"), F.lit(URL_SLOTS))
    slots = urls.select(slot.alias("_slot")).distinct()
    near = blobs.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")
    return latest_probes(near).join(urls, "url", "left_semi")


def ingest(
    spark: SparkSession,
    pages: DataFrame,
    blobs: DataFrame,
    store: TableStore,
    wanted: DataFrame | None = None,
    selectors: Selectors = Selectors(),
    months: tuple[tuple[int, int], tuple[int, int]] | None = None,
) -> IngestResult:
    """Run one ingest of ``wanted`` post URLs (default: the links of the month listings, of all months
    or of those from the first to the last of ``months``)."""
    # One parse of every page; its output feeds the links, the page statuses, the posts and the rejects.
    parsed_pages = crawl.page_catalogue(pages, selectors).where("found").checkpoint()
    if wanted is None:
        wanted = crawl.distinct_links(parsed_pages.where(crawl.in_archive_months(F.col("url"), months)))
    resolved = crawl.resolve_page_urls(wanted, parsed_pages)
    parsed_all = parsed_pages.join(wanted, "url", "left_semi")
    parsed = parsed_all.where(is_post_url(F.col("url")))

    stored_post = store.read("post")
    stored_image = store.read("image")
    incoming = crawl.incoming_posts(parsed)
    new_post = merge.upsert_posts(stored_post, incoming).checkpoint()

    ids = merge.surrogate_ids(incoming, stored_post)
    refs = crawl.repair_image_urls(crawl.filter_image_refs(crawl.image_refs_of(parsed)))
    page_of = ids.select(F.col("url").alias("post_url"), F.col("id").alias("post_id"))
    pending = merge.pending_images(merge.candidate_images(refs, ids), stored_image)
    pending = pending.join(page_of, "post_id", "inner").checkpoint()

    # both are small rows that the checks, the writes and the rejects read again
    latest_blob = latest_probes_of(blobs, pending.select("url").distinct()).checkpoint()
    new_images = merge.new_image_rows(pending.select("post_id", "url"), clean_metadata(latest_blob)).checkpoint()

    check_keys(new_post, new_images, stored_image)
    post_after = store.replace("post", new_post)
    store.append("image", new_images)
    rejects = page_rejects(resolved, parsed_all).unionByName(image_rejects(pending, latest_blob)).distinct()
    rejects_after = store.replace("ingest_rejects", rejects)
    return IngestResult(post_after, merge.stored_images_by_key(store.read("image")), rejects_after)


def replace_posts(store: TableStore, post: DataFrame) -> DataFrame:
    """Write a new post table, check its key rules as written, and only then switch to it."""
    expected = store.version("post")
    folder = store.write("post", post)
    written = store.spark.read.schema(schemas.POST).parquet(folder)
    no_images = store.spark.createDataFrame([], schemas.IMAGE)
    check_keys(written, no_images, no_images)
    return store.switch("post", folder, expected)


def ingest_and_list_changes(spark: SparkSession, pages: DataFrame, blobs: DataFrame, store: TableStore, **options) -> DataFrame:
    """Run ``ingest`` and return what it inserted or changed, one row per post or image.

    ``(table_name, post_url, image_url, change, title, width, height)``. The list is written to the store as
    ``ingest_changes``; afterwards the table versions that this run replaced are removed. Running again
    on the same input gives no rows. A stopped run is continued by running it again; changes are listed
    against the tables that it first started from, so each of them appears once.
    """
    start = runs.begin(store, "ingest_run", ("post", "image"))
    before, stored_folders = store.read("post", version=start["post"]), set(store.folders("image", start["image"]))
    after = ingest(spark, pages, blobs, store, **options).post
    flags = ["title_changed", "published_changed", "modified_changed", "tags_changed"]
    changed = merge.upsert_changes(before, after).where(F.col("is_new") | F.greatest(*flags))
    none = F.lit(None)
    posts = changed.join(after.select("url", "title"), "url").select(
        F.lit("post").alias("table_name"), F.col("url").alias("post_url"), none.cast("string").alias("image_url"),
        F.when(F.col("is_new"), "inserted").otherwise("updated").alias("change"), "title",
        none.cast("int").alias("width"), none.cast("int").alias("height"),
    )
    appended = [f for f in store.folders("image") if f not in stored_folders]
    new_images = spark.read.schema(schemas.IMAGE).parquet(*appended) if appended else spark.createDataFrame([], schemas.IMAGE)
    images = new_images.join(after.select(F.col("id").alias("post_id"), F.col("url").alias("post_url")), "post_id").select(
        F.lit("image").alias("table_name"), "post_url", F.col("url").alias("image_url"),
        F.lit("inserted").alias("change"), none.cast("string").alias("title"), "width", "height",
    )
    changes = store.replace("ingest_changes", posts.unionByName(images))
    runs.finish(store, "ingest_run")
    for name in ("post", "ingest_rejects"):
        store.remove_replaced(name)
    return changes


def latest_year(pages: DataFrame) -> int:
    """The UTC year of the latest fetch; for no fetches, the current one."""
    return pages.agg(F.year(F.max("fetched_at"))).first()[0] or datetime.now(timezone.utc).year


def fetch_worklist(
    spark: SparkSession,
    pages: DataFrame,
    blobs: DataFrame,
    post: DataFrame,
    image: DataFrame,
    selectors: Selectors = Selectors(),
    to_year: int | None = None,
) -> DataFrame:
    """What a crawler must still fetch: ``(kind, url, posts)`` for month listings through December of
    ``to_year`` (default: the year of the latest fetch), the posts they link, and the images of those posts
    that are neither stored nor downloaded readably, with the number of posts waiting for each image."""
    to_year = to_year or latest_year(pages)
    parsed = crawl.page_catalogue(pages, selectors).where("found").checkpoint()
    fetched = parsed.select("url")
    (year, month), last = crawl.FIRST_MONTH, (to_year, 12)
    months = archive_months(spark, from_year=year, from_month=month, to_year=to_year).select("url")
    listings = parsed.where(crawl.in_archive_months(F.col("url"), (crawl.FIRST_MONTH, last)))
    linked = crawl.distinct_links(listings)

    parsed_posts = parsed.where(is_post_url(F.col("url"))).join(linked, "url", "left_semi")
    refs = crawl.repair_image_urls(crawl.filter_image_refs(crawl.image_refs_of(parsed_posts)))
    ids = merge.surrogate_ids(parsed_posts.where(F.col("has_body") & F.col("has_title")), post)
    pending = merge.pending_images(merge.candidate_images(refs, ids), image)
    waiting = pending.groupBy("url").agg(F.count(F.lit(1)).alias("posts")).checkpoint()
    readable = latest_probes_of(blobs, waiting.select("url")).where(F.col("readable")).select("url")

    def missing(kind: str, urls: DataFrame, have: DataFrame) -> DataFrame:
        posts = F.col("posts") if "posts" in urls.columns else F.lit(None).cast("long")
        return urls.join(have, "url", "left_anti").select(F.lit(kind).alias("kind"), "url", posts.alias("posts"))

    return missing("month", months, fetched).unionByName(missing("post", linked, fetched)).unionByName(
        missing("image", waiting, readable)
    )


def open_store(spark: SparkSession, root: str, post_path: str, image_path: str) -> TableStore:
    """A store under ``root``; a table not yet in it starts from the given stored table."""
    store = TableStore(spark, root)
    if not store.exists("post"):
        store.seed("post", post_path)
    if not store.exists("image"):
        store.seed("image", image_path)
    return store

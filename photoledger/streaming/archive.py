"""Continuous archive ingest: page fetches and image downloads arrive as two streams, in any order, and one
store of posts and images is kept current.

What has arrived is kept as small rows in the store, so that neither stream waits for the other:

- ``listed_posts``: every URL that a month listing links to;
- ``post_fetches``: the latest fetch with a body and a title of every post page;
- ``shown_images``: ``(post_url, url)`` for every image that such a fetch shows;
- ``downloads``: metadata of readable downloads.

A post is merged once it is both listed and fetched. An image is stored once its post is merged and its
bytes are readable, whichever comes last. Both steps are worked out from these tables, not from the batch alone, so a
micro-batch that is replayed after a stop completes what was missing and doubles nothing.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photoledger import schemas
from photoledger.operators import merge
from photoledger.operators.latest import latest_fetches
from photoledger.operators.markup import Selectors, parse_pages
from photoledger.operators.photos import PROBED_SCHEMA, probe_blobs
from photoledger.plans import crawl, repair
from photoledger.plans.images import clean_metadata
from photoledger.plans.ingest import check_keys
from photoledger.sources.snapshot import is_post_url
from photoledger.sources.store import BUCKET, TableStore
from photoledger.streaming.pipelines import bucket_count, touched_buckets, url_bucket

LINKS = "url string"
SHOWN = "post_url string, url string"
FETCHES = (
    "url string, title string, date_published timestamp, date_modified timestamp, tags array<string>, "
    "fetched_at timestamp, found boolean, digest string"
)
FROM_FIRST_MONTH = (crawl.FIRST_MONTH, (9999, 12))
MOST_FOLDERS = 100  # a table of arrivals in more folders than this is written anew as one


def split_by_id(rows: DataFrame, stored: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``id`` is theirs alone, and those whose ``id`` belongs to another ``key``. A stored row goes before a
    new one, then the smaller key."""
    near = stored.join(rows.select("id").distinct(), "id", "left_semi")
    claims = near.select("id", F.struct(F.lit(0).alias("new"), key.alias("key")).alias("_claim")).unionByName(
        rows.select("id", F.struct(F.lit(1).alias("new"), key.alias("key")).alias("_claim"))
    )
    owners = claims.groupBy("id").agg(F.min("_claim")["key"].alias("_owner"))
    owned = rows.join(owners, "id").withColumn("_own", F.col("_owner") == key).checkpoint()
    return owned.where("_own").select(*rows.columns), owned.where("not _own").select(*rows.columns)


class ArchiveStream:
    """Merges both streams into ``post`` and ``image`` of ``store``.

    ``pages`` is the table that the page stream reads; only fetches of one URL with different text and the same time are
    read there again. The two streams may run at once: their merges take turns. New rows whose id
    belongs to another row are written to ``post_quarantine`` or ``image_quarantine`` instead, and any other broken key
    rule stops the stream before the write.
    """

    def __init__(self, store: TableStore, pages: DataFrame, selectors: Selectors = Selectors()):
        self.store, self.pages, self.selectors = store, pages, selectors
        self._turn = threading.Lock()

    @property
    def buckets(self) -> int:
        """URL buckets of ``post`` and ``post_fetches``, recorded at the first start."""
        return int(self.store.setting("post_buckets", "8"))

    def start(self) -> None:
        """Repair the stored tables and divide the posts into buckets; nothing to do in a store that was started before."""
        store = self.store
        if store.exists("post_seed") and all(f"/{BUCKET}=" in folder for folder in store.folders("post")):
            return
        repair.repair_stored_tables(store)
        post = store.read("post")
        store.setting("post_buckets", str(bucket_count(post.count())))
        store.replace_buckets("post_seed", post.withColumn(BUCKET, url_bucket(self.buckets)), range(self.buckets))
        store.share("post", "post_seed")

    def _add(self, name: str, rows: DataFrame) -> None:
        self.store.append(name, rows)
        if len(self.store.folders(name)) > MOST_FOLDERS:
            self.store.replace(name, self.store.read(name, rows.schema).distinct())
            self.store.remove_replaced(name)

    # ------------------------------------------------------------ pages

    def merge_pages(self, batch: DataFrame, epoch_id: int) -> None:
        """Merge page fetches: month listings and post pages."""
        listing, post_page = crawl.in_archive_months(F.col("url"), FROM_FIRST_MONTH), is_post_url(F.col("url"))
        fetches = batch.where(F.col("html").isNotNull() & (listing | post_page)).select(
            "url", "fetched_at", F.lit(True).alias("found"), F.sha2("html", 256).alias("digest"), "html"
        )
        parsed = parse_pages(fetches, self.selectors, keep=("fetched_at", "found", "digest")).checkpoint()
        links = crawl.distinct_links(parsed.where(listing))
        whole = parsed.where(post_page & F.col("has_body") & F.col("has_title"))
        refs = crawl.repair_image_urls(crawl.filter_image_refs(crawl.image_refs_of(whole)))
        urls = links.unionByName(whole.select("url")).distinct().withColumn(BUCKET, url_bucket(self.buckets)).checkpoint()
        with self._turn:
            touched = touched_buckets(urls)
            if not touched:
                return
            self._add("listed_posts", links)
            self._add("shown_images", refs.select("post_url", "url").distinct())
            known = self.store.read("post_fetches", FETCHES, buckets=touched)
            both = known.unionByName(crawl.incoming_posts(whole, "fetched_at", "found", "digest"))
            latest = latest_fetches(both, lambda: self.pages, "html", "found")
            self.store.replace_buckets("post_fetches", latest.withColumn(BUCKET, url_bucket(self.buckets)), touched)
            self._merge_posts(touched)
            posts = self._merged_posts(touched).join(urls.select(F.col("url").alias("post_url")), "post_url", "left_semi")
            self._store_images(self.store.read("shown_images", SHOWN), posts, self.store.read("downloads", PROBED_SCHEMA))
            for name in ("post_fetches", "post"):
                self.store.remove_replaced(name)

    def _listed_fetches(self, buckets: list[int] | None = None) -> DataFrame:
        fetches = self.store.read("post_fetches", FETCHES, buckets=buckets)
        return fetches.join(self.store.read("listed_posts", LINKS), "url", "left_semi")

    def _merge_posts(self, touched: list[int]) -> None:
        store = self.store
        incoming = self._listed_fetches(touched).select("url", *merge.POST_FIELDS)
        merged = merge.upsert_posts(store.read("post_seed", schemas.POST, buckets=touched), incoming).checkpoint()
        stored = store.read("post", schemas.POST)
        new = merged.join(store.read("post", schemas.POST, buckets=touched), "url", "left_anti")
        _, refused = split_by_id(new, stored, F.col("url"))
        repair.set_aside(store, "post_quarantine", refused.select("*", F.lit("post_id_duplicate").alias("rule"), F.col("id").alias("kept_id")))
        kept = merged.join(refused.select("url"), "url", "left_anti")
        no_images = store.spark.createDataFrame([], schemas.IMAGE)
        check_keys(kept, no_images, no_images)
        store.replace_buckets("post", kept.withColumn(BUCKET, url_bucket(self.buckets)), touched)

    def _merged_posts(self, buckets: list[int] | None = None) -> DataFrame:
        """``(post_id, post_url)`` of the stored posts that are listed and fetched."""
        posts = self.store.read("post", schemas.POST, buckets=buckets).join(self._listed_fetches(buckets), "url", "left_semi")
        return posts.select(F.col("id").alias("post_id"), F.col("url").alias("post_url"))

    # ------------------------------------------------------------ images

    def merge_downloads(self, batch: DataFrame, epoch_id: int) -> None:
        """Merge image downloads. Of several readable ones of one URL in a batch, the latest counts."""
        readable = probe_blobs(batch).where("readable")
        row = F.max_by(F.struct(*readable.columns), F.struct("fetched_at", "digest"))
        found = readable.groupBy("url").agg(row.alias("_row")).select("_row.*").checkpoint()
        with self._turn:
            self._add("downloads", found)
            shown = self.store.read("shown_images", SHOWN).join(found, "url", "left_semi")
            self._store_images(shown, self._merged_posts(), found)

    def _store_images(self, shown: DataFrame, posts: DataFrame, downloads: DataFrame) -> None:
        """Store the images that ``posts`` show, if they are among ``downloads`` and not stored yet."""
        store = self.store
        pairs = shown.join(posts, "post_url").select("post_id", "url").distinct()
        pairs = pairs.join(downloads, "url", "left_semi").checkpoint()
        stored = store.read("image")
        pending = merge.pending_images(pairs, stored.join(pairs, ["post_id", "url"], "left_semi"))
        wanted = downloads.join(pending, "url", "left_semi")
        row = F.max_by(F.struct(*wanted.columns), F.struct("fetched_at", "digest"))
        metadata = clean_metadata(wanted.groupBy("url").agg(row.alias("_row")).select("_row.*"))
        new, refused = split_by_id(merge.new_image_rows(pending, metadata), stored, F.struct("post_id", "url"))
        repair.set_aside(store, "image_quarantine", refused.select("*", F.lit("image_id_duplicate").alias("rule"), F.col("id").alias("kept_id")))
        homes = store.read("post").join(new.select(F.col("post_id").alias("id")), "id", "left_semi")
        check_keys(homes, new, stored.join(new.select("id"), "id", "left_semi"))
        store.append("image", new)

    def posts_with_images(self) -> DataFrame:
        """The stored posts with ``images``, the number of distinct image URLs stored under each."""
        counts = self.store.read("image").groupBy(F.col("post_id").alias("id")).agg(F.count_distinct("url").alias("images"))
        posts = self.store.read("post", schemas.POST).join(counts, "id", "left")
        return posts.select(*schemas.POST_COLUMNS, F.coalesce("images", F.lit(0)).cast("long").alias("images"))

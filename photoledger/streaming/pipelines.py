"""Continuous ingest with Structured Streaming.

Pages and image downloads arrive as file streams. Each micro-batch is merged in ``foreachBatch``
into versioned tables of a ``TableStore``:

- ``page_state``: the latest fetch of every post page seen so far, with its parsed fields and a digest
  (not the page text), so a page is parsed once, when it arrives. A fetch wins only if it is
  later (or, at the same time, present over failed, then the greater text), so late arrivals and
  repeats change nothing.
- ``post``: always ``upsert_posts(seed, valid latest pages)``, recomputed from the stored seed, so a
  later invalid page correctly undoes an earlier valid one.
- ``blob_state``: the latest download of every image URL, as probe metadata (no bytes).

The state tables and ``post`` are split into hash buckets of the URL, each bucket its own folder
in the table's manifest; a micro-batch reads and rewrites only the buckets its URLs fall in.
- ``image``: stored rows plus rows appended as pending images get readable bytes; a pair is
  appended once (first readable download wins) and never changed.

Every merge is idempotent, so a micro-batch replayed after a failure neither loses nor doubles
rows; the stream's checkpoint records which files were consumed. Reports kept current by the
stream (``posts_stat``, ``cameras_stat``) are rewritten after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photoledger import schemas
from photoledger.functions import repair_url
from photoledger.operators import merge
from photoledger.operators.latest import latest_fetches
from photoledger.operators.markup import Selectors
from photoledger.operators.photos import latest_probes, pick_latest
from photoledger.operators.relational import label_years
from photoledger.plans import crawl, reports
from photoledger.plans.images import clean_metadata
from photoledger.plans.ingest import latest_probes_of
from photoledger.sources.snapshot import is_post_url, read_pages
from photoledger.sources.store import BUCKET, TableStore

PAGE_STATE = (
    "url string, fetched_at timestamp, found boolean, digest string, valid boolean, "
    "title string, date_published timestamp, date_modified timestamp, tags array<string>"
)
BLOB_STATE = (
    "url string, fetched_at timestamp, has_content boolean, digest string, any_content boolean, "
    "file_size bigint, readable boolean, width int, height int, exif_camera_model string, "
    "exif_focal_length string, exif_exposure_time string, exif_date_time_raw string, "
    "exif_aperture_value string, exif_iso string"
)
IMAGE_METADATA = (
    "url string, width int, height int, file_size bigint, exif_camera_model string, exif_focal_length string, "
    "exif_exposure_time string, exif_date_time timestamp, exif_aperture_value string, exif_iso string"
)


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the Parquet table at ``path`` (a folder of files, or a single file) with its schema.

    A micro-batch takes up to ``max_files_per_trigger`` files; None takes all there are.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


ROWS_PER_BUCKET = 200_000


def bucket_count(rows: int) -> int:
    """Buckets for a table of ``rows`` rows: about ``ROWS_PER_BUCKET`` rows each, 1 to 4096."""
    return max(1, min(4096, -(-rows // ROWS_PER_BUCKET)))


def url_bucket(buckets: int):
    """Hash bucket of the ``url`` column."""
    return F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")


def touched_buckets(df: DataFrame) -> list[int]:
    """Distinct buckets present in ``df`` (at most the table's bucket count)."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


class PostStream:
    """Keeps ``post`` (and ``posts_stat``) merged with a stream of page fetches.

    ``page_state`` and ``post`` are stored in ``buckets`` hash buckets of the URL; a micro-batch
    rewrites only the buckets its URLs fall in. Fetches of different text made at the same instant are
    read again from ``pages_path``, the table that the stream reads, and compared whole. The posts of
    every bucket that a batch touches are built again from the state, so a batch that is replayed after
    a crash between two writes completes what was missing.
    """

    def __init__(self, store: TableStore, pages_path: str, selectors: Selectors = Selectors(), keep_posts_stat: bool = False,
                 buckets: int | None = None):
        self.store, self.pages_path, self.selectors, self.keep_posts_stat = store, pages_path, selectors, keep_posts_stat
        self._buckets = buckets

    @property
    def buckets(self) -> int:
        """Bucket count of this store's tables, recorded at the first start."""
        return int(self.store.setting("page_buckets", str(self._buckets or 8)))

    def start(self, post: DataFrame) -> None:
        """Seed the stream's tables from the stored post table (a URL stored twice is kept once,
        under its smallest id). Without an explicit bucket count, it follows the size of ``post``."""
        if self._buckets is None:
            self._buckets = bucket_count(post.count())
        seeded = merge.stored_posts_by_url(post).withColumn(BUCKET, url_bucket(self.buckets))
        self.store.replace_buckets("post_seed", seeded, range(self.buckets))
        self.store.share("post", "post_seed")
        if self.keep_posts_stat:
            self.store.replace("posts_stat", reports.posts_stat(self.store.read("post")))

    def merge_batch(self, batch: DataFrame, epoch_id: int) -> None:
        store = self.store
        parsed = crawl.page_catalogue(batch.where(is_post_url(F.col("url"))), self.selectors, with_digest=True)
        posts = crawl.incoming_posts(parsed).withColumn("valid", F.lit(True))
        cand = parsed.select("url", "fetched_at", "found", "digest").join(posts, "url", "left")
        cand = cand.withColumn("valid", F.coalesce("valid", F.lit(False))).withColumn(BUCKET, url_bucket(self.buckets)).checkpoint()
        touched = touched_buckets(cand)
        if not touched:
            return
        both = store.read("page_state", PAGE_STATE, buckets=touched).unionByName(cand.drop(BUCKET))
        state = latest_fetches(both, lambda: read_pages(store.spark, self.pages_path), "html", "found")
        store.replace_buckets("page_state", state.withColumn(BUCKET, url_bucket(self.buckets)), touched)
        incoming = (
            store.read("page_state", PAGE_STATE, buckets=touched)
            .where(F.col("valid"))
            .select("url", "title", "date_published", "date_modified", "tags")
        )
        post = merge.upsert_posts(store.read("post_seed", schemas.POST, buckets=touched), incoming)
        store.replace_buckets("post", post.withColumn(BUCKET, url_bucket(self.buckets)), touched)
        if self.keep_posts_stat:
            store.replace("posts_stat", reports.posts_stat(store.read("post")))


BLOB_STATE_COLUMNS = [c.split(" ")[0] for c in BLOB_STATE.split(", ")]


class ImageMetadataStream:
    """Keeps the cleaned metadata of each image URL's latest download (``image_metadata``),
    stored in URL hash buckets of which a micro-batch rewrites only those it touches.

    The state holds no bytes. ``downloads`` is the table that the stream reads; when two micro-batches
    bring different bytes of one URL with the same time, both are read again there and compared whole.
    """

    def __init__(self, store: TableStore, downloads: DataFrame, repair: bool = True, site_host: str = "blog.example",
                 buckets: int = 8):
        self.store, self.downloads, self.repair, self.site_host = store, downloads, repair, site_host
        self._buckets = buckets

    @property
    def buckets(self) -> int:
        """Bucket count of this store's tables, recorded at the first batch."""
        return int(self.store.setting("blob_buckets", str(self._buckets)))

    def merge_batch(self, batch: DataFrame, epoch_id: int) -> None:
        store, downloads = self.store, self.downloads
        if self.repair:
            url = repair_url(F.col("url"), self.site_host)
            batch, downloads = batch.withColumn("url", url), downloads.withColumn("url", url)
        cand = latest_probes(batch).select(*BLOB_STATE_COLUMNS).withColumn(BUCKET, url_bucket(self.buckets)).checkpoint()
        touched = touched_buckets(cand)
        if not touched:
            return
        both = store.read("blob_state", BLOB_STATE, buckets=touched).unionByName(cand.drop(BUCKET))
        merged = pick_latest(both, downloads).select(*BLOB_STATE_COLUMNS)
        store.replace_buckets("blob_state", merged.withColumn(BUCKET, url_bucket(self.buckets)), touched)
        state = store.read("blob_state", BLOB_STATE, buckets=touched)
        meta = clean_metadata(state).select(*[c.split(" ")[0] for c in IMAGE_METADATA.split(", ")])
        store.replace_buckets("image_metadata", meta.withColumn(BUCKET, url_bucket(self.buckets)), touched)


CAMERA_COUNTS = "exif_camera_model string, year int, _hit boolean, _n bigint, _first timestamp, image_version int"


class ImageAppendStream:
    """Appends rows for pending images as their bytes stream in (``image``), and keeps ``cameras_stat`` current
    over the merged posts and the growing image table.

    ``pending`` holds ``(post_id, url)`` pairs that were not stored when the stream first started. A micro-batch
    reads its own downloads and the rows that the stream has appended, not the images stored before. Photos per
    camera and year are kept in ``camera_counts`` with the version of ``image`` that they cover, so each batch
    counts only rows added since; a batch that is replayed after a crash counts none twice.
    """

    def __init__(self, store: TableStore, pending: DataFrame, keep_cameras_stat: bool = False):
        self.store, self.pending, self.keep_cameras_stat = store, pending, keep_cameras_stat

    def _images_since(self, version: int) -> DataFrame:
        before = set(self.store.folders("image", version))
        new = [folder for folder in self.store.folders("image") if folder not in before]
        spark = self.store.spark
        return spark.read.schema(schemas.IMAGE).parquet(*new) if new else spark.createDataFrame([], schemas.IMAGE)

    def merge_batch(self, batch: DataFrame, epoch_id: int) -> None:
        store = self.store
        started = int(store.setting("image_start", str(store.version("image"))))
        meta = clean_metadata(latest_probes_of(batch, self.pending.select("url").distinct()))
        todo = merge.pending_images(self.pending, self._images_since(started).select("post_id", "url"))
        store.append("image", merge.new_image_rows(todo, meta))
        if self.keep_cameras_stat:
            self._count_cameras()

    def _count_cameras(self) -> None:
        store, current = self.store, self.store.version("image")
        counts = store.read("camera_counts", CAMERA_COUNTS)
        covered = counts.agg(F.max("image_version")).first()[0]
        if covered == current:
            return
        # the first count covers the stored images, of which a few may be there twice
        images = merge.stored_images_by_key(store.read("image")) if covered is None else self._images_since(covered)
        new = label_years(images, store.read("post"), "exif_camera_model", with_first_seen=True)
        columns = ("exif_camera_model", "year", "_hit")
        both = counts.drop("image_version").unionByName(new.select(*columns, "_n", "_first"))
        total = both.groupBy(*columns).agg(F.sum("_n").alias("_n"), F.min("_first").alias("_first"))
        # the report goes first: a crash in between leaves the old counts, and the next batch makes both anew
        written = total.withColumn("image_version", F.lit(current)).checkpoint()
        store.replace("cameras_stat", reports.cameras_stat_of_counts(written))
        store.replace("camera_counts", written)


def run_stream(stream: DataFrame, sink, checkpoint: str, available_now: bool = True):
    """Start ``stream`` into ``sink``, a merge function or an object with ``merge_batch``, with a checkpoint; with
    ``available_now`` process everything present and stop."""
    writer = stream.writeStream.foreachBatch(getattr(sink, "merge_batch", sink)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def pending_for_crawl(pages: DataFrame, post: DataFrame, image: DataFrame, selectors: Selectors = Selectors()) -> DataFrame:
    """Pending ``(post_id, url)`` pairs of every valid crawled post (static input of the image stream)."""
    parsed = crawl.parsed_posts(pages, selectors)
    valid = parsed.where(F.col("has_body") & F.col("has_title")).select("url")
    refs = crawl.repair_image_urls(crawl.filter_image_refs(crawl.image_refs_of(parsed)))
    ids = merge.surrogate_ids(valid, post)
    return merge.pending_images(merge.candidate_images(refs, ids), image)

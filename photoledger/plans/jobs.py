"""Named jobs: each takes a session and the folder holding the tables, and returns a DataFrame.

The folder holds one Parquet table per name (``post.parquet``, ``image.parquet``,
``crawled_pages.parquet``, ``image_blobs.parquet``). Report jobs only read; ingest jobs write
their results under the session's ``spark.checkpoint.dir`` (see ``photoledger.session``) and
return the tables as written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photoledger.operators import merge
from photoledger.operators.photos import latest_probes
from photoledger import streaming
from photoledger.plans import crawl, history, images, ingest, profiles, repair, reports, scheduled
from photoledger.session import ensure_utc, new_run_folder, work_root
from photoledger.sources import TableStore, read_table, snapshot, table_path
from photoledger.streaming import ArchiveStream


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Scan the named tables of ``root`` with their fixed schemas (session pinned to UTC)."""
    ensure_utc(spark)
    return [read_table(spark, table_path(root, n), n) for n in names]


# ---------------------------------------------------------------- reports


def cameras_stat(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.cameras_stat(image, post)


def iso_stat(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.iso_stat(image, post)


def focal_length_stat(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.focal_length_stat(image, post)


def exposure_time_stat(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.exposure_time_stat(image, post)


def aperture_stat(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.aperture_stat(image, post)


def cameras_by_capture_year(spark: SparkSession, root: str) -> DataFrame:
    (image,) = tables(spark, root, "image")
    return reports.cameras_by_capture_year(image)


def posts_stat(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return reports.posts_stat(post)


def most_popular_dimensions(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.most_popular_dimensions(image, post)


def size_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.size_counts_by_year(image, post)


def image_size_labels(spark: SparkSession, root: str) -> DataFrame:
    (image,) = tables(spark, root, "image")
    return reports.image_size_labels(image)


def explode_post_tags(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return reports.explode_post_tags(post)


def tag_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return reports.tag_counts_by_year(post)


def top_tags_by_year(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return reports.top_tags_by_year(post)


def top_tags_long(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return reports.top_tags_long(post)


def camera_first_seen(spark: SparkSession, root: str) -> DataFrame:
    (image,) = tables(spark, root, "image")
    return reports.camera_first_seen(image)


def images_with_posts(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.images_with_post_dates(image, post)


def camera_heatmap_cells(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.camera_heatmap_cells(image, post)


def iso_heatmap_cells(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.iso_heatmap_cells(image, post)


def posts_heatmap_cells(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return reports.posts_heatmap_cells(post)


def top_tags_heatmap_cells(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return reports.top_tags_heatmap_cells(post)


# ---------------------------------------------------------------- profiles and checks


def monthly_post_counts(spark: SparkSession, root: str) -> DataFrame:
    post, image = tables(spark, root, "post", "image")
    return profiles.monthly_post_counts(post, image)


def images_per_post(spark: SparkSession, root: str) -> DataFrame:
    post, image = tables(spark, root, "post", "image")
    return profiles.images_per_post(post, image)


def exif_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return profiles.exif_coverage_by_year(image, post)


def shared_image_urls(spark: SparkSession, root: str) -> DataFrame:
    (image,) = tables(spark, root, "image")
    return profiles.shared_image_urls(image)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    post, image = tables(spark, root, "post", "image")
    return profiles.constraint_violations(post, image)


def constraint_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    post, image = tables(spark, root, "post", "image")
    return profiles.constraint_violation_rows(post, image)


def approx_distinct_cameras_by_year(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return profiles.approx_distinct_cameras_by_year(image, post)


def approx_tag_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return profiles.approx_tag_heavy_hitters(post)


def approx_file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return profiles.approx_file_size_quantiles(image, post)


def approx_capture_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return profiles.approx_capture_lag_quantiles(image, post)


def approx_distinct_image_urls(spark: SparkSession, root: str) -> DataFrame:
    (image,) = tables(spark, root, "image")
    return profiles.approx_distinct_image_urls(image)


def shared_image_components(spark: SparkSession, root: str) -> DataFrame:
    (image,) = tables(spark, root, "image")
    return profiles.shared_image_components(image)


# ---------------------------------------------------------------- crawl extraction


def latest_pages(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return snapshot.latest_pages(pages)


def extract_post_links(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.extract_post_links(pages)


def extract_posts(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.extract_posts(pages)


def extract_tags(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.extract_tags(pages)


def extract_image_refs(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.extract_image_refs(pages)


def valid_posts(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.valid_posts(crawl.extract_posts(pages))


def filter_image_refs(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.filter_image_refs(crawl.extract_image_refs(pages))


def repair_image_urls(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.repair_image_urls(crawl.filter_image_refs(crawl.extract_image_refs(pages)))


def parse_post_dates(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.parse_post_dates(crawl.extract_posts(pages))


def resolve_page_urls(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.resolve_linked_pages(pages)


def unlisted_post_pages(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.unlisted_post_pages(pages)


def archive_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    (pages,) = tables(spark, root, "crawled_pages")
    return crawl.archive_month_coverage(spark, pages)


# ---------------------------------------------------------------- merge previews


def _incoming(pages: DataFrame) -> DataFrame:
    return crawl.incoming_posts(crawl.parsed_posts(pages))


def post_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    pages, post = tables(spark, root, "crawled_pages", "post")
    return merge.surrogate_ids(crawl.valid_posts(crawl.extract_posts(pages)), post)


def post_upsert_changes(spark: SparkSession, root: str) -> DataFrame:
    pages, post = tables(spark, root, "crawled_pages", "post")
    return merge.upsert_changes(post, _incoming(pages))


def _repaired_refs_and_ids(pages: DataFrame, post: DataFrame):
    parsed = crawl.parsed_posts(pages)
    valid = parsed.where(F.col("has_body") & F.col("has_title")).select("url")
    refs = crawl.repair_image_urls(crawl.filter_image_refs(crawl.image_refs_of(parsed)))
    return refs, merge.surrogate_ids(valid, post), valid


def pending_images(spark: SparkSession, root: str) -> DataFrame:
    pages, post, image = tables(spark, root, "crawled_pages", "post", "image")
    refs, ids, _ = _repaired_refs_and_ids(pages, post)
    return merge.pending_images(merge.candidate_images(refs, ids), image)


def images_no_longer_on_page(spark: SparkSession, root: str) -> DataFrame:
    pages, post, image = tables(spark, root, "crawled_pages", "post", "image")
    refs, _, valid = _repaired_refs_and_ids(pages, post)
    return merge.images_no_longer_on_page(image, post, valid, refs)


# ---------------------------------------------------------------- image bytes


def _latest_blobs(spark: SparkSession, root: str) -> DataFrame:
    (blobs,) = tables(spark, root, "image_blobs")
    return latest_probes(blobs)


def image_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return images.image_dimensions(_latest_blobs(spark, root))


def extract_exif(spark: SparkSession, root: str) -> DataFrame:
    return images.extract_exif(_latest_blobs(spark, root))


def blank_exif_to_null(spark: SparkSession, root: str) -> DataFrame:
    return images.blank_exif_to_null(images.extract_exif(_latest_blobs(spark, root)))


def exif_timestamp_validity(spark: SparkSession, root: str) -> DataFrame:
    return images.exif_timestamp_validity(images.extract_exif(_latest_blobs(spark, root)))


def inspect_images(spark: SparkSession, root: str) -> DataFrame:
    (blobs,) = tables(spark, root, "image_blobs")
    return images.inspect_images(blobs)


def duplicate_blob_content(spark: SparkSession, root: str) -> DataFrame:
    return images.duplicate_blob_content(_latest_blobs(spark, root))


# ---------------------------------------------------------------- ingest (these write)


def _open_store(spark: SparkSession, root: str, purpose: str, store: str | None = None) -> TableStore:
    """The store in the folder ``store``, where an earlier run may have left it; by default a new one under the
    work root. Tables that it lacks start from those in ``root``."""
    ensure_utc(spark)
    folder = store or new_run_folder(spark, purpose)
    return ingest.open_store(spark, folder, table_path(root, "post"), table_path(root, "image"))


def _ingest(spark: SparkSession, root: str, wanted: str, store: str | None = None) -> ingest.IngestResult:
    """One ingest into a store started from the tables in ``root``."""
    pages, blobs = tables(spark, root, "crawled_pages", "image_blobs")
    store = _open_store(spark, root, "ingest", store)
    urls = ingest.post_urls_of_crawl(pages) if wanted == "crawl" else None
    return ingest.ingest(spark, pages, blobs, store, wanted=urls, months=(crawl.FIRST_MONTH, crawl.LAST_MONTH))


# Each takes ``store``, the folder of a store to continue; without it, every call starts a new one.


def ingest_archive(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _ingest(spark, root, "archive", store).post


def ingest_archive_images(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _ingest(spark, root, "archive", store).image


def ingest_rejects(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _ingest(spark, root, "archive", store).rejects


def ingest_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _ingest(spark, root, "crawl", store).post


def append_images(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _ingest(spark, root, "crawl", store).image


def upsert_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge every valid crawled post into the stored posts and write the result as a new version."""
    (pages,) = tables(spark, root, "crawled_pages")
    store = _open_store(spark, root, "upsert", store)
    merged = merge.upsert_posts(store.read("post"), _incoming(pages))
    return ingest.replace_posts(store, merged)


def ingest_next_crawl(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Ingest the first crawl, then the second into the same store, and list what the second run wrote. In a
    store that has the first crawl already, only the second run is done or continued."""
    pages, blobs, more_pages, more_blobs = tables(
        spark, root, "crawled_pages", "image_blobs", "second_pages", "second_blobs"
    )
    store = _open_store(spark, root, "crawls", store)
    months = (crawl.FIRST_MONTH, crawl.LAST_MONTH)
    if not store.exists("ingest_rejects"):  # an ingest's last table
        ingest.ingest(spark, pages, blobs, store, months=months)
    return ingest.ingest_and_list_changes(
        spark, pages.unionByName(more_pages), blobs.unionByName(more_blobs), store, months=months
    )


def scheduled_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Repair the store, ingest both crawls as one, and count what was written, refused or set aside."""
    pages, blobs, more_pages, more_blobs = tables(
        spark, root, "crawled_pages", "image_blobs", "second_pages", "second_blobs"
    )
    return scheduled.scheduled_ingest(
        spark, pages.unionByName(more_pages), blobs.unionByName(more_blobs), _open_store(spark, root, "scheduled", store)
    )


def repair_stored_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Repair the stored tables in a store of their own and list the rows quarantined or moved."""
    return repair.repair_stored_tables(_open_store(spark, root, "repair", store))


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """How the published reports would change with an archive ingest, which runs in a store of its own."""
    image, post = tables(spark, root, "image", "post")
    after = _ingest(spark, root, "archive")
    return reports.report_changes((image, post), (after.image, after.post))


def fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    pages, blobs, post, image = tables(spark, root, "crawled_pages", "image_blobs", "post", "image")
    return ingest.fetch_worklist(spark, pages, blobs, post, image)


# ---------------------------------------------------------------- streaming (these write)


def _stream_pages(spark: SparkSession, root: str, keep_posts_stat: bool) -> TableStore:
    ensure_utc(spark)
    (post,) = tables(spark, root, "post")
    store = TableStore(spark, new_run_folder(spark, "stream-pages"))
    sink = streaming.PostStream(store, table_path(root, "crawled_pages"), keep_posts_stat=keep_posts_stat)
    sink.start(post)
    stream = streaming.read_stream(spark, table_path(root, "crawled_pages"), "crawled_pages")
    streaming.run_stream(stream, sink, f"{store.root}/_checkpoint")
    return store


def stream_ingest_pages(spark: SparkSession, root: str) -> DataFrame:
    return _stream_pages(spark, root, keep_posts_stat=False).read("post")


def stream_posts_stat(spark: SparkSession, root: str) -> DataFrame:
    store = _stream_pages(spark, root, keep_posts_stat=True)
    return store.read("posts_stat") if store.exists("posts_stat") else reports.posts_stat(store.read("post"))


def stream_image_metadata(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    store = TableStore(spark, new_run_folder(spark, "stream-blobs"))
    (blobs,) = tables(spark, root, "image_blobs")
    sink = streaming.ImageMetadataStream(store, blobs, buckets=streaming.bucket_count(blobs.count()))
    stream = streaming.read_stream(spark, table_path(root, "image_blobs"), "image_blobs")
    streaming.run_stream(stream, sink, f"{store.root}/_checkpoint")
    return store.read("image_metadata", streaming.IMAGE_METADATA)


def _stream_images(spark: SparkSession, root: str, keep_cameras_stat: bool) -> TableStore:
    pages, post, image = tables(spark, root, "crawled_pages", "post", "image")
    store = TableStore(spark, new_run_folder(spark, "stream-images"))
    store.seed("image", table_path(root, "image"))
    store.replace("post", merge.upsert_posts(post, _incoming(pages)))  # posts before their images
    pending = streaming.pending_for_crawl(pages, post, image).checkpoint()
    stream = streaming.read_stream(spark, table_path(root, "image_blobs"), "image_blobs")
    sink = streaming.ImageAppendStream(store, pending, keep_cameras_stat=keep_cameras_stat)
    streaming.run_stream(stream, sink, f"{store.root}/_checkpoint")
    return store


def stream_append_images(spark: SparkSession, root: str) -> DataFrame:
    store = _stream_images(spark, root, keep_cameras_stat=False)
    return merge.stored_images_by_key(store.read("image")).select("post_id", "url", "width", "height", "file_size")


def stream_cameras_stat(spark: SparkSession, root: str) -> DataFrame:
    store = _stream_images(spark, root, keep_cameras_stat=True)
    if store.exists("cameras_stat"):
        return store.read("cameras_stat")
    return reports.cameras_stat(merge.stored_images_by_key(store.read("image")), store.read("post"))


def stream_ingest_archive(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stream the pages and the downloads of both crawls into one store, and return its posts with their numbers of images.

    The store and the progress of both streams lie in the folder ``store``, by default one below the work root that
    belongs to ``root``. Running again continues there with what has arrived since."""
    folder = store or f"{work_root(spark)}/archive-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    pages, more_pages = tables(spark, root, "crawled_pages", "second_pages")
    archive = ArchiveStream(_open_store(spark, root, "archive", folder), pages.unionByName(more_pages))
    archive.start()

    def both(first: str, second: str) -> DataFrame:
        return streaming.read_stream(spark, table_path(root, first), first).unionByName(
            streaming.read_stream(spark, table_path(root, second), first)
        )

    streaming.run_stream(both("crawled_pages", "second_pages"), archive.merge_pages, f"{folder}/_pages_progress")
    streaming.run_stream(both("image_blobs", "second_blobs"), archive.merge_downloads, f"{folder}/_downloads_progress")
    return archive.posts_with_images()


def publish_reports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Compute all default reports and publish them in ``store`` (default: the work root's ``reports`` folder), in
    place of the earlier ones there."""
    image, post = tables(spark, root, "image", "post")
    store = TableStore(spark, store or f"{work_root(spark)}/reports")
    return reports.publish_reports(image, post, store)


def camera_model_variants(spark: SparkSession, root: str) -> DataFrame:
    (image,) = tables(spark, root, "image")
    return profiles.camera_model_variants(image)


def suspect_capture_times(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return profiles.suspect_capture_times(image, post)


def tag_pairs(spark: SparkSession, root: str) -> DataFrame:
    (post,) = tables(spark, root, "post")
    return reports.tag_pairs(post)


def archive_volume_by_year(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.archive_volume_by_year(image, post)


def image_url_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Over the stored images and those of the older store."""
    image, older = tables(spark, root, "image", "older_image")
    return profiles.image_url_case_variants(image.unionByName(older))


def merge_older_images(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the older store's image rows into the stored ones; each picture of a post stays once."""
    (older,) = tables(spark, root, "older_image")
    return repair.merge_older_images(_open_store(spark, root, "merge", store), older)


def photo_cube(spark: SparkSession, root: str) -> DataFrame:
    image, post = tables(spark, root, "image", "post")
    return reports.photo_cube(image, post)


def _both_crawls(spark: SparkSession, root: str) -> DataFrame:
    first, second = tables(spark, root, "crawled_pages", "second_pages")
    return first.unionByName(second)


def post_versions(spark: SparkSession, root: str) -> DataFrame:
    return history.post_versions(_both_crawls(spark, root))


def date_undated_posts(spark: SparkSession, root: str) -> DataFrame:
    post, image = tables(spark, root, "post", "image")
    return history.date_undated_posts(_both_crawls(spark, root), post, image)

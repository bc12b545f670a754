"""Merging a crawl batch into the stored tables.

- Posts are keyed by ``url``. A known URL keeps its stored id (the smallest, when the URL was
  stored twice) and takes every incoming field, NULLs included; a new URL gets a stable id derived
  from the URL. The merge is one full outer join on ``url`` that picks a side by presence, not by
  ``coalesce``, so an incoming NULL overwrites a stored value.
- Images are keyed by ``(post_id, url)`` and only ever appended: a pair already stored is skipped
  before any bytes are read, and stored rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photoledger.operators.skew import attach_groups
from photoledger.schemas import IMAGE_COLUMNS, POST_COLUMNS

POST_FIELDS = ["title", "date_published", "date_modified", "tags"]


def url_id(url: Column) -> Column:
    """Stable 60-bit id of a URL: the first 15 hex digits of the MD5 of its UTF-8 bytes."""
    return F.conv(F.substring(F.md5(url), 1, 15), 16, 10).cast("long")


def image_key_id(post_id: Column, url: Column) -> Column:
    """Stable id of a new image row, from its ``(post_id, url)`` key (negative, so it never
    coincides with the positive ids of rows stored before)."""
    key = F.concat_ws("\u0000", post_id.cast("string"), url)
    return -(F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long") + F.lit(1))


def stored_posts_by_url(post: DataFrame) -> DataFrame:
    """One stored row per URL: the row with the smallest id."""
    best = F.min_by(F.struct(*[F.col(c) for c in POST_COLUMNS]), F.col("id"))
    return post.where(F.col("url").isNotNull()).groupBy("url").agg(best.alias("_p")).select(
        *[F.col(f"_p.{c}").alias(c) for c in POST_COLUMNS]
    )


def surrogate_ids(urls: DataFrame, post: DataFrame) -> DataFrame:
    """``(url, id, is_new)`` for each distinct URL: the stored id if the URL is stored (smallest
    when stored twice), else the URL's own stable id."""
    stored = post.where(F.col("url").isNotNull()).groupBy("url").agg(F.min("id").alias("_sid"))
    u = urls.select("url").distinct()
    return u.join(stored, "url", "left").select(
        "url",
        F.coalesce(F.col("_sid"), url_id(F.col("url"))).alias("id"),
        F.col("_sid").isNull().alias("is_new"),
    )


def upsert_posts(post: DataFrame, incoming: DataFrame) -> DataFrame:
    """The post table after merging ``incoming`` (one row per URL, columns ``url`` and
    ``POST_FIELDS``): known URLs overwritten, new ones inserted, others unchanged."""
    stored = stored_posts_by_url(post).select(
        "url", F.col("id").alias("_sid"), *[F.col(c).alias(f"_s_{c}") for c in POST_FIELDS]
    )
    inc = incoming.select("url", F.lit(True).alias("_in"), *[F.col(c).alias(f"_i_{c}") for c in POST_FIELDS])
    merged = stored.join(inc, "url", "full_outer")
    take_in = F.coalesce(F.col("_in"), F.lit(False))
    return merged.select(
        F.coalesce(F.col("_sid"), url_id(F.col("url"))).alias("id"),
        "url",
        *[F.when(take_in, F.col(f"_i_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in POST_FIELDS],
    )


def upsert_changes(post: DataFrame, incoming: DataFrame) -> DataFrame:
    """For each incoming URL: whether it is new, and for known URLs which stored fields change."""
    stored = stored_posts_by_url(post).select(
        "url", F.lit(True).alias("_known"), *[F.col(c).alias(f"_s_{c}") for c in POST_FIELDS]
    )
    j = incoming.join(stored, "url", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))

    def changed(c: str) -> Column:
        return F.when(known, ~F.col(c).eqNullSafe(F.col(f"_s_{c}")))

    return j.select(
        "url",
        (~known).alias("is_new"),
        changed("title").alias("title_changed"),
        changed("date_published").alias("published_changed"),
        changed("date_modified").alias("modified_changed"),
        changed("tags").alias("tags_changed"),
    )


def candidate_images(repaired_refs: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct ``(post_id, url)`` of the repaired image references of posts with an id."""
    i = ids.select(F.col("url").alias("post_url"), F.col("id").alias("post_id"))
    return repaired_refs.join(i, "post_url", "inner").select("post_id", "url").distinct()


def pending_images(candidates: DataFrame, image: DataFrame) -> DataFrame:
    """Candidate ``(post_id, url)`` pairs with no stored image row of the same post and URL."""
    stored = image.select("post_id", "url")
    return candidates.join(stored, ["post_id", "url"], "left_anti")


def attach_by_url(pending: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left-join one ``metadata`` row per URL to pending ``(post_id, url)`` pairs. A picture shown by very
    many posts is spread over tasks by ``post_id``."""
    uses = pending.groupBy("url").agg(F.count(F.lit(1)).alias("_uses"))
    return attach_groups(pending, metadata.join(uses, "url"), "url", "_uses", spread="post_id").drop("_uses")


def new_image_rows(pending: DataFrame, metadata: DataFrame) -> DataFrame:
    """Image rows for pending pairs whose URL has readable bytes (``metadata`` has one row per
    readable URL with the image columns other than ``id`` and ``post_id``)."""
    rows = attach_by_url(pending, metadata.withColumn("_readable", F.lit(True))).where("_readable")
    return rows.select(
        image_key_id(F.col("post_id"), F.col("url")).alias("id"), *[F.col(c) for c in IMAGE_COLUMNS if c != "id"]
    )


def stored_images_by_key(image: DataFrame) -> DataFrame:
    """One stored row per ``(post_id, url)``: the row with the smallest id."""
    best = F.min_by(F.struct(*[F.col(c) for c in IMAGE_COLUMNS]), F.col("id"))
    return image.groupBy("post_id", "url").agg(best.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in IMAGE_COLUMNS])


def images_no_longer_on_page(image: DataFrame, post: DataFrame, valid_urls: DataFrame, repaired_refs: DataFrame) -> DataFrame:
    """Stored image rows of re-crawled posts whose page no longer shows their URL."""
    stored = stored_posts_by_url(post).select(F.col("id").alias("post_id"), "url").join(
        valid_urls.select("url").distinct(), "url", "left_semi"
    )
    shown = repaired_refs.join(stored.select(F.col("url").alias("post_url"), "post_id"), "post_url", "inner").select(
        "post_id", "url"
    ).distinct()
    rows = image.join(stored.select("post_id"), "post_id", "left_semi")
    return rows.join(shown, ["post_id", "url"], "left_anti").select("id", "post_id", "url")

"""Repair of stored tables that break the rules a database would enforce.

Posts that share a URL become one, with the images of all; images without a post and repeated images of a
post go. Every row taken out is written aside whole first, and the new tables are checked as written
before the store switches to them.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photoledger import schemas
from photoledger.operators.skew import attach_groups
from photoledger.plans.ingest import ConstraintError
from photoledger.plans.profiles import constraint_violations, plain_case_url
from photoledger.sources.store import TableStore


def mark_posts(post: DataFrame) -> DataFrame:
    """Post rows with ``rule``, the rule for which a row must go (NULL: it stays), and ``kept_id``, the id of
    the row that stays for its URL."""
    shared = post.where(F.col("id").isNotNull()).groupBy("url").agg(
        F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    rows = attach_groups(post, shared, "url", "_n", spread="id")
    rule = (
        F.when(F.col("id").isNull(), "post_id_null")
        .when(F.col("url").isNull(), "post_url_null")
        .when(F.col("_first") < F.col("id"), "post_url_duplicate")
    )
    return rows.select(*post.columns, rule.alias("rule"), F.coalesce("_first", "id").alias("kept_id"))


def mark_images(image: DataFrame, marked_posts: DataFrame) -> DataFrame:
    """Image rows with ``rule`` as in ``mark_posts``, ``new_post_id``, the post that stays for theirs, and
    ``kept_id``, the id of the image that stays for a repeated one."""
    uses = image.groupBy("post_id").agg(F.count(F.lit(1)).alias("_n"))
    homes = marked_posts.where(F.col("rule").isNull() | (F.col("rule") == "post_url_duplicate")).select(
        F.col("id").alias("post_id"), F.col("kept_id").alias("new_post_id")
    )
    placed = attach_groups(image, homes.join(uses, "post_id"), "post_id", "_n", spread="id").drop("_n")
    whole = F.col("new_post_id").isNotNull() & F.col("url").isNotNull() & F.col("id").isNotNull()
    placed = placed.withColumn("_pair", F.when(whole, F.struct("new_post_id", "url")))
    repeated = placed.where(whole).groupBy("_pair").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1
    )
    rows = attach_groups(placed, repeated, "_pair", "_n", spread="id")
    rule = (
        F.when(F.col("id").isNull(), "image_id_null")
        .when(F.col("post_id").isNull(), "image_post_id_null")
        .when(F.col("url").isNull(), "image_url_null")
        .when(F.col("new_post_id").isNull(), "image_orphan")
        .when(F.col("_first") < F.col("id"), "image_pair_duplicate")
    )
    return rows.select(
        *image.columns, "new_post_id", rule.alias("rule"), F.when(rule == "image_pair_duplicate", F.col("_first")).alias("kept_id")
    )


def set_aside(store: TableStore, name: str, rows: DataFrame) -> None:
    """Add ``rows`` to the quarantine table ``name``, except those that a stopped repair has already put there."""
    if store.exists(name):
        columns = [F.col(c).eqNullSafe(F.col(f"_there_{c}")) for c in rows.columns]
        there = store.read(name).select(*[F.col(c).alias(f"_there_{c}") for c in rows.columns])
        rows = rows.join(there, functools.reduce(Column.__and__, columns), "left_anti")
    store.append(name, rows)


def repair_stored_tables(store: TableStore) -> DataFrame:
    """Repair ``post`` and ``image`` of ``store`` and return ``(source_table, id, action, rule, kept_id)`` for each
    row quarantined or moved to another post.

    Quarantined rows are added whole to ``post_quarantine`` and ``image_quarantine``. Different rows with one
    id cannot be told apart by their references: they raise ``ConstraintError`` and leave the tables as
    they were. The images are switched first, so a run stopped before the posts follow loses no image;
    running again completes it. A second repair changes nothing.
    """
    spark = store.spark
    versions = {name: store.version(name) for name in ("post", "image")}
    posts = mark_posts(store.read("post")).checkpoint()
    images = mark_images(store.read("image"), posts).checkpoint()
    bad_posts, bad_images = (rows.where(F.col("rule").isNotNull()) for rows in (posts, images))
    set_aside(store, "post_quarantine", bad_posts)
    set_aside(store, "image_quarantine", bad_images.drop("new_post_id"))

    kept_images = images.where(F.col("rule").isNull()).withColumn("post_id", F.col("new_post_id"))
    folders = {
        "image": store.write("image", kept_images.select(*schemas.IMAGE_COLUMNS)),
        "post": store.write("post", posts.where(F.col("rule").isNull()).select(*schemas.POST_COLUMNS)),
    }
    new = {name: spark.read.schema(schemas.BY_NAME[name]).parquet(folder) for name, folder in folders.items()}
    broken = constraint_violations(new["post"], new["image"]).where(F.col("n") > 0).collect()  # at most ten rows
    if broken:
        raise ConstraintError("rules still broken: " + ", ".join(f"{r['rule']}={r['n']}" for r in broken))
    for name, folder in folders.items():
        store.switch(name, folder, versions[name])

    quarantined = F.lit("quarantined").alias("action")
    kept = F.when(F.col("rule") == "post_url_duplicate", F.col("kept_id")).alias("kept_id")
    moved = images.where(F.col("rule").isNull() & (F.col("new_post_id") != F.col("post_id")))
    return (
        bad_posts.select(F.lit("post").alias("source_table"), "id", quarantined, "rule", kept)
        .unionByName(bad_images.select(F.lit("image").alias("source_table"), "id", quarantined, "rule", "kept_id"))
        .unionByName(
            moved.select(
                F.lit("image").alias("source_table"), "id", F.lit("moved").alias("action"),
                F.lit(None).cast("string").alias("rule"), F.col("new_post_id").alias("kept_id"),
            )
        )
    )


def merge_older_images(store: TableStore, older: DataFrame) -> DataFrame:
    """Merge the rows of ``older`` into the ``image`` table of ``store`` so that each picture of a post is stored once.

    Addresses of one post that differ only in the case of host or extension are one picture. Its stored row with the
    smallest ``id`` stays as it is; a picture that only ``older`` has is added. All other rows are first written whole to
    ``image_merged``. Returns the image table as written, with ``merged``, the rows set aside for each picture. Merging
    the same rows again changes nothing.
    """
    version = store.version("image")
    rows = store.read("image").withColumn("_older", F.lit(False)).unionByName(older.select(*schemas.IMAGE_COLUMNS).withColumn("_older", F.lit(True)))
    whole = F.col("post_id").isNotNull() & F.col("url").isNotNull()
    rows = rows.withColumn("_picture", F.when(whole, F.struct("post_id", plain_case_url().alias("url")))).withColumn("_row", F.struct("_older", "id"))
    repeated = rows.where(whole).groupBy("_picture").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marked = attach_groups(rows, repeated, "_picture", "_n", spread="id").withColumn("_stays", F.coalesce(F.col("_row") == F.col("_first"), F.lit(True)))
    marked = marked.checkpoint()
    set_aside(store, "image_merged", marked.where(~F.col("_stays")).select(*schemas.IMAGE_COLUMNS, F.col("_first.id").alias("kept_id")))
    merged = F.coalesce(F.col("_n") - 1, F.lit(0)).alias("merged")
    folder = store.write("image", marked.where("_stays").select(*schemas.IMAGE_COLUMNS, merged))
    store.switch("image", folder, version)
    return store.spark.read.parquet(folder)

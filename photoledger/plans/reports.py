"""Yearly reports on the stored ``post`` and ``image`` tables.

A report's year is always the publication year of the post (UTC), never the capture year of the
photo, except in ``cameras_by_capture_year``. Totals and thresholds count every joined row, also
those whose year is NULL or outside the report's years, so a total can exceed the sum of its cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photoledger.functions import (
    fraction_text_order,
    heat_color,
    integer_text_order,
    size_label,
    utc_year,
    year_start,
    year_text,
)
from photoledger.operators.relational import (
    DEFAULT_YEARS,
    densify,
    first_seen,
    images_with_posts,
    label_years,
    matrix_of_years,
    photo_year_matrix,
    positions,
    rank_by_count,
    top_k_with_ties,
    top_one_per_group,
    unpivot_years,
    year_cells,
)
from photoledger.operators.skew import attach_groups

YEAR_COLUMNS = [str(y) for y in DEFAULT_YEARS]
NEWS_TAG = "p-news"


def _year_cols(years: Sequence[int]) -> list[str]:
    return [str(y) for y in years]


# ---------------------------------------------------------------- photo matrices


def cameras_stat(image: DataFrame, post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 500) -> DataFrame:
    """Photos per camera model per publication year, for models with at least ``min_count`` photos
    on known posts, numbered by first capture (models without a capture time last, ties by text)."""
    return cameras_stat_of_counts(label_years(image, post, "exif_camera_model", with_first_seen=True), years, min_count)


def cameras_stat_of_counts(counts: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 500) -> DataFrame:
    """``cameras_stat`` from counts of images that were made before, in one or several parts."""
    m = matrix_of_years(counts, "exif_camera_model", years, min_count, with_first_seen=True)
    m = positions(m, [F.col("first_seen").asc_nulls_last(), F.col("exif_camera_model").asc()])
    return m.select("exif_camera_model", *_year_cols(years), "total", "position")


def _text_stat(image, post, label, years, min_count, order) -> DataFrame:
    m = photo_year_matrix(image, post, label, years, min_count)
    m = positions(m, order(F.col(label)))
    return m.select(label, *_year_cols(years), "total", "position")


def iso_stat(image: DataFrame, post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 100) -> DataFrame:
    """Photos per ISO text per publication year, numbered in integer order (other texts last)."""
    return _text_stat(image, post, "exif_iso", years, min_count, integer_text_order)


def focal_length_stat(image: DataFrame, post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 100) -> DataFrame:
    """Photos per focal length text per publication year, numbered by the value of the fraction."""
    return _text_stat(image, post, "exif_focal_length", years, min_count, fraction_text_order)


def exposure_time_stat(image: DataFrame, post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 100) -> DataFrame:
    """Photos per exposure time text per publication year, numbered by value (1/4000 before 1/250)."""
    return _text_stat(image, post, "exif_exposure_time", years, min_count, fraction_text_order)


def aperture_stat(image: DataFrame, post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 100) -> DataFrame:
    """Photos per f-number text per publication year, numbered by value (9/5 before 2 before 28/5)."""
    return _text_stat(image, post, "exif_aperture_value", years, min_count, fraction_text_order)


def cameras_by_capture_year(image: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 500) -> DataFrame:
    """Photos per camera model per capture year (``exif_date_time``), posts not needed."""
    m = (
        image.where(F.col("exif_camera_model").isNotNull())
        .groupBy("exif_camera_model")
        .agg(
            *year_cells(utc_year("exif_date_time"), F.lit(1).cast("long"), years),
            F.count(F.lit(1)).alias("total"),
            F.min("exif_date_time").alias("first_seen"),
        )
        .where(F.col("total") >= F.lit(min_count))
    )
    m = positions(m, [F.col("first_seen").asc_nulls_last(), F.col("exif_camera_model").asc()])
    return m.select("exif_camera_model", *_year_cols(years), "total", "position")


def posts_stat(post: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """One row ``Posts count`` with the number of posts per publication year; no row for no posts."""
    return (
        post.select(utc_year("date_published").alias("year"))
        .groupBy(F.lit("Posts count").alias("metric"))
        .agg(*year_cells(F.col("year"), F.lit(1).cast("long"), years))
    )


# ---------------------------------------------------------------- sizes


def image_size_labels(image: DataFrame) -> DataFrame:
    """``(id, image_size)``: the orientation-free size label of every image row."""
    return image.select("id", size_label("width", "height").alias("image_size"))


def size_counts_by_year(image: DataFrame, post: DataFrame) -> DataFrame:
    """Joined image rows per (start of publication year, size label)."""
    pre = image.groupBy("post_id", size_label("width", "height").alias("image_size")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    p = post.select(F.col("id").alias("post_id"), year_start("date_published").alias("year_start"))
    return (
        pre.join(p, "post_id", "inner")
        .groupBy("year_start", "image_size")
        .agg(F.sum("_n").cast("long").alias("count"))
    )


def most_popular_dimensions(image: DataFrame, post: DataFrame) -> DataFrame:
    """The most common size label of each publication year (undated posts form a NULL year),
    ties broken by label; ``row_number`` is always 1."""
    counts = size_counts_by_year(image, post).withColumnRenamed("year_start", "date_published")
    top = top_one_per_group(counts, "date_published", "count", "image_size")
    return top.select("date_published", "image_size", "count", "row_number")


# ---------------------------------------------------------------- tags


def explode_post_tags(post: DataFrame) -> DataFrame:
    """One row per element of each post's tags: ``(post_id, pos, tag, year)``, year as text."""
    return post.select(
        F.col("id").alias("post_id"),
        year_text("date_published").alias("year"),
        F.posexplode("tags").alias("pos", "tag"),
    ).select("post_id", F.col("pos").cast("int"), "tag", "year")


def tag_uses(post: DataFrame, exclude: Sequence[str] = (NEWS_TAG,)) -> DataFrame:
    """Tag uses ``(tag, year)``: NULL tags and the excluded texts dropped."""
    uses = explode_post_tags(post).select("tag", "year").where(F.col("tag").isNotNull())
    if exclude:
        uses = uses.where(~F.col("tag").isin(*exclude))
    return uses


def tag_counts(post: DataFrame, exclude: Sequence[str] = (NEWS_TAG,)) -> DataFrame:
    """Uses per (tag, year); a tag repeated in one post counts twice."""
    return tag_uses(post, exclude).groupBy("tag", "year").agg(F.count(F.lit(1)).alias("count"))


def tag_counts_by_year(post: DataFrame, exclude: Sequence[str] = (NEWS_TAG,)) -> DataFrame:
    """``tag_counts`` with each pair's competition rank within its year."""
    return rank_by_count(tag_counts(post, exclude), "year").select("tag", "year", "count", "rank")


def top_tags(post: DataFrame, k: int = 5, exclude: Sequence[str] = (NEWS_TAG,)) -> DataFrame:
    """Pairs ``(tag, year, count, rank)`` ranked within the year's top ``k``, ties included."""
    return top_k_with_ties(tag_counts(post, exclude), "year", k=k)


def top_tags_by_year(
    post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, k: int = 5, exclude: Sequence[str] = (NEWS_TAG,)
) -> DataFrame:
    """Every tag kept in some year's top ``k``, with its uses in each year where it was kept (0 in
    years where it was not, even when used)."""
    kept = top_tags(post, k, exclude)
    cells = [
        F.sum(F.when(F.col("year") == F.lit(str(y)), F.col("count")).otherwise(F.lit(0))).cast("long").alias(str(y))
        for y in years
    ]
    return kept.groupBy("tag").agg(*cells)


def top_tags_long(post: DataFrame, k: int = 5, exclude: Sequence[str] = (NEWS_TAG,)) -> DataFrame:
    """Every kept tag with every year that kept any tag: count and rank where kept, else 0 and NULL."""
    kept = top_tags(post, k, exclude).select("tag", "year", F.col("count").alias("tags_count"), "rank")
    return densify(kept, "tag", "year", "tags_count").select(
        "tag", "year", F.col("tags_count").cast("long"), F.col("rank").cast("int")
    )


def tag_pairs(post: DataFrame, exclude: Sequence[str] = (NEWS_TAG,)) -> DataFrame:
    """Every pair of tags used on one post: posts with both, posts with each, and their overlap (shared
    posts over posts with either). A tag repeated within a post counts once."""
    used = F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull() & ~t.isin(*exclude))))
    posts = post.select(used.alias("_tags")).where(F.size("_tags") > 0)
    # ``_reach``: at least the number of pairs a tag can be part of
    tags = posts.select(F.explode("_tags").alias("tag"), F.size("_tags").alias("_n")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_n").alias("_reach")
    )
    pairs = (
        posts.select("_tags", F.posexplode("_tags").alias("_i", "tag_a"))
        .select("tag_a", F.explode(F.slice("_tags", F.col("_i") + 2, F.size("_tags"))).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    for side, other in (("a", "b"), ("b", "a")):
        uses = tags.select(F.col("tag").alias(f"tag_{side}"), F.col("posts").alias(f"posts_{side}"), "_reach")
        pairs = attach_groups(pairs, uses, f"tag_{side}", "_reach", spread=f"tag_{other}").drop("_reach")
    either = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    return pairs.select("tag_a", "tag_b", "posts", "posts_a", "posts_b", (F.col("posts") / either).alias("overlap"))


# ---------------------------------------------------------------- misc photo facts


def camera_first_seen(image: DataFrame) -> DataFrame:
    """Earliest capture time and image count per exact camera model text."""
    return first_seen(image).select("exif_camera_model", "first_seen", "n_images")


def images_with_post_dates(image: DataFrame, post: DataFrame) -> DataFrame:
    """Image rows with their post's publication date, the base of the photo reports."""
    return images_with_posts(image, post).select(
        "id", "post_id", "url", "width", "height", "exif_camera_model", "exif_iso", "exif_date_time", "date_published"
    )


def archive_volume_by_year(image: DataFrame, post: DataFrame) -> DataFrame:
    """Image files and bytes per publication year, with the bytes up to and including each year.

    A file is one URL, counted once in the year of its earliest dated post (NULL when it has none, and
    then last), with the greatest size stored for it.
    """
    uses = image.groupBy("post_id", "url").agg(F.max("file_size").alias("_size"))
    files = (
        images_with_posts(uses, post)
        .groupBy("url")
        .agg(utc_year(F.min("date_published")).alias("year"), F.coalesce(F.max("_size"), F.lit(0)).alias("_size"))
    )
    years = files.groupBy("year").agg(F.count(F.lit(1)).alias("files"), F.sum("_size").alias("bytes"))
    so_far = Window.orderBy(F.col("year").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return years.withColumn("total_bytes", F.sum("bytes").over(so_far))  # one row per year


# ---------------------------------------------------------------- heat maps


def heatmap_cells(matrix: DataFrame, label_col: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """``(label, year, value, color)`` for every cell of a year matrix, coloured against the
    matrix's largest year cell (``total`` excluded). The peak is one row, broadcast to the cells."""
    cells = unpivot_years(matrix, label_col, years)
    peak = cells.agg(F.greatest(F.coalesce(F.max("value"), F.lit(0)), F.lit(0)).alias("_peak"))
    return cells.crossJoin(F.broadcast(peak)).select(
        F.col("label").cast("string"), "year", "value", heat_color("value", "_peak").alias("color")
    )


def camera_heatmap_cells(image: DataFrame, post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 500) -> DataFrame:
    return heatmap_cells(cameras_stat(image, post, years, min_count), "exif_camera_model", years)


def iso_heatmap_cells(image: DataFrame, post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 100) -> DataFrame:
    return heatmap_cells(iso_stat(image, post, years, min_count), "exif_iso", years)


def posts_heatmap_cells(post: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    return heatmap_cells(posts_stat(post, years), "metric", years)


def top_tags_heatmap_cells(post: DataFrame, years: Sequence[int] = DEFAULT_YEARS, k: int = 5) -> DataFrame:
    return heatmap_cells(top_tags_by_year(post, years, k), "tag", years)


# ---------------------------------------------------------------- publishing

DEFAULT_REPORTS = {
    "cameras_stat": lambda image, post: cameras_stat(image, post),
    "iso_stat": lambda image, post: iso_stat(image, post),
    "posts_stat": lambda image, post: posts_stat(post),
    "most_popular_dimensions": lambda image, post: most_popular_dimensions(image, post),
    "top_tags_by_year": lambda image, post: top_tags_by_year(post),
    "camera_heatmap_cells": lambda image, post: camera_heatmap_cells(image, post),
    "iso_heatmap_cells": lambda image, post: iso_heatmap_cells(image, post),
    "posts_heatmap_cells": lambda image, post: posts_heatmap_cells(post),
}


# Heat maps that colour a report published before them, by its label column.
HEATMAP_OF = {
    "camera_heatmap_cells": ("cameras_stat", "exif_camera_model"),
    "iso_heatmap_cells": ("iso_stat", "exif_iso"),
    "posts_heatmap_cells": ("posts_stat", "metric"),
}


def publish_reports(image: DataFrame, post: DataFrame, store) -> DataFrame:
    """Write every default report as its own table in ``store`` (replacing earlier output), make
    each queryable by name as a temporary view, and return ``(report, rows)``. Heat maps colour the matrices as
    written, so each matrix is computed once."""
    counts = None
    for name, build in DEFAULT_REPORTS.items():
        if name in HEATMAP_OF:
            matrix, label = HEATMAP_OF[name]
            report = heatmap_cells(store.read(matrix), label)
        else:
            report = build(image, post)
        written = store.replace(name, report)
        written.createOrReplaceTempView(name)
        n = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = n if counts is None else counts.unionByName(n)
    return counts


# ---------------------------------------------------------------- comparing publications

REPORT_KEYS = {"cameras_stat": "exif_camera_model", "iso_stat": "exif_iso", "posts_stat": "metric", "top_tags_by_year": "tag"}


def _report_cells(name: str, report: DataFrame) -> DataFrame:
    """``(report, row_key, year, cells)``: a report's rows with their other columns as name and text."""
    row_key, year, keys = F.lit(None).cast("string"), F.lit(None).cast("int"), {"position", "row_number"}
    if name in REPORT_KEYS:
        row_key, keys = F.col(REPORT_KEYS[name]), keys | {REPORT_KEYS[name]}
    elif name == "most_popular_dimensions":
        year, keys = utc_year("date_published"), keys | {"date_published"}
    else:
        row_key, year, keys = F.col("label"), F.col("year"), keys | {"label", "year"}
    cells = F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in report.columns if c not in keys]
    )
    return report.select(F.lit(name).alias("report"), row_key.alias("row_key"), year.alias("year"), cells.alias("cells"))


def report_changes(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Rows and cells in which the default reports differ between two states of ``(image, post)``.

    One row per added or removed report row, and one per changed cell of a row on both sides, with both
    values as text. Positions are not compared. Nothing is written.
    """
    rows = None
    for name, build in DEFAULT_REPORTS.items():
        for side, (image, post) in (("old", old), ("new", new)):
            part = _report_cells(name, build(image, post)).withColumn("_side", F.lit(side))
            rows = part if rows is None else rows.unionByName(part)
    sides = [F.max(F.when(F.col("_side") == side, F.col("cells"))).alias(side) for side in ("old", "new")]
    matched = rows.groupBy("report", "row_key", "year").agg(*sides)
    pairs = F.zip_with(
        "old", "new", lambda o, n: F.struct(o["name"].alias("name"), o["value"].alias("old"), n["value"].alias("new"))
    )
    nothing = F.lit(None).cast("string")
    one_sided = F.array(F.struct(nothing.alias("name"), nothing.alias("old"), nothing.alias("new")))
    changed = F.when(F.col("old").isNull() | F.col("new").isNull(), one_sided).otherwise(
        F.filter(pairs, lambda c: ~c["old"].eqNullSafe(c["new"]))
    )
    change = F.when(F.col("old").isNull(), "row added").when(F.col("new").isNull(), "row removed").otherwise("cell changed")
    return matched.select("report", "row_key", "year", change.alias("change"), F.explode(changed).alias("_c")).select(
        "report", "row_key", "year", "change",
        F.col("_c.name").alias("column_name"), F.col("_c.old").alias("old_value"), F.col("_c.new").alias("new_value"),
    )


CUBE = ("year", "exif_camera_model", "exif_iso", "image_size")


def photo_cube(image: DataFrame, post: DataFrame) -> DataFrame:
    """Photos, different files and different posts for every combination of publication year, camera, ISO and image
    size, with all subtotals.

    ``dims`` names the columns that a row is grouped by, so that a NULL value can be told from a subtotal. Spark
    counts different values in two steps spread by value, so the grand total is no task's burden.
    """
    photos = images_with_posts(image.select("post_id", "url", "width", "height", *CUBE[1:3]), post).select(
        utc_year("date_published").alias("year"), *CUBE[1:3], size_label("width", "height").alias("image_size"), "url", "post_id"
    )
    dims = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    counts = photos.cube(*CUBE).agg(
        dims.alias("dims"), F.count(F.lit(1)).alias("photos"), F.count_distinct("url").alias("files"), F.count_distinct("post_id").alias("posts")
    )
    return counts.select("dims", *CUBE, "photos", "files", "posts")

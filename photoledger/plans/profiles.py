"""Profiles of the stored tables: monthly counts, per-post photo sets, EXIF coverage, reuse of
images, constraint checks and approximate summaries.

The approximate jobs use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), which aggregate partially on
every task and ship only sketches through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photoledger.functions import utc_year
from photoledger.operators.graph import connected_components
from photoledger.operators.skew import attach_groups
from photoledger.plans.reports import tag_uses
from photoledger.schemas import EXIF_COLUMNS


def _any_exif() -> Column:
    cond = F.lit(False)
    for c in EXIF_COLUMNS:
        cond = cond | F.col(c).isNotNull()
    return cond


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


# ---------------------------------------------------------------- counts


def monthly_post_counts(post: DataFrame, image: DataFrame) -> DataFrame:
    """Posts and their image rows per UTC publication (year, month); undated posts form a NULL row."""
    per_post = image.groupBy("post_id").agg(F.count(F.lit(1)).alias("_n"))
    p = post.select("id", utc_year("date_published").alias("year"), F.month("date_published").alias("month"))
    return (
        p.join(per_post, p["id"] == per_post["post_id"], "left")
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("images"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "posts", "images")
    )


def images_per_post(post: DataFrame, image: DataFrame) -> DataFrame:
    """For every post row: its image rows, their distinct URLs and the rows carrying any EXIF."""
    per_post = image.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_distinct("url").alias("n_urls"),
        _count_if(_any_exif()).alias("n_with_exif"),
    )
    out = post.select("id", "url").join(per_post, F.col("id") == per_post["post_id"], "left")
    return out.select(
        "id",
        "url",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_images", "n_urls", "n_with_exif")],
    )


def exif_coverage_by_year(image: DataFrame, post: DataFrame) -> DataFrame:
    """Per UTC publication year: joined image rows, and those with a camera, a capture time, an ISO
    value or any EXIF field."""
    flags = {
        "images": F.lit(True),
        "with_camera": F.col("exif_camera_model").isNotNull(),
        "with_capture_time": F.col("exif_date_time").isNotNull(),
        "with_iso": F.col("exif_iso").isNotNull(),
        "with_any_exif": _any_exif(),
    }
    pre = image.groupBy("post_id").agg(*[_count_if(c).alias(n) for n, c in flags.items()])
    p = post.select(F.col("id").alias("post_id"), utc_year("date_published").alias("year"))
    return (
        pre.join(p, "post_id", "inner")
        .groupBy("year")
        .agg(*[F.sum(n).cast("long").alias(n) for n in flags])
        .select(F.col("year").cast("int"), *flags)
    )


def shared_image_urls(image: DataFrame) -> DataFrame:
    """Image URLs stored under two or more distinct posts, with the post count and row count."""
    return (
        image.groupBy("url")
        .agg(F.count_distinct("post_id").alias("n_posts"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_posts") >= 2)
    )


def shared_image_components(image: DataFrame) -> DataFrame:
    """Posts linked, directly or through chains, by sharing an image URL.

    ``component`` is the smallest post id of the group, ``component_size`` its number of posts.
    """
    edges = image.select(F.col("post_id").alias("node"), F.col("url").alias("link"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    rows = attach_groups(comp, sizes, "component", "component_size", spread="node")
    return rows.select(F.col("node").alias("post_id"), "component", "component_size")


# ---------------------------------------------------------------- constraints

POST_RULES = ("post_id_null", "post_id_duplicate", "post_url_null", "post_url_duplicate")
IMAGE_RULES = (
    "image_id_null",
    "image_id_duplicate",
    "image_post_id_null",
    "image_url_null",
    "image_pair_duplicate",
    "image_orphan",
)
RULES = POST_RULES + IMAGE_RULES


def _duplicated(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose non-null key value occurs more than once."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).drop("_c")
    return present.join(repeated, keys, "left_semi")


def violating_rows(post: DataFrame, image: DataFrame) -> DataFrame:
    """Every offending row as ``(rule, source_table, id)``, exact whole-row repeats included."""
    known = post.where(F.col("id").isNotNull()).select(F.col("id").alias("_pid")).distinct()
    parts = {
        "post_id_null": ("post", post.where(F.col("id").isNull())),
        "post_id_duplicate": ("post", _duplicated(post, ["id"])),
        "post_url_null": ("post", post.where(F.col("url").isNull())),
        "post_url_duplicate": ("post", _duplicated(post, ["url"])),
        "image_id_null": ("image", image.where(F.col("id").isNull())),
        "image_id_duplicate": ("image", _duplicated(image, ["id"])),
        "image_post_id_null": ("image", image.where(F.col("post_id").isNull())),
        "image_url_null": ("image", image.where(F.col("url").isNull())),
        "image_pair_duplicate": ("image", _duplicated(image, ["post_id", "url"])),
        "image_orphan": (
            "image",
            image.where(F.col("post_id").isNotNull()).join(known, F.col("post_id") == known["_pid"], "left_anti"),
        ),
    }
    out = None
    for rule, (table, rows) in parts.items():
        part = rows.select(F.lit(rule).alias("rule"), F.lit(table).alias("source_table"), F.col("id").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def _rule_keys(nulls: dict[str, str], repeats: dict[str, Column]) -> list[Column]:
    """For one row: ``(rule, key, own)`` of each rule it counts for. A null rule counts rows without a value, a
    repeat rule the rows that share one."""
    own = F.lit(True).alias("own")
    none = F.lit(None).cast("string")
    keys = [F.when(F.col(column).isNull(), F.struct(F.lit(rule).alias("rule"), none.alias("key"), own)) for rule, column in nulls.items()]
    return keys + [F.when(key.isNotNull(), F.struct(F.lit(rule).alias("rule"), key.alias("key"), own)) for rule, key in repeats.items()]


def constraint_violations(post: DataFrame, image: DataFrame) -> DataFrame:
    """All ten rules with ``n``, the number of offending rows (0 when none).

    Each table is scanned once. Its rows give one key for every rule they take part in, and all keys are counted
    by one aggregate, partially on each task, so a repeated value is one row per task. A post's id counts for
    the images that refer to it.
    """
    post_id, post_of = F.col("id").cast("string"), F.col("post_id").cast("string")
    orphan = F.lit("image_orphan").alias("rule")
    of_post = _rule_keys({"post_id_null": "id", "post_url_null": "url"}, {"post_id_duplicate": post_id, "post_url_duplicate": F.col("url")})
    of_post.append(F.when(F.col("id").isNotNull(), F.struct(orphan, post_id.alias("key"), F.lit(False).alias("own"))))
    of_image = _rule_keys(
        {"image_id_null": "id", "image_post_id_null": "post_id", "image_url_null": "url"},
        {"image_id_duplicate": post_id, "image_pair_duplicate": F.concat(post_of, F.lit(" "), F.col("url")), "image_orphan": post_of},
    )
    keys = post.select(F.explode(F.array_compact(F.array(*of_post))).alias("_k")).unionByName(
        image.select(F.explode(F.array_compact(F.array(*of_image))).alias("_k"))
    )
    rows = keys.groupBy("_k.rule", "_k.key").agg(F.count_if("_k.own").alias("rows"), F.count_if(~F.col("_k.own")).alias("posts"))
    breaks = (
        F.when(F.col("rule").endswith("_null"), True)
        .when(F.col("rule") == "image_orphan", F.col("posts") == 0)
        .otherwise(F.col("rows") > 1)
    )
    counts = [F.coalesce(F.sum(F.when(breaks & (F.col("rule") == rule), F.col("rows"))), F.lit(0)).cast("long") for rule in RULES]
    pairs = F.array(*[F.struct(F.lit(rule).alias("rule"), n.alias("n")) for rule, n in zip(RULES, counts)])
    return rows.agg(pairs.alias("_r")).select(F.explode("_r").alias("_r")).select("_r.rule", "_r.n")


def constraint_violation_rows(post: DataFrame, image: DataFrame) -> DataFrame:
    """Quarantine list: one row per (rule, source_table, id) of each offending row."""
    return violating_rows(post, image).distinct()


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_cameras_by_year(image: DataFrame, post: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct camera model texts per UTC publication year (HyperLogLog++)."""
    p = post.select(F.col("id").alias("post_id"), utc_year("date_published").alias("year"))
    return (
        image.select("post_id", "exif_camera_model")
        .join(p, "post_id", "inner")
        .groupBy("year")
        .agg(F.approx_count_distinct("exif_camera_model", rsd).cast("long").alias("cameras"))
        .select(F.col("year").cast("int"), "cameras")
    )


def approx_tag_heavy_hitters(post: DataFrame, support: float = 0.01) -> DataFrame:
    """Tags used in at least ``support`` of their year's tag uses, with their use counts.

    Counts are exact here: the per-(tag, year) counts aggregate partially on every task, so the
    shuffle carries one row per pair and task, and the year totals are one small aggregate.
    """
    counts = tag_uses(post).groupBy("tag", "year").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("year").agg(F.sum("count").alias("_total"))
    t = totals.select(F.col("year").alias("_y"), "_total")
    joined = counts.join(F.broadcast(t), counts["year"].eqNullSafe(t["_y"]), "inner")
    return joined.where(F.col("count") >= F.col("_total") * F.lit(support)).select("tag", "year", "count")


def approx_file_size_quantiles(image: DataFrame, post: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of file size per UTC publication year."""
    p = post.select(F.col("id").alias("post_id"), utc_year("date_published").alias("year"))
    q = F.percentile_approx("file_size", [0.5, 0.9, 0.99], accuracy)
    return (
        image.where(F.col("file_size").isNotNull())
        .select("post_id", "file_size")
        .join(p, "post_id", "inner")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            F.col("year").cast("int"),
            "n",
            *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        )
    )


def approx_capture_lag_quantiles(image: DataFrame, post: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours between capture and publication, per model."""
    p = post.select(F.col("id").alias("post_id"), "date_published")
    lag = (F.unix_micros("date_published") - F.unix_micros("exif_date_time")).cast("double") / F.lit(3.6e9)
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (
        image.where(F.col("exif_camera_model").isNotNull() & F.col("exif_date_time").isNotNull())
        .select("post_id", "exif_camera_model", "exif_date_time")
        .join(p, "post_id", "inner")
        .where(F.col("date_published").isNotNull())
        .groupBy("exif_camera_model")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("exif_camera_model", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_image_urls(image: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct image URLs and distinct posts with images, over the whole table."""
    return image.agg(
        F.approx_count_distinct("url", rsd).cast("long").alias("urls"),
        F.approx_count_distinct("post_id", rsd).cast("long").alias("posts"),
    )


# ---------------------------------------------------------------- data quality


def camera_model_variants(image: DataFrame) -> DataFrame:
    """Camera model texts that differ only in case or surrounding white space.

    The camera report groups by exact text, so one camera written ``Korvex D7``, ``Korvex D7 `` and
    ``KORVEX D7`` is split into three rows. One row per variant of every model key (trimmed,
    lower-cased text) that has at least two variants: ``(model_key, exif_camera_model, n_images)``.
    """
    key = F.lower(F.trim(F.col("exif_camera_model")))
    per_text = (
        image.where(F.col("exif_camera_model").isNotNull())
        .groupBy("exif_camera_model")
        .agg(F.count(F.lit(1)).alias("n_images"))
        .withColumn("model_key", key)
    )
    keys = per_text.groupBy("model_key").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") >= 2)
    return per_text.join(keys.select("model_key"), "model_key", "left_semi").select(
        "model_key", "exif_camera_model", "n_images"
    )


def suspect_capture_times(image: DataFrame, post: DataFrame, default_dates=("2001-01-01",)) -> DataFrame:
    """Image rows whose capture time cannot be right: later than their post's publication, or on
    a camera's factory-default date. ``(id, post_id, exif_date_time, date_published, reason)``."""
    p = post.select(F.col("id").alias("_pid"), "date_published")
    j = image.where(F.col("exif_date_time").isNotNull()).select("id", "post_id", "exif_date_time").join(
        p, F.col("post_id") == F.col("_pid"), "inner"
    )
    reason = F.when(F.to_date("exif_date_time").isin(*[F.lit(d).cast("date") for d in default_dates]), "default date").when(
        F.col("exif_date_time") > F.col("date_published"), "after publication"
    )
    return j.select("id", "post_id", "exif_date_time", "date_published", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Scheme and "://", host, path up to the extension, extension with its dot, query or fragment.
_URL_PARTS = r"(?s)\A(?:(.*?://)([^/?#]*))?([^?#]*?)(\.[^./?#]*)?([?#].*)?\z"


def plain_case_url(url: str = "url") -> Column:
    """The URL with host and file extension in lower case (A to Z) and all else as written."""
    parts = [F.regexp_extract(url, _URL_PARTS, i) for i in range(1, 6)]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for i in (1, 3):
        parts[i] = F.translate(parts[i], upper, upper.lower())
    return F.concat(*parts)


def image_url_case_variants(image: DataFrame) -> DataFrame:
    """Image URLs of one post that differ only in the case of host or file extension, so that one picture
    is stored as several: ``(post_id, url, group_url, variants)``, where ``group_url`` has both in lower
    case (A to Z) and ``variants`` counts the different URLs of the group."""
    urls = image.where(F.col("url").isNotNull()).select("post_id", "url").distinct()
    group = Window.partitionBy("post_id", "group_url")
    return (
        urls.withColumn("group_url", plain_case_url())
        .withColumn("variants", F.count(F.lit(1)).over(group))
        .where(F.col("variants") >= 2)
    )

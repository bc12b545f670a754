"""Readers for the crawl snapshot and the stored tables.

The crawl is a table of fetches, not a live site: ``crawled_pages(url, html, fetched_at)`` holds
one row per page fetch and ``image_blobs(url, content, fetched_at)`` one row per image download.
A URL fetched more than once is resolved to its latest fetch.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from photoledger import schemas

SITE = "http://blog.example"

# URL shapes of the blog: month listings (optionally continued with ?skip=<n>) and post pages.
ARCHIVE_URL = r"\Ahttp://blog\.example/([0-9]{4})/([0-9]{2})(\?skip=[0-9]+)?\z"
POST_URL = r"\Ahttp://blog\.example/[0-9]+\.html\z"


def table_path(root: str, name: str) -> str:
    """Location of a table in a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one of the four tables with its fixed schema (no inference)."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The page snapshot ``(url, html, fetched_at)``."""
    return read_table(spark, path, "crawled_pages")


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """The image download snapshot ``(url, content, fetched_at)``."""
    return read_table(spark, path, "image_blobs")


def read_blob_files(spark: SparkSession, path: str, url_prefix: str = "", glob: str | None = None) -> DataFrame:
    """Image downloads kept as files (a crawl cache) as ``(url, content, fetched_at)``: the URL is
    ``url_prefix`` followed by the file's path below ``path``, the fetch time its modification
    time. Spark's ``binaryFile`` source reads the files in parallel; empty files are skipped by
    that source and so count as missing downloads."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    base = path.rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?\Q" + base.split(":", 1)[-1] + r"\E/", "")
    return files.select(
        F.concat(F.lit(url_prefix), rel).alias("url"),
        F.col("content"),
        F.col("modificationTime").cast("timestamp").alias("fetched_at"),
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per URL: the fetch with the greatest ``fetched_at``.

    At equal times a non-null page beats a failed fetch, then the greater text in code-point order
    wins, so the result does not depend on input order. A failed latest fetch stays NULL.
    Spark plans this as a per-URL top-1 with a partial limit before the shuffle.
    """
    w = Window.partitionBy("url").orderBy(
        F.col("fetched_at").desc(), F.col("html").isNotNull().desc(), F.col("html").desc()
    )
    return (
        pages.select("url", "html", "fetched_at")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def is_archive_url(url: Column) -> Column:
    """A month listing URL, with or without a ``?skip=<digits>`` continuation."""
    return url.rlike(ARCHIVE_URL)


def archive_month_of(url: Column) -> Column:
    """``yyyy/mm`` month of an archive URL as an integer ``yyyy * 100 + mm``, NULL for others."""
    return F.when(
        is_archive_url(url),
        F.regexp_extract(url, ARCHIVE_URL, 1).cast("int") * 100
        + F.regexp_extract(url, ARCHIVE_URL, 2).cast("int"),
    )


def is_post_url(url: Column) -> Column:
    """A post page URL: ``http://blog.example/<digits>.html``."""
    return url.rlike(POST_URL)


def archive_months(
    spark: SparkSession,
    url_template: str = SITE + "/%04d/%02d",
    from_year: int = 2006,
    from_month: int = 1,
    to_year: int | None = None,
    to_month: int = 12,
    every_year: bool = False,
) -> DataFrame:
    """One archive URL per month ``(year, month, url)``, from ``from_year-from_month`` through
    ``to_year-to_month`` (default: December of the current year). With ``every_year`` the starting month applies to every year, not only
    the first."""
    to_year = to_year or datetime.now(timezone.utc).year
    years = F.explode(F.sequence(F.lit(from_year), F.lit(to_year))).alias("year")
    df = spark.range(1).select(years).select(
        "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    index = F.col("year") * 12 + F.col("month")
    if every_year:
        keep = F.col("month") >= from_month
    else:
        keep = index >= F.lit(from_year * 12 + from_month)
    keep = keep & (index <= F.lit(to_year * 12 + to_month))
    return df.where(keep).select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.format_string(url_template, F.col("year"), F.col("month")).alias("url"),
    )

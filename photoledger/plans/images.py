"""Image metadata jobs: from downloaded bytes to cleaned, validated image columns.

All of them start from ``latest_probes``: the bytes are decoded once where they are read, and
only the small metadata rows move after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoledger.functions import blank_to_null, exif_timestamp_valid, parse_exif_timestamp, repair_url
from photoledger.operators.photos import EXIF_FIELDS, latest_probes
from photoledger.operators.skew import attach_groups
from photoledger.schemas import EXIF_TEXT_COLUMNS


def image_dimensions(latest: DataFrame) -> DataFrame:
    """``(url, width, height, file_size, readable)`` of each URL's latest download."""
    return latest.select("url", "width", "height", "file_size", "readable")


def extract_exif(latest: DataFrame) -> DataFrame:
    """The six EXIF fields as printed, for readable latest downloads."""
    return latest.where(F.col("readable")).select("url", *EXIF_FIELDS)


def blank_exif_to_null(exif: DataFrame) -> DataFrame:
    """The five EXIF text fields with blank values turned into NULL, others kept exactly."""
    return exif.select("url", *[blank_to_null(F.col(c)).alias(c) for c in EXIF_TEXT_COLUMNS])


def exif_timestamp_validity(exif: DataFrame) -> DataFrame:
    """Raw capture time, whether it is valid (NULL when blank), and the parsed time when valid."""
    raw = F.col("exif_date_time_raw")
    return exif.select(
        "url", "exif_date_time_raw", exif_timestamp_valid(raw).alias("valid"), parse_exif_timestamp(raw).alias("exif_date_time")
    )


def clean_metadata(latest: DataFrame) -> DataFrame:
    """Image columns for every readable latest download: size, cleaned EXIF texts, valid capture time."""
    return latest.where(F.col("readable")).select(
        "url",
        "width",
        "height",
        "file_size",
        *[blank_to_null(F.col(c)).alias(c) for c in EXIF_TEXT_COLUMNS[:3]],
        parse_exif_timestamp(F.col("exif_date_time_raw")).alias("exif_date_time"),
        *[blank_to_null(F.col(c)).alias(c) for c in EXIF_TEXT_COLUMNS[3:]],
    )


def inspect_images(blobs: DataFrame, site_host: str = "blog.example") -> DataFrame:
    """Cleaned metadata of downloaded images under their repaired URLs, without posts or writes.
    Two downloads meeting on one repaired URL keep the later one."""
    repaired = blobs.withColumn("url", repair_url(F.col("url"), site_host))
    return clean_metadata(latest_probes(repaired)).select(
        "url", "width", "height", "file_size", "exif_camera_model", "exif_focal_length",
        "exif_exposure_time", "exif_date_time", "exif_aperture_value", "exif_iso",
    )


def duplicate_blob_content(latest: DataFrame) -> DataFrame:
    """URLs whose latest bytes are identical to another URL's, with the group's smallest URL."""
    present = latest.where(F.col("has_content") & (F.col("file_size") > 0)).select("url", "digest", "file_size")
    groups = present.groupBy("digest").agg(
        F.min("url").alias("group_url"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    rows = attach_groups(present, groups, "digest", "group_size", spread="url").where(F.col("group_size").isNotNull())
    return rows.select("url", "group_url", "group_size", "file_size")

"""Fixed schemas of the stored tables and of the crawl snapshot.

Nothing is inferred: every reader applies one of these, so a malformed file fails loudly instead
of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_published", T.TimestampType()),
        T.StructField("date_modified", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType(), containsNull=True)),
    ]
)

IMAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("exif_camera_model", T.StringType()),
        T.StructField("exif_focal_length", T.StringType()),
        T.StructField("exif_exposure_time", T.StringType()),
        T.StructField("exif_date_time", T.TimestampType()),
        T.StructField("exif_aperture_value", T.StringType()),
        T.StructField("exif_iso", T.StringType()),
    ]
)

CRAWLED_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

IMAGE_BLOBS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

BY_NAME = {
    "post": POST,
    "image": IMAGE,
    "crawled_pages": CRAWLED_PAGES,
    "image_blobs": IMAGE_BLOBS,
    "older_image": IMAGE,  # image rows of an older store of the same blog
    "second_pages": CRAWLED_PAGES,  # a later crawl
    "second_blobs": IMAGE_BLOBS,
}

POST_COLUMNS = [f.name for f in POST.fields]
IMAGE_COLUMNS = [f.name for f in IMAGE.fields]

# The five EXIF text columns, in table order; the sixth EXIF field is the capture time.
EXIF_TEXT_COLUMNS = [
    "exif_camera_model",
    "exif_focal_length",
    "exif_exposure_time",
    "exif_aperture_value",
    "exif_iso",
]
EXIF_COLUMNS = EXIF_TEXT_COLUMNS[:3] + ["exif_date_time"] + EXIF_TEXT_COLUMNS[3:]

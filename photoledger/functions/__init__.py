"""Column expressions used by the jobs (all native Spark SQL, no Python UDF)."""

from photoledger.functions.columns import (
    RUSSIAN_MONTHS,
    blank_to_null,
    exif_timestamp_valid,
    fraction_text_order,
    heat_color,
    integer_text_order,
    parse_exif_timestamp,
    parse_post_date,
    repair_url,
    size_label,
    skip_image_src,
    strip_ws,
    utc_year,
    year_start,
    year_text,
)

__all__ = [
    "RUSSIAN_MONTHS",
    "blank_to_null",
    "exif_timestamp_valid",
    "fraction_text_order",
    "heat_color",
    "integer_text_order",
    "parse_exif_timestamp",
    "parse_post_date",
    "repair_url",
    "size_label",
    "skip_image_src",
    "strip_ws",
    "utc_year",
    "year_start",
    "year_text",
]

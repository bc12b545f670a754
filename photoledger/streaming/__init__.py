"""Structured Streaming versions of the ingest and of the reports it keeps current."""

from photoledger.streaming.archive import ArchiveStream
from photoledger.streaming.pipelines import (
    IMAGE_METADATA,
    ImageAppendStream,
    ImageMetadataStream,
    PostStream,
    bucket_count,
    pending_for_crawl,
    read_stream,
    run_stream,
)

__all__ = ["IMAGE_METADATA", "ArchiveStream", "ImageAppendStream", "ImageMetadataStream", "PostStream", "bucket_count", "pending_for_crawl", "read_stream", "run_stream"]

"""Each streaming job, run over a whole sample table, ends where its batch counterpart does."""

from __future__ import annotations

import os

import pytest

from photoledger.operators import merge
from photoledger.plans import jobs, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_page_stream_equals_upsert(spark, folder):
    merged = jobs.upsert_posts(spark, folder)
    assert rows(jobs.stream_ingest_pages(spark, folder)) == rows(merged)
    assert rows(jobs.stream_posts_stat(spark, folder)) == rows(reports.posts_stat(merged))


def test_image_streams_equal_batch(spark, folder):
    assert rows(jobs.stream_image_metadata(spark, folder)) == rows(jobs.inspect_images(spark, folder))
    appended = jobs.append_images(spark, folder)
    want = appended.select("post_id", "url", "width", "height", "file_size")
    assert rows(jobs.stream_append_images(spark, folder)) == rows(want)
    posts = jobs.upsert_posts(spark, folder)
    assert rows(jobs.stream_cameras_stat(spark, folder)) == rows(reports.cameras_stat(merge.stored_images_by_key(appended), posts))

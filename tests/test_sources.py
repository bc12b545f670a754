"""Snapshot sources: the archive month grid and image downloads read from a folder of files."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from photoledger.operators.photos import latest_probes
from photoledger.plans import images
from photoledger.sources import archive_months, read_blob_files
from tests import imagebytes as ib


def test_archive_months_grid(spark):
    rows = [(r.year, r.month, r.url) for r in archive_months(spark).orderBy("year", "month").collect()]
    this_year = datetime.now(timezone.utc).year
    assert len(rows) == (this_year - 2005) * 12
    assert rows[0] == (2006, 1, "http://blog.example/2006/01")
    assert rows[-1] == (this_year, 12, f"http://blog.example/{this_year}/12")
    first_year_only = archive_months(spark, from_year=2010, from_month=6, to_year=2011, to_month=12)
    assert first_year_only.count() == 7 + 12
    every_year = archive_months(spark, from_year=2010, from_month=6, to_year=2011, to_month=12, every_year=True)
    assert every_year.count() == 7 + 7


def test_blob_files_become_downloads(spark):
    # made-up cached downloads: two images in nested folders, an error page and an empty file
    root = tempfile.mkdtemp(prefix="blob-files-")
    os.makedirs(os.path.join(root, "2015", "03"))
    files = {
        "2015/03/a.jpg": ib.jpeg(800, 600, ib.tiff_block("<", model="Cam", exif=ib.six_tags())),
        "b.png": ib.png(30, 20),
        "err.jpg": b"<html>502</html>",
        "empty.jpg": b"",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    blobs = read_blob_files(spark, root, url_prefix="http://img.example/")
    got = {r.url: (r.readable, r.width) for r in images.image_dimensions(latest_probes(blobs)).collect()}
    assert got == {
        "http://img.example/2015/03/a.jpg": (True, 800),
        "http://img.example/b.png": (True, 30),
        "http://img.example/err.jpg": (False, None),
    }

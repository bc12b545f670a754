"""Workers hand over the results of large pages and downloads in parts."""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa

from photoledger.operators.batches import in_parts
from photoledger.operators.markup import Selectors, _parse_batches
from photoledger.operators.photos import _probe_batches
from tests import imagebytes as ib


def test_slices_hold_every_row_once_and_in_order():
    values = ["a" * 3, None, "b" * 30, "", "c" * 4, "d" * 4, None, "e" * 9]
    batch = pa.record_batch({"n": list(range(8)), "text": values})
    parts = list(in_parts([batch, batch.slice(0, 0), batch.slice(1, 1)], "text", 10))
    assert [n for part in parts for n in part.column("n").to_pylist()] == [*range(8), 1]
    assert all(part.num_rows for part in parts)
    assert max(sum(len(v or "") for v in part.column("text").to_pylist()[1:]) for part in parts) <= 10


def test_large_listings_are_parsed_in_parts():
    link = '<li><a class="j-day-subject-link" href="http://blog.example/1.html">one</a></li>'
    batch = pa.record_batch({"url": list("abcd"), "html": [link * 40_000] * 4, "kept": [1, 2, 3, 4]})
    parts = list(_parse_batches([batch], Selectors(), ("kept",)))
    assert len(parts) > 1
    table = pa.Table.from_batches(parts)
    assert table["kept"].to_pylist() == [1, 2, 3, 4]
    assert [len(links) for links in table["links"]] == [40_000] * 4


def test_large_downloads_are_read_in_parts():
    content = [ib.gif(n + 1, 1) + bytes(3_000_000) for n in range(4)]
    batch = pa.record_batch({
        "url": list("abcd"), "digest": list("abcd"), "content": content, "fetched_at": [datetime(2020, 1, 1, tzinfo=timezone.utc)] * 4,
    })
    parts = list(_probe_batches([batch]))
    assert len(parts) > 1
    assert pa.Table.from_batches(parts)["width"].to_pylist() == [1, 2, 3, 4]

"""photoledger: Spark jobs for a photo blog's crawl, its post and image tables, and yearly reports.

The library turns a crawl snapshot (page texts and downloaded image bytes) into the stored
``post`` and ``image`` tables, merging repeatably, and computes per-year photo and tag reports
on those tables. Every step is a DataFrame plan; the two Python passes (HTML and image headers)
run on executors as Arrow batches.

Modules:

- ``schemas``: fixed schemas of the four tables.
- ``session``: session settings the jobs rely on (UTC, adaptive execution, a shared work folder).
- ``sources``: snapshot readers and the versioned table store.
- ``functions``: Column expressions (URL repair, date parsing, size labels, colours, sort keys).
- ``operators``: reusable DataFrame operators (joins, pivots, ranks, extraction passes, merges).
- ``plans``: the named jobs: crawl extraction, ingest, reports, profiles.
- ``streaming``: Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"

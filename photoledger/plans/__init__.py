"""The named jobs of the library, grouped by area (reports, profiles, crawl, ingest)."""

"""Plain SQL statements of what some jobs compute, kept beside the jobs as an independent check.

Each ``sql/<job>.sql`` file states a job's result over the stored tables and the crawl snapshot in the
DuckDB dialect, without any of the job's operators. Tests run both and compare the rows.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement for job ``name``."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

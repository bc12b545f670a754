"""Runs that stop after any of their writes and are started again."""

from __future__ import annotations

import os
import tempfile

import pytest
from photoledger.plans import ingest
from photoledger.sources.store import TableStore
from tests.test_ingest import T0, setup


class Stop(RuntimeError):
    """The run is killed here."""


def stopping_after(monkeypatch, store: TableStore, table: str) -> None:
    """The next time that ``store`` has switched ``table`` to a new version, the run ends."""
    switch = store._switch

    def then_stop(name, folders, expected):
        switch(name, folders, expected)
        if name == table:
            raise Stop(name)

    monkeypatch.setattr(store, "_switch", then_stop)


def run_with_stops(monkeypatch, run, open_store, tables):
    """Stop ``run`` after it wrote each of ``tables`` in turn, each time with a new store object; then let it end."""
    for table in tables:
        store = open_store()
        stopping_after(monkeypatch, store, table)
        with pytest.raises(Stop):
            run(store)
    return {tuple(r) for r in run(open_store()).collect()}


def test_stopped_ingest_lists_every_change_once(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="runs-")
    pages, blobs, *paths = setup(spark, os.path.join(folder, "in"))

    def run(store):
        return ingest.ingest_and_list_changes(spark, pages, blobs, store)

    want = {tuple(r) for r in run(ingest.open_store(spark, f"{folder}/whole", *paths)).collect()}
    assert len(want) == 4  # two posts and two images
    stopped = f"{folder}/stopped"
    tables = ("ingest_run", "post", "image", "ingest_rejects", "ingest_changes")
    assert run_with_stops(monkeypatch, run, lambda: ingest.open_store(spark, stopped, *paths), tables) == want
    assert run(ingest.open_store(spark, stopped, *paths)).count() == 0

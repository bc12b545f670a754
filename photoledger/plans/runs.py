"""What a stopped run needs to go on: the versions of the tables that it started from.

A run that writes several tables notes their versions first (``begin``) and drops the note when all are
written (``finish``). If it stops in between, the next call starts from the same note: it sees which tables it
has already written, and it compares results with the tables as they were, not with its own half.
"""

from __future__ import annotations

from photoledger.sources.store import TableStore

_NOTE = "table_name string, version int"


def begin(store: TableStore, run: str, tables: tuple[str, ...]) -> dict[str, int]:
    """Versions of ``tables`` at the start of ``run``, or at the first start of one that never finished."""
    noted = {r["table_name"]: r["version"] for r in store.read(run, _NOTE).collect()}  # one row per table
    if noted:
        return noted
    versions = {name: store.version(name) for name in tables}
    store.replace(run, store.spark.createDataFrame(list(versions.items()), _NOTE).coalesce(1))
    return versions


def finish(store: TableStore, run: str) -> None:
    """Everything that ``run`` had to write is written."""
    store.replace(run, store.spark.createDataFrame([], _NOTE))
    store.remove_replaced(run)

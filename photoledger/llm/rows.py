"""Taking rows out of a table of texts by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoledger.session import work_root

BROADCAST_ROWS = 1_000_000  # ids of 64 bits: about 20 MB as a broadcast table


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``, one row for each ``doc_id``.

    Rows that repeat a ``doc_id`` are copies of one document; one of them stays. They are looked for
    among the ids alone, so that texts are moved only where copies exist.
    """
    work_root(docs.sparkSession)
    dropped = small(dropped.select("doc_id").distinct().checkpoint())
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    again = small(repeated)
    once = kept.join(again, "doc_id", "left_anti").select(*docs.columns)
    return once.unionByName(kept.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))

"""The latest fetch of every URL, chosen among small rows; what was fetched stays where it is stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_fetches(rows: DataFrame, source: Callable[[], DataFrame], value: str, present: str) -> DataFrame:
    """One row per URL of ``rows`` (one for each fetch, with ``digest``, the SHA-256 of what was fetched): greatest
    ``fetched_at``, then ``present`` over missing, then the greatest ``value`` (bytes, or text in code-point order).

    Only when one URL has different digests at the same latest time are those few fetches read again from
    ``source`` and compared whole; that branch is skipped when no such tie exists. ``rows`` is read several
    times, so it should be a written or checkpointed table.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col(present).desc())
    top = rows.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")
    ties = top.groupBy("url").agg(F.count_distinct("digest").alias("_d")).where(F.col("_d") > 1).select("url")
    if not ties.isEmpty():
        keys = top.join(ties, "url", "left_semi").select("url", "fetched_at", "digest").distinct()
        winners = (
            source().select("url", "fetched_at", value, F.sha2(value, 256).alias("digest"))
            .join(keys, ["url", "fetched_at", "digest"], "left_semi")
            .groupBy("url")
            .agg(F.sha2(F.max(value), 256).alias("_win"))
        )
        top = top.join(winners, "url", "left").where(F.col("_win").isNull() | (F.col("digest") == F.col("_win"))).drop("_win")
    return top.dropDuplicates(["url"])

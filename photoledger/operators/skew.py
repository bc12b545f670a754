"""Joining one small row per group to many rows without piling a hot group's rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BROADCAST_GROUPS = 500_000  # small rows: under 100 MB in each task's memory


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str, hot_groups: int = 10_000) -> DataFrame:
    """Left-join ``groups`` (one row per ``key``, which has ``size`` rows) to ``rows`` by ``key``.

    Up to ``BROADCAST_GROUPS`` groups are joined by broadcast and ``rows`` stay where they are. Beyond that,
    groups with more than ``1 / hot_groups`` of all rows number at most ``hot_groups``; they are joined
    by broadcast. Their rows are then dealt out by ``spread``, a column that differs between the rows of
    a group, while all other rows go to the task of their key. A NULL key finds nothing.
    """
    extra = [c for c in groups.columns if c != key]
    known = groups.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("rows")).first()
    if known["n"] <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), key, "left").select(*rows.columns, *extra)
    limit = max(1000, int(known["rows"]) // hot_groups)
    hot = groups.where(F.col(size) > limit).select(key, F.struct(*extra).alias("_hot"))
    rest = groups.where(F.col(size) <= limit).select(key, F.lit(0).alias("_part"), F.struct(*extra).alias("_rest"))
    alone = F.col("_hot").isNotNull() | F.col(key).isNull()
    parts = F.when(alone, F.pmod(F.xxhash64(spread), F.lit(4096)).cast("int") + 1).otherwise(0)
    joined = rows.join(F.broadcast(hot), key, "left").withColumn("_part", parts).join(rest, [key, "_part"], "left")
    found = F.coalesce("_hot", "_rest")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in extra])

"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mixed characters, over the characters
it has. Every document draws how often it is repeated from a Poisson distribution with that mean, by
inverting the distribution at a uniform number hashed from seed and ``doc_id``. The draw needs no
state and no random generator, so a task that is run again makes the same rows. Documents are exploded
by their count, and a hash of seed, ``doc_id`` and copy deals all rows out in a new order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photoledger.llm.rows import BROADCAST_ROWS

STEP = 16.0  # a larger mean is drawn as a sum of independent draws with means up to this


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 2.0, epochs: float = 1.0
) -> DataFrame:
    """``(source, size, rate)``: the characters of every source and its mean repetition rate.

    ``weights`` maps sources to target shares; sources it leaves out get none. Without it the share of
    a source is proportional to ``size ** (1 / temperature)``, which lifts small sources. ``epochs``
    is the size of the mixture over that of the input. A source without characters has rate 0. A NULL
    source is a source of its own.
    """
    size = F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(1.0 / temperature))
    else:
        pairs = [F.when(F.col("source") == F.lit(k), F.lit(float(v))) for k, v in weights.items()]
        share = F.coalesce(*pairs, F.lit(0.0))
    sizes = sizes.withColumn("share", F.when(F.col("size") > 0, share).otherwise(0.0))
    total = sizes.agg(F.sum("size").alias("size"), F.sum("share").alias("share")).first()
    rate = F.lit(epochs * (total["size"] or 0.0)) * F.col("share") / F.lit(total["share"] or 1.0) / F.col("size")
    return sizes.select("source", "size", F.when(F.col("share") > 0, rate).otherwise(0.0).alias("rate"))


def uniform(seed: int, *key: Column) -> Column:
    """A number in [0, 1) hashed from ``key``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) * F.lit(2.0**-53)


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities for 0, 1, 2, ... events, up to the last that a 53-bit number
    can tell from 1, for means up to ``STEP``."""
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))
    more = lambda a, k: F.struct(
        (a["p"] * rate / k).alias("p"),
        (a["sum"] + a["p"] * rate / k).alias("sum"),
        F.concat(a["steps"], F.array(a["sum"] + a["p"] * rate / k)).alias("steps"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(80)), start, more, lambda a: a["steps"])


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` repeated by the rates of their sources, in a new global order, with the column ``copy``
    (1, 2, ... for the repetitions of one document) in place of any earlier one.

    ``rates`` is one row per source (see ``repetition_rates``). Documents of one ``doc_id`` are repeated
    alike. Columns of ``docs`` keep their names and order.
    """
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / STEP)).cast("int")
    plan = rates.select(
        F.col("source").alias("_source"), draws.alias("_draws"), poisson_steps(F.col("rate") / draws).alias("_steps")
    )
    if rates.count() <= BROADCAST_ROWS // 50:
        plan = F.broadcast(plan)
    planned = docs.join(plan, docs["source"].eqNullSafe(plan["_source"]))
    below = lambda j: F.size(F.filter("_steps", lambda p: p <= uniform(seed, F.col("doc_id"), j)))
    times = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, j: n + below(j))
    copies = planned.withColumn("_times", times).where("_times > 0")
    copies = copies.select(*[docs[c] for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order")

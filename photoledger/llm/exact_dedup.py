"""Exact duplicates through an extendible-hash index.

Texts are equal when their bytes are equal after A-Z is lower-cased; a NULL text counts as empty. The
index has one entry per distinct text:

1. Every row gets a 64-bit hash of its text. The leading bits are its address.
2. The directory maps addresses to buckets. It starts as one bucket and doubles while some bucket
   holds more than ``bucket_rows`` rows with different hashes; only overfull buckets are split, so
   buckets differ in depth.
3. The texts of a bucket are gathered by its owner tasks. Texts with the same hash are chained and
   compared byte by byte: grouping by the text itself does both. Copies are folded inside each input
   task first, so a text that fills a third of the table reaches its owner as one row per task.

Only digests are joined back to the rows; groups with many copies take part in that by broadcast (see
``attach_groups``), so no task receives all copies of one text. The digests lie on the shared files of
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photoledger.llm.rows import without
from photoledger.llm.text import lower_ascii
from photoledger.operators.skew import attach_groups
from photoledger.session import work_root

CELL_BITS = 12  # the directory is planned on this many leading bits: at most 4,096 cells


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int")


def directory(keys: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """``(cell, depth, bucket)``: the bucket that owns each cell of the address space in use.

    ``keys`` has the 64-bit column ``key``. A bucket that is overfull at full depth stays as it is;
    its texts are then dealt to several tasks.
    """
    cells = keys.distinct().groupBy(_cell(F.col("key")).alias("cell")).agg(F.count(F.lit(1)).alias("held"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(CELL_BITS))))
    levels = levels.withColumn("bucket", F.expr(f"shiftright(cell, {CELL_BITS} - depth)"))
    full = levels.groupBy("depth", "bucket").agg(F.sum("held").alias("held"), F.collect_list("cell").alias("cells"))
    fits = full.where((F.col("held") <= bucket_rows) | (F.col("depth") == CELL_BITS))
    owners = fits.select(F.explode("cells").alias("cell"), F.struct("depth", "bucket").alias("b"))
    return owners.groupBy("cell").agg(F.min("b").alias("b")).select("cell", "b.*")


def exact_copies(docs: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with an equal text), ``group_size`` (rows with that text), ``kept`` and ``text_sha256``
    of the lower-cased text.

    Rows that repeat a ``doc_id`` are listed as often as they occur. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    bodies = docs.select("doc_id", lower_ascii(F.col("text")).alias("body"))
    digest = F.unhex(F.sha2("body", 256))
    rows = bodies.select("doc_id", F.xxhash64("body").alias("key"), digest.alias("digest")).checkpoint()
    owners = F.broadcast(directory(rows.select("key"), bucket_rows))
    addressed = bodies.withColumn("cell", _cell(F.xxhash64("body"))).join(owners, "cell")
    chains = addressed.groupBy("bucket", "depth", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = chains.select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size").checkpoint()
    named = rows.select("doc_id", F.lower(F.hex("digest")).alias("text_sha256"))
    found = attach_groups(named, groups, "text_sha256", "group_size", spread="doc_id")
    return found.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document for each distinct text: the one with the largest ``doc_id``."""
    return without(docs, exact_copies(docs).where(~F.col("kept")))

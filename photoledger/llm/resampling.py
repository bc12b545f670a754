"""Drawing documents that resemble a target collection, by importance weights of hashed word features.

A feature is a run of up to ``longest`` consecutive words; it falls into one of ``BUCKETS`` buckets by the CRC-32
of its bytes. A document's weight is the mean log ratio of its buckets' shares in the target and in the
documents. Adding noise that is fixed by the document's id and drawing the highest sums samples without
replacement in proportion to the weights.

CRC-32 is linear: every byte contributes a value that depends only on the byte and on its distance from the end
of the feature. These values come from one table, and the contributions of all features of a batch are
combined by one ``bitwise_xor.reduceat``. Features longer than the table fold together block by block.

A NULL or empty text has no features and weight 0. Rows that repeat a ``doc_id`` are separate documents with the
same noise. A NULL id counts as an empty one. An empty table gives no rows, an empty target equal shares. Columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photoledger.llm.text import BY_SYMBOL, pieces, prepare_workers, words

BUCKETS = 10_000
BLOCK = 64  # distances from the end that the table covers

_POLYNOMIAL = 0xEDB88320
_FULL = np.uint32(0xFFFFFFFF)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte's contribution by distance from the end; what the start value becomes after 0 to ``BLOCK``
    bytes; and how a value moves on by a whole block, by each of its four bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(_POLYNOMIAL), step >> 1).astype(np.uint32)

    def onward(value):
        return step[value & 255] ^ (value >> 8)

    by_distance, start = [step], [np.full(1, _FULL)]
    moved = np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(BLOCK):
        by_distance.append(onward(by_distance[-1]))
        start.append(onward(start[-1]))
        moved = onward(moved)
    return np.stack(by_distance[:BLOCK]), np.concatenate(start), moved


_BY_DISTANCE, _START, _MOVED = _tables()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for every span (which may overlap, but not be empty)."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(first - starts, lengths)
    distance = np.repeat(ends, lengths) - 1 - at
    begins = distance % BLOCK == BLOCK - 1
    begins[first] = True
    parts = np.bitwise_xor.reduceat(_BY_DISTANCE[distance % BLOCK, data[at]], np.flatnonzero(begins))
    blocks = -(-lengths // BLOCK)
    part = np.cumsum(blocks) - blocks
    value = _START[lengths - (blocks - 1) * BLOCK] ^ parts[part]
    long, done = np.flatnonzero(blocks > 1), 1
    while len(long):
        v = value[long]
        moved = _MOVED[0][v & 255] ^ _MOVED[1][v >> 8 & 255] ^ _MOVED[2][v >> 16 & 255] ^ _MOVED[3][v >> 24]
        value[long] = moved ^ parts[part[long] + done]
        done += 1
        long = long[blocks[long] > done]
    return value ^ _FULL


def _features(column: pa.Array, longest: int):
    """``(first text, words of each text, [(bucket of each feature, first feature of each text), ...])`` of
    consecutive texts, the list by number of words in a feature."""
    for at, _, data, offsets in pieces(column):
        found = words(data, offsets, BY_SYMBOL)
        lengths = found.ends - found.starts
        to = np.cumsum(lengths + 1) - 1  # where each word ends when one space follows every word
        start = to - lengths
        joined = np.full(int(to[-1]) + 1 if len(to) else 0, 32, np.uint8)
        source = np.arange(lengths.sum())
        shift = np.cumsum(lengths) - lengths
        letters = data[source + np.repeat(found.starts - shift, lengths)]
        joined[source + np.repeat(start - shift, lengths)] = letters + 32 * ((letters >= 65) & (letters <= 90))
        sizes = np.diff(found.first)
        by_size = []
        for n in range(1, longest + 1):
            last = np.repeat(found.first[1:], sizes)  # end of the text that a word is in
            begin = np.flatnonzero(np.arange(len(start)) + n <= last)
            buckets = crc32_of_spans(joined, start[begin], to[begin + n - 1]) % BUCKETS
            by_size.append((buckets, np.searchsorted(begin, found.first)))
        yield at, sizes, by_size


def _count_batches(batches, longest: int):
    """One row for each bucket with features, for all texts of a task."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, by_size in _features(batch.column("text"), longest):
            for buckets, _ in by_size:
                total += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def feature_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket (``BUCKETS`` numbers)."""
    prepare_workers(texts.sparkSession)
    rows = texts.select("text").mapInArrow(functools.partial(_count_batches, longest=longest), "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, rounded down."""
    s, t = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(documents.tolist(), target.tolist())]
    )


def _weigh_batches(batches, gains: np.ndarray, longest: int):
    for batch in batches:
        n_words, n_features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for at, sizes, by_size in _features(batch.column("text"), longest):
            texts = slice(at, at + len(sizes))
            n_words[texts] = sizes
            for buckets, first in by_size:
                so_far = np.concatenate([[0], np.cumsum(gains[buckets])])
                n_features[texts] += np.diff(first)
                total[texts] += np.diff(so_far[first])
        weight = total // np.maximum(n_features, 1)
        arrays = [batch.column("doc_id"), *(pa.array(a) for a in (n_words, n_features, weight))]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_features", "weight"])


def _noise(seed: str):
    """Gumbel noise in thousandths, fixed by the document's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / F.lit(4294967296.0))))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: str = "2024"
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document. ``rank`` is 1, 2, 3, ... for the drawn ones:
    ``percent`` of those with at least ``least_words`` words, by highest score and then smallest id; else NULL."""
    gains = bucket_gains(feature_counts(documents, longest), feature_counts(target, longest))
    weigh = functools.partial(_weigh_batches, gains=gains, longest=longest)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {id_type}, n_words long, n_features long, weight long"
    )
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed)).checkpoint()

    # Scores are whole numbers within a fixed range of about 100,000, so their histogram is small at any size.
    may = F.col("n_words") >= least_words
    histogram = scored.where(may).groupBy("score").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    wanted = percent * (histogram.agg(F.sum("_n")).first()[0] or 0) // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = histogram.select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    near = scored.join(F.broadcast(places.where(F.col("_above") < wanted)), "score", "left")
    drawn = may & F.col("_above").isNotNull()
    equal = Window.partitionBy("score").orderBy("doc_id")
    rank = F.col("_above") + F.row_number().over(equal)
    columns = ("doc_id", "n_features", "weight", "score")
    ranked = near.where(drawn).select(*columns, rank.alias("rank"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(near.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))

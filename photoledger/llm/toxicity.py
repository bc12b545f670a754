"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples are labelled here; the rest of the text is a mixture of toxic and clean. Non-negative
positive-unlabelled learning fits a classifier to that: the clean part's risk is the unlabelled risk minus
the toxic share of it, which the class prior gives, and is kept from falling below zero, where a model has
begun to memorise its examples.

A document's features are its distinct words and word beginnings, hashed. The model is a vector of weights,
fitted on the driver with NumPy on at most ``max_examples`` toxic and ``max_unlabelled`` other documents, whole
texts. Scoring reads every whole text in one pass and looks up each word's weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoledger.llm.rows import without
from photoledger.llm.text import BY_SYMBOL, pieces, words
from photoledger.session import work_root

BUCKETS = 2**20
PREFIX_BYTES = (5, 8, 10)


class Model(NamedTuple):
    weights: np.ndarray  # by feature bucket; 0 for features that say nothing
    bias: float


def _features(column: pa.Array, useful: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Distinct feature buckets of each text; only those marked in ``useful``, if given."""
    for _, _, data, offsets in pieces(column):
        found = words(data, offsets, BY_SYMBOL)
        kinds = [found.hashes, *(found.prefix_hashes(n) + np.uint64(n) for n in PREFIX_BYTES)]
        buckets = np.stack([(k >> np.uint64(44)).astype(np.int32) for k in kinds], axis=1)
        if useful is None:
            yield from (np.unique(buckets[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True))
            continue
        word, kind = np.nonzero(useful[buckets])
        ends = np.searchsorted(word, found.first)
        marked = buckets[word, kind]
        yield from (np.unique(marked[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True))


def _list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([f.tobytes() for f in _features(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["toxic"], found], names=["toxic", "features"])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, left: float, steps: int = 300, rate: float = 0.1) -> Model:
    """The classifier for examples given as arrays of feature buckets.

    A feature is kept if at least three toxic examples have it, by four standard deviations more than its share in the
    unlabelled ones suggests, and if it is four times as frequent in toxic text as in clean text. The clean share is
    what the unlabelled share leaves after the toxic part of it; ``left`` is the part of the unlabelled ones that is toxic.
    """
    count = lambda rows: np.bincount(np.concatenate([*rows, np.zeros(0, np.int32)]), minlength=BUCKETS)
    often, usual = count(toxic), count(unlabelled)
    chance = (usual + 0.5) * len(toxic) / len(unlabelled)
    clean = (chance - left * often) / (1 - left)
    kept = np.flatnonzero((often >= 3) & (often > 4 * clean) & (often - chance > 4 * np.sqrt(chance + 1)))
    number = np.full(BUCKETS, -1)
    number[kept] = np.arange(len(kept))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        column = number[np.concatenate([*rows, np.zeros(0, np.int32)])]
        return row[column >= 0], column[column >= 0]

    sides = [(matrix(toxic), len(toxic)), (matrix(unlabelled), len(unlabelled))]
    w, bias = np.zeros(len(kept)), np.log(prior / (1 - prior))
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        scores = [bias + np.bincount(row, w[column], n) for (row, column), n in sides]
        chance = [1 / (1 + np.exp(-z)) for z in scores]
        clean_risk = np.logaddexp(0, scores[1]).mean() - prior * np.logaddexp(0, scores[0]).mean()
        # Slopes of the risk by each example's score: toxic ones as toxic, all others as clean.
        slope = [-prior * (1 - chance[0]) / len(toxic), np.zeros(len(unlabelled))]
        if clean_risk >= 0:
            slope = [slope[0] - prior * chance[0] / len(toxic), chance[1] / len(unlabelled)]
        else:
            slope = [prior * chance[0] / len(toxic), -chance[1] / len(unlabelled)]
        grad = np.append(sum(np.bincount(column, s[row], len(kept)) for ((row, column), _), s in zip(sides, slope, strict=True)) + 2e-4 * w, slope[0].sum() + slope[1].sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights = np.zeros(BUCKETS, np.float32)
    weights[kept] = w
    return Model(weights, float(bias))


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = 3000, max_unlabelled: int = 6000) -> Model:
    """Fit a model for ``docs`` (``doc_id``, ``text``) from ``labels`` (``doc_id``, ``toxic``).

    Labels with ``toxic = 1`` name the toxic examples; the others only count for the class prior. NULL labels
    are ignored. Without toxic examples the model scores every text 0.
    """
    work_root(docs.sparkSession)
    known = labels.where("toxic is not null").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("toxic") == 1).cast("int")).alias("toxic")).first()
    if not known["toxic"]:
        return Model(np.zeros(BUCKETS, np.float32), -np.inf)
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    chosen = labels.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(max_examples).withColumn("toxic", F.lit(1))
    others = docs.select("doc_id").join(F.broadcast(chosen), "doc_id", "left_anti").orderBy(order).limit(max_unlabelled)
    sample = chosen.unionByName(others.distinct().withColumn("toxic", F.lit(0))).checkpoint()
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    rows = texts.mapInArrow(_list_features, "toxic int, features binary").toLocalIterator()
    sides: tuple[list, list] = ([], [])
    for toxic, features in rows:
        sides[toxic].append(np.frombuffer(features, np.int32))
    if not sides[1]:
        return Model(np.zeros(BUCKETS, np.float32), -np.inf)
    prior = min(0.9, max(0.001, known["toxic"] / known["n"]))
    if not sides[0]:
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    rows, taken = docs.count(), len(sides[1])
    return fit(sides[1], sides[0], prior, max(0.0, (prior * rows - taken) / (rows - taken)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the chance, 0 to 1, that its text is toxic.

    NULL and empty texts have no features and get the model's base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        useful = weights != 0
        for batch in batches:
            sums = np.array([weights[f].sum() for f in _features(batch["text"], useful)], np.float64)
            scores = 1 / (1 + np.exp(-np.clip(sums + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score at least ``threshold``; repeated rows of one ``doc_id`` become one."""
    return without(docs, score(docs, learn(docs, labels)).where(F.col("score") >= threshold))

"""Nearest vectors by Euclidean distance, found through hashed buckets of which each query visits several.

Each of ``TABLES`` tables projects a vector on ``FUNCTIONS`` random directions and cuts every projection into
slots; vectors with the same slots share a bucket. How far a neighbour's projection lies from the query's
is normally distributed, so the chance that it fell into a given bucket beside the query's own can be
computed. A query visits buckets in falling order of that chance until it adds up to ``REACH``. The vectors
met in all tables are compared exactly.

The slot width follows the distance of neighbours in a sample of at most ``SAMPLE`` vectors; every vector is
indexed. In the whole table neighbours are closer than in a sample, which only raises the share found.

Vectors that are NULL, all zero, of another length than most, or that hold a NULL or a value that is not
finite take no part, nor do rows without an id. Of equal vectors only the first by id can be among the
nearest, so the rest are set aside before the search. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import functools
import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photoledger.llm.text import mix, prepare_workers

TABLES = 2
FUNCTIONS = 6
REACH = 0.75  # in each table: both together find about 19 of 20 neighbours
SLOT = 2.7  # slot width, in distances of neighbours
SAMPLE = 10_000
BLOCK_POINTS, BLOCK_QUERIES = 50_000, 10_000  # largest group that one task compares

_STEPS = np.array(list(itertools.product((-1, 0, 1), repeat=FUNCTIONS)))
_GRID = np.linspace(-8, 8, 4001)
_BELOW = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])

_FOUND = "query_id long, vec_id long, score double"
_ARROW_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Index(NamedTuple):
    """Where the slots of every table lie, and the distance that neighbours are expected at."""

    directions: np.ndarray  # table, function, dimension
    shifts: np.ndarray
    width: float
    distance: float


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``(vec_id, vector)`` of the rows that can be compared."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_column).isNotNull() & finite & F.exists(column, lambda x: x != 0))
    return rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(column).alias("vector"))


def fit(points: DataFrame, neighbours: int, seed: int = 7) -> Index:
    """Slots that suit the distances between neighbours in a sample of ``points``."""
    sample = _matrix(points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow().column(0))
    squares = (sample**2).sum(1)
    apart = squares[:200, None] + squares[None] - 2 * sample[:200] @ sample.T
    nearest = np.partition(apart, min(neighbours, len(sample) - 1), 1)[:, min(neighbours, len(sample) - 1)]
    distance = math.sqrt(max(float(np.median(nearest)), 0.0)) or 1.0
    random = np.random.default_rng(seed)
    width = SLOT * distance
    directions = random.normal(size=(TABLES, FUNCTIONS, sample.shape[1]))
    return Index(directions, random.uniform(0, width, (TABLES, FUNCTIONS)), width, distance)


def _buckets(slots: np.ndarray, table: int) -> np.ndarray:
    """One number for the slots along the last axis."""
    salt = np.arange(FUNCTIONS, dtype=np.uint64) + np.uint64(1 + table * FUNCTIONS)
    return mix(mix(slots.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(salt)).sum(-1)).view(np.int64)


def own_buckets(vectors: np.ndarray, index: Index) -> list[np.ndarray]:
    """The bucket of each vector in every table."""
    places = [(vectors @ d.T + s) / index.width for d, s in zip(index.directions, index.shifts)]
    return [np.stack([_buckets(np.floor(p), t) for t, p in enumerate(places)], 1)[i] for i in range(len(vectors))]


def visited_buckets(vectors: np.ndarray, index: Index) -> list[np.ndarray]:
    """The buckets that each query visits, over all tables."""
    visits: list[list[np.ndarray]] = [[] for _ in vectors]
    for table, (directions, shifts) in enumerate(zip(index.directions, index.shifts)):
        places = (vectors @ directions.T + shifts) / index.width
        slots = np.floor(places)
        chance = np.ones((len(vectors), len(_STEPS)))
        for f in range(FUNCTIONS):
            edges = (slots[:, f, None] + np.arange(-1, 3) - places[:, f, None]) * (index.width / index.distance)
            inside = np.diff(np.interp(edges, _GRID, _BELOW), axis=1)
            chance *= inside[:, _STEPS[:, f] + 1]
        order = np.argsort(-chance, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
        for i, wanted in enumerate((reached < REACH).sum(1) + 1):
            visits[i].append(_buckets(slots[i] + _STEPS[order[i, :wanted]], table))
    return [np.concatenate(v) for v in visits]


def _with_buckets(batches, index: Index, choose):
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            chosen = choose(_matrix(part.column("vector")), index)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("vector"), pa.array(chosen, pa.list_(pa.int64()))],
                names=["vec_id", "vector", "buckets"],
            )


def _in_buckets(rows: DataFrame, index: Index, choose) -> DataFrame:
    """``(bucket, vec_id, vector)``: every row in each bucket that ``choose`` gives it."""
    schema = f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, buckets array<long>"
    placed = rows.mapInArrow(functools.partial(_with_buckets, index=index, choose=choose), schema)
    return placed.select(F.explode("buckets").alias("bucket"), "vec_id", "vector")


def _nearest_in_group(points: pa.Table, queries: pa.Table, neighbours: int) -> pa.Table:
    """The nearest ``points`` of each query among those of one group."""
    ids, asked = (t.column("vec_id").to_numpy() for t in (points, queries))
    if not len(ids) or not len(asked):
        return _ARROW_FOUND.empty_table()
    x, q = _matrix(points.column("vector")), _matrix(queries.column("vector"))
    squares = (x**2).sum(1)
    last = min(neighbours, len(ids) - 1)  # one more than wanted: the query may find itself
    out = []
    step = max(1, 2_000_000 // len(ids))
    for at in range(0, len(asked), step):
        block = q[at : at + step]
        rough = squares[None] - 2 * block @ x.T
        # the margin is well above the rounding errors of this shorter way to a distance
        margin = 1e-9 * (squares.max() + (block**2).sum(1))
        row, col = np.nonzero(rough <= (np.partition(rough, last, 1)[:, last] + margin)[:, None])
        other = ids[col] != asked[at + row]
        row, col = row[other], col[other]
        exact = np.empty(len(row))
        for i in range(0, len(row), 50_000):
            part = slice(i, i + 50_000)
            exact[part] = np.sqrt(((x[col[part]] - block[row[part]]) ** 2).sum(1))
        order = np.lexsort((ids[col], exact, row))
        row, col, exact = row[order], col[order], exact[order]
        first = np.searchsorted(row, row)  # where the query's own rows begin
        near = np.arange(len(row)) - first < neighbours
        out.append(pa.table([asked[at + row[near]], ids[col[near]], exact[near]], schema=_ARROW_FOUND))
    return pa.concat_tables(out)


def _compare(points: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """The nearest points of each query in every bucket that both are in.

    Large buckets are divided into blocks; there are fewer of them than one for every ``BLOCK_QUERIES`` rows.
    """
    counts = points.select("bucket", F.lit(1).alias("p"), F.lit(0).alias("q")).unionByName(
        queries.select("bucket", F.lit(0).alias("p"), F.lit(1).alias("q"))
    ).groupBy("bucket").agg(
        F.ceil(F.sum("p") / BLOCK_POINTS).cast("int").alias("_p"), F.ceil(F.sum("q") / BLOCK_QUERIES).cast("int").alias("_q")
    )
    large = F.broadcast(counts.where("(_p > 1 or _q > 1) and _p > 0 and _q > 0"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        parts = rows.join(large, "bucket", "left")
        mine = F.pmod(F.xxhash64("vec_id"), F.coalesce(own, F.lit(1))).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return parts.select("bucket", "vec_id", "vector", mine.alias(own), every.alias(other))

    keys = ("bucket", "_p", "_q")
    sides = dealt(points, "_p", "_q").groupBy(*keys), dealt(queries, "_q", "_p").groupBy(*keys)
    compare = functools.partial(_nearest_in_group, neighbours=neighbours)
    return sides[0].cogroup(sides[1]).applyInArrow(lambda p, q: compare(p, q), _FOUND)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, id_column: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``neighbours`` nearest of ``vectors`` for each row of ``queries``,
    nearest first and then by id, with their distance. A row is not its own neighbour.

    A query that meets fewer vectors in its buckets is compared with all of them.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = usable(vectors, id_column, column)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = F.size("vector") == lengths["n"]
    asked = usable(queries, id_column, column).where(length).dropDuplicates(["vec_id"])
    equal = Window.partitionBy("vector").orderBy("vec_id")
    points = rows.where(length).withColumn("_nth", F.row_number().over(equal)).where(F.col("_nth") <= neighbours + 1)
    points = points.select("vec_id", "vector").checkpoint()

    index = fit(points, neighbours)
    met = _compare(_in_buckets(points, index, own_buckets), _in_buckets(asked, index, visited_buckets), neighbours)
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    rank = F.dense_rank().over(by_distance)  # a vector met in several tables keeps one rank
    found = met.withColumn("rank", rank).where(F.col("rank") <= neighbours).distinct().checkpoint()

    full = found.groupBy("query_id").count().where(F.col("count") >= neighbours).select(F.col("query_id").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti").checkpoint()
    if not short.isEmpty():
        blocks = -(-points.count() // BLOCK_POINTS)
        dealt = points.withColumn("bucket", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        everywhere = short.withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        rest = _compare(dealt, everywhere, neighbours).withColumn("rank", rank).where(F.col("rank") <= neighbours)
        answered = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
        found = answered.unionByName(rest)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

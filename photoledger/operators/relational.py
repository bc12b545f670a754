"""Relational operators shared by the reports: joins, year pivots, ranks and densification.

Design rules followed here:

- Aggregate before joining. Images are first counted per ``(post_id, label)``, which collapses the
  per-post fan-out (and any post holding a large share of the images) before the join with
  ``post``. Partial aggregation runs map-side, so a hot label costs one row per task.
- One pass per report. A year matrix is a single grouped aggregate of conditional sums, with
  the year list given explicitly so no discovery job is needed.
- Ranks by count come from a per-group histogram of counts, not from a window over every row of
  the group: the number of distinct counts in a group of N uses is at most sqrt(2N).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photoledger.functions import utc_year

DEFAULT_YEARS: tuple[int, ...] = tuple(range(2008, 2020))


def images_with_posts(image: DataFrame, post: DataFrame, how: str = "inner") -> DataFrame:
    """Each image row with its post's ``date_published`` (inner equi-join on ``post_id = id``)."""
    p = post.select(F.col("id").alias("_pid"), "date_published")
    return image.join(p, image["post_id"] == p["_pid"], how).drop("_pid")


def post_years(post: DataFrame) -> DataFrame:
    """``(post_id, year, _hit)`` for every post, the join side of the photo reports."""
    return post.select(
        F.col("id").alias("post_id"), utc_year("date_published").alias("year"), F.lit(True).alias("_hit")
    )


def year_cells(year: Column, weight: Column, years: Sequence[int]) -> list[Column]:
    """One aggregate per year: the sum of ``weight`` over rows of that year, 0 when none."""
    return [F.sum(F.when(year == y, weight).otherwise(F.lit(0))).cast("long").alias(str(y)) for y in years]


def year_pivot(
    df: DataFrame,
    key: str | Column,
    year_col: str,
    years: Sequence[int] = DEFAULT_YEARS,
    weight: str | None = None,
    total: bool = False,
) -> DataFrame:
    """One zero-filled count (or sum of ``weight``) column per year, and optionally ``total`` over
    all rows, including those whose year is NULL or outside ``years``."""
    w = F.col(weight) if weight else F.lit(1).cast("long")
    aggs = year_cells(F.col(year_col), w, years)
    if total:
        aggs.append(F.sum(w).cast("long").alias("total"))
    return df.groupBy(key).agg(*aggs)


def min_support(df: DataFrame, count_col: str, min_count: int) -> DataFrame:
    """Groups whose ``count_col`` is at least ``min_count`` (a HAVING clause)."""
    return df.where(F.col(count_col) >= F.lit(min_count))


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order``. For report-sized results (after thresholds)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def label_years(image: DataFrame, post: DataFrame, label: str, with_first_seen: bool = False) -> DataFrame:
    """Images counted per post and non-NULL ``label``, with the post's publication year: ``(label, year, _hit, _n)``,
    where ``_hit`` tells whether the post exists. With ``with_first_seen``, images of unknown posts are kept for
    their earliest ``exif_date_time``, ``_first``. Such counts of different images can be put together."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if with_first_seen:
        aggs.append(F.min("exif_date_time").alias("_first"))
    pre = image.where(F.col(label).isNotNull()).groupBy("post_id", label).agg(*aggs)
    return pre.join(post_years(post), "post_id", "left" if with_first_seen else "inner").drop("post_id")


def photo_year_matrix(
    image: DataFrame,
    post: DataFrame,
    label: str,
    years: Sequence[int] = DEFAULT_YEARS,
    min_count: int = 0,
    with_first_seen: bool = False,
) -> DataFrame:
    """Photos per non-NULL ``label`` per publication year of their post, with ``total`` over all
    joined rows, kept when ``total >= min_count``.

    With ``with_first_seen`` a ``first_seen`` column gives the earliest ``exif_date_time`` over
    every image row of the label, joined to a post or not.
    """
    return matrix_of_years(label_years(image, post, label, with_first_seen), label, years, min_count, with_first_seen)


def matrix_of_years(
    counts: DataFrame, label: str, years: Sequence[int] = DEFAULT_YEARS, min_count: int = 0, with_first_seen: bool = False
) -> DataFrame:
    """The matrix of ``photo_year_matrix`` from the counts of ``label_years``."""
    hit_n = F.when(F.col("_hit"), F.col("_n")).otherwise(F.lit(0).cast("long"))
    aggs = year_cells(F.col("year"), F.col("_n"), years) + [F.sum(hit_n).cast("long").alias("total")]
    if with_first_seen:
        aggs.append(F.min("_first").alias("first_seen"))
    matrix = counts.groupBy(label).agg(*aggs)
    return matrix.where((F.col("total") >= F.lit(min_count)) & (F.col("total") > 0))


def first_seen(image: DataFrame, key: str = "exif_camera_model", ts: str = "exif_date_time") -> DataFrame:
    """Earliest ``ts`` and row count per non-NULL ``key``."""
    return (
        image.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(ts).alias("first_seen"), F.count(F.lit(1)).alias("n_images"))
    )


def rank_by_count(counts: DataFrame, group: str, count_col: str = "count", name: str = "rank") -> DataFrame:
    """Competition rank (1, 1, 3) of each row's count within its group, highest count first.

    The rank is 1 plus the number of rows of the group with a higher count. It is computed on the
    histogram ``(group, count) -> rows`` and joined back, so no task sorts a whole group. N uses have at
    most sqrt(2N) different counts, so the histogram is broadcast and rows of a common count stay spread.
    NULL groups form a group of their own.
    """
    hist = counts.groupBy(group, count_col).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.partitionBy(group).orderBy(F.col(count_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hist = hist.select(
        F.col(group).alias("_g"),
        F.col(count_col).alias("_c"),
        (F.lit(1) + F.coalesce(F.sum("_rows").over(above), F.lit(0))).cast("int").alias(name),
    )
    cond = counts[group].eqNullSafe(hist["_g"]) & (counts[count_col] == hist["_c"])
    return counts.join(F.broadcast(hist), cond, "inner").drop("_g", "_c")


def top_k_with_ties(counts: DataFrame, group: str, count_col: str = "count", k: int = 5) -> DataFrame:
    """Rows whose competition rank within ``group`` is at most ``k``; ties may keep more than k.

    The ``k``-th highest count of each group, found with a partial limit on every task, is broadcast as the
    group's cut-off; only the rows that reach it are ranked.
    """
    first = Window.partitionBy(group).orderBy(F.col(count_col).desc())
    highest = counts.select(group, count_col).withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") <= k)
    cutoff = highest.groupBy(F.col(group).alias("_g")).agg(F.min(count_col).alias("_least"))
    kept = counts.join(F.broadcast(cutoff), F.col(group).eqNullSafe(F.col("_g")) & (F.col(count_col) >= F.col("_least")))
    return kept.drop("_g", "_least").withColumn("rank", F.rank().over(first))


def top_one_per_group(df: DataFrame, group: str, metric: str, tiebreak: str) -> DataFrame:
    """Exactly one row per group: highest ``metric``, ties broken by ``tiebreak`` ascending.

    Spark turns the ``row_number() = 1`` filter into a partial per-task limit before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(metric).desc(), F.col(tiebreak).asc())
    return df.withColumn("row_number", F.row_number().over(w).cast("int")).where(F.col("row_number") == 1)


def densify(df: DataFrame, row_col: str, col_col: str, value_col: str, fill=0) -> DataFrame:
    """Every distinct ``row_col`` with every distinct ``col_col``, ``value_col`` filled with ``fill``
    and other columns NULL where ``df`` has no cell.

    The distinct column values must be few (years are): they are gathered into one array, which
    is attached to each distinct row value and exploded; the cells are joined back null-safely.
    """
    cols = df.agg(F.collect_set(F.struct(F.col(col_col).alias("v"))).alias("_cols"))
    rows = df.select(row_col).distinct()
    grid = rows.crossJoin(F.broadcast(cols)).select(row_col, F.explode("_cols").alias("_c")).select(
        row_col, F.col("_c.v").alias(col_col)
    )
    others = [c for c in df.columns if c not in (row_col, col_col)]
    cells = df.select(F.col(row_col).alias("_r"), F.col(col_col).alias("_k"), *others)
    cond = (grid[row_col] == cells["_r"]) & grid[col_col].eqNullSafe(cells["_k"])
    out = grid.join(cells, cond, "left").drop("_r", "_k")
    return out.withColumn(value_col, F.coalesce(F.col(value_col), F.lit(fill)))


def unpivot_years(matrix: DataFrame, label_col: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Long form ``(label, year, value)`` of a year matrix."""
    return matrix.select(
        F.col(label_col).alias("label"),
        F.explode(
            F.array(*[F.struct(F.lit(y).alias("year"), F.col(str(y)).cast("long").alias("value")) for y in years])
        ).alias("_cell"),
    ).select("label", F.col("_cell.year").cast("int").alias("year"), F.col("_cell.value").alias("value"))

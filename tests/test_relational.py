"""Relational building blocks on small tables: year pivots, support thresholds, densify, ranks."""

from __future__ import annotations

from photoledger.operators.relational import densify, min_support, rank_by_count, top_k_with_ties, year_pivot


def test_year_pivot_counts_and_totals(spark):
    df = spark.createDataFrame(
        [("a", 2008, 2), ("a", 2008, 3), ("a", None, 1), ("a", 2030, 4), ("b", 2019, 5)], "k string, y int, w long"
    )
    counts = {r.k: r for r in year_pivot(df, "k", "y", years=(2008, 2019), total=True).collect()}
    assert (counts["a"]["2008"], counts["a"]["2019"], counts["a"].total) == (2, 0, 4)
    sums = {r.k: r for r in year_pivot(df, "k", "y", years=(2008, 2019), weight="w", total=True).collect()}
    assert (sums["a"]["2008"], sums["a"].total, sums["b"]["2019"]) == (5, 10, 5)
    counts_df = year_pivot(df, "k", "y", total=True)
    assert counts_df.count() == 2
    assert {r.k for r in min_support(counts_df, "total", 2).collect()} == {"a"}


def test_densify_fills_every_cell(spark):
    df = spark.createDataFrame([("x", "2008", 3, 1), ("y", None, 1, 2)], "t string, y string, c long, r int")
    got = {(row.t, row.y): (row.c, row.r) for row in densify(df, "t", "y", "c").collect()}
    assert got == {("x", "2008"): (3, 1), ("x", None): (0, None), ("y", "2008"): (0, None), ("y", None): (1, 2)}


def test_ranks_share_and_skip(spark):
    df = spark.createDataFrame(
        [("a", "g", 5), ("b", "g", 5), ("c", "g", 3), ("d", "g", 1), ("e", None, 2)], "tag string, g string, count long"
    )
    ranks = {r.tag: r["rank"] for r in rank_by_count(df, "g").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 1}
    assert {r.tag for r in top_k_with_ties(df, "g", k=2).collect()} == {"a", "b", "e"}

"""Connected components against union-find."""

from __future__ import annotations

import random

import pytest

from photoledger.operators import skew
from photoledger.operators.graph import components_of_pairs, connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for node, link in pairs:
        find(node)
        if link is None:
            continue
        if link in owner:
            a, b = find(node), find(owner[link])
            parent[max(a, b)] = min(a, b)
        else:
            owner[link] = node
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in groups.values() for n in ms}


@pytest.mark.parametrize("seed,broadcast", [(1, 0), (2, 500_000)])
def test_components_match_union_find(spark, monkeypatch, seed, broadcast):
    monkeypatch.setattr(skew, "BROADCAST_GROUPS", broadcast)  # both ways to join groups
    rng = random.Random(seed)
    # one link shared by a third of the rows, one node with many links, chains and isolated nodes
    pairs = [(rng.randrange(60), "hot") for _ in range(40)]
    pairs += [(7, f"solo-{i}") for i in range(15)]
    pairs += [(100 + i, f"chain-{i}") for i in range(10)] + [(101 + i, f"chain-{i}") for i in range(10)]
    pairs += [(rng.randrange(200, 260), f"u{rng.randrange(30)}") for _ in range(40)]
    pairs += [(300, None), (301, None), (5, None)]
    pairs += pairs[:10]  # repeated rows
    edges = spark.createDataFrame(pairs, "node long, link string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == union_find(pairs)


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    pairs = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {tuple(r) for r in components_of_pairs(pairs).collect()} == {(i, 0) for i in range(300)}

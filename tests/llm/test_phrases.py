"""Phrase counts and collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from photoledger.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_filters_give_back_what_they_hold():
    random = np.random.default_rng(3)
    ids = random.integers(0, 2**63, (5000, 3)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    ids = np.concatenate([ids, ids[:2000]])
    keys, others, counts = phrases.add_up(phrases.permute(ids), ids[:, 1:], np.repeat([300, 1], [5000, 2000]))
    assert len(keys) == 5000 and sorted(counts.tolist()) == [300] * 3000 + [301] * 2000
    assert {tuple(r) for r in phrases.restore(keys, others).tolist()} == {tuple(r) for r in ids.tolist()}
    for bits in (3, 12):
        shard = int(keys[100]) >> (64 - bits)
        own = (keys >> np.uint64(64 - bits)) == shard
        held = phrases.unpack(phrases.pack(keys[own], others[own], counts[own], bits), shard, bits, 2)
        assert all((a == b).all() for a, b in zip(held, (keys[own], others[own], counts[own])))
        rough = phrases.add_up(keys[own] >> np.uint64(44) << np.uint64(44), others[own][:, :0], counts[own])
        held = phrases.unpack(phrases.pack(*rough, bits, 20), shard, bits, 0, 20)
        assert all((a == b).all() for a, b in zip(held, rough))


def test_equal_keys_of_different_phrases_stay_apart():
    keys, others = np.array([5, 5, 5, 1], np.uint64), np.array([[1], [2], [1], [9]], np.uint64)
    got = phrases.add_up(keys, others, np.array([1, 10, 100, 7]))
    assert [a.tolist() for a in got] == [[1, 5, 5], [[9], [1], [2]], [7, 101, 10]]


def plain(docs, least, top):
    f, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f[lang].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        rows = []
        for p, a in found.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, _, l, r = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top]):
            out.add((lang, i + 1, p.decode(), -a, l, r, n[lang], -score))
    return out


def test_collocations_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 500)
    rng = random.Random(5)
    stock = [f"w{i}" for i in range(12)] + ["Éa", "x-y", "NEW york city", "new york, city", "of the", "a\tb", "!"]
    docs = [(" ".join(rng.choices(stock, k=rng.randrange(80))), rng.choice(["en", "en", "fr", None])) for _ in range(400)]
    docs += [("once only words here. " * 20, "en")] * 30 + [(None, "en"), ("", None), ("hot pair " * 30_000, "de")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, size int, word string")
    for top in (2000, 25):
        assert {tuple(r) for r in phrases.collocations(table.repartition(5), 30, top).collect()} == plain(docs, 30, top)
    assert phrases.collocations(table.limit(0)).count() == 0

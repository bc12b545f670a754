"""Importance resampling against a plain version with the standard library's CRC-32."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from photoledger.llm import resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_checksums_of_spans():
    random = np.random.default_rng(2)
    data = random.integers(0, 256, 5000).astype(np.uint8)
    starts = random.integers(0, 4000, 300)
    ends = starts + np.concatenate([random.integers(1, 12, 200), random.integers(1, 1000, 96), [64, 65, 128, 129]])
    want = [zlib.crc32(data[s:e].tobytes()) for s, e in zip(starts, ends)]
    assert resampling.crc32_of_spans(data, starts, ends).tolist() == want


def plain(docs, target, percent, longest, least_words):
    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return len(w), [zlib.crc32(f.encode()) % 10000 for f in runs]

    ours = {i: features(t) for i, t in docs}
    s, t = Counter(b for _, f in ours.values() for b in f), Counter(b for x in target for b in features(x)[1])
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    out = {}
    for i, (n_words, f) in ours.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in f]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    may = sorted((i for i in out if out[i][0] >= least_words), key=lambda i: (-out[i][3], i))
    rank = {i: r + 1 for r, i in enumerate(may[: percent * len(may) // 100])}
    return {i: (*v[1:], rank.get(i)) for i, v in out.items()}


def test_resampling_matches_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", "É É x-y Äb", "word " * 60_000, "A" * 300_000 + " tail"]
    texts += [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(10, 60))) for _ in range(400)]
    texts += ["the same text of more than twenty words " * 4] * 100
    target = [" ".join(f"W{rng.randrange(40)}" for _ in range(50)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, score int, n_words int")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, longest in ((10, 1), (35, 3)):
        got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, aim, percent, longest).collect()}
        assert got == plain(list(enumerate(texts)), target, percent, longest, 20)
    assert resampling.resample(docs.limit(0), aim).count() == 0
    drawn = {i: v[-1] for i, v in plain(list(enumerate(texts)), [], 10, 1, 20).items()}
    assert {r.doc_id: r.rank for r in resampling.resample(docs, aim.limit(0)).collect()} == drawn

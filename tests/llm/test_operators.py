"""Each operator on small made-up tables, against plain versions of what it computes. Tables hold NULLs, empty and very
long texts, ties, repeated rows, columns with other operators' names, or no rows at all."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from photoledger.llm import decontamination, exact_dedup, language, licenses, mixing, near_dedup, page_text, toxicity, url_filter
from photoledger.llm import personal_data as pii
from photoledger.llm.text import prepare_workers

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, band string, n long"


@pytest.fixture(scope="module", autouse=True)
def workers(spark):
    prepare_workers(spark)


def table(spark, texts, source="s"):
    """Documents numbered from 0, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def words(rng, n, stock=2000):
    return [f"w{rng.randrange(stock)}" for _ in range(n)]


def test_exact_copies(spark):
    texts = ["Ab É", "ab É", "ab é", None, "", "x" * 300_000, "X" * 300_000, *["hot"] * 30]
    got = {r.doc_id: r for r in exact_dedup.exact_copies(table(spark, texts), bucket_rows=2).collect()}
    groups = Counter((t or "").translate(LOWER) for t in texts)
    for i, t in enumerate(texts):
        body = (t or "").translate(LOWER)
        keep = max(j for j, u in enumerate(texts) if (u or "").translate(LOWER) == body)
        assert tuple(got[i]) == (i, keep, groups[body], i == keep, hashlib.sha256(body.encode()).hexdigest())
    docs = table(spark, texts)
    kept = exact_dedup.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_copies(table(spark, []).limit(0)).count() == 0


def test_directory_splits_only_overfull_buckets(spark):
    keys = [(i << 40) for i in range(50)] + [(3 << 62) - 2**64 + i for i in range(3)]
    rows = exact_dedup.directory(spark.createDataFrame([(k,) for k in keys], "key long"), 10).collect()
    assert {r.cell for r in rows} == {(k % 2**64) >> 52 for k in keys}
    assert min(r.depth for r in rows) == 1 and max(r.depth for r in rows) == 12


@pytest.mark.parametrize("small_bucket", [32, 2])
def test_near_copies_match_all_pairs(spark, small_bucket):
    rng = random.Random(3)
    base, texts = words(rng, 120), [None, "", "  ", "one two", "One  two", "a b c d e"]
    for edits in [0, 0, *range(1, 25)]:  # a group around one text, with members at the limit
        copy = list(base)
        for _ in range(edits // 2):
            copy[rng.randrange(120)] = "new%d" % rng.randrange(10**6)
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 40)) for _ in range(20)] + [" ".join(words(rng, 30_000))]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_copies(table(spark, texts), small_bucket=small_bucket).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert near_dedup.near_copies(table(spark, []).limit(0)).count() == 0


def test_near_copies_in_large_buckets(spark):
    """Texts around one long passage, each just too different from all others but one."""
    rng = random.Random(4)
    passage = " ".join(words(rng, 304, 10**6))
    texts = []
    for _ in range(45):
        both = " ".join(words(rng, 10, 10**6))
        texts += [f"{passage} {both} " + " ".join(words(rng, 45, 10**6)) for _ in range(2)]
    got = near_dedup.near_copies(table(spark, texts), small_bucket=8).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(90)}


def test_benchmark_hits_match_a_plain_search(spark):
    rng = random.Random(5)
    items = [(1, " ".join(words(rng, 30, 20))), (10, " ".join(words(rng, 13, 20))), (2, "Short ITEM, here"), (3, None), (4, "...")]
    texts = [None, "", "x short item here y", "short item", " ".join(words(rng, 5000, 20))]
    for _ in range(25):
        piece = rng.choice(items[:2])[1].split()
        at = rng.randrange(len(piece))
        texts.append(" ".join(words(rng, rng.randrange(200), 20) + piece[at:] + piece[:at] + ["Z"]))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {(i, tuple(w[k : k + 13])) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 12))}
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_hits(table(spark, texts), bench).collect()}
    for i, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(str(item))
        r = got[i]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(w), len(hit), len(found), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert not decontamination.benchmark_hits(table(spark, texts), bench.limit(0)).where("n_hit > 0").count()


def test_mixing_follows_target_weights(spark):
    docs = table(spark, ["abcd"] * 900, "big").union(table(spark, ["abcd"] * 100, None)).union(table(spark, [None, ""], "none"))
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    mixed = mixing.mix_sources(docs, mixing.repetition_rates(docs))
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixing.mix_sources(mixed, mixing.repetition_rates(mixed)).columns == mixed.columns
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert shares["big"] == pytest.approx(750, abs=100) and shares[None] == pytest.approx(250, abs=60) and "none" not in shares
    rates = spark.createDataFrame([("big", 40.0)], "source string, rate double")
    times = [r["count"] for r in mixing.mix_sources(docs, rates).groupBy("doc_id").count().collect()]
    assert len(times) == 900 and sum(times) / 900 == pytest.approx(40, abs=1)
    assert sum((t - 40) ** 2 for t in times) / 900 == pytest.approx(40, rel=0.25)
    assert mixing.mix_sources(docs.limit(0), mixing.repetition_rates(docs.limit(0))).count() == 0


def test_url_rules(spark):
    rules = [url_filter.prefix_rule(*r) for r in (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"))]
    urls = {
        "http://A.Example.ORG/es/1?x": "example.org/es/", "http://example.org/en/12#t": "example.org/en/1", "x://example.org/en/2": "org/",
        "http://notexample.org/es/": "org/", "http://example.org": None, "http://org.com/es/": None, None: None, "example.org/es/": None,
    }
    got = url_filter.judge_urls(spark.createDataFrame([(u, "kept") for u in urls], "url string, slot string"), rules)
    assert {r.url: r.rule for r in got.collect()} == urls and got.columns == ["url", "slot", "host", "path", "rule", "verdict"]
    spam = url_filter.judge_urls(spark.createDataFrame([("http://cheap-pills.example/",), ("http://cheap.example/pills",)], "url string"), url_filter.SPAM_RULES)
    assert sorted(r.verdict for r in spam.collect()) == ["allow", "block"]


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Menu</a></nav><div class='cookie notice'>OK?</div>{}"
        "<aside>More</aside><footer>&copy; me</footer></body>"
    )
    text = "<article><h1>Head &amp; tail</h1><p>One <b>t</b>wo<br>three<p>Four<div class=comments><p>First!</div><form>Mail</form></article>"
    plain = "<div id=top>Welcome all</div><div><p>Story {0} is long enough.</p><p>It ends {0}.</p></div>"
    pages = [(i, "http://a.example/", page.format(plain.format(i))) for i in range(12)]
    pages += [(12, "http://b.example/", page.format(text)), (13, None, None), (14, "http://b.example/", ""), (15, "odd", "a < b <p")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[12] == "Head & tail One two three Four"
    assert got[3] == "Story 3 is long enough. It ends 3."
    assert got[13] == got[14] == "" and got[15].startswith("a < b")


def test_personal_data_matches_plain_patterns(spark):
    # made-up addresses, numbers and keys
    texts = [
        "a@b.c_d@e.f", "call +1 (017) 555-7713 x", "é😀 x@y.z 1.2.3.4.5.6.7.8 4111 1111 1111 1111", "1" * 5000, "4111-1111--1111", "999.1.1.1 0001.2.3.4",
        None, "", "++12345678901", 'token = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e06aaaa" x', "x@" + "a." * 5000 + "b",
    ]
    figures = lambda v: re.sub("[^0-9]", "", v)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(figures(v)) <= 19 and luhn(figures(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(figures(v)) <= 15),
    )
    found = pii.find_personal_data(table(spark, texts), pii.Classifier((1, 1, 1, 1, 1), -0.5))
    got = {r.doc_id: r for r in found.select("doc_id", pii.listing(*pii.KINDS).alias("base"), pii.listing("secret").alias("more")).collect()}
    for i, t in enumerate(texts):
        assert got[i].base == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, t or "") if ok(m[0]))
    assert got[9].more == "secret:9:49"


def test_vote_estimates_find_reliable_labelers():
    rng, votes = random.Random(1), Counter()
    for _ in range(4000):
        true = rng.random() < 0.3
        votes[tuple((1 if true else -1) if rng.random() < p else (-1 if true else 1) for p in (0.95, 0.9, 0.9, 0.5))] += 1
    patterns = sorted(votes.items())
    model = pii.train(patterns, pii.estimate(patterns))
    assert model.weights[0] > 5 * abs(model.weights[3])
    assert pii.train([], pii.estimate([])).bias < 0


def test_license_notices(spark):
    texts = [
        "Released under the MIT License. Under the  mit-license", "GNU General Public License, version 3", "GNU General Public License 3", None, "",
        "Copyright (c) 2020 Some One. All rights reserved", "apache license version 2 é",
    ]
    got = [tuple(r)[1:7] for r in licenses.license_notices(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [
        (9, 2, 1, 5, "mit", "mit"), (6, 0, None, None, "", "gpl-3"), (5, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (8, 0, None, None, "", "all-rights-reserved"), (5, 1, 0, 0, "apache-2", "apache-2"),
    ]


def test_language_accuracy_on_unseen_text(spark):
    rng = random.Random(2)
    stock = {"aa": "ka lo mi tu ne".split(), "bb": "ste gro fli ünt ach".split(), "cc": "да но ли ко".split()}
    text = lambda k, n: " ".join("".join(rng.choices(stock[k], k=3)) for _ in range(n))
    rows = [(i, text(k, 30), k) for i, k in enumerate(list(stock) * 20)] + [(100, None, "aa"), (101, "text", None)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    keys = [rng.choice(list(stock)) for _ in range(60)]
    got = language.predict(table(spark, [*(text(k, 12) for k in keys), None, "", "12 !"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [*keys, "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)


def test_toxicity_accuracy_on_unseen_text(spark):
    rng = random.Random(8)
    bad = ["vile", "rotten", "dreadful"]  # stand-ins for insults
    texts = [" ".join(words(rng, 60, 300) + (rng.sample(bad, 2) if i % 5 == 0 else [])) for i in range(600)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0) if i % 7 else None) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    wrong = [i for i in range(300, 600) if (scores[i] >= 0.7) != (i % 5 == 0)]
    assert len(wrong) <= 6 and scores[600] == scores[601] < 0.7
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 602


def test_toxic_copies_in_a_third_of_all_rows(spark):
    rng = random.Random(9)
    bad = [f"insult{i}" for i in range(12)]  # stand-ins for insults
    copy = " ".join(words(rng, 30) + bad)
    kind = lambda i: "copy" if i % 3 == 0 else "toxic" if i % 15 == 1 else "clean"
    texts = [copy if kind(i) == "copy" else " ".join(words(rng, 40) + (rng.sample(bad, 5) if kind(i) == "toxic" else [])) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(kind(i) != "clean")) for i in range(240)], "doc_id long, toxic int")
    left = Counter(kind(r.doc_id) for r in toxicity.drop_toxic(table(spark, texts), labels).select("doc_id").collect())
    assert left["copy"] == 0 and left["toxic"] <= 4 and left["clean"] >= 710


def test_benchmark_in_blocks(spark, monkeypatch):
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, n, 30))) for i, n in enumerate((14, 90, 5, 20, 13, 40))] + [(9, None)]
    texts = [None, "", *(" ".join(words(rng, 20, 30) + (items[i % 6][1] + " " + items[i % 5][1]).split()[i:]) for i in range(30))]
    docs, bench = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    docs = docs.union(docs.limit(9))
    whole = decontamination.benchmark_hits(docs, bench).collect()
    monkeypatch.setattr(decontamination, "MAX_ITEM_WORDS", 30)
    assert sorted(decontamination.benchmark_hits(docs, bench).collect(), key=str) == sorted(whole, key=str)


def test_main_text_keeps_what_stands_beside_the_longest_part(spark):
    usual = "<body><div>Welcome</div><p>Day {0}</p><div><h1>Title {0}</h1><div>" + "Long body {0}. " * 40 + "</div></div></body>"
    rare = "<body><p>Day {0}</p><article><h2>Head {0}</h2><section>Real text {0}</section></article></body>"
    other = "<body><p>Day {0}</p><div>Other text {0}</div></body>"
    pages = [(i, None, (rare if i == 30 else other if i == 31 else usual).format(i)) for i in range(32)]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Day 3 Title 3 " + " ".join(["Long body 3."] * 40)
    assert got[30] == "Head 30 Real text 30" and got[31] == "Day 31 Other text 31"


def test_main_text_without_the_template(spark):
    """Made-up hosts: template text inside and outside article elements, names made from headings, and copies of one page."""
    story = "<div>Welcome to our site</div><div>Story {0} begins.</div><div>And ends {0}.</div>"
    inside = "<article><p>Read this first</p><h2 id=related-work>Related {0}</h2><h2 id='search'>Search {0}</h2><p>Use <code class=menu-item>x{0}</code>.</p></article>"
    hosts = {"a": [story.format(i) for i in range(12)] + ["<div>Welcome to our site</div>"], "b": [inside.format(i) for i in range(12)]}
    hosts |= {"c": [story.format(0)] * 12, "d": [inside.format(0)] * 12}
    pages = [(f"http://{host}.example/{i}", page) for host, found in hosts.items() for i, page in enumerate(found)]
    table = spark.createDataFrame([(i, *page, "x") for i, page in enumerate(pages)], "page_id long, url string, html string, host string")
    got = {r.url[7:]: r.text for r in page_text.extract_main_text(table).collect()}
    assert got["a.example/3"] == "Story 3 begins. And ends 3." and got["a.example/12"] == ""
    assert got["b.example/4"] == "Related 4 Search 4 Use x4."
    assert got["c.example/5"] == "Welcome to our site Story 0 begins. And ends 0."
    assert got["d.example/5"] == "Read this first Related 0 Search 0 Use x0."
    assert page_text.extract_main_text(table.limit(0)).count() == 0


def test_many_notices_in_one_text(spark):
    text = "x Apache License, Version 2. " + "Under the MIT License; " * 80_000
    row = licenses.license_notices(table(spark, [text])).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (320_005, 80_001, 1, 320_001)
    assert row.base_labels == "apache-2,mit"


def test_long_strings_are_candidates_wherever_their_digits_stand():
    """Made-up strings."""
    found = lambda text: re.findall(pii.CANDIDATE, text)
    late = "abcdefghijklmnopqrstuvwxyz0123456789"
    assert found(f"key {late} end") == [late] and found("abcdefghijklmnopqrstuvwxyz") == []

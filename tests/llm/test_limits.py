"""What lies just beyond a table's or a model's bound gets the same results as what lies within it."""

from __future__ import annotations

import random

import pytest

from photoledger.llm import decontamination, language, licenses, url_filter
from photoledger.llm.text import prepare_workers


@pytest.fixture(scope="module", autouse=True)
def workers(spark):
    prepare_workers(spark)


def test_benchmark_passages_are_cut_out(spark):
    item = " ".join(f"q{i}" for i in range(13))
    long = " ".join(["clean"] * 300)
    texts = [f"Before, {item.upper()}! After é.", f"({item})", f"{long} {item}", "all clean", None, "", f"a {item} b {item} c"]
    rows = [(i, t, "x", None if t is None else len(t)) for i, t in enumerate(texts)] + [(0, "all clean too", "x", 1), (3, "all clean", "x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, n_chars int")
    docs = docs.withColumnRenamed("_key", "spans")
    bench = spark.createDataFrame([("i", item)], "item_id string, text string")
    got = decontamination.cut_benchmark_text(docs, bench, length="n_chars")
    assert got.columns == docs.columns
    want = [(0, "Before, ! After é.", 18), (2, texts[2], len(texts[2])), (3, "all clean", 9), (3, "all clean", 9), (4, None, None), (5, "", 0),
            (6, "a  b  c", 7), (0, "all clean too", 1)]
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in got.collect()), key=str) == sorted(want, key=str)
    assert decontamination.cut_benchmark_text(docs.limit(0), bench).count() == 0


def test_other_scripts_do_not_change_a_language(spark):
    """Two made-up languages share a script; three others, with 40 letters each, fill any common alphabet."""
    rng = random.Random(4)
    stock = {"aa": [chr(0x561 + i) for i in range(0, 30, 2)], "bb": [chr(0x561 + i) for i in range(1, 30, 2)]}
    more = {f"z{k}": [chr(start + i) for i in range(40)] for k, start in enumerate((0x10D0, 0x1200, 0xAC00))}
    text = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    few = [(text(letters, 20), name) for name, letters in stock.items() for _ in range(8)]
    many = [(text(letters, 80), name) for name, letters in more.items() for _ in range(20)]
    labelled = spark.createDataFrame([(i, t, name) for i, (t, name) in enumerate(few + many)], "doc_id long, text string, lang string")
    names = [rng.choice(list(stock)) for _ in range(50)]
    docs = spark.createDataFrame([(i, text(stock[name], 3)) for i, name in enumerate(names)], "doc_id long, text string")
    got = language.predict(docs, language.learn(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == names


def test_more_rules_than_one_index_holds(spark, monkeypatch):
    rules = [url_filter.prefix_rule("block" if i % 2 else "allow", f"site{i % 5}.example/{'a/' * (i // 5)}") for i in range(20)]
    urls = [f"http://www.site{i % 6}.example/{'a/' * (i % 5)}x" for i in range(60)] + [None, "", "http://site1.example/a/x"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, slot string")
    whole = url_filter.judge_urls(pages, rules)
    want = whole.orderBy("page_id").collect()
    monkeypatch.setattr(url_filter, "MAX_RULES", 3)
    blocks = url_filter.judge_urls(pages, rules)
    assert blocks.columns == whole.columns and blocks.orderBy("page_id").collect() == want
    assert len({r.rule for r in want}) > 10


def test_changed_clauses_are_refused(spark):
    mit = next(t for label, t in licenses.TEMPLATES if label == "mit").replace("[including the next paragraph] ", "").replace("<8>", "the authors")
    texts = [mit.title(), mit.replace("and or sell copies", "but not sell copies"), mit[: len(mit) // 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.license_notices(docs).orderBy("doc_id").collect()] == ["mit", "", ""]

"""Benchmark passages in documents, found with a generalised suffix automaton.

The automaton accepts every run of words of every benchmark item. Documents are streamed through it word
by word; its state always stands for the longest run ending at the current word that some item contains.
Where that run is as long as a window (13 words; a shorter item is one window), the words under the window
are hit. A document is contaminated if at least a twentieth of its words are hit.

The items are read to the driver and sent to every task, in blocks of bounded size; each block has its own automaton and
its own pass over the documents. Documents stay where they are read. Words that no item contains end every run, so the automaton only walks the stretches
between them; which words are known is looked up for a whole batch at once.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photoledger.llm.rows import BROADCAST_ROWS
from photoledger.llm.text import BY_SYMBOL, pieces, words
from photoledger.session import work_root

MAX_ITEM_WORDS = 5_000_000  # words of a block of items, which the driver and each task can hold


class SuffixAutomaton:
    """Accepts the runs of the sequences it was built from."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol)

    def _state(self, steps: dict[int, int], link: int, length: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, parent: int, symbol: int) -> int:
        """The state for the longest run of ``parent`` plus ``symbol``, split off if it has none."""
        old = self.next[parent][symbol]
        if self.length[old] == self.length[parent] + 1:
            return old
        new = self._state(dict(self.next[old]), self.link[old], self.length[parent] + 1)
        self.link[old] = new
        while parent >= 0 and self.next[parent].get(symbol) == old:
            self.next[parent][symbol] = new
            parent = self.link[parent]
        return new

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def matching_lengths(self, symbols: Sequence[int]) -> Iterator[int]:
        """For each position the length of the longest accepted run that ends there."""
        state, length, step, link, longest = 0, 0, self.next, self.link, self.length
        for symbol in symbols:
            while symbol not in step[state] and state:
                state = link[state]
                length = longest[state]
            state = step[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield length


class Benchmark:
    """The items as word numbers, their windows, and the automaton over them."""

    def __init__(self, items: Sequence[tuple[object, str | None]], window: int):
        texts = pa.array([text for _, text in items], pa.string())
        sequences = []
        for _, _, data, offsets in pieces(texts):
            found = words(data, offsets, BY_SYMBOL)
            sequences += [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.known = np.unique(np.concatenate(sequences)) if sequences else np.zeros(0, np.uint64)
        self.maybe = np.zeros(2**16, bool)
        self.maybe[(self.known >> np.uint64(48)).astype(np.intp)] = True
        numbered = [np.searchsorted(self.known, s).tolist() for s in sequences]
        self.windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for (item, _), numbers in zip(items, numbered, strict=True):
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                self.windows[tuple(numbers[i : i + window])].add(str(item))
        self.sizes = sorted({len(w) for w in self.windows})
        self.automaton = SuffixAutomaton(numbered)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers; -1 for words that no item contains."""
        numbers = np.full(len(hashes), -1)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.intp)])
        place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        same = self.known[place] == hashes[at] if len(at) else np.zeros(0, bool)
        numbers[at[same]] = place[same]
        return numbers

    def search(self, numbers: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words under windows (start, end), merged, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        bounds = np.flatnonzero(np.diff(np.concatenate([[False], numbers >= 0, [False]]).astype(np.int8)))
        for a, b in zip(bounds[::2].tolist(), bounds[1::2].tolist(), strict=True):
            if b - a < self.sizes[0]:
                continue
            run = numbers[a:b].tolist()
            for i, length in enumerate(self.automaton.matching_lengths(run), 1):
                for size in self.sizes:
                    if size > length:
                        break
                    if found := self.windows.get(tuple(run[i - size : i])):
                        items |= found
                        start = a + i - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, a + i))
        return spans, items


_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPANS = "array<struct<start:long,end:long>>"


def item_blocks(items: Iterable[tuple[object, str | None]], window: int, most: int) -> Iterator[list[tuple[object, str | None]]]:
    """``items`` in blocks of at most ``most`` words. A longer item is cut into parts that share all but one word of a
    window, so that each of its windows is whole in one part."""
    block, held, most = [], 0, max(most, window)
    for item, text in items:
        places = [m.span() for m in _WORD.finditer(text or "")]
        starts = range(0, len(places) - window + 1, most - window + 1) if len(places) > most else (0,)
        for start in starts:
            part = places[start : start + most]
            if block and held + len(part) > most:
                yield block
                block, held = [], 0
            block.append((item, text[part[0][0] : part[-1][1]] if part else None))
            held += len(part)
    yield block


def _block_hits(docs: DataFrame, items: list[tuple[object, str | None]], window: int) -> DataFrame:
    """``(doc_id, text_key, n_words, spans, items)`` of every row of ``docs`` (``doc_id``, ``text_key``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.string()), ("n_words", pa.int64()), ("spans", span), ("items", pa.list_(pa.string()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = Benchmark(shared.value, window)
        for batch in batches:
            rows = []
            for first, _, data, offsets in pieces(batch["text"]):
                found = words(data, offsets, BY_SYMBOL)
                numbers = tests.number(found.hashes) if len(tests.known) else np.full(len(found.hashes), -1)
                for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True), first):
                    spans, names = tests.search(numbers[a:b]) if tests.sizes else ([], set())
                    spans = [{"start": x, "end": y} for x, y in spans]
                    rows.append({"doc_id": batch["doc_id"][i].as_py(), "text_key": batch["text_key"][i].as_py(), "n_words": b - a, "spans": spans, "items": sorted(names)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.mapInArrow(search, f"doc_id long, text_key string, n_words long, spans {_SPANS}, items array<string>")


def _joined(spans: Column) -> Column:
    """``spans`` in order, with those that touch or overlap as one."""
    last = lambda done: F.element_at(done, -1)
    grown = lambda done, s: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end"))))
    add = lambda done, s: F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["start"]), grown(done, s)).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), add)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, with_text_key: bool = False) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): its number of words, how many are hit, the number of
    items found, a digest of their sorted ids, ``contaminated`` (at least one in ``one_in`` words is hit), and the
    hit ``spans`` in words; ``with_text_key`` adds ``text_key``, the SHA-256 of the text.

    A NULL text has no words; NULL or empty items have no windows. Items of more than ``MAX_ITEM_WORDS`` words together
    are searched in blocks, with one pass over ``docs`` for each.
    """
    items = (tuple(r) for r in benchmark.select("item_id", "text").toLocalIterator())
    blocks = item_blocks(items, window, MAX_ITEM_WORDS)
    first, second = next(blocks), next(blocks, None)
    key = F.sha2("text", 256) if with_text_key or second is not None else F.lit(None).cast("string")
    docs = docs.select("doc_id", key.alias("text_key"), "text")
    hits = _block_hits(docs, first, window)
    if second is not None:
        more = [_block_hits(docs, block, window).where(F.size("spans") > 0) for block in chain([second], blocks)]
        # Rows that repeat a document have the same hits: each document's are merged once and given to all its rows.
        again = reduce(DataFrame.unionByName, more).groupBy("doc_id", "text_key")
        again = again.agg(F.flatten(F.collect_set("spans")).alias("more_spans"), F.flatten(F.collect_set("items")).alias("more_items"))
        hits = hits.join(again, ["doc_id", "text_key"], "left")
        both = lambda name: F.when(F.col(f"more_{name}").isNull(), F.col(name)).otherwise(F.concat(name, f"more_{name}"))
        hits = hits.select("doc_id", "text_key", "n_words", _joined(both("spans")).alias("spans"), F.array_sort(F.array_distinct(both("items"))).alias("items"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    hits = hits.select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "spans")
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    more = ["text_key"] if with_text_key else []
    return hits.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", contaminated.alias("contaminated"), "spans", *more)


def _without_spans(text: str, spans: Iterable[Mapping[str, int]]) -> str | None:
    """``text`` without the words in ``spans`` and what stands between them; None if no word is left."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    rest = "".join([*kept, text[at:]])
    return rest if _WORD.search(rest) else None


def cut_benchmark_text(docs: DataFrame, benchmark: DataFrame, length: str | None = None) -> DataFrame:
    """``docs`` with the benchmark passages cut out of the ``text`` of contaminated ones.

    A document of which no word is left goes. Those that are not contaminated stay as they are, short hits and NULL texts
    included. ``length`` names a column with the characters of the text, which follows the cut. Rows that repeat a document
    are treated alike; only texts that are cut are sent to Python again.
    """
    work_root(docs.sparkSession)
    found = benchmark_hits(docs, benchmark, with_text_key=True).where("contaminated")
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    found = found.dropDuplicates(["_id", "_key"]).checkpoint()
    held = found.agg(F.sum(F.size("_spans") + 5)).first()[0] or 0  # in units of a span's 16 bytes
    found = F.broadcast(found) if held <= BROADCAST_ROWS else found

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans, strict=True)
        return pa.array([_without_spans(t.as_py(), s.as_py()) if t.is_valid else None for t, s in pairs], pa.string())

    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.sha2(docs["text"], 256) == found["_key"])
    marked = docs.join(found, same, "left")
    hit = F.col("_spans").isNotNull()
    rest = marked.withColumn("_rest", cut(F.when(hit, docs["text"]), F.col("_spans"))).where(~hit | F.col("_rest").isNotNull())
    new = {"text": F.col("_rest")} | ({length: F.char_length("_rest")} if length else {})
    return rest.select(*[F.when(hit, new[c]).otherwise(docs[c]).alias(c) if c in new else docs[c] for c in docs.columns])

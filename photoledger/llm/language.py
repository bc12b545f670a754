"""Language of a text by cross-parsing with suffix automata.

Each language has an automaton over labelled text, which accepts every run of symbols of that text. A text is
parsed into phrases, each the longest match from where the last one ended: text in the automaton's language
needs few phrases. Phrase counts are divided by what unseen text of the language itself needs, and the language
with the fewest such phrases wins.

Symbols are lower-case letters; anything between letters is one separator. Each language has an alphabet of its own,
so languages in other scripts change nothing for it, and a letter that its text lacks always ends a phrase. The automaton is written out as a table
from state and symbol to the next state, so that many stretches of text advance together, one array operation a
symbol. Whole texts are read, in stretches of ``BLOCK`` symbols; a phrase ends where a stretch ends.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photoledger.llm.decontamination import SuffixAutomaton

BLOCK = 256
LETTERS = 60  # letters of a language with a symbol of their own; its rarer ones share one
GAP, RARE, PAD, FOREIGN = 0, LETTERS + 1, LETTERS + 2, LETTERS + 3
SYMBOLS = 64  # width of the tables
NO_LETTER, UNSEEN, BLANK = 0, 1, 2  # numbers before those of the letters that the labelled text has
UNKNOWN = "und"


class Model(NamedTuple):
    letters: np.ndarray  # number of the letter, by code point
    languages: list[str]
    alphabets: list[np.ndarray]  # symbol in each language, by number of the letter
    tables: list[np.ndarray]  # next state and whether a phrase ends there, by state and symbol
    usual: np.ndarray  # phrases per symbol in unseen text of each language


def _letters(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers of all texts, with one gap before each, and the offsets of the texts."""
    joined = "".join(f" {t or ''}" for t in texts)
    found = table[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
    kept = found != NO_LETTER
    kept[1:] |= found[:-1] != NO_LETTER
    kept[starts[:-1]] = True
    return found[kept], np.concatenate([[0], np.cumsum(kept)])[starts]


def _phrases(letters: np.ndarray, offsets: np.ndarray, alphabets: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
    """Phrases of each text (rows) by the alphabet and table of each language (columns)."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    grid = np.full(first[-1] * BLOCK, BLANK, letters.dtype)
    grid[np.arange(len(letters)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], sizes)] = letters
    grid = np.ascontiguousarray(grid.reshape(-1, BLOCK).T)
    counts = np.zeros((len(sizes), len(tables)))
    for k, (alphabet, table) in enumerate(zip(alphabets, tables, strict=True)):
        state, ended = np.zeros(grid.shape[1], np.int32), np.zeros(grid.shape[1], np.int32)
        for column in alphabet[grid]:
            state = table[state + column]
            ended += state & 1
            state &= -2
        counts[:, k] = np.bincount(np.repeat(np.arange(len(sizes)), blocks), ended, len(sizes))
    return counts


def _alphabet(letters: np.ndarray, known: int) -> np.ndarray:
    """The symbol of each of ``known`` letters in the language whose text is ``letters``."""
    counts = np.bincount(letters, minlength=BLANK + 1 + known)
    counts[: BLANK + 1] = 0
    symbols = np.where(counts > 0, RARE, FOREIGN).astype(np.uint8)
    common = np.argsort(-counts, kind="stable")[:LETTERS]
    symbols[common[counts[common] > 0]] = 1 + np.flatnonzero(counts[common] > 0)
    symbols[NO_LETTER], symbols[BLANK] = GAP, PAD
    return symbols


def _table(symbols: np.ndarray) -> np.ndarray:
    """The automaton of ``symbols`` as a table. Where a match can't go on, the next phrase starts."""
    steps = SuffixAutomaton([symbols.tolist()]).next
    start = np.ones(SYMBOLS, np.int32)
    for symbol, state in steps[0].items():
        start[symbol] = state * SYMBOLS + 1
    table = np.tile(start, (len(steps), 1))
    for state, edges in enumerate(steps):
        for symbol, to in edges.items():
            table[state, symbol] = to * SYMBOLS
    table[:, PAD] = 0
    return table.ravel()


def learn(labelled: DataFrame, sample_docs: int = 120, sample_chars: int = 600) -> Model:
    """A model from ``labelled`` (``doc_id``, ``text``, ``lang``). Rows without text or language are ignored.

    The fit is on a bounded sample: of each language ``sample_docs`` documents, chosen by hash, with a stretch of
    ``sample_chars`` characters from the middle of each. Three quarters build the automaton, the rest tells how many
    phrases unseen text needs.
    """
    middle = F.greatest(F.lit(1), F.floor((F.char_length("text") - sample_chars) / 2).cast("int"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("language"), "doc_id"), "doc_id")
    usable = labelled.where("lang is not null and text rlike '[^\\\\x00-@\\\\[-`{-\\\\x7F]'")
    usable = usable.select("lang", "doc_id", F.substring("text", middle, F.lit(sample_chars)).alias("text"))
    rows = usable.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_docs).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    seen = sorted({c for t in texts.values() for c in "".join(t).lower() if c.isalpha()})
    number = {c: i for i, c in enumerate(seen, BLANK + 1)}
    table = np.fromiter((number.get(chr(i).lower()[:1], UNSEEN) if chr(i).isalpha() else NO_LETTER for i in range(0x110000)), np.int32, 0x110000)
    languages, alphabets, tables, usual = sorted(texts), [], [], []
    for language in languages:
        cut = -(-3 * len(texts[language]) // 4)
        own = _letters([" ".join(texts[language][:cut])], table)[0]
        alphabets.append(_alphabet(own, len(number)))
        tables.append(_table(alphabets[-1][own]))
        unseen, offsets = _letters([" ".join(texts[language][cut:] or texts[language])], table)
        usual.append((_phrases(unseen, offsets, alphabets[-1:], tables[-1:])[0, 0] + 1) / max(1, len(unseen)))
    # A language with little text of its own has no steady rate; the rates of all keep it in bounds.
    return Model(table, languages, alphabets, tables, np.clip(usual, np.median(usual) / 2, np.median(usual) * 2) if usual else np.zeros(0))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    ``score`` runs from 0.5 (two languages fit alike) to 1. A text that is NULL or has no letter gets ``und`` and 0, as
    do all texts if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, languages, alphabets, tables, usual = shared.value
        for whole in batches:
            step = max(1, int(whole.num_rows * 2_000_000 / max(1, whole.nbytes)))
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                found, offsets = _letters(batch["text"].to_pylist(), numbers)
                letters = np.diff(np.concatenate([[0], np.cumsum(found != NO_LETTER)])[offsets])
                names, scores = [UNKNOWN] * len(letters), np.zeros(len(letters))
                if languages:
                    needed = (_phrases(found, offsets, alphabets, tables) + 0.5) / usual
                    order = np.argsort(needed, axis=1, kind="stable")
                    best = needed[np.arange(len(letters)), order[:, 0]]
                    second = needed[np.arange(len(letters)), order[:, min(1, len(languages) - 1)]]
                    names = [languages[i] if n else UNKNOWN for i, n in zip(order[:, 0], letters, strict=True)]
                    scores = np.where(letters > 0, second / (best + second), 0.0)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(look, "doc_id long, lang_pred string, score double")

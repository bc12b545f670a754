"""License notices in texts, matched against license templates.

A template is the notice's wording with two kinds of markup: ``[...]`` is optional and ``<n>`` is
replaceable by up to ``n`` words (names, years). Everything else is mandatory and must match word for word.
Templates are compiled to automata over words. Case and punctuation don't count: a text is the sequence of
its lower-cased runs of letters, digits and characters beyond ASCII.

Phrases are the short form: fixed runs of words that name a license by themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a license, with its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices and headers of common licenses. Mandatory wording is quoted from the licenses.
TEMPLATES = (
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("gpl-2", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("lgpl-3", "gnu lesser general public license [as published by the free software foundation] [either] version 3"),
    ("agpl-3", "gnu affero general public license [as published by the free software foundation] [either] version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("apache-2", "licensed under the apache license [version] 2 0"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be included in all "
        "copies or substantial portions of the software the software is provided as is without warranty of any kind express or implied including "
        "but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <8> be "
        "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection "
        "with the software or the use or other dealings in the software",
    ),
    ("mit", "[released] [licensed] under the [terms of the] mit license"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
        "are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution [3] [neither the name of <12> nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior written permission] this software is provided "
        "by <10> as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness "
        "for a particular purpose are disclaimed in no event shall <10> be liable for any direct indirect incidental special exemplary or "
        "consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business "
        "interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or "
        "otherwise arising in any way out of the use of this software even if advised of the possibility of such damage",
    ),
    ("cc-by-nc", "licensed under [a] [creative commons] cc by nc [<1>] [<1>]"),
    ("cc-by-sa", "creative commons attribution share [alike] [<1>] [<1>] [international] license"),
    ("cc-by", "licensed under [a] [creative commons] cc by 4 0"),
    ("all-rights-reserved", "copyright [c] <6> all rights reserved"),
)


class Automaton(NamedTuple):
    """``steps[state]``: words to the states they lead to; ``None`` stands for any word."""

    label: str
    steps: list[dict[str | None, set[int]]]
    accept: set[int]
    mandatory: int
    anchor: str  # a mandatory word: texts without it can't match


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one template."""
    steps: list[dict[str | None, set[int]]] = [{}]
    ends, mandatory, anchor = {0}, 0, ""

    def word(sources: set[int], symbol: str | None) -> int:
        steps.append({})
        for s in sources:
            steps[s].setdefault(symbol, set()).add(len(steps) - 1)
        return len(steps) - 1

    for part in re.findall(r"\[[^]]*\]|\S+", template):
        inner = set(ends)
        for symbol in part.strip("[]").split():
            if symbol[0] == "<":
                for _ in range(int(symbol[1:-1])):
                    inner |= {word(inner, None)}
            else:
                inner = {word(inner, symbol)}
                if part[0] != "[":
                    mandatory, anchor = mandatory + 1, max(anchor, symbol, key=len)
        ends = ends | inner if part[0] == "[" else inner
    return Automaton(label, steps, ends, mandatory, anchor)


def match_at(automaton: Automaton, words: list[bytes], start: int) -> int:
    """End of the longest match that starts at word ``start``; -1 if there is none."""
    states, best = {0}, -1
    for i in range(start, len(words)):
        symbol = words[i].decode()
        states = {t for s in states for key in (symbol, None) for t in automaton.steps[s].get(key, ())}
        if not states:
            break
        if states & automaton.accept:
            best = i + 1
    return best


def _scan(phrases: Mapping[str, str], templates: tuple[tuple[str, str], ...]):
    spaces = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
    automata = [compile_template(*t) for t in templates]
    wanted = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]
    anchors = {a.anchor.encode() for a in automata}

    def scan(text: str | None) -> dict:
        words = (text or "").encode("utf-8", "replace").translate(spaces).split()
        joined = b" " + b" ".join(words) + b" "
        places, base, labels, full = [], set(), set(), 0
        for phrase, label in wanted:
            at, counted, before = joined.find(phrase), 0, -1
            while at >= 0:
                before += joined.count(b" ", counted, at + 1)
                counted = at + 1
                places.append(before)
                base.add(label)
                at = joined.find(phrase, at + 1)
        if any(a in joined for a in anchors):
            for automaton in automata:
                if f" {automaton.anchor} ".encode() not in joined:
                    continue
                first = {w.encode() for w in automaton.steps[0] if w is not None}
                for i, word in enumerate(words):
                    if (word in first or None in automaton.steps[0]) and match_at(automaton, words, i) >= 0:
                        labels.add(automaton.label)
                        full = max(full, automaton.mandatory)
                        break
        score = 1.0 if base else 0.0
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)),
            "score": max(score, 1 - 0.5**full if labels else 0.0),
        }

    return scan


def license_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): the number of words; how many phrases it holds and
    where the first and last begin (NULL without any); the labels of the phrases; all labels, those of
    matching templates included; and a score from 0 (no notice) to 1, which grows with the mandatory words
    that matched. NULL and empty texts have no words and no labels.
    """
    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
    schema = pa.schema([*fields, ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = _scan(phrases, templates)
        for batch in batches:
            rows = [{"doc_id": i.as_py()} | look(text.as_py()) for i, text in zip(batch["doc_id"], batch["text"], strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )

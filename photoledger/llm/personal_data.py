"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers have patterns and checks of their own. Keys, passwords
and account numbers have not: any long number or mixed string could be one. For those, simple labelers look at each
candidate and vote for, against or not at all: its shape, a gazetteer of words that announce or rule out a secret, and
the punctuation before it. Nobody labels examples. Expectation-maximisation over the votes of the whole corpus tells
how reliable each labeler is and how likely each pattern of votes is personal data; a logistic classifier is then
trained on these likelihoods and decides on every candidate.

All work on texts is done by built-in functions. Votes have three values, so the corpus is summed up in at most
3 ** 5 rows; only those reach the driver, and the classifier goes back as a plain expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
#: What to look for. Possessive repetition keeps the work linear; it matches what plain repetition would.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Numbers of 8 digits or more, and strings of 20 characters or more that hold a digit.
CANDIDATE = r"(?<![A-Za-z0-9_.+-])(?:[0-9]{8,}+|(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+)(?![A-Za-z0-9_@]|\.[0-9])"

#: Words that announce a secret or an account, and words that announce other numbers.
SECRET_WORDS = ("token", "key", "secret", "password", "passwd", "pwd", "auth", "bearer", "card", "account", "iban", "passport", "ssn", "pin", "license", "tax", "phone", "tel", "mobile")
PLAIN_WORDS = ("page", "isbn", "issn", "doi", "order", "version", "build", "item", "sku", "issue", "commit", "checksum", "md5", "sha1", "sha256", "year", "total", "population")
KINDS = ("email", "ip", "card", "phone")


class Classifier(NamedTuple):
    """Weights of the votes and a bias; a candidate is personal data if their sum is above 0."""

    weights: tuple[float, ...]
    bias: float


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    figure = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, figure(i)).otherwise(figure(i) * 2 - F.when(figure(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + doubled(i)) % 10 == 0


_CHECKS = {
    "email": (EMAIL, lambda text: F.contains(text, F.lit("@")), lambda v: F.lit(True)),
    "ip": (IP, lambda text: F.contains(text, F.lit(".")), lambda v: F.forall(F.split(v, r"\."), lambda p: p.cast("double") <= 255)),
    "card": (CARD, lambda text: F.lit(True), lambda v: F.when(F.length(_digits(v)) <= 19, luhn(_digits(v))).otherwise(False)),
    "phone": (PHONE, lambda text: F.contains(text, F.lit("+")), lambda v: F.length(_digits(v)).between(9, 15)),
}


def located(rows: DataFrame, name: str, pattern: str, guard: Column) -> DataFrame:
    """``rows`` with the array ``name`` of the matches of ``pattern`` in ``text``: ``start`` and ``end`` in code points,
    ``value``, and up to 30 characters ``before``. Only texts that fulfil ``guard`` are searched.

    The text between the matches gives their places.
    """
    none = F.array().cast("array<string>")
    rows = rows.withColumn("_found", F.when(guard, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
    rows = rows.withColumn("_gaps", F.when(F.size("_found") > 0, F.split("text", pattern, -1)).otherwise(none))
    both = F.zip_with("_gaps", "_found", lambda g, v: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(30)).alias("before"), v.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,before:string>>").alias("spans"))

    def add(state: Column, m: Column) -> Column:
        first = state["at"] + m["gap"]
        end = first + F.length(m["value"])
        span = F.struct(first.alias("start"), end.alias("end"), m["value"].alias("value"), m["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    matches = F.filter(both, lambda m: m["value"].isNotNull())
    return rows.withColumn(name, F.aggregate(matches, start, add, lambda s: s["spans"])).drop("_found", "_gaps")


def _votes(span: Column) -> list[Column]:
    """The labelers: 1 for personal data, -1 against, 0 for no opinion."""
    value, before = span["value"], F.lower(span["before"])
    number = value.rlike("^[0-9]+$")
    word = F.regexp_extract(before, r"([a-z0-9]+)[^a-z0-9]*$", 1)
    kinds = F.size(F.array_distinct(F.split(value, "")))
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return [
        vote(value.rlike("^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$") | number & F.length(value).between(13, 19), number & (F.length(value) < 10)),
        vote(word.isin(*SECRET_WORDS), word.isin(*PLAIN_WORDS)),
        vote(before.rlike("[=:]\\s*[\"']?$"), before.rlike("[a-z,.]\\s*$")),
        vote(kinds >= 10, kinds <= 4),
        vote(number & F.length(value).between(13, 19) & luhn(F.right(value, F.lit(19))), value.rlike("^(19|20)[0-9]{6}$")),
    ]


def estimate(patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """How likely each pattern of votes is personal data, by expectation-maximisation.

    ``patterns`` has each pattern with its number of candidates. Labelers are taken to err independently; the first
    guess is the majority of votes.
    """
    belief = [min(0.95, max(0.05, 0.5 + 0.25 * sum(votes))) for votes, _ in patterns]
    for _ in range(rounds):
        share = (sum(b * n for b, (_, n) in zip(belief, patterns, strict=True)) + 1) / (sum(n for _, n in patterns) + 2)
        odds = [math.log(share / (1 - share))] * len(patterns)
        for k in range(len(patterns[0][0]) if patterns else 0):
            for vote in (-1, 0, 1):
                cast = [(b * n, (1 - b) * n, p[k] == vote) for b, (p, n) in zip(belief, patterns, strict=True)]
                yes = (sum(a for a, _, v in cast if v) + 1) / (sum(a for a, _, _ in cast) + 3)
                no = (sum(a for _, a, v in cast if v) + 1) / (sum(a for _, a, _ in cast) + 3)
                odds = [o + math.log(yes / no) * v for o, (_, _, v) in zip(odds, cast, strict=True)]
        belief = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return belief


def train(patterns: Sequence[tuple[tuple[int, ...], int]], belief: Sequence[float], steps: int = 2000) -> Classifier:
    """A logistic classifier over votes, fitted to the estimated likelihoods."""
    size = len(patterns[0][0]) if patterns else 0
    weights, bias, total = [0.0] * size, 0.0, sum(n for _, n in patterns) or 1
    for _ in range(steps):
        slope = [0.0] * (size + 1)
        for (votes, n), b in zip(patterns, belief, strict=True):
            z = bias + sum(w * v for w, v in zip(weights, votes, strict=True))
            off = n / total * (1 / (1 + math.exp(-z)) - b)
            for k, v in enumerate((*votes, 1)):
                slope[k] += off * v
        weights = [w - 0.5 * (s + 1e-3 * w) for w, s in zip(weights, slope, strict=False)]
        bias -= 0.5 * slope[-1]
    return Classifier(tuple(weights), bias if patterns else -1.0)


def learn(docs: DataFrame) -> Classifier:
    """The classifier for candidates, from the labelers' votes over all of ``docs`` (``text``)."""
    rows = located(docs.select(F.coalesce("text", F.lit("")).alias("text")), "spans", CANDIDATE, F.lit(True))
    votes = rows.select(F.explode("spans").alias("s")).select(F.array(*_votes(F.col("s"))).alias("votes"))
    counted = votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = sorted((tuple(r["votes"]), r["n"]) for r in counted)
    return train(patterns, estimate(patterns))


def _passing(kind: str, check: Callable[[Column], Column]) -> Column:
    return F.filter(kind, lambda s: check(s["value"]))


def find_personal_data(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): the arrays ``email``, ``ip``, ``card``, ``phone`` and ``secret`` of
    spans with ``start``, ``end`` (code points, end exclusive), ``value`` and ``before``.

    ``secret`` holds what the classifier accepts and no pattern has found. A NULL text counts as empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, (pattern, guard, check) in _CHECKS.items():
        rows = located(rows, kind, pattern, guard(F.col("text")))
        rows = rows.withColumn(kind, _passing(kind, check))
    rows = located(rows, "secret", CANDIDATE, F.lit(True))
    score = lambda s: sum((F.lit(w) * v for w, v in zip(classifier.weights, _votes(s), strict=False)), F.lit(classifier.bias))
    known = F.concat(*KINDS)
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))
    return rows.withColumn("secret", F.filter("secret", lambda s: (score(s) > 0) & apart(s))).drop("text")


def _listed(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def listing(*kinds: str) -> Column:
    """``kind:start:end`` of all spans, by kind and then by start, joined by commas."""
    return F.concat_ws(",", *map(_listed, kinds))

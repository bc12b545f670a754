"""URL rules, indexed by their rarest literal token.

A rule is a regular expression over ``host`` + ``path`` with the literal tokens (runs of letters and
digits) that every match must contain whole. Counting over all URLs tells which of these tokens is the
rarest; the rule is filed under it. A URL's own tokens then fetch the few candidate rules, and only
those run their expressions. Judging needs no shuffle and no join: the index is one value that every
task holds, an array of slots in which a token is found by its hash. Longer lists of rules are applied to the distinct
URLs in blocks, one index after the other.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photoledger.operators.skew import attach_groups
from photoledger.session import work_root

MAX_RULES = 200_000  # rules of one index, which every task holds: about 200 bytes a rule


class Rule(NamedTuple):
    """``name`` is reported for matching URLs; of several matching rules the longest name wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def prefix_rule(verdict: str, rule: str) -> Rule:
    """``host/path``: fits that host and its subdomains where the path starts with ``/path``."""
    host, _, path = rule.partition("/")
    tokens = re.findall("[a-z0-9]+", host.lower()) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    if not tokens:
        raise ValueError(f"rule {rule!r} has no literal token")
    literal = re.sub(r"([^A-Za-z0-9/])", r"\\\1", f"{host.lower()}/{path}")
    return Rule(rule, verdict, rf"^(?:[^/]*\.)?{literal}", tuple(dict.fromkeys(tokens)))


def word_rule(verdict: str, *tokens: str) -> Rule:
    """Fits URLs that contain ``tokens`` side by side, such as ``cheap-pills``."""
    pattern = "(?i)(?<![a-z0-9])" + "[^a-z0-9/]".join(tokens) + "(?![a-z0-9])"
    return Rule("-".join(tokens), verdict, pattern, tokens)


#: Words in host or path that mark link farms, shops for pills and gambling pages.
SPAM_RULES = tuple(
    word_rule("block", *words)
    for words in (
        ("casino",), ("poker",), ("viagra",), ("porn",), ("xxx",), ("escort",), ("warez",), ("torrent",),
        ("cheap", "pills"), ("payday", "loan"), ("free", "money"), ("adult", "dating"), ("replica", "watches"),
    )
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """``pages`` (with ``url``) plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is NULL and ``verdict`` is ``otherwise`` where no rule fits, as for a NULL or empty URL. Repeated rows are judged
    alike.
    """
    if len(rules) > MAX_RULES:
        return _judge_in_blocks(pages, rules, otherwise)
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    pages = pages.select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    listed = spark.createDataFrame(
        [tuple(r) for r in dict.fromkeys(rules)], "name string, verdict string, pattern string, tokens array<string>"
    )
    wanted = listed.select(F.explode("tokens").alias("token")).distinct()
    seen = pages.select(F.explode(_tokens(address)).alias("token")).join(F.broadcast(wanted), "token")
    counts = seen.groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rated = listed.withColumn("token", F.explode("tokens")).join(counts, "token", "left")
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token"))
    filed = rated.groupBy("name", "verdict", "pattern").agg(rarest.alias("token"))
    slots = 2 * len(rules) + 1
    slot = lambda token: F.pmod(F.xxhash64(token), F.lit(slots)).cast("int")
    entries = filed.groupBy(slot(F.col("token")).alias("slot")).agg(
        F.collect_list(F.struct("token", "name", "verdict", "pattern")).alias("rules")
    )
    every = spark.range(slots).select(F.col("id").cast("int").alias("slot")).join(entries, "slot", "left")
    index = every.agg(F.array_sort(F.collect_list(F.struct("slot", "rules"))).alias("index")).scalar()
    candidates = F.flatten(
        F.transform(
            _tokens(address),
            lambda t: F.filter(
                F.coalesce(F.get("_index", slot(t))["rules"], F.array().cast("array<struct<token:string,name:string,verdict:string,pattern:string>>")),
                lambda r: (r["token"] == t) & F.regexp_like(address, r["pattern"]),
            ),
        )
    )
    longest = F.array_max(F.transform(candidates, lambda r: F.struct(F.length(r["name"]).alias("n"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    return pages.withColumn("_index", index).withColumn("_best", longest).select(
        *pages.columns, F.col("_best.name").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict")
    )


def _judge_in_blocks(pages: DataFrame, rules: Sequence[Rule], otherwise: str) -> DataFrame:
    """``judge_urls`` with an index for each ``MAX_RULES`` rules. Only URLs and their best rule so far are written between."""
    work_root(pages.sparkSession)
    urls = pages.groupBy("url").agg(F.count(F.lit(1)).alias("_rows"))
    urls = urls.withColumn("_found", F.lit(None).cast("struct<n:int,name:string,verdict:string>")).checkpoint()
    for start in range(0, len(rules), MAX_RULES):
        judged = judge_urls(urls, rules[start : start + MAX_RULES], otherwise)
        best = F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), F.col("rule").alias("name"), "verdict"))
        urls = judged.select("url", "_rows", F.greatest("_found", best).alias("_found")).checkpoint()
    host, path = host_and_path(F.col("url"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    numbered = pages.select(*kept, host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("_row"))
    found = attach_groups(numbered, urls, "url", "_rows", spread="_row")
    return found.select(*kept, "host", "path", F.col("_found.name").alias("rule"), F.coalesce("_found.verdict", F.lit(otherwise)).alias("verdict"))

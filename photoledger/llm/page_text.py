"""Main text of web pages by wrapper induction.

Pages of one host share a template. A block of text (a heading, a paragraph, a line of a ``div``) that stands at the same
place of the DOM tree on nearly all pages that have this place is the template's; all other blocks are slots. The template's
blocks, in page order, are the host's wrapper.

Each page's tree is aligned with its host's wrapper by simple tree matching, and the blocks matched are dropped, inside
article elements too. What is left of the page's article or main element is its text or, without such an element, what is
left of the page. Menus, headers, footers, sidebars, notices, adverts, forms and reader comments vary too; they are known by
their elements and by the names of containers, and never count as content.

The statistics are partial aggregates over small rows, so a host with a third of all pages is no burden. Pages meet
their wrapper by broadcast, or beyond a checked size by a join that deals out hot hosts.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoledger.llm.url_filter import host_and_path
from photoledger.operators.skew import attach_groups
from photoledger.session import work_root

BROADCAST_HOSTS = 20_000  # wrappers sent to every task: about 2 kB each
SAME = 0.9  # share of the pages with some place on which a template's text stands there
MIN_PAGES = 8  # a template shows only over this many pages

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|object|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
BREAK = "\x1f"  # between blocks; white space to ``str.split``
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an opening tag of the same kind closes, and what keeps it from doing so.
_CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_HOLDS = frozenset("article aside blockquote body div dl footer form header html main nav ol section table ul".split())
_ENDS_P = _HOLDS | frozenset("h1 h2 h3 h4 h5 h6 pre hr figure address fieldset p".split())

#: Elements that are never part of an article.
ASIDE_ELEMENTS = frozenset("head nav footer aside form button select input dialog menu".split())
#: Words in class, id or role that mark parts beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter "
    "subscribe signup menu nav navbar navigation breadcrumb breadcrumbs sidebar complementary widget related recommended share sharing social comment "
    "comments disqus replies respond masthead footer contentinfo login search pagination pager".split()
)
#: Words that may stand beside those in an id. Other ids, such as those made from a heading's text, say nothing.
PLACE_WORDS = frozenset("top bottom left right main inner outer site page area bar block box container content list section wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 pre".split())
_ARTICLE = frozenset("article main".split())


def _marks(tag: str, attributes: str) -> list[str]:
    """The words in an element's names that mark it as a part beside the article. Only containers can be such parts."""
    if not attributes or tag in _INLINE or tag in _HEADINGS:
        return []
    found: set[str] = set()
    for name, *values in _NAMES.findall(attributes):
        words = set(re.findall("[a-z]+", "".join(values).lower()))
        if name.lower() != "id" or words <= ASIDE_WORDS | PLACE_WORDS:
            found |= words & ASIDE_WORDS
    return sorted(found)


def segments(page: str) -> list[tuple[str, str]]:
    """``(label path, text)`` in page order. ``BREAK`` stands between blocks; inline elements add nothing."""
    out: list[tuple[str, str]] = []
    tags, paths, at = [""], [""], 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            out.append((paths[-1], html.unescape(page[at : token.start()])))
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in _INLINE:
            out.append((paths[-1], BREAK))
        if token[2]:
            if tag in tags:
                while tags.pop() != tag:
                    paths.pop()
                paths.pop()
            continue
        if tag in _VOID:
            continue
        closes = _CLOSES.get(tag, "").split() or (["p"] if tag in _ENDS_P else [])
        for i in range(len(tags) - 1, 0, -1):
            if tags[i] in closes:
                del tags[i:], paths[i:]
                break
            if tags[i] in _HOLDS:
                break
        tags.append(tag)
        paths.append(paths[-1] if tag in _INLINE else f"{paths[-1]}/{tag}" + "".join(f".{m}" for m in _marks(tag, token[4])))
    if at < len(page):
        out.append((paths[-1], html.unescape(page[at:])))
    return out


def blocks(page: str) -> list[tuple[str, str]]:
    """``(label path, text)`` of every block with text that is not in a part beside the article. White space is single spaces."""
    out, run, place = [], [], ""
    for path, text in [*segments(page), ("", BREAK)]:
        if text != BREAK:
            run.append(text)
            place = path
        elif run:
            if (whole := " ".join("".join(run).split())) and not beside(place):
                out.append((place, whole))
            run = []
    return out


@lru_cache(100_000)
def beside(path: str) -> bool:
    """Whether a node is in a part that is never article text."""
    inside = False
    for label in path.split("/")[1:]:
        tag, *marks = label.split(".")
        if tag in ASIDE_ELEMENTS or marks and tag not in ("html", "body", *_ARTICLE) or tag == "header" and not inside:
            return True
        inside = inside or tag in _ARTICLE
    return False


def _tree(paths: tuple[str, ...]) -> dict:
    tree: dict = {}
    for path in paths:
        node = tree
        for label in path.split("/")[1:]:
            node = node.setdefault(label, {})
    return tree


def match_trees(a: dict, b: dict, path: str = "") -> tuple[int, list[str]]:
    """Simple tree matching: the most nodes of two ordered trees that can be paired, parents with parents and in
    order, and the paths of those nodes."""
    rows, columns = list(a), list(b)
    best: list[list[tuple[int, list[str]]]] = [[(0, [])] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, x in enumerate(rows, 1):
        for j, y in enumerate(columns, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], key=lambda r: r[0])
            if x == y:
                size, inner = match_trees(a[x], b[y], f"{path}/{x}")
                if best[i - 1][j - 1][0] + size + 1 > best[i][j][0]:
                    before = best[i - 1][j - 1]
                    best[i][j] = (before[0] + size + 1, [*before[1], f"{path}/{x}", *inner])
    return best[-1][-1]


def _article(held: dict[str, int]) -> str:
    """The path of the article or main element with the most text, given the characters at each path; empty if there is none."""
    inside: dict[str, int] = {}
    for path, chars in held.items():
        while path:
            inside[path] = inside.get(path, 0) + chars
            path = path.rpartition("/")[0]
    named = [p for p in inside if p.rpartition("/")[2].split(".")[0] in _ARTICLE]
    return max(named, key=lambda p: (inside[p], -len(p)), default="")


def _leaf(path: str, text: str) -> str:
    """A block as a node of the tree: its text's hash below its label path."""
    return f"{path}/{hash_text(text)}"


@lru_cache(20_000)
def template_leaves(leaves: tuple[str, ...], wrapper: tuple[str, ...]) -> frozenset[str]:
    """Those ``leaves`` of a page that align with its host's wrapper."""
    return frozenset(match_trees(_tree(leaves), _tree(wrapper))[1])


def main_text(page: str | None, wrapper: tuple[str, ...] = ()) -> str:
    """The article of one page: blocks in page order, joined by single spaces. Empty if there is none.

    An article element most of whose text is the template's is kept whole: many pages of the host repeat this article.
    """
    found = blocks(page or "")
    held: dict[str, int] = {}
    for path, text in found:
        held[path] = held.get(path, 0) + len(text)
    article = _article(held)
    inside = [(path, text) for path, text in found if path == article or path.startswith(f"{article}/")]
    own = inside
    if wrapper:
        known, leaves = set(wrapper), [_leaf(*block) for block in inside]
        template = template_leaves(tuple(leaf for leaf in leaves if leaf in known), wrapper)
        own = [block for block, leaf in zip(inside, leaves, strict=True) if leaf not in template]
    if article and 2 * sum(len(text) for _, text in own) < sum(len(text) for _, text in inside):
        own = inside
    return " ".join(text for _, text in own)


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node = pa.struct([("path", pa.string()), ("place", pa.int32()), ("leaf", pa.string())])
    for batch in batches:
        rows = []
        for page in batch["html"]:
            found = blocks(page.as_py() or "")
            nodes = {path: {"path": path, "place": None, "leaf": None} for path, _ in found}
            nodes |= {leaf: {"path": path, "place": i, "leaf": leaf} for i, (path, text) in enumerate(found) for leaf in [_leaf(path, text)]}
            rows.append(list(nodes.values()))
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(rows, pa.list_(node))], names=["host", "nodes"])


def hash_text(text: str) -> int:
    """A 63-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()) >> 1


def wrappers(pages: DataFrame) -> DataFrame:
    """``(host, pages, leaves)``: the wrapper of every host in ``pages`` (``host``, ``html``) that has one, in page order.

    A host whose pages hold hardly anything else has none: its pages are copies of each other.
    """
    outlines = pages.select("host", "html").mapInArrow(_outline, "host string, nodes array<struct<path:string,place:int,leaf:string>>")
    nodes = outlines.select("host", F.explode("nodes").alias("n")).select("host", "n.*")
    counts = nodes.groupBy("host", "path", "leaf").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
    counts = counts.withColumn("at", F.concat_ws(" ", "host", "path")).checkpoint()
    places = counts.where("leaf is null").select("at", F.col("n").alias("seen"))
    usual = attach_groups(counts.where(F.col("leaf").isNotNull() & (F.col("n") >= MIN_PAGES)), places, "at", "seen", spread="leaf").where(F.col("n") >= SAME * F.col("seen"))
    found = usual.groupBy("host").agg(F.sum("n").alias("fixed"), F.array_sort(F.collect_list(F.struct("place", "leaf"))).alias("nodes"))
    blocks_of = counts.where("leaf is not null").groupBy("host").agg(F.sum("n").alias("all"))
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    found = found.join(blocks_of, "host").join(sizes, "host").where(F.col("all") - F.col("fixed") >= F.col("pages") / 2)
    return found.select("host", "pages", F.col("nodes.leaf").alias("leaves"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, wrapper, last = [], (), None
        for page, leaves in zip(batch["html"], batch["leaves"], strict=True):
            if leaves != last:
                last, wrapper = leaves, tuple(leaves.as_py() or ())
            texts.append(main_text(page.as_py(), wrapper))
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"]
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    NULL or empty pages, and pages without an article, have an empty text. Pages with a NULL or odd URL are treated as
    one host. Repeated rows each get their text. ``n_chars`` counts code points.
    """
    work_root(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    found = wrappers(pages).checkpoint()
    if found.count() <= BROADCAST_HOSTS:
        joined = pages.join(F.broadcast(found.drop("pages")), "host", "left")
    else:
        joined = attach_groups(pages, found, "host", "pages", spread="page_id")
    return joined.select("page_id", "url", "html", "leaves").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")

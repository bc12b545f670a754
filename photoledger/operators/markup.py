"""One pass over page HTML that extracts everything the ingest needs.

Spark's ``xpath`` functions need well-formed XML and throw on real pages, so pages are parsed
with Python's tolerant ``html.parser`` inside ``mapInArrow``: batches of ``(url, html)`` go to the
Python worker as Arrow and come back as one row of extracted fields per page. Only the page column
crosses into Python; everything after this pass is native Spark.

Per page the pass returns:

- ``links``: ``(href, text)`` of every ``<a>`` whose whole ``class`` attribute equals the listing's
  link class, in document order;
- ``has_title``/``title``: whether a ``<meta property="og:title">`` exists, and its ``content``;
- ``tags``: ``content`` of every ``<meta property="article:tag">`` (NULL when missing);
- ``published_raw``/``modified_raw``: text of the first ``<time>`` with the given ``itemprop``;
- ``has_body``/``images``: whether ``<div id="entrytext">`` exists, and the ``src`` of every
  ``<img>`` nested in the first one at any depth (an unclosed body runs to the end of the page).

Attribute values and text have entities decoded and are never trimmed.

Most pages are regular: every ``<`` begins a plain tag, a short comment or a script. There only the tags that
fields depend on are looked at, which gives what ``html.parser`` gives and takes a fraction of its time.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from photoledger.operators.batches import in_parts
from photoledger.session import ship_package


@dataclass(frozen=True)
class Selectors:
    """What to look for in the blog's pages. Defaults describe the blog's own markup."""

    link_class: str = "j-day-subject-link"
    body_id: str = "entrytext"
    title_property: str = "og:title"
    tag_property: str = "article:tag"
    published_itemprops: tuple[str, ...] = ("datePublished", "dateCreated")
    modified_itemprop: str = "dateModified"


PARSED_SCHEMA = (
    "url string, has_body boolean, has_title boolean, title string, "
    "published_raw string, modified_raw string, tags array<string>, "
    "links array<struct<href:string,text:string>>, images array<string>"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("has_body", pa.bool_()),
        ("has_title", pa.bool_()),
        ("title", pa.string()),
        ("published_raw", pa.string()),
        ("modified_raw", pa.string()),
        ("tags", pa.list_(pa.string())),
        ("links", pa.list_(pa.struct([("href", pa.string()), ("text", pa.string())]))),
        ("images", pa.list_(pa.string())),
    ]
)


def _attr(attrs: list[tuple[str, str | None]], name: str) -> tuple[bool, str | None]:
    """(present, value) of the first occurrence of attribute ``name``."""
    for key, value in attrs:
        if key == name:
            return True, ("" if value is None else value)
    return False, None


class _Capture:
    """Text content of one element: all text until its matching end tag."""

    __slots__ = ("tag", "depth", "parts", "sink")

    def __init__(self, tag: str, sink):
        self.tag, self.depth, self.parts, self.sink = tag, 1, [], sink


_TAG = re.compile(r"""<[a-z](?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""", re.IGNORECASE)
_REFERENCE = re.compile("&([a-z][a-z0-9]*+)(;?)(=?)", re.IGNORECASE)

# The parts of regular pages: attributes apart by white space, text elements without markup, comments without "--".
_ATTRIBUTE = r"""([a-z][\w:.-]*+)(?:=(?:"([^"<>]*+)"|'([^'<>]*+)'|([\w.%#:-]++)(?![^ \t\r\n\f>])))?"""
_ATTRIBUTES = rf"(?:[ \t\r\n\f]++{_ATTRIBUTE.replace('([', '(?:[')})*+[ \t\r\n\f]*+"
_CODE = r"((?:[^<]|<(?![/!?a-z]))*+)"
_SCRIPT = f"<(?:script{_ATTRIBUTES}>{_CODE}</script|style{_ATTRIBUTES}>{_CODE}</style)>"
_TITLE = f"<(?:title{_ATTRIBUTES}>[^<]*+</title|textarea{_ATTRIBUTES}>[^<]*+</textarea)>"
_TEXT_ELEMENTS = "script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext"
_REGULAR = re.compile(
    rf"(?:[^<]++|<(?!(?:{_TEXT_ELEMENTS})[^a-z0-9])[a-z][a-z0-9]*+{_ATTRIBUTES}/?>|</[a-z][a-z0-9]*+>"
    rf"|{_TITLE}|{_SCRIPT}|<!--[^<>-]++(?:-[^<>-]++)*+-->|<!doctype[^<>]*+>)*+",
    re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_OF = re.compile(_ATTRIBUTE, re.IGNORECASE | re.ASCII)
_FIELD_TAG = re.compile(r"<(/?)(a|meta|time|div|img)(?![a-z0-9])([^<>]*+)>", re.IGNORECASE | re.ASCII)
_PIECE = re.compile(f"([^<]++)|{_SCRIPT}|<[^<>]*+>", re.IGNORECASE | re.ASCII)


def _attribute_text(tag: re.Match) -> str:
    """A tag in which ``&`` is escaped where it is plain text: in an attribute, a name without ``;`` is a
    character reference only if neither a letter, a digit nor ``=`` follows it."""

    def kept(m: re.Match) -> str:
        refers = m[1] + m[2] in html5 and (m[2] or not m[3])
        return m[0] if refers else "&amp;" + m[0][1:]

    return _REFERENCE.sub(kept, tag[0])


class PageParser(HTMLParser):
    """Collects the fields of one page (see the module docstring)."""

    def __init__(self, sel: Selectors):
        super().__init__(convert_charrefs=True)
        self.sel = sel
        self.links: list[dict] = []
        self.has_title = False
        self.title: str | None = None
        self.tags: list[str | None] = []
        self.times: dict[str, str] = {}
        self.has_body = False
        self.body_depth = 0
        self.body_done = False
        self.images: list[str | None] = []
        self.captures: list[_Capture] = []

    def feed(self, data):
        """Read a whole page."""
        if _REGULAR.fullmatch(data):
            self._read_regular(data)
        else:
            super().feed(_TAG.sub(_attribute_text, data) if "&" in data else data)

    def _read_regular(self, data: str) -> None:
        at = 0
        for found in _FIELD_TAG.finditer(data):
            end, tag, attributes = found.groups()
            tag = tag.lower()
            if self.captures:
                self._read_text(data[at : found.start()])
                at = found.end()
            if end:
                self.handle_endtag(tag)
            elif tag == "div" and self.body_depth > 0:
                self.body_depth += 1
            elif tag != "img" or self.body_depth > 0:
                if "&" in attributes:
                    attributes = _TAG.sub(_attribute_text, found[0])[1 + len(tag) : -1]
                    attrs = [(name.lower(), unescape(a or b or c)) for name, a, b, c in _ATTRIBUTE_OF.findall(attributes)]
                elif tag == "a" and self.sel.link_class not in attributes:
                    attrs = []
                else:
                    attrs = [(name.lower(), a or b or c) for name, a, b, c in _ATTRIBUTE_OF.findall(attributes)]
                self.handle_starttag(tag, attrs)
                at = found.end()
        if self.captures:
            self._read_text(data[at:])

    def _read_text(self, data: str) -> None:
        for text, script, style in _PIECE.findall(data):
            self.handle_data(unescape(text) or script or style)

    def handle_starttag(self, tag, attrs):
        if tag == "a":  # links don't nest: a new one ends the one before
            self.handle_endtag("a")
        for cap in self.captures:
            if cap.tag == tag:
                cap.depth += 1
        sel = self.sel
        if tag == "a":
            present, cls = _attr(attrs, "class")
            if present and cls == sel.link_class:
                link = {"href": _attr(attrs, "href")[1], "text": None}
                self.links.append(link)
                self.captures.append(_Capture("a", lambda text, link=link: link.__setitem__("text", text)))
        elif tag == "meta":
            prop = _attr(attrs, "property")[1]
            if prop == sel.title_property:
                if not self.has_title:
                    self.title = _attr(attrs, "content")[1]
                self.has_title = True
            elif prop == sel.tag_property:
                self.tags.append(_attr(attrs, "content")[1])
        elif tag == "time":
            prop = _attr(attrs, "itemprop")[1]
            wanted = set(sel.published_itemprops) | {sel.modified_itemprop}
            if prop in wanted and prop not in self.times:
                self.times[prop] = ""
                self.captures.append(_Capture("time", lambda text, prop=prop: self.times.__setitem__(prop, text)))
        elif tag == "div":
            if self.body_depth > 0:
                self.body_depth += 1
            elif not self.body_done and _attr(attrs, "id")[1] == sel.body_id:
                self.has_body = True
                self.body_depth = 1
        elif tag == "img" and self.body_depth > 0:
            self.images.append(_attr(attrs, "src")[1])

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the self-closing slash: <div/> opens a div, <img/> is an img.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "div" and self.body_depth > 0:
            self.body_depth -= 1
            if self.body_depth == 0:
                self.body_done = True
        if not self.captures:
            return
        still = []
        for cap in self.captures:
            if cap.tag == tag:
                cap.depth -= 1
                if cap.depth == 0:
                    cap.sink("".join(cap.parts))
                    continue
            still.append(cap)
        self.captures = still

    def handle_data(self, data):
        for cap in self.captures:
            cap.parts.append(data)

    def finish(self) -> dict:
        self.close()
        for cap in self.captures:  # elements never closed run to the end of the page
            cap.sink("".join(cap.parts))
        self.captures = []
        published = None
        for prop in self.sel.published_itemprops:
            if prop in self.times:
                published = self.times[prop]
                break
        return {
            "has_body": self.has_body,
            "has_title": self.has_title,
            "title": self.title,
            "published_raw": published,
            "modified_raw": self.times.get(self.sel.modified_itemprop),
            "tags": self.tags,
            "links": self.links,
            "images": self.images,
        }


def parse_html(html: str | None, sel: Selectors = Selectors()) -> dict:
    """Fields of one page; a NULL page gives empty fields."""
    if html is None:
        return {"has_body": False, "has_title": False, "title": None, "published_raw": None,
                "modified_raw": None, "tags": [], "links": [], "images": []}
    parser = PageParser(sel)
    parser.feed(html)
    return parser.finish()


def _parse_batches(batches, sel: Selectors, keep: tuple[str, ...] = ()):
    for batch in in_parts(batches, "html"):
        urls = batch.column("url").to_pylist()
        pages = batch.column("html").to_pylist()
        rows = {name: [] for name in _ARROW_SCHEMA.names}
        for url, html in zip(urls, pages):
            fields = parse_html(html, sel)
            rows["url"].append(url)
            for key, value in fields.items():
                rows[key].append(value)
        arrays = [pa.array(rows[f.name], type=f.type) for f in _ARROW_SCHEMA]
        fields = list(_ARROW_SCHEMA)
        for name in keep:
            arrays.append(batch.column(name))
            fields.append(batch.schema.field(name))
        yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))


def parse_pages(pages: DataFrame, selectors: Selectors = Selectors(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Extract the fields of every ``(url, html)`` row (schema ``PARSED_SCHEMA``); columns named
    in ``keep`` are passed through unchanged after the extracted fields."""
    ship_package(pages.sparkSession)
    extra = "".join(f", {f.name} {f.dataType.simpleString()}" for f in pages.schema.fields if f.name in keep)
    return pages.select("url", "html", *keep).mapInArrow(
        functools.partial(_parse_batches, sel=selectors, keep=tuple(keep)), PARSED_SCHEMA + extra
    )

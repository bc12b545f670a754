"""Character references in attributes, links that are not closed, and short image headers."""

from __future__ import annotations

import struct
from html.parser import HTMLParser

import pytest

from photoledger.operators.markup import _TAG, PageParser, Selectors, _attribute_text, parse_html
from photoledger.operators.photos import probe


@pytest.mark.parametrize(
    ("written", "read"),
    [
        ("a.jpg?w=9&region=eu&param=1", "a.jpg?w=9&region=eu&param=1"),
        ("a.jpg?w=9&amp;h=1", "a.jpg?w=9&h=1"),
        ("a&copy=1&copy;&copy b&#38;&ampx", "a&copy=1©© b&&ampx"),
    ],
)
def test_references_in_attributes(written, read):
    page = f'<div id="entrytext"><img src="{written}"></div><a class="j-day-subject-link" href="{written}">&copy x</a>'
    fields = parse_html(page)
    assert fields["images"] == [read]
    assert fields["links"] == [{"href": read, "text": "© x"}]


def test_new_link_closes_an_open_one():
    link = '<a class="j-day-subject-link" href="{0}">{0}'
    fields = parse_html(link.format("One") + link.format("Two") + "</a>")
    assert [x["text"] for x in fields["links"]] == ["One", "Two"]


def test_lossless_webp_of_26_bytes():
    # a made-up file: only the header that states the size
    body = b"WEBPVP8L" + struct.pack("<I", 6) + b"\x2f" + struct.pack("<I", 4 | 2 << 14) + b"\x00"
    found = probe(b"RIFF" + struct.pack("<I", len(body)) + body)
    assert (found["readable"], found["width"], found["height"]) == (True, 5, 3)


REGULAR = (
    '<!DOCTYPE html><html><head><title>a &amp; b</title><meta property="og:title" content="T &amp; U"/>'
    "<meta property='article:tag' content=''><script>if (a < b && c) d</script><!-- a-b --></head><body>"
    '<a class=j-day-subject-link HREF="?a=1&copy=2">x &lt; <b>y</b><style>p>q &amp;</style></a>'
    '<time itemprop="dateCreated"><b>31 мая 2020</b>, 23:59</time>'
    '<div id="entrytext"><div><img src="1.jpg" src="2.jpg"></div><img src><img alt="n"></div><img src="late.jpg">'
    '<a class="j-day-subject-link">never closed &copy</body></html>'
)


def test_regular_pages_need_no_full_parse(monkeypatch):
    slow = PageParser(Selectors())
    HTMLParser.feed(slow, _TAG.sub(_attribute_text, REGULAR))
    expected = slow.finish()
    assert expected["images"] == ["1.jpg", "", None]
    assert [link["text"] for link in expected["links"]] == ["x < yp>q &amp;", "never closed ©"]

    def refuse(self, i):
        raise AssertionError("every tag was parsed")

    monkeypatch.setattr(HTMLParser, "parse_starttag", refuse)
    assert parse_html(REGULAR) == expected


@pytest.mark.parametrize("odd", ['<img alt="a>b" src="1.jpg">', "a < b <img src='1.jpg'>", "<!-- <p> --><img src=1.jpg>", '<p a="b"c><img src="1.jpg">'])
def test_other_pages_are_parsed_in_full(odd):
    assert parse_html(f'<div id="entrytext">{odd}')["images"] == ["1.jpg"]

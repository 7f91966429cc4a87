"""Page text, templates and derived archive records on small made-up pages."""

from __future__ import annotations

import json

from meterflow.llm.markup import read_page
from meterflow.llm.site_text import main_text
from meterflow.llm.warc import derived_records, digest, read_headers, write_record


def test_blocks_survive_faulty_markup():
    html = (
        "<title>A &amp; B</title><p>one<b>two</b> &lt;x&gt;<br>three<p>fo\n ur</i><script>var t='</p>';</script>"
        "<ul><li>a<li>b</ul><!-- no --> t&eacute;xt <a href='/x?a=1&amp;b=2'>link</a><div title='a>b'>in</div>end <p"
    )
    page = read_page(html)
    assert page.blocks == ["onetwo <x> three", "fo ur", "a", "b", "téxt link", "in", "end"]
    assert (page.title, page.links) == ("A & B", ["/x?a=1&b=2"])
    assert read_page("").blocks == [] and read_page("<").blocks == ["<"]


def test_stray_quotes_lose_no_text():
    for tag in ("<p title=it's>", '<p class="a"">', "<p 'x>", '<p a = "b>c" d=\'"\'>', "<p a=>"):
        assert read_page(f"<article>{tag}Hello</p><p>World</p></article>").blocks == ["Hello", "World"], tag
    assert read_page("<a href='/x' title=\"it's\">a</a><a href=/y'z>b</a>").links == ["/x", "/y'z"]


def page(article: str, extra: str = "") -> str:
    return f"<html><body><div><span>Welcome to us</span></div>{extra}{article}<footer>(c)</footer></body></html>"


def test_recurring_subtrees_go_and_quoted_paragraphs_stay(spark):
    rows = [(i, f"http://A.org/{i}?q", page(f"<div><p>Text {i}</p></div>", f"<nav>{i}</nav>"), "x") for i in range(6)]
    same = "<article><h1>T</h1><p>Quoted   &nbsp; by all</p><div>Share this</div><section id='comments'>me</section></article>"
    rows += [(10 + i, f"https://b.org#{i}", page(same + f"<p>{i}</p>"), "y") for i in range(6)]
    rows += [(20, "http://c.org", page("<p>Alone</p>"), None), (21, None, None, None), (22, "c.org", "", None)]
    pages = spark.createDataFrame(rows + rows[-3:], "page_id long, url string, html string, host string")
    got = main_text(pages).collect()
    assert len(got) == len(rows) + 3
    text = {r.page_id: r.text for r in got}
    assert [text[i] for i in range(6)] == [f"Text {i}" for i in range(6)]
    assert {text[10 + i] for i in range(6)} == {"T Quoted by all"}
    assert (text[20], text[21], text[22]) == ("Welcome to us Alone", "", "")
    assert main_text(pages.limit(0)).collect() == []


def test_repeated_pages_and_shared_paragraphs_keep_their_text(spark):
    again = [(i, "http://a.org/1", "<html><body><div><p>Crawled often</p></div></body></html>") for i in range(6)]
    quote = "<div><p>Five pages quote this</p></div>"
    rows = [(100 + i, f"http://b.org/{i}", page(f"<p>Text {i}</p>", quote if i < 5 else "")) for i in range(120)]
    got = main_text(spark.createDataFrame(again + rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert {text[i] for i in range(6)} == {"Crawled often"}
    assert [text[100 + i] for i in range(120)] == ["Five pages quote this " * (i < 5) + f"Text {i}" for i in range(120)]


def test_wrappers_named_like_furniture_keep_the_article(spark):
    article, side = "<article><p>Story</p></article>", "<div class='sidebar'><article>Teaser</article></div>"
    pages = [
        f"<html><body><div class='site has-sidebar'>{article}<div class='sidebar'>Links</div></div></body></html>",
        f"<html class='menu-closed'><body>{article}</body></html>",
        "<html class='menu-closed'><body><div>Story</div></body></html>",
        f"<div id='share-page'><main class='with-sidebar'><p>Story</p></main></div>{side}",
        f"<div>{article}</div>{side}",
    ]
    rows = [(i, f"http://{i}.org", html) for i, html in enumerate(pages)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(5), "Story")


def test_derived_records_refer_to_their_source(spark):
    body = "<title>T</title><p>Olá <a href='/a'>a</a></p><p>b</p>".encode("latin-1")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;\r\n charset=latin-1\r\nX-A: 1\r\n\r\n" + body
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:1>"), ("WARC-Target-URI", "http://a"), ("WARC-Payload-Digest", digest(body))]
    request = write_record([("WARC-Type", "request"), ("WARC-Record-ID", "<urn:2>")], b"GET /")
    rows = [(1, write_record(fields, http)), (2, request), (3, None), (4, b"junk")]
    got = derived_records(spark.createDataFrame(rows, "source int, record binary")).collect()
    assert [(r.source.source, r.warc_type, r.refers_to) for r in got] == [(1, "metadata", "<urn:1>"), (1, "conversion", "<urn:1>")]
    blocks = []
    for r in got:
        version, head, rest = read_headers(bytes(r.record))
        head = dict(head)
        block = rest[: int(head["Content-Length"])]
        assert version == "WARC/1.0" and rest[len(block) :] == b"\r\n\r\n"
        assert head["WARC-Refers-To"] == "<urn:1>" and head["WARC-Target-URI"] == "http://a"
        assert head["WARC-Block-Digest"] == digest(block) == r.block_digest and r.payload_digest == digest(body)
        blocks.append(block.decode())
    metadata = json.loads(blocks[0])
    assert metadata["http_headers"] == [["Content-Type", "text/html; charset=latin-1"], ["X-A", "1"]]
    assert [tuple(f) for f in metadata["warc_headers"][:4]] == fields and metadata["payload_digest_matches"]
    assert (metadata["title"], metadata["links"], blocks[1]) == ("T", ["/a"], "Olá a\nb")

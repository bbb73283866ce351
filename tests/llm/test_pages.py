"""Main text and archives of web pages."""

import hashlib
from html import unescape
import re
import time

from tagbrew.llm import html_text, jobs, warc
from tagbrew.llm.common import read

#: Made-up pages: (html, main text).
PAGES = [
    (None, ""), ("", ""), ("<p></p>", ""), ("just &lt;text&gt;", "just <text>"),
    ("<title>T</title><nav>Menu here</nav><article><h1>Head</h1><p>A <b>bo</b>ld&nbsp;word.<p>B</article><footer>F</footer>", "Head A bold word. B"),
    ("<body><div class='with-sidebar'><div class=sidebar>Links</div><div id=content><h1>Head</h1><p>Some longer text of the page."
     "<ul><li>one<li>two</ul><p>End.</div><div class=comments><p>I liked this page very much indeed.</div></div>",
     "Head Some longer text of the page. one two End."),
    ("<article><header><h1>Head</h1></header><p>Text<script>var a='</p>'</script><form>Name <input></form><aside>More</aside>"
     "<div class=ad>Buy</div> tail</article><article class=comment>Nice</article>", "Head Text tail"),
    ("<div role=navigation>a</div><div class='cookie-notice'>We use cookies</div><main><p>Only this.</main>", "Only this."),
    ("<article><p>unclosed <i>tags <table><tr><td>x<td>y", "unclosed tags x y"),
]
LONG = " ".join(["Many words of a long text."] * 20)
#: Made-up pages whose article is spread over several elements.
PAGES += [
    (f"<article><h1>Title</h1><div class=lead><p>Short lead</p></div><div class=body><p>{LONG}</div></article>", f"Title Short lead {LONG}"),
    (f"<main><section><p>{LONG}</section><section><p>{LONG[:80]}</section></main>", f"{LONG} {LONG[:80]}"),
    (f"<div><h1>Title</h1><div><p>Lead</p></div><div><div><p>{LONG}</div><div><p>{LONG[:80]}</div></div></div>", f"Title Lead {LONG} {LONG[:80]}"),
    (f"<div><h1>Title</h1><p>Lead</p><article><p>{LONG}</article></div>", f"Title Lead {LONG}"),
]
TEASER = "<article><h3>Teaser</h3></article>"
#: Made-up pages with article elements that are not the article, or stand in elements with misleading names.
PAGES += [
    (f"<div id=content><h1>Title</h1><p>{LONG}</div><section class=related>{TEASER}</section>", f"Title {LONG}"),
    (f"<div id=content><h1>Title</h1><p>{LONG}</div><section>{TEASER}</section>", f"Title {LONG}"),
    (f"<div id=content><h1>Title</h1><p>{LONG[:80]}</div><section class=related>{f'<article><p>{LONG[:70]}</article>' * 9}</section>", f"Title {LONG[:80]}"),
    (f"<div class=with-sidebar><article><h2>Title</h2><p>{LONG}</article></div><div class=comments><p>{LONG * 3}</div>", f"Title {LONG}"),
    (f"<div class=with-sidebar><main><p>{LONG}</main></div>", LONG),
    (f"<div><h1>Site</h1></div><div class=with-sidebar><article><p>{LONG}</article><article><p>{LONG}</article></div>", f"Site {LONG} {LONG}"),
]
#: Made-up pages whose article has parts with names that often mean something else, and an open comment.
PAGES += [
    (f"<article><div class='post-header'><h1>Title</h1></div><p>{LONG}</article>", f"Title {LONG}"),
    (f"<article><h1>Title</h1><h3 class='section-header'>Part</h3><p class='search'>{LONG}<p>End</article>", f"Title Part {LONG} End"),
    (f"<div id=content><div class='post-header'><h1>Title</h1></div><div><p>{LONG}</div></div>", f"Title {LONG}"),
    (f"<article><h1>T</h1><div class=header><h2>Part</h2></div><p>{LONG}<div class=notice>Closed today</div></article>", f"T Part {LONG}"),
    (f"<article><h1>T</h1><p>{LONG}</p><div class=comments><h3>Comments</h3><p>{LONG}</div></article>", f"T {LONG}"),
    (f"<article><h1>T</h1><p>{LONG}</article><!-- never closed <p>{LONG}", f"T {LONG}"),
]


def test_deeply_nested_pages_take_linear_time():
    for tag in ("div", "article", "div class=header"):
        html = f"<{tag}>" * 40_000 + "<h2>x</h2>y</div>" * 10 + f"<p>{LONG}"
        start = time.process_time()
        assert html_text.main_text(html).endswith(LONG) or "header" in tag
        assert time.process_time() - start < 10


def test_made_up_pages(spark):
    pages = spark.createDataFrame([(i, h, "clash") for i, (h, _) in enumerate(PAGES)], "page_id long, html string, text string")
    rows = html_text.extract(pages).orderBy("page_id").collect()
    assert [r.text for r in rows] == [t for _, t in PAGES]
    assert [r.n_chars for r in rows] == [len(t) for _, t in PAGES]
    assert html_text.extract(pages.limit(0)).count() == 0


def test_articles(spark, small):
    pages = {r.page_id: r.html for r in read(spark, small, "pages", "page_id", "html").collect()}
    for row in jobs.extract_pages(spark, small).collect():
        article = re.search("<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        plain = unescape(re.sub("<[^>]+>", "", re.sub("<br>|</?(?:p|h1)>", " ", article)))
        assert row.text == " ".join(plain.split())


def test_archives_give_back_every_page(spark, small, tmp_path):
    long = "<p>" + "same page " * 30
    made_up = [(1, None, None), (2, "u 1", long), (3, "u2", long), (9, "u3", long), (4, "u", "short"), (5, "u", "short"), (6, "ü", "é" * 99)]
    real = [tuple(r) for r in read(spark, small, "pages", "page_id", "url", "html").collect()]
    for k, rows in enumerate((made_up, real)):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
        found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, f"{tmp_path}/{k}")).collect()}
        first = {}
        for page_id, _, html in sorted(rows, key=lambda r: r[0]):
            data, row = (html or "").encode(), found.pop(page_id)
            source = first.setdefault(data, page_id) if len(data) >= 100 else page_id
            assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert (row.record_type, row.refers_to) == (("response", None) if source == page_id else ("revisit", source))
            assert row.payload == (data if source == page_id else None)
        assert not found
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(empty, f"{tmp_path}/empty")).count() == 0

"""Operators on web pages; all pages and addresses are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import time

import pytest

from vitalclean.llm import main_text, url_filter, warc

PAGE = """<html><head><title>t</title><script>var a="</p><p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="post post-12"><h1>A &amp; B</h1><p>First <b>par</b>t,
 two lines.<p>Second &lt;one&gt;.<form><input name=q></form><div class="comments"><p>Nice</p></div></div>
<aside>More</aside><footer>&copy;</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", PAGE.replace("First", "Other")), (3, None, None), (4, "x", "plain")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == "A & B\nFirst part, two lines.\nSecond <one>."
    assert (texts[3], texts[4]) == ("", "plain")


def test_sections_keep_the_rest_of_their_article():
    parts = f"<h1>Title</h1><p>Intro.</p><section class='w-1/2'><p>{'Long text. ' * 30}</p></section><p>End.</p>"
    want = ["Title", "Intro.", ("Long text. " * 30).strip(), "End."]
    for around in ("<article>{}</article>", "<main><div>{}</div></main>", "<div class='post'>{}</div>"):
        page = f"<body><p>Site</p><div>{around.format(parts)}</div></body>"
        parsed = main_text.Page(page)
        assert main_text.main_text(page, parsed.path(main_text.best_container(parsed))).split("\n") == want


def test_names_that_only_mention_an_aside_keep_the_article():
    text = "<p>" + "Some words. " * 20 + "</p>"
    for start, end in (
        ("<html class='cookie-consent'><body>", "</body></html>"), ("<main class='has-sidebar'>", "</main>"),
        ("<div class='content no-sidebar'>", "</div>"), ("<article id='how-to-share-files'>", "</article>"),
    ):
        page = f"{start}{text}<div class='share-box'>Send this</div><div class='sidebar'>{text}</div>{end}"
        assert main_text.main_text(page, None) == ("Some words. " * 20).strip()


@pytest.mark.parametrize(
    "comments",
    [
        "<div class='comment-list'>{}</div>", "<section id='comments-section'>{}</section>", "<div class='comment-thread'>{}</div>",
        "<ol class='post-comments'><li>{}</ol>", "<div id='disqus_thread'>{}</div>", "<div><article class='comment-body'>{}</article></div>",
    ],
)
@pytest.mark.parametrize("around", ["<article>{}</article>{}", "<main><div class='has-comments'>{}</div>{}</main>", "<div class='post'>{}</div>{}"])
def test_reader_comments_longer_than_the_article_are_left_out(comments, around):
    page = around.format("<h1>Title</h1><p>The article.</p>", comments.format("<p>I disagree with this.</p>" * 50))
    assert main_text.main_text(page, None) == "Title\nThe article."


def test_unclosed_cells_and_deep_nesting_take_little_time_and_keep_all():
    n = 100_000
    began = time.process_time()
    table = "<article><p>Before.</p><table>" + "".join(f"<tr><td>{i}<td>b" for i in range(n // 2)) + "</table><p>After.</p></article>"
    assert main_text.main_text(table, None).split("\n") == ["Before.", *(x for i in range(n // 2) for x in (str(i), "b")), "After."]
    items = "<article><ul>" + "<li>one<ul><li>two</ul>" * 1000 + "</ul></article>"
    assert main_text.main_text(items, None) == "\n".join(["one", "two"] * 1000)
    assert main_text.main_text("<div>" * n + "<p>Deep." + "</div>" * n, None) == "Deep."
    assert time.process_time() - began < 20


def test_odd_pages(spark):
    schema = "page_id long, url string, html string, text int"
    rows = [(1, None, "<p>x</p>", 1), (1, None, "<p>x</p>", 1), (None, "http://h/", "word " * 200_000, 2), (2, "http://h/", " ", 3), (3, "http://h/", "<", 3)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.page_id), r.n_chars) for r in found) == [("1", 1), ("1", 1), ("2", 0), ("3", 1), ("None", 999_999)]
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0


def test_url_verdicts(spark):
    urls = [
        "http://Sub.Example.com/en/1?q#x", "https://www.example.com/en/", "http://b.net/es/x", "http://b.net",
        "http://free-bets.example.org/", "http://freebets.example.org/", "http://x.org/casino", "http://casinos.org/", None, "a/b",
    ]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge_urls(pages, url_filter.SITE_RULES).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "block", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert (found[0].host, found[0].path, found[0].rule) == ("sub.example.com", "/en/1", "example.com/en/")
    assert (found[3].path, found[8].host, found[9].host) == ("", "", "")


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://a/ b", "é\r\n\r\nWARC/1.1\r\n"), (2, None, "é\r\n\r\nWARC/1.1\r\n"), (3, "u", None), (None, "v", ""), (5, "w", "z"), (5, "w", "z")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row long, page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "out"))
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out"), with_payload=True)).collect()
    key = lambda x: str(x)
    assert sorted(((r.page_id, bytes(r.payload).decode()) for r in records), key=key) == sorted(((i, h or "") for i, _, h in rows), key=key)
    assert sorted((str(r.page_id), r.refers_to_page) for r in records if r.record_type == "revisit") == [("5", 2), ("5", 5), ("None", 3)]
    digests = {r.page_id: r.payload_digest for r in records}
    assert digests[3] == base64.b32encode(hashlib.sha1(b"").digest()).decode()

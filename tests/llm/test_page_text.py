"""Main text of pages that the test writes around known paragraphs."""

import html
import re

import time

import pytest

from sheetfold.llm.page_text import extract_texts, main_text, page_texts

AROUND = """<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><a href="/">Home of news</a></header>
<nav><ul><li><a>One</a></li></ul></nav><div id="cookie-notice">We use cookies on this site, do you agree?</div><div class="wrap">
<div class="post-{n} body">{body}</div><div class="sidebar">Popular: {side}</div><section class="comments"><p>{comment}</p></section></div>
<form>Search <input></form><script>var a = "</p><p>no</p>";</script><footer>&copy; us</footer></body></html>"""


def test_template_pages(spark):
    """Pages are made up for the test; on one of them the comments outweigh the article."""
    texts, rows = {}, []
    for i in range(12):
        parts = [f"Title {i} &", f"First  <b>{i}</b> of\n many words.", "a < b"] if i else ["Short."]
        body = "".join(f"<p>{html.escape(p).replace('&lt;b&gt;', '<b>').replace('&lt;/b&gt;', '</b>')}" for p in parts)
        texts[i] = "\n\n".join(" ".join(re.sub(r"</?b>", "", p).split()) for p in parts)
        rows.append((i, f"https://a.example/{i}", AROUND.format(n=i, body=body, side="x " * 9, comment="talk " * 200), "h"))
    rows += [(50, None, None, "h"), (51, "x", "", "h"), (52, "//b.example", "just words &amp; more", "h"), (None, None, "<p>a<p>b", "h"), (53, None, "<div><p>open", "h")]
    texts |= {50: "", 51: "", 52: "just words & more", None: "a\n\nb", 53: "open"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    assert {r.page_id: r.text for r in extract_texts(pages).collect()} == texts
    assert extract_texts(pages.limit(0)).count() == 0


ARTICLE = "<h1>Title</h1><p>First part of the story.</p><p>Second part.</p>"


@pytest.mark.parametrize("page", [
    f'<div class="layout with-sidebar"><article>{ARTICLE}</article></div>', f'<div class="page no-search">{ARTICLE}</div>',
    f'<main><div class="post-content share-enabled">{ARTICLE}</div></main>', f'<body><form action="/all"><nav>Menu</nav><div>{ARTICLE}</div></form></body>',
    f'<div class="widget"><main>{ARTICLE}</main></div>',
    ARTICLE.replace("<p>Second", '<p class="ad">Buy now!</p><ul class="related"><li>Other<li>More</ul><p class="newsletter-signup">Sign up<p hidden>Secret<p>Second'),
    f'<div class="header"><h1>Name of the site</h1></div><article>{ARTICLE}</article><form>Search here</form><div class="comments"><h1>Say</h1>{"talk " * 99}</div>'])
def test_shapes_of_pages(page):
    """Made-up pages whose article lies in, or around, elements with doubtful names."""
    assert main_text(page, None) == "Title\n\nFirst part of the story.\n\nSecond part."


@pytest.mark.parametrize("piece", ["<div>", "<div class='ad'>", "<a ", '<a "', "<p class=x>", "<!--", "<script>", "</div>", "<form><h1>"])
def test_a_megabyte_of_open_tags_takes_seconds(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)) + "end", None)
    assert time.process_time() - start < 20


def test_articles_of_the_corpus(spark, small_dir):
    """There the article is one element of headings and paragraphs."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    for r in page_texts(spark, small_dir).collect():
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)

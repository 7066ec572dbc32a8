"""Page text, web archives and vector search.  All pages and vectors are made up for the tests."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import nearest_vectors, page_text, web_archive

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad top">Buy now, this offer ends today and never comes back</div>
<article><h1>The   title &amp; more</h1><p><b>First paragraph with enough words to count<br>as text.<p>Second &eacute;t&eacute;\n one.</p><p>No.</p>
<form><label>Mail</label><input name=x></form><div id="comments"><p>A reader comment that is quite long, longer than some paragraphs</p></div></article>
<aside>Related things</aside><footer>&copy; site</footer></body></html>"""


def test_main_text_of_a_page():
    assert page_text.main_text(PAGE) == "The title & more\n\nFirst paragraph with enough words to count as text.\n\nSecond été one.\n\nNo."
    assert [page_text.main_text(x) for x in (None, "", "<p>", "<!-- <p>x</p>", "<nav>menu</nav>")] == [""] * 5
    assert page_text.main_text("plain & text < here") == "plain & text < here"


def test_pages_without_an_article_element_keep_titles_and_short_paragraphs():
    long, short, last = "long text " * 89 + "ends here.", "A short paragraph. " * 4, "The last one."
    expected = "\n\n".join(("Title", long, short.strip(), last))
    text = f"<p>{long}</p><p>{short}</p><p>{last}</p>"
    for page in (f"<div><h1>Title</h1>{text}</div>", f"<div><h1>Title</h1><div>{text}</div></div>", f"<h1>Title</h1><section><div>{text}</div></section>"):
        assert page_text.main_text(f"<body><nav>Home</nav>{page}<footer>End</footer></body>") == expected
    details = "<div>By</div><div>Jo</div><div>May</div><div>News</div><div>Town</div>"
    assert page_text.main_text(f"<div><h1>Title</h1>{details}<div>{text}</div></div>").startswith("Title\n\nBy\n\nJo")


def test_all_articles_of_a_page_are_kept():
    long, short = "long text " * 60 + "ends.", "short text " * 30 + "ends."
    assert page_text.main_text(f"<main><h1>Title</h1><article><p>{long}</article></main>") == f"Title\n\n{long}"
    assert page_text.main_text(f"<div>Beside</div><article><p>{long}</article><article><p>{short}</article>") == f"{long}\n\n{short}"


def test_names_of_furniture_do_not_hide_the_article():
    text = "long text " * 60 + "ends."
    article = f"<article><header class='entry-header'><h1>Title</h1></header><p>{text}</p></article>"
    beside = f"<div class='sidebar'>{text * 2}</div><div class='related'><article>Another</article></div>"
    for name in ("content has-sidebar", "no-sidebar", "layout--with-sidebar", "sidebar-layout", "page comments"):
        assert page_text.main_text(f"<div class='{name}'>{article}</div>") == f"Title\n\n{text}"
        assert page_text.main_text(f"<div class='{name}'><div class='post-header'><h1>Title</h1></div><p>{text}</p></div>") == f"Title\n\n{text}"
    assert page_text.main_text(f"<div class='banner-page'>{article}{beside}</div>{beside}") == f"Title\n\n{text}"
    assert page_text.main_text(f"<article><header class='page-header'><h1>Title</h1></header><p>{text}</article>") == f"Title\n\n{text}"
    assert page_text.main_text(f"<form id='page'>{article}</form>") == f"Title\n\n{text}"
    assert page_text.main_text(f"<article><h1>Title</h1><p>{text}</p><div id='comments'>{text * 3}</div></article>") == f"Title\n\n{text}"


def ambiguous_page(article):
    """Made-up page whose sections have names of furniture; only the ratio tells which of them are."""
    text = "long text " * 40 + "ends."
    links = "".join(f"<li><a href='/{i}'><span>Link {i}</span></a></li>" for i in range(12))
    page = (f"<h1>Title</h1><p>{text}</p><h2 id='login'>Login</h2><p>{text}</p><section id='discussion'><h2>Discussion</h2><p>{text}</p></section>"
            f"<section id='cookies'><h3 id='ads' class='menu'>Cookies</h3><p>{text}</p></section><div class='related'><ul>{links}</ul></div><div id='comments'><p>{text}</p></div>")
    expected = "\n\n".join(["Title", text, "Login", text, "Discussion", text, "Cookies", text])
    return f"<body><nav>Home</nav><{article}>{page}</{article}><footer>End</footer></body>", expected


def test_names_count_only_where_the_ratio_is_that_of_furniture(monkeypatch):
    for article in ("article", "div"):
        page, expected = ambiguous_page(article)
        assert page_text.main_text(page) == expected
    monkeypatch.setattr(page_text, "_smooth", lambda ratios: ratios * 0 + 1)
    assert page_text.main_text(page) != expected


def test_extraction_keeps_rows(spark):
    pages = spark.createDataFrame([(1, PAGE), (1, PAGE), (None, None), (2, "<p>" + "long text " * 100_000)], "page_id long, html string")
    found = pages.select(F.length(page_text.extract_text(F.col("html"))).alias("n")).collect()
    assert sorted(r.n for r in found)[::3] == [0, 999_999]


def pages(spark):
    rows = [(1, "http://a.example.com/x?q=1", "<p>one"), (2, "http://a.example.com/x?q=1", "<p>one"), (3, None, None), (4, "", ""), (5, "http://[bad", "é\r\n\r\nWARC/1.1\r\n\r\n"),
            (None, "https://b.example.org:81/", "<p>one"), (7, "line\nfeed", "x" * 300_000)]
    return rows, spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")


def test_archived_pages_read_back(spark, scratch_dir):
    rows, table = pages(spark)
    archive = web_archive.write_archive(table, f"{scratch_dir}/archive")
    found = {r.page_id: r for r in archive.read(archive.lookup(table)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload is None or bytes(r.payload) == payload
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {2: 1, 4: 3}


def test_lookup_reads_only_the_url_asked_for(spark, scratch_dir, monkeypatch):
    rows = [(i, f"http://h{i % 50}.example.com/{i // 100}", str(i)) for i in range(5000)]
    archive = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archive", least_revisit_bytes=10)
    asked = spark.createDataFrame([("http://h7.example.com/3",), ("http://nowhere.example.com/",)], "url string")
    assert sorted(r.page_id for r in archive.lookup(asked).collect()) == [307, 357]
    assert archive.lookup(asked.where("false")).count() == 0


@pytest.mark.parametrize("blocks", [{}, {"BLOCK_VECTORS": 150, "BLOCK_QUERIES": 3}, {"BLOCK_COMPONENTS": 1000}])
def test_best_products_match_brute_force(spark, monkeypatch, blocks):
    for name, size in blocks.items():
        monkeypatch.setattr(nearest_vectors, name, size)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.3, 1.0]) for _ in range(6)]) for i in range(700)]
    odd = [(None, [1.0] * 6), (1000, None), (1100, [None] * 6), (1200, [float("nan")] * 6), (1300, [float("inf")] * 6), (1400, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, score int")
    vectors = nearest_vectors.whole_numbers(table, "vec_id", "embedding")
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_vectors.top_products(vectors.where("vec_id % 100 = 0"), vectors, 10).collect()}
    exact = {r.vec_id: r.v for r in vectors.collect()}
    expected = set()
    for q in range(0, 700, 100):
        best = sorted((-sum(a * b for a, b in zip(exact[q], v, strict=True)), i) for i, v in exact.items() if i != q)[:10]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert found == expected and len(exact) == 700
    assert nearest_vectors.top_products(vectors.where("false"), vectors, 10).count() == 0

import pytest

from tablelearn.llm.main_text import extract, main_text

LONG = "Here stands a rather long sentence of the article, as long as such sentences are in running text, and some more."


def test_an_article_is_cut_from_its_page():
    html = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="cookie-notice">We use cookies. {LONG}</div><div class="ad">Buy this.</div>
    <article class="post"><header><h1>Big &amp; small</h1><p>by A. Writer</header><p><b>{LONG}<br>{LONG}<p>Short.</p>
    <aside>{LONG}</aside><form>Mail: <input name=m></form><ul><li>one&nbsp;
    two<li>&lt;three&gt;</ul><footer>Share this</footer></article>
    <section id="comments"><article class="comment"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></article></section>
    <footer>&copy; 2026</footer></body></html>"""
    assert main_text(html) == "\n\n".join(["Big & small", f"{LONG} {LONG}", "Short.", "one two", "<three>"])


def test_dense_lines_show_where_an_unmarked_article_stands():
    links = "".join(f'<div><a href="/{i}">go</a> <a href="/x{i}">on</a></div>' for i in range(12))
    body = "".join(f"<p>{LONG} {i}</p>" for i in range(6)) + "<p>A short one.</p>" + f"<p>{LONG}</p>"
    html = f"<body><div>{links}</div><div><h2>Title</h2>{body}</div><div>{links}</div></body>"
    lines = main_text(html).split("\n\n")
    assert lines == ["Title", *[f"{LONG} {i}" for i in range(6)], "A short one.", LONG]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        (" \n ", ""),
        ("no tags at all", "no tags at all"),
        ("<article></article>", ""),
        ("<p>a</span></div>b<p>c", "a\n\nb\n\nc"),
        ("<p>cut off <b", "cut off"),
        ("<script>never closed <p>x</p>", ""),
        ("<p>x<![odd thing]>y<![CDATA[z]]>w</p>", "xyw"),
        ("<p>1 < 2 &amp; 3 &gt; 2 &#233; &bogus;</p>", "1 < 2 & 3 > 2 é &bogus;"),
        ("<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "</article>", "deep"),
        ("<article><p>" + "word " * 200_000 + "</p></article>", "word " * 199_999 + "word"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_every_page_has_a_row(spark):
    rows = [(1, f"<article><p>{LONG}</article>", "x"), (1, f"<article><p>{LONG}</article>", "x"), (None, None, None), (2, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = extract(pages, slice_bytes=50)
    assert found.columns == ["page_id", "main_text"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, LONG), (1, LONG), (2, ""), (None, "")]
    assert extract(pages.where("false")).count() == 0
    assert extract(pages.select("html")).count() == 4

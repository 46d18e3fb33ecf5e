"""Main texts of made-up pages: what is named aside goes, and so does what a site repeats."""

from __future__ import annotations

from deedstream.llm.main_text import extract_main_text, node_importance, read_page, read_pages

SCHEMA = "page_id long, url string, html string, text string"
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="topAd">Buy!</div>
<div id="content"><h1>Story&nbsp;{0} &amp; more</h1><p><b>First
  line {0}<br>goes on<p>Second <i>li</i>ne {0}</p><ul><li>One {0}<li>Two {0}</ul>
<div class="xk">Read our other stories every day.</div></div>
<form>Name <input></form><section id="comments"><p>Reader {0}</p></section><footer>&copy; {0}</footer></body></html>"""


def texts(html):
    return [b["text"] for b in read_page(html)[0]]


def test_blocks_of_a_page_with_unclosed_tags():
    assert texts(PAGE.format(7)) == [
        "Story 7 & more", "First line 7 goes on", "Second line 7", "One 7", "Two 7", "Read our other stories every day.",
    ]


def test_a_marked_article_is_the_main_text():
    assert texts("<p>Before<article><header><h1>T</h1></header>a &lt;b&gt; &#233;<p>b</article><p>After") == ["T", "a <b> é", "b"]
    assert texts("<article>cut &am") == ["cut &am"]
    assert texts(None) == texts("") == texts("<nav>x</nav><!-- y -->") == []


def test_repeated_branches_go_and_copies_of_an_article_stay(spark):
    rows = [(i, "http://user@Site.example:80/a", PAGE.format(i), "x") for i in range(12)]
    rows += [(100 + i, "http://copies.example", f"<p>{'The same article everywhere. ' * 9}</p><p id=n{i}>", None) for i in range(20)]
    rows += [(200, None, None, None), (201, "no address", "", None), (None, "http://[bad", "<p>alone", None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    importance = {r.node: r.importance for r in node_importance(read_pages(pages)).where("host = 'site.example'").collect()}
    assert min(importance, key=importance.get).endswith("div.xk")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert len(got) == len(rows)
    for i in range(12):
        assert got[i].text == f"Story {i} & more\nFirst line {i} goes on\nSecond line {i}\nOne {i}\nTwo {i}"
        assert got[i].n_chars == len(got[i].text)
    assert all(got[100 + i].text.startswith("The same") for i in range(20))
    assert (got[200].text, got[201].text, got[None].text) == ("", "", "alone")


def test_no_pages_give_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()

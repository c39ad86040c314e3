"""Main text of small invented pages, with markup that names its parts and with markup that doesn't."""

import time

from profitloom.llm.main_text import blocks, extract_main_text


def own(page):
    found = blocks(page)
    return [t for _, main, other, t in found if main and not other]


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>note</p> -->
      <div class="ad">Buy</div><article><header><h1>Fish &amp; chips</h1></header><p><b>One  <i>two</i>
      three.<br><p>Four&nbsp;&lt;five&gt; &#8364;6<aside>Aside</aside><form><p>Mail</p></form>
      <div class="entry-comments"><p>First!</p></div><ul><li>a<li>b</ul><table><tr><td>x<td>y</table></article>
      <p>Loose</p><footer>&copy; me</footer></body></html>"""
    assert own(page) == ["Fish & chips", "One two three.", "Four <five> €6", "a", "b", "x y"]


def test_template_of_a_host(spark):
    page = "<div><div><div>Home</div><div>News</div></div><div><span>{}</span><div>{}</div></div><div>Imprint</div></div>"
    rows = [(i, f"http://a.example/{i}", page.format(f"Title {i}", f"Text {i % 4} of {i}"), 1) for i in range(6)]
    rows += [(10, "http://b.example/", page.format("Only", "page"), 1), (11, None, None, 1), (None, "http://a.example/x", "", 1), (12, "no url", "<article>A<b>b</b></article>", 1), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {(r.page_id, r.url): r for r in extract_main_text(pages).collect()}
    assert extract_main_text(pages).count() == len(rows)
    assert got[10, "http://b.example/"].text == "Home\n\nNews\n\nOnly\n\npage\n\nImprint"
    assert got[11, None].text == "" and got[None, "http://a.example/x"].n_chars == 0 and got[12, "no url"].text == "Ab"
    assert got[3, "http://a.example/3"].text == "Title 3\n\nText 3 of 3"
    assert extract_main_text(pages.limit(0)).count() == 0


def test_template_also_decides_where_markup_names_parts(spark):
    menu = '<nav class="main-menu"><p>Menu</p></nav>'
    body = menu + '<div class="content"><p>Body {0}</p></div><article class="comment"><p>Comment {0}</p></article>'
    notice = menu + "<article><div><p>All rights</p><p>are ours</p></div><p>Story {0}</p></article>"
    rows = [(i, f"http://a.example/{i}", body.format(i)) for i in range(4)] + [(10 + i, f"http://b.example/{i}", notice.format(i)) for i in range(4)]
    rows += [(20 + i, f"http://c.example/{i}", "<article><h1>Same</h1><p>story</p></article>") for i in range(4)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Body {i}" for i in range(4)} | {10 + i: f"Story {i}" for i in range(4)} | {20 + i: "Same\n\nstory" for i in range(4)}


def test_names_that_tell_a_state_hide_nothing():
    for name in ("post no-sidebar", "comments-open", "has-banner", "single-ad-page navbar"):
        assert own(f'<body class="{name}"><article><p>Text</p></article></body>') == ["Text"]
    assert own('<div class="layout no-sidebar comments-open"><article><p>Text</p></article></div>') == ["Text"]
    assert own('<article>A cup of <a title="the hidden cost of tea">tea</a> <b title="display: none">now</b></article>') == ["A cup of tea now"]
    assert own('<article>A<p hidden>B</p><p style="color:red; display:none">C</p><p aria-hidden="true">D</p></article>') == ["A"]


def test_broken_pages_take_no_longer():
    begin = time.process_time()
    assert own("<article>Text 1 < 2" + "<a " * 300_000) == ["Text 1 < 2"]
    assert own("<article>Text</article>" + '<a "' * 200_001) == ["Text"]
    assert own("<article>" + "<div>" * 3_000 + "word " * 200_000) == [("word " * 200_000).strip()]
    assert time.process_time() - begin < 20


def test_copies_of_an_article_take_nothing_from_others(spark):
    """Four near copies of a long invented article and one other article on the same host."""
    page = '<nav><p>Menu</p><p>Home</p></nav><article><h1>{0}</h1><p>{1}</p><ul><li>{2}</li></ul></article>'
    rows = [(i, f"http://a.example/{i}", page.format("Title", "copied words " * 40, f"item {i}")) for i in range(4)]
    rows.append((9, "http://a.example/9", page.format("Other title", "other words", "item")))
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    copied = ("copied words " * 40).strip()
    assert got == {i: f"Title\n\n{copied}\n\nitem {i}" for i in range(4)} | {9: "Other title\n\nother words\n\nitem"}

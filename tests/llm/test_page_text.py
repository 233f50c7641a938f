"""All pages here are made up for the tests."""

from rosterlens.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>x";</script></head><body>
<div class="cookie-notice">We use cookies</div><header>Site</header><ul class="menu"><li><a>Home</a></ul>
<div id=wrap><div class="text"><h1>Head {i} &amp; more</h1><p>First  part,
<b>bold</b><i>ly</i> {i}.<p>Same words on every page.<ul><li>one {i}<li>two</ul><!-- <p>hidden</p> -->
<div class="ad">Buy!</div><table><tr><td>cell {i}<td>next</table></div>
<div class="comments"><p>Nice {i}</p></div><form><p>Subscribe</p></form></div><footer>&copy; {i}</footer></body></html>"""


def test_main_text_of_a_host(spark):
    rows = [(i, "https://a.example/x", PAGE.replace("{i}", str(i)), 0) for i in range(120)]
    odd = [(200, None, None, 0), (201, "", "", 0), (202, "http://b.example", "just text", 0), (203, "http://c.example", "<p>a<p>b <x <<", 0)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows + odd, "page_id long, url string, html string, text int")).collect()}
    for i in range(120):
        assert got[i] == f"Head {i} & more\nFirst part, boldly {i}.\nSame words on every page.\none {i}\ntwo\ncell {i}\nnext"
    assert got[200] == got[201] == "" and got[202] == "just text" and got[203].startswith("a\nb")
    assert len(got) == 124


def texts_of_host(page, n=6):
    pages = [page.replace("{i}", str(i)) for i in range(n)]
    references = list(map(page_text.reference, pages))
    return [page_text.main_text(p, references) for p in pages]


def test_names_that_only_contain_a_word_for_furniture_lose_nothing():
    page = """<body><div class="menu">Home</div><div class="content has-sidebar"><h1>Title {i}</h1><h2 id="related-work">Related work</h2>
    <section id="search-methods"><p>We searched {i} shelves.</section><div class="notice">Note {i}</div><div class="share">Tell others</div></div></body>"""
    assert texts_of_host(page)[3] == "Title 3\nRelated work\nWe searched 3 shelves.\nNote 3"
    wrapped = "<body><form id=all><div class=text><p>All of page {i} stands in a form.</div></form></body>"
    assert texts_of_host(wrapped)[2] == "All of page 2 stands in a form."


def test_text_beside_the_largest_container_is_kept():
    page = """<body><div class=top>Site</div><div id=wrap><div class=lead>Intro {i}</div><div class=text><p>Body {i} """ + "with words " * 20
    page += """</div><div class=comments>Nice {i}</div></div></body>"""
    assert texts_of_host(page)[4] == "Intro 4\nBody 4 " + ("with words " * 20).strip()


def test_tree_matching_keeps_order_and_parents():
    a = ("body", ("div", ("p",)), ("nav",), ("div", ("p",), ("h1",)))
    b = ("body", ("nav",), ("div", ("h1",)))
    assert page_text.match_trees(a, b) == ((0, 0), (3, 1), (4, 2), (6, 3))
    assert page_text.match_trees(a, ("html",)) == ()


def test_deep_and_broken_pages():
    assert page_text.blocks(page_text.parse("<div>" * 5000 + "deep")) == ["deep"]
    assert page_text.blocks(page_text.parse('<a href="' * 2000)) is not None


def test_comments_forms_and_menus_are_left_out_wherever_they_stand():
    page = """<body><div class="navigation-bar"><div>Home</div><div>News of {i}</div></div><article><header><h1>Title {i}</h1></header><p>Text {i}.</p>
    <div class="share">Share {i}</div><form><label>Write to author {i}</label></form>
    <div class=comments><p>I like number {i}</p><p>""" + "So do I. " * 50 + "</p></div></article></body>"
    for n in (1, 2, 6):
        assert texts_of_host(page, n)[0] == "Title 0\nText 0."
    parts = """<body><div class="navigation-bar"><a>Home</a></div><div class=a>First part.</div><div class=b>Second part.</div></body>"""
    assert texts_of_host(parts, 1) == ["First part.\nSecond part."]
    wrapped = "<body><main><form id=all><div class=text>All of page {i}.</div><div class=more>More of {i}.</div></form></main></body>"
    assert texts_of_host(wrapped)[2] == "All of page 2.\nMore of 2."


def test_any_partitioning_gives_the_same_texts(spark, monkeypatch):
    page = "<body><div>Site of all pages</div><div class=text><p>Text {i}.</div><div class=foot>Imprint</div></body>"
    rows = [(i, "http://a.example/" + "x" * i, page.replace("{i}", str(i // 2))) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {n: {r.page_id: r.text for r in page_text.extract_text(pages.repartition(n)).collect()} for n in (1, 23)}
    monkeypatch.setattr(page_text, "BROADCAST_BYTES", 0)
    texts[5] = {r.page_id: r.text for r in page_text.extract_text(pages.repartition(5)).collect()}
    assert texts[1] == texts[5] == texts[23] == {i: f"Text {i // 2}." for i in range(40)}


def test_no_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []

import re
import time
from html import unescape

from ledgerbook.llm.html import blocks, main_text

# Made-up pages without an article element: two share a menu and a notice.
FURNITURE = "<ul><li>Home of the best news today</li></ul>"
NOTICE = "<p>This site is run by a small team of five</p>"


def test_articles_of_the_table(spark, sf_dirty):
    pages = spark.read.parquet(f"{sf_dirty}/pages.parquet")
    found = {r.page_id: r for r in main_text(pages).collect()}
    rows = pages.collect()
    assert len(found) == len({r.page_id for r in rows})
    for row in rows:
        inner = re.search("<article>(.*)</article>", row.html or "", re.S)
        lines = re.split(r"</?(?:p|h1)>", inner[1]) if inner else []
        lines = [" ".join(unescape(re.sub("<[^>]*>", " " if "<br" in x else "", x)).split()) for x in lines]
        assert found[row.page_id].text == "\n".join(filter(None, lines))
        assert found[row.page_id].n_chars == len(found[row.page_id].text)


def test_markup_and_hosts(spark):
    pages = [
        (1, "http://a.example/1", "<main><h1>T &lt;i&gt;</h1><div class='x comments'>c<div>d</div></div><p>one<b>two</b>\n three"
                                  "<br>four<aside>no</aside><p>x&nbsp;y<!-- <p>z --><script>'</p>'</script></main><p>out"),
        (2, "http://b.example/1", f"<body>{FURNITURE}<p>Only here</p>{NOTICE}"),
        (3, "http://b.example/2", f"<body>{FURNITURE}<p>And this one only there</p>{NOTICE}"),
        (4, "http://c.example/2", f"<body>{FURNITURE}"),
        (5, None, None), (6, "", ""), (7, "http://d.example", "plain &amp; short"), (8, "http://d.example", "<p>" + "x " * 300_000),
    ]
    rows = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text(rows).collect()}
    assert found[1] == "T <i>\nonetwo three four\nx y"
    assert found[2] == "Only here" and found[3] == "And this one only there"
    assert found[4] == "Home of the best news today"
    assert (found[5], found[6], found[7], len(found[8])) == ("", "", "plain & short", 599_999)
    assert main_text(rows.limit(0)).count() == 0


def test_left_out_parts_end_where_their_element_does():
    # Made-up articles.
    def text(inner):
        return blocks(f"<article>{inner}</article><p>out", True)

    assert text("<p class=notice>No<p>One<h2 class=share>No</h2>Two") == ["One", "Two"]
    assert text("<ul><li class=menu>No <b>no</b><ul><li>no</ul><li>One<li class=menu>No</ul>Two") == ["One", "Two"]
    assert text("<div><p class=notice>No</div>One") == ["One"]
    assert text("<table><tr><td class=menu>No<p>no<td>One<tr class=ad><td>No</table>Two") == ["One", "Two"]
    assert text("<div class=ad><div>No</div></span></p>no</div>One<svg class=x />Two") == ["One", "Two"]
    assert text("<pre>x = 1 <span class='hljs-comment'># one</span></pre>") == ["x = 1 # one"]
    assert text("<figure><img src=x><figcaption>A caption</figcaption></figure>") == ["A caption"]
    assert blocks("<head><title>No</title><body><p>One", False) == ["One"]


def test_hosts_keep_phrases_and_copies(spark):
    # Made-up pages: each has a phrase of eight words within its own text; two have the same text.
    words = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    own = [f"{words(i, 9)} as far as we know at this time {words(-i - 1, 9)}" for i in range(12)]
    notice = " ".join(f"n{k}" for k in range(30))
    menu = "<li>Home<li>News of today<li>About us<li>Contact"
    pages = [(i, f"http://a.example/{i}", f"<ul>{menu}</ul><p>{t}</p><p>Page {i} {notice}</p>") for i, t in enumerate([*own, own[0]])]
    pages[12] = (12, "http://a.example/copy", pages[0][2])
    pages += [(20 + i, f"http://b.example/{i}", f"<p>{own[0]}</p>") for i in range(2)]
    # An article with two adverts, on a host with other pages.
    pages += [(30 + i, f"http://c.example/{i}", f"<p>{own[min(i, 2)]}</p><p>Advert {i}</p>") for i in range(4)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(13)] == [f"{t}\nPage {i}" for i, t in [*enumerate(own), (0, own[0])]]
    assert found[20] == found[21] == own[0]
    assert [found[30 + i] for i in range(4)] == [f"{own[min(i, 2)]}\nAdvert {i}" for i in range(4)]


def test_articles_lose_what_their_host_repeats_in_one_place(spark):
    # Made-up articles: a notice in a box of its own, which one page uses for its own text, and a sentence that many quote.
    notice, quote = "Read more of our stories every morning", "All of the people are equal before the law"
    own = [" ".join(f"w{i}x{k}" for k in range(9)) for i in range(14)]
    boxes = [notice] * 13 + ["A box with words that only this page has"]
    pages = [(i, f"http://a.example/{i}", f"<article><h2>In short</h2><p>{t}</p><p>{quote}</p><div class='b7'><p>{b}</p></div></article>")
             for i, (t, b) in enumerate(zip(own, boxes))]
    # Nine articles are too few to tell, and copies of one article are one.
    pages += [(20 + i, f"http://b.example/{i}", pages[i][2]) for i in range(9)]
    pages += [(40 + i, f"http://c.example/{i}", pages[0][2]) for i in range(12)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(13)] == [f"In short\n{t}\n{quote}" for t in own[:13]]
    assert found[13] == f"In short\n{own[13]}\n{quote}\n{boxes[13]}"
    assert [found[20 + i] for i in range(9)] == [f"In short\n{t}\n{quote}\n{notice}" for t in own[:9]]
    assert {found[40 + i] for i in range(12)} == {found[20]}


def test_article_in_a_comment_and_whole_names(spark):
    # Made-up pages.
    pages = ["<body><!-- <article>old</article> --><p>The text</p>", "<script>'<main>'</script><p>Another text",
             "<article><div class='share-price'>Shares rose</div><section id=related-work>Earlier work</section>"
             "<div class='big reader-comments'>No</div><div class='ad-slot-2'>No</div><p>a < b and c<d</p></article>"]
    rows = spark.createDataFrame([(i, f"http://{i}.example", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(rows).collect()}
    assert found[0] == "The text" and found[1] == "Another text"
    assert found[2].startswith("Shares rose\nEarlier work\na < b and c")


def test_unclosed_tags_take_linear_time():
    started = time.process_time()
    for piece in ("<a ", "<div>", "<a '<b \"", "<!x ", "<p><table><div>", "<li><ul>", "<b x=\"", "<div class=ad-"):
        blocks("<article>" + piece * (1_000_000 // len(piece)), True)
    assert time.process_time() - started < 40

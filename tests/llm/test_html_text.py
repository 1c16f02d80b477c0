import random

import pytest

from fundscope.llm import html_text

PAGES = "page_id long, url string, html string"


def plain_lcs(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


@pytest.mark.parametrize("cells", [html_text.MAX_ALIGNED_CELLS, 4])
def test_shared_lines_are_a_longest_common_subsequence(monkeypatch, cells):
    monkeypatch.setattr(html_text, "MAX_ALIGNED_CELLS", cells)
    rng = random.Random(12)
    for _ in range(500):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in "ab")
        found = sorted(html_text.shared_lines(a, b))
        assert len(found) == plain_lcs(a, b)
        rest = iter(b)
        assert all(a[k] in rest for k in found)


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy <b>now</b></div>
<div id="cookie-notice">We use cookies</div><article><h1>Head &amp; tail</h1><p><b>First
 line.<br><p>Second&nbsp;<i>li</i>ne &lt;p&gt;.</p><aside>Related</aside><ul><li>One<li>Two</ul>
<form>Name <input name=a></form><section class="comments"><p>Nice!</p></section><p>Last.</article>
<div class="sidebar">Side</div><footer>&copy; site</footer></body></html>"""


def test_article_without_furniture(spark):
    pages = [(1, "http://a.example/x/1", ARTICLE), (2, "http://a.example/x/2", ARTICLE), (3, None, ARTICLE), (4, "no url", None),
             (5, "http://b.example/", ""), (None, "http://b.example/1", "<p>open <b"), (2**60 + 1, "http://c.example/1", "x" * 200_000)]
    frame = spark.createDataFrame(pages, PAGES).withColumn("place", html_text.F.lit("extra"))
    got = {r.page_id: r.text for r in html_text.extract_main_text(frame).collect()}
    article = "Head & tail\nFirst line.\nSecond line <p>.\nOne\nTwo\nLast."
    assert got == {1: article, 2: article, 3: article, 4: "", 5: "", None: "open <b", 2**60 + 1: "x" * 200_000}


def test_lines_shared_with_the_nearest_page_go(spark):
    page = "<body><div>Our shop</div><div>{0}</div><p>More on {0}</p><div>All rights reserved</div></body>"
    rows = [(k, f"https://shop.example/{'ab'[k % 2]}/{k}", page.format(f"item {k}")) for k in range(8)]
    rows.append((9, "https://alone.example/1", page.format("x")))
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES).coalesce(1)).collect()}
    assert all(got[k] == f"item {k}\nMore on item {k}" for k in range(8))
    assert got[9] == "Our shop\nx\nMore on x\nAll rights reserved"
    assert html_text.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_long_pages_keep_lines_that_stand_in_another_order():
    lines = [f"line {k}" for k in range(6000)]
    assert len(html_text.shared_lines(lines, lines[3000:] + lines[:3000])) == 3000
    assert len(html_text.shared_lines(["x", *["a", "b"] * 3000, "y"], ["y", *["b", "a"] * 3000, "x"])) == 5999


def test_copies_of_a_page_do_not_delete_its_text(spark):
    page = "<body><div>Our shop</div><p>{}</p><div>All rights reserved</div></body>"
    rows = [(k, f"https://shop.example/{k // 3}?visit={k}", page.format(f"item {k // 3}")) for k in range(9)]
    rows += [(10 + k, f"https://alone.example/1?visit={k}", page.format("x")) for k in range(2)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES).coalesce(1)).collect()}
    assert got == {k: f"item {k // 3}" for k in range(9)} | dict.fromkeys((10, 11), "Our shop\nx\nAll rights reserved")


def test_text_beside_an_article_stays(spark):
    page = "<body><div>Our shop</div><article>Teaser {0}</article><div>Body of {0}</div><div>All rights reserved</div></body>"
    rows = [(k, f"https://shop.example/{k}", page.format(k)) for k in range(4)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES).coalesce(1)).collect()}
    assert got == {k: f"Teaser {k}\nBody of {k}" for k in range(4)}


CASES = {
    '<article><p class="notice">Note<p>Body</article>': "Body",
    '<article><ul><li class="ad">Buy<li>Point</ul><table><tr><td class="share">Share<td>Cell</table></article>': "Point\nCell",
    '<article><div class="overflow-hidden">One</div><p class="share-price">Two</p><p class="text form-factor">Three</p><p id="related-work">Four</p></article>': "One\nTwo\nThree\nFour",
    '<article><p>Read <span class="ad">Buy <span>now</span> cheap</span> on</article>': "Read on",
    '<article><p>See the <a class="search" href="/x">index</a> of terms.</article>': "See the index of terms.",
    '<article><p hidden>No</p><p data-x="hidden">Yes</p><p aria-hidden=true>No</p></article>': "Yes",
    '<div class="site-nav">Home</div><div class="comment-list"><div>Nice</div>one</div><div id="cookie-banner">OK?</div><div>Text</div>': "Text",
    '<article><b>Bold<p>Still</b> here</p></article>': "Bold\nStill here",
    '<article><br/><svg></svg><p>After</article>': "After",
    '<article><p>x<div class="widget"><p>In</div>Out</article>': "x\nOut",
}


@pytest.mark.parametrize("page", CASES)
def test_markup_is_read_as_browsers_do(page):
    assert html_text.main_text(html_text.text_lines(page), None) == CASES[page]


def plain_texts(rows):
    """Each page against the nearest one of its host with other lines: before it, else after it."""
    parsed = sorted((url.split("//")[1].split("?")[0], key, html_text.text_lines(page)) for key, url, page in rows)
    out = {}
    for k, (place, key, lines) in enumerate(parsed):
        same = lambda other: other[0].split("/")[0] == place.split("/")[0] and other[2] != lines
        near = next(filter(same, reversed(parsed[:k])), None) or next(filter(same, parsed[k:]), None)
        out[key] = html_text.main_text(lines, near and near[2])
    return out


def test_texts_are_the_same_in_any_partitions(spark, monkeypatch):
    page = "<body><div>Our shop</div><div>{0}</div><p>More on {0}</p><div>{1}</div><div>All rights reserved</div></body>"
    rows = [(k, f"https://{'Shop' if k % 2 else 'shop'}.example/{k:03d}?q", page.format(f"item {k}", k // 20)) for k in range(9)]
    few = [{r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES).repartition(parts)).collect()} for parts in (1, 4, 9)]
    assert few[0] == few[1] == few[2] == {k: f"item {k}\nMore on item {k}" for k in range(9)}
    rows = [(k, f"https://s{k % 3}.example/{k:03d}", page.format(f"item {k}", k // 20)) for k in range(300)]
    monkeypatch.setattr(html_text, "RUN_PAGES", 20)
    many = [{r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES).repartition(parts)).collect()} for parts in (1, 9)]
    assert many[0] == many[1]
    want = plain_texts(rows)
    assert all("Our shop" not in text for text in many[0].values())
    assert sum(many[0][k] != want[k] for k in want) <= 45  # the first page of a run is compared with the next one

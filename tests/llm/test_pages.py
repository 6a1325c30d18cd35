"""Main texts of pages: names inside and outside articles, odd mark-up, site statistics and whole tables."""

import os
import tracemalloc
from html.parser import HTMLParser

import pytest

from tickertide.llm import jobs
from tickertide.llm.page_text import extract_text, page_text

CASES = [
    ("<article>Go<div class='reader-comments'>x</div><div class='article-sidebar'>x</div><div class=ad-slot>x</div> on</article>", "Go on"),
    ("<article class='post tag-comments has-sidebar'>One<div class='commentList adSlot'>x</div></article>", "One"),
    ("<div class='share-price-report'>One</div><div class='post social-science'>two</div>", "One two"),
    ("<div class='share-buttons'>x</div><div class='related-posts'>x</div><div class='site-header'>x</div><div class='entry-header'>One</div>", "One"),
    ("<p title=it's>Hello", "Hello"),
    ("<div id=top/>One</div>two", "One two"),
    ("<p a=b c='>' d=\">\">One<br/>two", "One two"),
    ("<div data-x=\"a class='ad'\">One</div><div style='display: none'>x</div><div hidden>x</div><div aria-hidden=true>x</div>", "One"),
]


@pytest.mark.parametrize(("page", "text"), CASES)
def test_names_and_attributes(page, text):
    assert page_text(page) == text


def test_memory_grows_with_the_page_and_not_with_its_depth():
    def peak(depth):
        tracemalloc.start()
        page_text("<div class=a>b" * depth)
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size

    assert peak(8000) < 6 * peak(2000)


def test_statistics_alone_find_menus_and_adverts(spark):
    # Made-up pages of one site without declared articles; their adverts take turns.
    page = "<div class=menu><div>Home</div><div>News</div></div><div class=ad>Buy {ad}</div><div class=story><p>Story {n}<p>told {n} times</div>"
    pages = [(n, f"https://a.example/{n}", page.format(n=n, ad=n % 2)) for n in range(20)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"), by_name=False).collect()
    assert {r.page_id: r.text for r in got} == {n: f"Story {n} told {n} times" for n in range(20)}


class _Articles(HTMLParser):
    """A plain reader of well-formed pages whose text lies in one article."""

    def __init__(self):
        super().__init__()
        self.inside, self.blocks = False, [""]

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if tag not in ("a", "b"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag not in ("a", "b"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_whole_table_against_a_plain_reader(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    want = {}
    for row in pages:
        reader = _Articles()
        reader.feed(row.html or "")
        reader.close()
        text = " ".join(" ".join(block.split()) for block in reader.blocks if block.strip())
        want[row.page_id] = (row.url, text, len(text))
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in jobs.page_texts(spark, tables).collect()}
    assert got == want

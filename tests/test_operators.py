"""Single-purpose extractors and reshaping operators on small pages built here."""

import os

from pageflow.functions.html import Sel
from pageflow.operators import extract as X

# Small pages made up for the test.
PAGES = [
    (1, "<title>T1</title><h1>H</h1><p class='big h2'>a<p>b</p></p><a>x</a><a href='/y'>y</a>"
        "<div class='alert alert-warning'>w</div>\n<section><h3><a title='A'>a</a></h3><h3>b</h3>"
        "<p class='star-rating Two'></p><p class='price_color'>£1.50</p></section>"
        "<table><tr><th>Humidity</th><td> 5% </td><td></td></tr><tr><td>x</td><td>y</td></tr>"
        "<tr><th>Humidity (2)</th><td>6%</td><td></td></tr><tr><th>Wind Speed</th><td>3</td></tr></table>"),
    (2, None),
    (3, ""),
]


def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, html string")


def test_first_text_attr_and_class(spark):
    df = X.extract_first_text(pages(spark), Sel("title"), "title")
    df = X.extract_first_attr(df, Sel("a"), "href")
    df = X.extract_by_class(df, "p", "h2", "temp")
    got = {r.page_id: (r.title, r.href, r.temp) for r in df.collect()}
    assert got == {1: ("T1", None, "ab"), 2: (None, None, None), 3: (None, None, None)}


def test_listed_extractors(spark):
    anchor = Sel("div", cls="alert alert-warning")
    p = pages(spark)
    assert [tuple(r) for r in X.extract_all_text(p, Sel("h3")).orderBy("page_id", "pos").collect()] == [(1, 0, "a"), (1, 1, "b")]
    assert [tuple(r) for r in X.extract_child_attr(p, Sel("h3"), "a", "title").orderBy("pos").collect()] == [(1, 0, "A"), (1, 1, None)]
    assert [tuple(r) for r in X.extract_class_token(p, "p", "star-rating ").collect()] == [(1, 0, "Two")]
    assert [tuple(r) for r in X.extract_after_anchor(p, anchor, Sel("p", cls="price_color")).collect()] == [(1, 0, "£1.50")]
    assert X.extract_after_anchor(p, anchor, Sel("p", cls="price_color"), hops=1).count() == 0
    rows = [tuple(r) for r in X.extract_table_rows(p).orderBy("pos").collect()]
    assert rows == [(1, 0, "Humidity", " 5% "), (1, 1, None, "x"), (1, 2, "Humidity (2)", "6%")]

"""The page reader: nesting and text rules on small pages, and every stored page compared
with an independent tree-based reading."""

import os
import random
import re
from html.parser import HTMLParser

import duckdb
import pytest
from pyspark.util import PythonEvalType

import naive_html as N
from pageflow.functions.html import (
    AllChildAttr,
    AllLastClassToken,
    AllText,
    FirstAttr,
    FirstText,
    Scope,
    Sel,
    TableRows,
    _Builder,
    extract,
    parse_page,
)
from pageflow.plans import pages as P
from pageflow.sources.tables import read_table
from conftest import data_folder


def first_text(html, sel):
    return FirstText(sel).value(parse_page(html))


@pytest.mark.parametrize(
    "html,sel,expected",
    [
        ("<div><p>a<p>b</p></div>", Sel("p"), "ab"),
        ("<p>a<!-- c -->&amp;<b>d</b></p>", Sel("p"), "a&d"),
        ("<script>x='<p>no</p>'</script><!-- <p>c</p> --><style>p{}</style>", Sel("p"), None),
        ("<div class='big h2'>x</div>", Sel("div", cls="h2"), "x"),
        ("<div class='h22'>x</div>", Sel("div", cls="h2"), None),
        ("<p class='availability instock'>x</p>", Sel("p", cls="instock availability"), None),
        ("<p class=' instock   availability '>x</p>", Sel("p", cls="instock availability"), "x"),
        ("<P>a\n\n<b>b</b>  <i>\n</i></P>", Sel("p"), "a\n\nb \n"),
        ("<TITLE>T</TITLE>", Sel("title"), "T"),
        ("<div><p>x</div>y", Sel("p"), "x"),
        ("<p>a</x>b</p>", Sel("p"), "ab"),
        ("<p>a<br>b<img src=x>c</p>", Sel("p"), "abc"),
        ("<pre>  </pre>", Sel("pre"), "  "),
        ("<p>&nbsp;</p>", Sel("p"), "\xa0"),
        ("", Sel("p"), None),
    ],
)
def test_first_text(html, sel, expected):
    assert first_text(html, sel) == expected


def test_attributes_and_rows():
    page = parse_page("<a>x</a><a href='/y'>y</a>")
    assert FirstAttr(Sel("a"), "href").value(page) is None
    assert FirstAttr(Sel("a"), "href").value(parse_page("<a href>x</a>")) == ""
    assert FirstAttr(Sel("a"), "href").value(parse_page("<a href='/1' href='/2'>x</a>")) == "/2"
    assert AllLastClassToken(Sel("p", cls_contains="star-rating ")).value(
        parse_page("<p class='star-rating Three extra'></p><p class='star-rating'></p>")
    ) == ["extra"]
    table = (
        "<table><tr><th>Humidity</th><td>1</td></tr>"
        "<tr><th>Humidity: </th><td> 5% </td><td></td></tr>"
        "<tr><td>no label</td><td>x</td></tr></table>"
    )
    page = parse_page(table)
    assert TableRows("label").value(page) == ["Humidity: ", None]
    assert TableRows("value").value(page) == [" 5% ", "no label"]
    assert TableRows("value", min_cells=1).value(page) == ["1", " 5% ", "no label"]


# Made-up pieces of markup, plain and odd. Joined at random they get every kind of neighbours.
PIECES = (
    "<td>|</td>|<TR>|</Tr>|<p>|</p>|<pre>|</pre>|<h1>|</h1>|<br>|<br/>|<div/>|<a:b>|<x-y>|</x-y>|</td >|</ td>|<p\t>|<p\x00>|<p<p>|</p<p>|</>|</3>|<3>|"
    "a b|\n|\xa0|\x1c|&amp;|&nbsp|&#x41;|a&b|<|>|\"|'|=|&|</|<!|"
    '<a href="/x?a=1">|<a href="x&amp;y">|<A HREF=\'y\'>|<a b="1"c="2">|<a b="1"  c="2" >|<a b = "1">|<a b="<p>\n">|<a B="X" b="y">|<a b>|<a b="">|<a b=">|<i class="k" />|'
    '<script>|<script src="x">|</script>|</SCRIPT >|<style>|</style>|<title>|</title>|<textarea>|</textarea>|<plaintext>|'
    "<!-- c -->|<!--|-->|<!doctype html>|<?x?>|<![if x]>|<![CDATA[|]]>|<\u212a>|</\u212a>|<a \u017f=\"1\">"
).split("|")


def nodes(html):
    try:
        page = parse_page(html)
    except Exception as e:
        return type(e)
    return [getattr(page, name) for name in page.__slots__]


def test_plain_markup_means_what_the_general_parser_reads(monkeypatch):
    pick = random.Random(7)
    pages = ["".join(pick.choices(PIECES, k=pick.randint(1, 25))) for _ in range(20_000)]
    found = [nodes(p) for p in pages]
    monkeypatch.setattr(_Builder, "_plain_markup", lambda self, at: at)
    assert [p for p, x in zip(pages, found) if nodes(p) != x] == []


def test_plain_tags_do_not_take_the_general_way(monkeypatch):
    general = []
    for name in ("parse_starttag", "parse_endtag"):
        monkeypatch.setattr(HTMLParser, name, lambda self, i, read=getattr(HTMLParser, name): general.append(self.rawdata[i : i + 3]) or read(self, i))
    page = parse_page('<table class="t"><tr><th>a</th><td id="x" class="y">b</td></tr><tr><td>&lt;</td></tr></table>')
    assert general == ["<ta", "</t"] and [page.text(i) for i in page.elements("td")] == ["b", "<"]


def test_scope_counts_text_and_comment_siblings():
    sel = AllChildAttr(Sel("h3"), "a", "title", scope=Scope(Sel("div", cls="alert alert-warning")))
    with_newline = "<div class='alert alert-warning'>w</div>\n<section><h3><a title='T'>t</a></h3><h3>x</h3></section>"
    no_newline = "<div class='alert alert-warning'>w</div><section><h3><a title='T'>t</a></h3></section><ol><h3><a title='U'></a></h3></ol>"
    text_target = "<div class='alert alert-warning'>w</div><section></section>tail"
    assert sel.value(parse_page(with_newline)) == ["T", None]
    assert sel.value(parse_page(no_newline)) == ["U"]
    assert list(sel.value(parse_page(text_target))) == []
    assert list(sel.value(None)) == []
    assert list(AllText(Sel("p")).value(None)) == []


def _stored(data_dir, table):
    con = duckdb.connect()
    return con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')").fetchdf()


def _folders(data_root):
    return [os.path.join(data_root, d) for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root, d))]


def test_current_conditions_match_tree_reading(spark, data_root):
    for d in _folders(data_root):
        pages = _stored(d, "weather_pages")
        ok = pages[pages["status"] == 200]
        expected = sorted(
            (int(r.page_id), *N.weather(r.html).values()) for r in ok.itertuples()
        )
        got = sorted(
            (r.page_id, r.temperature, r.condition, r.wind_speed, r.humidity)
            for r in P.current_conditions(spark, d).collect()
        )
        assert got == expected


def _price(text):
    if text is None:
        return None
    rest = re.sub(r"^[\t\n\x0b\f\r ]+|[\t\n\x0b\f\r ]+$", "", text[1:])
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", rest):
        return None
    return float(rest)


RATINGS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def test_product_catalog_matches_tree_reading(spark, data_root, scratch):
    for d in _folders(data_root):
        expected = []
        for r in _stored(d, "catalog_pages").itertuples():
            lists = N.catalog(r.html)
            for pos in range(max(len(x) for x in lists)):
                t, rt, pr, av = (x[pos] if pos < len(x) else None for x in lists)
                expected.append(
                    (int(r.page_id), pos, t, RATINGS.get(rt) if rt else None, _price(pr), N.pystrip(av))
                )
        got = [tuple(r) for r in P.product_catalog(spark, d, out_dir=f"{scratch}/catalog-{os.path.basename(d)}").collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)
        assert len(expected) > 0


def test_page_summary_matches_tree_reading(spark, data_root):
    for d in _folders(data_root):
        expected = sorted(((int(r.page_id), *N.summary(r.html)) for r in _stored(d, "site_pages").itertuples()), key=repr)
        got = sorted((tuple(r) for r in P.page_summary(spark, d).collect()), key=repr)
        assert got == expected


def test_match_counts_and_misalignment(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    expected = {}
    for r in _stored(d, "catalog_pages").itertuples():
        expected[int(r.page_id)] = tuple(len(x) for x in N.catalog(r.html))
    got = {r.page_id: tuple(r)[1:] for r in P.catalog_match_counts(spark, d).collect()}
    assert got == expected
    mis = {r.page_id for r in P.misaligned_catalog_pages(spark, d).collect()}
    assert mis == {k for k, v in expected.items() if len(set(v)) > 1}


def test_observation_log_round_trips_through_csv(spark, data_root, scratch):
    d = data_folder(data_root, "odd")
    pages = read_table(spark, d, "weather_pages")
    expected = sorted((tuple(r) for r in P.observation_log_rows(pages).collect()), key=repr)
    got = sorted((tuple(r) for r in P.observation_log(spark, d, out_dir=f"{scratch}/obslog").collect()), key=repr)
    assert got == expected
    assert len(expected) > 0


def test_stock_by_host_matches_tree_reading(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    expected = {}
    for r in _stored(d, "catalog_pages").itertuples():
        host = re.search(r"://([^/]*)", r.url).group(1).lower()
        lists = N.catalog(r.html)
        n = max(len(x) for x in lists)
        if n == 0:
            continue
        avail = [N.pystrip(a) for a in lists[3]] + [None] * (n - len(lists[3]))
        e = expected.setdefault(host, [0, 0, None])
        e[0] += n
        for a in avail:
            if a is not None and a.startswith("In stock"):
                e[1] += 1
            m = re.search(r"\((\d+) available\)", a or "")
            if m:
                e[2] = (e[2] or 0) + int(m.group(1))
    got = {r.host: [r.items, r.in_stock, r.units_available] for r in P.catalog_stock_by_host(spark, d).collect()}
    assert got == expected


def test_pages_become_texts_one_at_a_time(spark):
    """A pandas function would get all pages of an Arrow batch as texts at once."""
    pages = spark.range(0, 250, 1, 1).selectExpr("id", "if(id % 100 = 7, null, concat('<p>', id, '</p>')) as html")
    x = pages.select("id", extract("html", {"text": FirstText(Sel("p")), "all": AllText(Sel("p"))}).alias("x")).select("id", "x.*")
    assert f"], {PythonEvalType.SQL_SCALAR_ARROW_UDF}" in x._jdf.queryExecution().executedPlan().toString()
    expected = [(i, None, []) if i % 100 == 7 else (i, str(i), [str(i)]) for i in range(250)]
    assert [tuple(r) for r in x.orderBy("id").collect()] == expected

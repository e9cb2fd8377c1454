"""Extraction of page fields into tables.

Each page kind has a field set read by one call of ``functions.html.extract``; the rest is
native: stripping, label matching (the last qualifying table row wins), the ``N/A``
sentinel, typing, and aligning parallel lists by position. Filters on page columns (status)
are applied before extraction so rejected pages are never parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.functions.html import (
    AllChildAttr,
    AllLastClassToken,
    AllText,
    FirstAttr,
    FirstText,
    Scope,
    Sel,
    TableRows,
    extract,
)
from pageflow.functions.parse import parse_price, rating_to_int
from pageflow.functions.text import strip_text
from pageflow.operators.reshape import match_counts, zip_by_position

# Text given to a weather field whose element or table row is absent.
MISSING = "N/A"

# Table-row labels (matched as case-sensitive substrings of the row's first header cell)
# that hold the wind speed and the humidity on a current-weather page.
ROW_LABELS = {"wind_speed": "Wind Speed", "humidity": "Humidity"}

# Current-weather page: temperature element, condition paragraph and the table rows.
WEATHER_FIELDS = {
    "temperature": FirstText(Sel("div", cls="h2")),
    "condition": FirstText(Sel("p")),
    "row_labels": TableRows("label", 2),
    "row_values": TableRows("value", 2),
}

# Shop listing: four parallel lists inside the node two siblings after the warning box.
CATALOG_SCOPE = Scope(Sel("div", cls="alert alert-warning"), hops=2)
CATALOG_FIELDS = {
    "titles": AllChildAttr(Sel("h3"), "a", "title", scope=CATALOG_SCOPE),
    "ratings": AllLastClassToken(Sel("p", cls_contains="star-rating "), scope=CATALOG_SCOPE),
    "prices": AllText(Sel("p", cls="price_color"), scope=CATALOG_SCOPE),
    "availability": AllText(Sel("p", cls="instock availability"), scope=CATALOG_SCOPE),
}

# Generic page: title, first heading, first paragraph and first link target.
SUMMARY_FIELDS = {
    "title": FirstText(Sel("title")),
    "heading": FirstText(Sel("h1")),
    "paragraph": FirstText(Sel("p")),
    "link": FirstAttr(Sel("a"), "href"),
}


def keep_ok_responses(pages: DataFrame) -> DataFrame:
    """Pages whose status is exactly 200 (NULL status, other 2xx codes and errors drop)."""
    return pages.where(F.col("status") == 200)


def with_fields(pages: DataFrame, fields: dict, html: str = "html", name: str = "x") -> DataFrame:
    """Add a struct column ``name`` holding ``fields`` read from each page's markup."""
    return pages.withColumn(name, extract(F.col(html), fields))


def last_row_value(labels: Column, values: Column, label: str) -> Column:
    """Value of the last row whose label contains ``label`` (case-sensitive), else NULL."""
    rows = F.zip_with(labels, values, lambda lab, val: F.struct(lab.alias("label"), val.alias("value")))
    hits = F.filter(rows, lambda r: r["label"].contains(label))
    return F.try_element_at(hits, F.lit(-1))["value"]


def weather_texts(x: Column) -> dict[str, Column]:
    """Stripped texts of a weather page's fields, from the extracted struct ``x``.

    ``temperature`` and ``condition`` are NULL when the element is missing; ``wind_speed``
    and ``humidity`` are ``N/A`` when no qualifying table row exists. A present but empty
    element or cell gives the empty string.
    """
    return {
        "temperature": strip_text(x["temperature"]),
        "condition": strip_text(x["condition"]),
        **{
            name: F.coalesce(strip_text(last_row_value(x["row_labels"], x["row_values"], label)), F.lit(MISSING))
            for name, label in ROW_LABELS.items()
        },
    }


def current_conditions(pages: DataFrame) -> DataFrame:
    """Temperature, condition, wind speed and humidity text of every status-200 page."""
    x = with_fields(keep_ok_responses(pages).select("page_id", "url", "fetched_at", "html"), WEATHER_FIELDS)
    t = weather_texts(F.col("x"))
    return x.select("page_id", "url", "fetched_at", *[t[k].alias(k) for k in ("temperature", "condition", "wind_speed", "humidity")])


def catalog_lists(pages: DataFrame) -> DataFrame:
    """The four extracted lists of each listing page (empty when anchor or scope is missing)."""
    return with_fields(pages, CATALOG_FIELDS)


def catalog_items(lists: DataFrame, first_n: int | None = None, keys=("page_id",)) -> DataFrame:
    """One row per aligned position of each page's lists, short lists padded with NULL.

    The lists are zipped by index and exploded with their position inside the page's own
    row (``reshape.zip_by_position``): no shuffle. ``first_n`` keeps only the first
    positions, cutting the lists before the explosion. ``keys`` are the page columns
    carried to every item row.
    """
    x = F.col("x")
    keys = list(keys)
    names = ("titles", "ratings", "prices", "availability")
    arrays = [x[n] if first_n is None else F.slice(x[n], 1, first_n) for n in names]
    items = zip_by_position(lists.select(*keys, *[a.alias(n) for a, n in zip(arrays, names)]), names, keys)
    return items.select(
        *keys,
        "pos",
        F.col("titles").alias("title"),
        rating_to_int("ratings").alias("star_rating"),
        parse_price("prices").alias("price_pounds"),
        strip_text("availability").alias("availability"),
    )


def product_catalog(pages: DataFrame) -> DataFrame:
    """Title, star rating, price in pounds and availability of each listed item."""
    return catalog_items(catalog_lists(pages.select("page_id", "html")))


def catalog_match_counts(pages: DataFrame) -> DataFrame:
    """How many titles, ratings, prices and availabilities each listing page holds."""
    names = ("titles", "ratings", "prices", "availability")
    lists = catalog_lists(pages.select("page_id", "url", "html"))
    return match_counts(lists.select("page_id", "url", *[F.col(f"x.{n}").alias(n) for n in names]), names, ["page_id", "url"])


def page_summary(pages: DataFrame) -> DataFrame:
    """Title, first heading, first paragraph and first link of each page, unstripped."""
    x = with_fields(pages.select("page_id", "html"), SUMMARY_FIELDS)
    return x.select("page_id", "x.title", "x.heading", "x.paragraph", "x.link")


# ---------------------------------------------------------------- single-purpose extractors


def _one(pages: DataFrame, field, name: str, html: str) -> DataFrame:
    return pages.withColumn(name, extract(F.col(html), {name: field})[name])


def _listed(pages: DataFrame, field, name: str, html: str, key: str) -> DataFrame:
    x = pages.select(key, extract(F.col(html), {name: field})[name].alias("_list"))
    return x.select(key, F.posexplode("_list").alias("pos", name)).withColumn("pos", F.col("pos").cast("int"))


def extract_first_text(pages: DataFrame, sel: Sel, name: str = "text", html: str = "html") -> DataFrame:
    """Add the text of the first element matching ``sel`` (descendants included)."""
    return _one(pages, FirstText(sel), name, html)


def extract_first_attr(pages: DataFrame, sel: Sel, attr: str, name: str | None = None, html: str = "html") -> DataFrame:
    """Add an attribute of the first element matching ``sel`` (NULL if it lacks it)."""
    return _one(pages, FirstAttr(sel, attr), name or attr, html)


def extract_by_class(pages: DataFrame, tag: str, cls: str, name: str = "text", html: str = "html") -> DataFrame:
    """Add the text of the first ``tag`` passing the class test for ``cls``."""
    return extract_first_text(pages, Sel(tag, cls=cls), name, html)


def extract_all_text(pages: DataFrame, sel: Sel, scope: Scope | None = None, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(key, pos, text)``: one row per matching element, in document order."""
    return _listed(pages, AllText(sel, scope), "text", html, key)


def extract_child_attr(
    pages: DataFrame, sel: Sel, child: str, attr: str, scope: Scope | None = None, key: str = "page_id", html: str = "html"
) -> DataFrame:
    """``(key, pos, value)``: for each match, ``attr`` of its first ``child`` descendant."""
    return _listed(pages, AllChildAttr(sel, child, attr, scope), "value", html, key)


def extract_class_token(
    pages: DataFrame, tag: str, contains: str, scope: Scope | None = None, key: str = "page_id", html: str = "html"
) -> DataFrame:
    """``(key, pos, token)``: the last class token of each ``tag`` whose class attribute
    contains ``contains``."""
    return _listed(pages, AllLastClassToken(Sel(tag, cls_contains=contains), scope), "token", html, key)


def extract_after_anchor(
    pages: DataFrame, anchor: Sel, sel: Sel, hops: int = 2, key: str = "page_id", html: str = "html"
) -> DataFrame:
    """``(key, pos, text)`` of elements matching ``sel`` inside the node ``hops`` siblings
    after the first ``anchor`` element; nothing when that node is missing or not an element."""
    return extract_all_text(pages, sel, Scope(anchor, hops), key, html)


def extract_table_rows(pages: DataFrame, min_cells: int = 2, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(key, pos, label, value)``: each ``tr`` with at least ``min_cells`` ``td``, its first
    ``th`` text as label (NULL without one) and its first ``td`` text as value."""
    fields = {"labels": TableRows("label", min_cells), "values": TableRows("value", min_cells)}
    x = pages.select(key, extract(F.col(html), fields).alias("_t"))
    rows = x.select(key, F.posexplode(F.arrays_zip(F.col("_t.labels").alias("label"), F.col("_t.values").alias("value"))).alias("pos", "_r"))
    return rows.select(key, F.col("pos").cast("int").alias("pos"), F.col("_r.label").alias("label"), F.col("_r.value").alias("value"))

"""Links between stored pages and the list of fetch targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions.html import AllAttr, Sel
from pageflow.functions.text import strip_text
from pageflow.functions.urls import normalize_url, resolve_url, url_problem
from pageflow.operators.extract import keep_ok_responses, with_fields


def linked_urls(pages: DataFrame) -> DataFrame:
    """``(url, fetched_at)``: one row for each page and each different usable URL it links to.

    Every ``a`` with an ``href`` is a link. It is resolved against the page's URL and put in the
    normal form of fetch targets. Only pages with status 200 are read.
    """
    own = keep_ok_responses(pages).select("url", "fetched_at", "html")
    x = with_fields(own, {"links": AllAttr(Sel("a"), "href")})
    links = F.transform(F.array_distinct("x.links"), strip_text)
    urls = F.transform(links, lambda link: normalize_url(resolve_url("url", link)))
    found = x.select("fetched_at", F.explode(F.array_distinct(urls)).alias("url"))
    return found.where(url_problem("url").isNull()).select("url", "fetched_at")


def new_urls(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """URLs that ``pages`` link to and ``targets`` (active or not) lacks: ``url``,
    ``linking_pages`` (each page counted once) and ``first_seen`` (the earliest of these pages).

    Links are counted before they leave a task, so a URL that every page links to costs one row a
    task.
    """
    found = linked_urls(pages).groupBy("url").agg(F.count(F.lit(1)).alias("linking_pages"), F.min("fetched_at").alias("first_seen"))
    known = targets.select(normalize_url("url").alias("url")).where(F.col("url").isNotNull())
    return found.join(known, "url", "left_anti")

"""Boilerplate lines: lines that a large share of a site's pages repeat.

For every site, the pages that contain a line are divided by the site's pages. Lines above a given
ratio are dropped from the site's texts.

Copies of a page must not make its lines common, or every copy would lose them. Pages with the same
text count as one. Near-copies are found by a first count: nearly all of their text stands in common
lines. Those that have the same common line with the smallest hash count as one page in the second
count, which decides. A menu thus goes from short pages too, as long as pages with more text of their
own show that it is one.

Counting shuffles hashes of texts and lines, summed up before they leave a task, so a site or a line
that most pages share costs no more than any other.

A site with ``m`` lines a page on average has fewer than ``m / ratio`` lines above the ratio, so
the lines to drop fit in one row per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.columns import once
from pageflow.session import cut_lineage

#: Share of a site's pages that must contain a line for it to count as boilerplate.
BOILERPLATE_RATIO = 0.05
#: A line that fewer pages of a site share says nothing about the site.
LEAST_PAGES = 5
#: A page with this share of its characters in common lines, or more, is taken for a near-copy.
NEARLY_ALL = 0.8
#: Lists of boilerplate lines up to this size are sent to every task; larger ones are joined.
SHARED_BYTES = 16_000_000


def _lines(text: str):
    return F.split(F.col(text), "\n", -1)


def _line_key(line):
    return F.xxhash64(F.trim(line))


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, x: total + x)


def different_pages(docs: DataFrame, site: str) -> DataFrame:
    """Each site's different texts as hashes: of the text, and of its lines that aren't blank, with their lengths."""
    pages = docs.filter("text is not null").select(F.col(site).alias("_site"), F.xxhash64("text").alias("_copy"), _lines("text").alias("_lines"))
    pages = once(pages, _full=F.filter(F.transform("_lines", lambda x: F.trim(x)), lambda x: x != "")).select(
        "_site", "_copy", F.transform("_full", _line_key).alias("_keys"), F.transform("_full", F.length).alias("_sizes")
    )
    return pages.dropDuplicates(["_site", "_copy"])


def common_lines(seen: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """One row per site that has common lines: its value (``_site``), and the keys of the lines (``_drop``).

    ``seen`` has a row for each line of a page, and one with a null key for the page itself.
    """
    counts = cut_lineage(seen.groupBy("_site", "_key").agg(F.count("*").alias("_n")).filter(F.col("_key").isNull() | (F.col("_n") >= least_pages)))
    totals = counts.filter("_key is null").select(F.col("_site").alias("_s"), F.col("_n").alias("_pages"))
    common = counts.filter("_key is not null").join(totals, F.col("_site").eqNullSafe(F.col("_s")))
    common = common.filter(F.col("_n") > ratio * F.col("_pages"))
    return cut_lineage(common.groupBy("_site").agg(F.collect_list("_key").alias("_drop")))


def _with_common(rows: DataFrame, site: str, found: DataFrame) -> DataFrame | None:
    """``rows`` with the common lines of their site (``_drop``); None where no site has any."""
    size = found.agg(F.sum(F.size("_drop") * 8 + F.coalesce(F.length(F.col("_site").cast("string")), F.lit(0)))).first()[0]
    if not size:
        return None
    found = found.withColumnRenamed("_site", "_of")
    joined = rows.join(F.broadcast(found) if size <= SHARED_BYTES else found, F.col(site).eqNullSafe(F.col("_of")), "left")
    return joined.withColumn("_drop", F.coalesce("_drop", F.array().cast("array<long>")))


def boilerplate_lines(docs: DataFrame, site: str, ratio: float, least_pages: int) -> DataFrame:
    """The common lines of each site, near-copies counted as one page."""
    pages = cut_lineage(different_pages(docs, site))
    page_and_lines = F.explode(F.concat(F.array(F.lit(None).cast("long")), F.array_distinct("_keys"))).alias("_key")
    first = common_lines(pages.select("_site", page_and_lines), ratio, least_pages)
    marked = _with_common(pages, "_site", first)
    if marked is None:
        return first
    marked = once(marked, _common=F.array_intersect("_keys", "_drop"))
    in_common = F.zip_with("_keys", "_sizes", lambda key, size: F.when(F.array_contains("_common", key), size).otherwise(0))
    near_copy = (F.size("_common") > 0) & (_total(in_common) >= NEARLY_ALL * _total(F.col("_sizes")))
    marked = once(marked, _group=F.when(near_copy, F.array_min("_common")))
    alone = marked.filter("_group is null").select("_site", page_and_lines)
    grouped = marked.filter("_group is not null").select("_site", "_group", page_and_lines).distinct()
    return common_lines(alone.unionByName(grouped.drop("_group")), ratio, least_pages)


def drop_boilerplate(
    docs: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``docs`` without the lines that more than ``ratio`` of a site's pages contain.

    Copies and near-copies count as one page, and a page counts once for a line, however often it
    repeats it. Lines are compared without the spaces around them; blank lines are never
    boilerplate. Pages with a null site form one site. Null texts stay null and don't count as
    pages; a text of boilerplate alone becomes empty.
    All columns and rows are kept; ``n_chars``, where there is one, follows the new text.
    """
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"))
    joined = _with_common(own, f"_doc.{site}", boilerplate_lines(docs, site, ratio, least_pages))
    if joined is None:
        return docs
    joined = once(joined, _gone=F.array_intersect(F.transform(_lines("_doc.text"), _line_key), "_drop"))
    kept = F.filter(_lines("_doc.text"), lambda x: ~F.array_contains("_gone", _line_key(x)))
    text = F.when(F.size("_gone") > 0, F.array_join(kept, "\n")).otherwise(F.col("_doc.text"))
    joined = joined.select("_doc", text.alias("_text"))
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        same = F.col("_text").eqNullSafe(F.col("_doc.text"))
        new["n_chars"] = F.when(same, F.col("_doc.n_chars")).otherwise(F.length("_text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*[new.get(c, F.col("_doc").getField(c)).alias(c) for c in docs.columns])

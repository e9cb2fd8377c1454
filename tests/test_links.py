"""Relative links, and the URLs that the fetch list lacks."""

import datetime as dt
from pageflow.operators.links import new_urls
from pageflow.plans import targets as T

BASE = "http://a/b/c/d;p?q"
# The examples of RFC 3986, section 5.4: a reference, and what it means on the page BASE.
EXAMPLES = """
g:h g:h | g http://a/b/c/g | ./g http://a/b/c/g | g/ http://a/b/c/g/ | /g http://a/g | //g http://g
?y http://a/b/c/d;p?y | g?y http://a/b/c/g?y | #s http://a/b/c/d;p?q#s | g#s http://a/b/c/g#s
g?y#s http://a/b/c/g?y#s | ;x http://a/b/c/;x | g;x http://a/b/c/g;x | g;x?y#s http://a/b/c/g;x?y#s
. http://a/b/c/ | ./ http://a/b/c/ | .. http://a/b/ | ../ http://a/b/ | ../g http://a/b/g
../.. http://a/ | ../../ http://a/ | ../../g http://a/g | ../../../g http://a/g | ../../../../g http://a/g
/./g http://a/g | /../g http://a/g | g. http://a/b/c/g. | .g http://a/b/c/.g | g.. http://a/b/c/g.. | ..g http://a/b/c/..g
./../g http://a/b/g | ./g/. http://a/b/c/g/ | g/./h http://a/b/c/g/h | g/../h http://a/b/c/h
g;x=1/./y http://a/b/c/g;x=1/y | g;x=1/../y http://a/b/c/y | g?y/./x http://a/b/c/g?y/./x
g?y/../x http://a/b/c/g?y/../x | g#s/./x http://a/b/c/g#s/./x | g#s/../x http://a/b/c/g#s/../x | http:g http:g
"""


def test_new_urls_are_counted_once_a_page(spark):
    day = [dt.datetime(2026, 9, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]
    html = '<A HREF=" /new#x ">1</A><a href="../new">2</a><a>3</a><a name="x" href>4</a><a href="mailto:x@y.test">5</a><a href="/old">6</a>'
    pages = [
        ("https://a.test/p/1", day[1], 200, html),
        ("https://a.test/p/1", day[2], 200, html),
        ("https://a.test/p/2", day[0], 404, html),
        ("https://b.test/", day[3], 200, '<a href="HTTPS://A.test/new">1</a><a href="x?a=1&amp;b=2">2</a>'),
        ("https://b.test/", day[4], 200, None),
    ]
    pages = spark.createDataFrame(pages, "url string, fetched_at timestamp, status int, html string")
    targets = spark.createDataFrame([(" https://A.test/old#a", False), (None, True), ("https://a.test/p/1", True)], "url string, active boolean")
    found = {r.url: (r.linking_pages, r.first_seen.astimezone(dt.timezone.utc)) for r in new_urls(pages, targets).collect()}
    assert found == {"https://a.test/new": (3, day[1]), "https://b.test/x?a=1&b=2": (1, day[3])}


def test_a_fetch_run_reads_the_new_urls(spark, sf001, scratch):
    found = T.discover_new_targets(spark, sf001, f"{scratch}/discovered")
    kept = {r.url for r in T.validate_fetch_targets(spark, f"{scratch}/discovered", f"{scratch}/discovered-checked").collect()}
    assert kept == {r.url for r in found.collect()} and kept

"""Fetching a table of URLs into a snapshot table.

The URL table is repartitioned by host (or by host lane, for hosts split over several
tasks), so each lane's requests run in one task, one at a time, with a pause between them. Every request yields one row, whether
it got a response or not. Because fetching has side effects and gives different answers when
repeated, the snapshots are written to storage before anything reads them; a task retried
by Spark only repeats requests, it never mixes answers into already-written output.
"""

from __future__ import annotations

import datetime as dt
import re
import socket
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.parse import utc_day
from pageflow.functions.urls import url_host
from pageflow.sources.tables import path_exists

SNAPSHOT_SCHEMA = (
    "target_id long, url string, fetched_at timestamp, status int, html string, error string"
)

# A transport takes (url, headers, timeout seconds) and returns (status, response headers,
# body bytes); it raises when no response arrives.
Transport = Callable[[str, dict, float], tuple[int, dict, bytes]]

_META_CHARSET = re.compile(rb"""<meta[^>]+charset\s*=\s*["']?\s*([A-Za-z0-9_.:-]+)""", re.I)
_HEADER_CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.I)


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple[int, dict, bytes]:
    """GET with the standard library. HTTP error statuses are responses, not failures."""
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, dict(resp.headers.items()), resp.read()
    except urllib.error.HTTPError as e:
        return e.code, dict(e.headers.items()) if e.headers else {}, e.read() or b""


def decode_body(body: bytes, headers: dict) -> str:
    """Decode by the charset the headers declare, else a ``<meta>`` charset, else UTF-8."""
    charset = None
    for k, v in headers.items():
        if k.lower() == "content-type":
            m = _HEADER_CHARSET.search(v or "")
            charset = m.group(1) if m else None
    if not charset:
        m = _META_CHARSET.search(body)
        charset = m.group(1).decode("ascii", "replace") if m else None
    for cs in (charset, "utf-8"):
        if cs:
            try:
                return body.decode(cs)
            except (LookupError, UnicodeDecodeError):
                continue
    return body.decode("utf-8", "replace")


def never_sent(url: str, error: Exception) -> bool:
    """Whether a request failed because its host's name has no address.

    The name is looked up again, as a host may also have answered with a redirect to an unknown one.
    """
    if not isinstance(getattr(error, "reason", error), socket.gaierror):
        return False
    try:
        socket.getaddrinfo(urllib.parse.urlsplit(url).hostname, None)
    except socket.gaierror:
        return True
    return False


#: What a response carries over from its target, where the target has it.
CARRIED = {"kind": "string", "station_id": "long"}


def _fetch_batches(transport: Transport, delay: float, timeout: float, carried: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_hit: dict[str, float] = {}
        for pdf in batches:
            out = []
            for target_id, url, agent, lane in zip(pdf["target_id"], pdf["url"], pdf["user_agent"], pdf["lane"]):
                wait = last_hit.get(lane, 0.0) + delay - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                headers = {"User-Agent": agent} if isinstance(agent, str) else {}
                fetched_at = dt.datetime.now(dt.timezone.utc)
                status = html = error = None
                sent = True
                try:
                    status, resp_headers, body = transport(url, headers, timeout)
                    html = decode_body(body, resp_headers)
                except Exception as e:  # no response: keep the row with its error
                    error = f"{type(e).__name__}: {e}"
                    sent = not never_sent(url, e)
                if sent:
                    last_hit[lane] = time.monotonic()
                out.append((target_id, url, fetched_at, status, html, error))
            found = pd.DataFrame(out, columns=["target_id", "url", "fetched_at", "status", "html", "error"]).astype({"status": "Int32"})
            yield found.assign(**{name: pdf[name].to_numpy() for name in carried})

    return run


def fetch_pages(
    targets: DataFrame,
    transport: Transport = urllib_transport,
    per_host_delay: float = 1.0,
    timeout: float = 10.0,
    partitions: int | None = None,
    lanes_per_host: int = 1,
) -> DataFrame:
    """GET every ``url`` of ``targets`` (with its ``user_agent`` header when set).

    Returns the lazily evaluated snapshots (``SNAPSHOT_SCHEMA``, and the target's ``kind`` and
    ``station_id`` where it has them); pass them to ``store_snapshots`` before reading them. A host receives at most one request per
    ``per_host_delay`` seconds. A request whose host's name has no address never reaches a host, so
    no pause follows it.

    A host with many URLs can be split into ``lanes_per_host`` lanes (by a hash of the URL),
    each its own task; every lane then waits ``lanes_per_host`` times as long between its
    requests, so the host's request rate is unchanged while a large host no longer runs in a
    single task.
    """
    spark = targets.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    carried = [name for name in CARRIED if name in targets.columns]
    t = targets.select("target_id", "url", "user_agent", *carried).withColumn("host", url_host("url"))
    lane = F.pmod(F.xxhash64("url"), F.lit(lanes_per_host))
    t = t.withColumn("lane", F.concat_ws("#", "host", lane.cast("string")))
    t = t.repartition(n, "lane").sortWithinPartitions("lane", "target_id")
    batches = _fetch_batches(transport, per_host_delay * lanes_per_host, timeout, carried)
    return t.mapInPandas(batches, ", ".join([SNAPSHOT_SCHEMA, *(f"{name} {CARRIED[name]}" for name in carried)]))


def store_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write snapshots partitioned by UTC fetch day, adding a ``page_id`` per response."""
    out = snapshots.withColumn("page_id", F.xxhash64("target_id", "url", "fetched_at")).withColumn(
        "fetch_day", utc_day("fetched_at")
    )
    out.write.mode("append").partitionBy("fetch_day").parquet(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def fetch_and_store(
    targets: DataFrame,
    path: str,
    transport: Transport = urllib_transport,
    per_host_delay: float = 1.0,
    lanes_per_host: int = 1,
    slice_targets: int = 100_000,
) -> None:
    """Fetch ``targets`` into the snapshot table ``path``, about ``slice_targets`` at a time.

    Each slice is stored before the next begins. URLs that the table already holds are passed over,
    so a stopped run started again repeats at most the requests of one slice.
    """
    spark = targets.sparkSession
    if path_exists(spark, path):
        targets = targets.join(read_snapshots(spark, path).select("url"), "url", "left_anti")
    slices = targets.count() // slice_targets + 1
    own = F.pmod(F.xxhash64("url"), F.lit(slices))
    for i in range(slices):
        store_snapshots(fetch_pages(targets.where(own == i), transport, per_host_delay, lanes_per_host=lanes_per_host), path)

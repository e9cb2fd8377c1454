"""Jobs over the fetch target list: validation, duplicates and the fetch run itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.urls import normalize_url, url_server
from pageflow.operators import links as L
from pageflow.operators import targets as T
from pageflow.operators.sequence import rank_rows
from pageflow.session import new_run_dir
from pageflow.sources import fetch as FT
from pageflow.sources.tables import PAGE_WORK, read_table, spread, table_path


def _targets(spark, data_dir):
    return read_table(spark, data_dir, "fetch_targets")


def validate_fetch_targets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One fetchable active target per normal URL; rejected targets, with a reason, are
    written to ``<out>/rejected_targets``."""
    out = out_dir or new_run_dir(spark, "validate_fetch_targets")
    kept, rejected = T.validate_targets(_targets(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_targets")
    return kept.select(*T.TARGET_COLUMNS)


def duplicate_target_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal URLs listed under more than one fetch target."""
    return T.duplicate_urls(_targets(spark, data_dir))


def discover_new_targets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """URLs that stored pages link to but the fetch list lacks.

    They are written as ``<out>/fetch_targets.parquet``, in the form of the fetch list, so that
    ``fetch_pages(spark, out)`` fetches them.
    """
    out = out_dir or new_run_dir(spark, "discover_new_targets")
    columns = ["url", "fetched_at", "status", "html"]
    tables = ("weather_pages", "catalog_pages", "site_pages")
    pages = [spread(read_table(spark, data_dir, name).select(columns), PAGE_WORK) for name in tables]
    new = L.new_urls(reduce(DataFrame.unionByName, pages), _targets(spark, data_dir))
    text = F.lit(None).cast("string")
    new.select(
        F.xxhash64("url").alias("target_id"), "url", F.lit("site").alias("kind"), F.lit(None).cast("long").alias("station_id"),
        text.alias("user_agent"), F.col("first_seen").alias("added_at"), F.lit(True).alias("active"), "linking_pages", "first_seen",
    ).write.mode("overwrite").parquet(table_path(out, "fetch_targets"))
    return read_table(spark, out, "fetch_targets").select("url", "linking_pages", "first_seen")


def plan_fetch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every usable target with the second of the run at which to request it.

    Each host gets one request a second: first the URLs never fetched, then those fetched longest
    ago. The plan is written as ``<out>/fetch_targets.parquet``, so ``fetch_pages(spark, out)`` reads it.
    """
    out = out_dir or new_run_dir(spark, "plan_fetch_run")
    tables = ("weather_pages", "catalog_pages", "site_pages")
    polls = reduce(DataFrame.unionByName, [read_table(spark, data_dir, name).select("url", "fetched_at") for name in tables])
    # Few of the polled URLs differ, so each is normalised once.
    last = polls.groupBy("url").agg(F.max("fetched_at").alias("at"))
    last = last.groupBy(normalize_url("url").alias("url")).agg(F.max("at").alias("last_fetched_at"))
    kept, _ = T.validate_targets(_targets(spark, data_dir))
    known = kept.join(last, "url", "left").withColumn("host", url_server("url"))
    plan = rank_rows(known, "host", [F.col("last_fetched_at").asc_nulls_first(), F.col("target_id").asc()], "start_s")
    plan.withColumn("active", F.lit(True)).write.mode("overwrite").parquet(table_path(out, "fetch_targets"))
    return read_table(spark, out, "fetch_targets").select(*T.TARGET_COLUMNS, "host", "last_fetched_at", "start_s")


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: FT.Transport = FT.urllib_transport,
    per_host_delay: float = 1.0,
    lanes_per_host: int = 1,
) -> DataFrame:
    """Fetch every validated target and store one snapshot row per request.

    The snapshots are written (partitioned by fetch day) before they are read, so a retried
    task can never change rows that downstream jobs see. A run that stopped goes on where it was when
    it is started again with the same ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "fetch_pages") + "/snapshots"
    kept, _ = T.validate_targets(_targets(spark, data_dir))
    FT.fetch_and_store(kept, out, transport, per_host_delay, lanes_per_host)
    return FT.read_snapshots(spark, out)

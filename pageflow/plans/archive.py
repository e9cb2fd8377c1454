"""Jobs that reconcile newly cleaned observations with the loaded observation archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.parse import utc_day
from pageflow.operators import merge as M
from pageflow.operators.clean import clean_with_ingest
from pageflow.session import cut_lineage, new_run_dir
from pageflow.sources.tables import path_exists, read_table, spread

# Load time stamped on every row a merge writes.
MERGE_LOADED_AT = dt.datetime(2026, 12, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


def merge_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newly cleaned observations, one row per (station_id, date)."""
    return M.latest_per_key(clean_with_ingest(spread(read_table(spark, data_dir, "raw_observations"))))


def archive_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-time keys loaded more than once, and whether the copies disagree."""
    return M.key_conflicts(read_table(spark, data_dir, "weather_archive"))


def archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows the pending merge would change, with old and new measures."""
    return M.changes(read_table(spark, data_dir, "weather_archive"), merge_source(spark, data_dir))


def store_by_day(rows: DataFrame, path: str) -> None:
    """Write archive rows to the table ``path``, replacing exactly the UTC days they fall in."""
    by_day = rows.select(*M.ARCHIVE_COLUMNS, utc_day("date").alias("day")).hint("rebalance", "day")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive stored by day at ``path``."""
    return spark.read.parquet(path).select(*M.ARCHIVE_COLUMNS)


def merge_into(spark: SparkSession, path: str, source: DataFrame, loaded_at: dt.datetime = MERGE_LOADED_AT) -> DataFrame:
    """Merge ``source`` into the archive stored by day at ``path``.

    Only the days that ``source`` touches are read and rewritten. They are worked out completely
    before Spark swaps them in, so a failed merge leaves the archive as it was.
    """
    source = cut_lineage(source)
    days = [r["day"] for r in source.select(utc_day("date").alias("day")).distinct().collect()]
    touched = spark.read.parquet(path).where(F.col("day").isin(days))
    store_by_day(cut_lineage(M.upsert(touched, source, loaded_at)), path)
    return read_archive(spark, path)


def upsert_weather_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the cleaned observations into the archive stored by day at ``path``, and return it.

    Where nothing is stored yet, the archive of ``data_dir`` is merged and stored there in one step.
    """
    path = path or new_run_dir(spark, "upsert_weather_archive") + "/weather_archive"
    source = merge_source(spark, data_dir)
    if path_exists(spark, path):
        return merge_into(spark, path, source)
    store_by_day(M.upsert(read_table(spark, data_dir, "weather_archive"), cut_lineage(source), MERGE_LOADED_AT), path)
    return read_archive(spark, path)

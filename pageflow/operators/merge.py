"""Merging newly cleaned observations into the loaded observation archive.

The archive is keyed by ``(station_id, date)`` but is not clean: some rows were loaded twice
and some keys have a second, later-loaded version. A merge replaces every key the new data
holds by exactly one row and leaves every other archive row as it is, so running it again
with the same input changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["station_id", "date"]
MEASURES = ["temperature", "humidity", "wind_speed"]
ARCHIVE_COLUMNS = ["date", "temperature", "humidity", "wind_speed", "station_id", "loaded_at"]


def latest_per_key(cleaned: DataFrame) -> DataFrame:
    """One source row per ``(station_id, date)``: the latest ``ingested_at``, then the
    greatest ``source_file``, then the greatest ``line_no``. Rows without a station are left
    out. The choice is a map-side-combined ``max`` over a struct in that order."""
    best = (
        cleaned.where(F.col("station_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(F.struct("ingested_at", "source_file", "line_no", *MEASURES)).alias("s"))
    )
    return best.select(*KEY, *[F.col(f"s.{m}").alias(m) for m in MEASURES])


def upsert(target: DataFrame, source: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The target after the merge: target rows whose key the source does not hold (NULL
    station ids never match), plus every source row stamped with ``loaded_at``."""
    keys = source.select(*KEY)
    untouched = target.join(keys, KEY, "left_anti").select(*ARCHIVE_COLUMNS)
    fresh = source.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")).select(*ARCHIVE_COLUMNS)
    return untouched.unionByName(fresh)


def changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Pairs of an archive row and the source row with the same key whose measures differ
    (infinity equals infinity); repeated archive rows give repeated pairs."""
    t = target.select(*KEY, *[F.col(m).alias(f"old_{m}") for m in MEASURES])
    s = source.select(*KEY, *[F.col(m).alias(f"new_{m}") for m in MEASURES])
    differs = None
    for m in MEASURES:
        d = ~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}"))
        differs = d if differs is None else differs | d
    return t.join(s, KEY).where(differs).select(
        *KEY,
        "old_temperature", "new_temperature", "old_humidity", "new_humidity", "old_wind_speed", "new_wind_speed",
    )


def key_conflicts(archive: DataFrame) -> DataFrame:
    """Keys held by two or more archive rows, with the number of distinct measure triples
    among them (1 means plain repeats)."""
    return (
        archive.where(F.col("station_id").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*MEASURES)).alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )

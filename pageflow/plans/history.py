"""One observation history from everything that was landed, scraped or loaded before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.operators.clean import MEASURES, clean_with_ingest
from pageflow.plans.pages import scraped_observations
from pageflow.session import new_run_dir
from pageflow.sources.tables import PAGE_WORK, read_table, spread

# Sources from the least to the most preferred, and what the latest of several rows of each is told by.
SOURCES = {
    "archive": ("loaded_at", None, None),
    "scraped": (None, None, "page_id"),
    "landed": ("ingested_at", "source_file", "line_no"),
}


def _ranked(rows: DataFrame, source: str) -> DataFrame:
    """``(station_id, date, best)``, where the greater ``best`` is the row to prefer."""
    kinds = {"at": "timestamp", "file": "string", "number": "long"}
    order = [F.lit(list(SOURCES).index(source)).alias("rank")]
    order += [(F.col(c) if c else F.lit(None)).cast(kind).alias(name) for c, (name, kind) in zip(SOURCES[source], kinds.items())]
    usable = F.col("station_id").isNotNull()
    for m in MEASURES:
        usable = usable & ~F.isnan(m)
    return rows.where(usable).select("station_id", "date", F.struct(*order, *MEASURES).alias("best"))


def unify(landed: DataFrame, scraped: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per station and time, all its measures from one row of the most preferred source.

    A single ``max``, combined before the shuffle, finds it: a repeated row changes nothing, and a
    busy station costs no task more than others. Rows without a station or with a NaN are left out.
    """
    rows = [_ranked(landed, "landed"), _ranked(scraped, "scraped"), _ranked(archive, "archive")]
    best = reduce(DataFrame.unionAll, rows).groupBy("station_id", "date").agg(F.max("best").alias("best"))
    names = F.array(*[F.lit(s) for s in SOURCES])
    return best.select("station_id", "date", *[F.col(f"best.{m}").alias(m) for m in MEASURES], F.get(names, F.col("best.rank")).alias("source"))


def unify_observation_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all stations as the table ``<out>/observation_history`` and return it."""
    out = (out_dir or new_run_dir(spark, "unify_observation_history")) + "/observation_history"
    landed = clean_with_ingest(spread(read_table(spark, data_dir, "raw_observations")))
    scraped = scraped_observations(spread(read_table(spark, data_dir, "weather_pages"), PAGE_WORK))
    unify(landed, scraped, read_table(spark, data_dir, "weather_archive")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

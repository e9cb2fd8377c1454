"""Missing values taken from the nearest row in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.operators.sequence import time_bucket

BUCKET_SECONDS = 3600


def _missing(name: str) -> Column:
    return F.col(name).isNull() | F.isnan(name)


def fill_from_nearest(
    df: DataFrame, key: str, ts: str, measures: Sequence[str], ties: Sequence[str], max_seconds: int
) -> DataFrame:
    """Fill each missing measure (NULL or NaN) from the row of the same key that has it and is
    nearest in ``ts``, at most ``max_seconds`` away; add ``filled``, the names of the filled ones.

    Of two equally near times the earlier counts; of several rows at that time, the first by
    ``ties``. Rows with a NULL key are neither filled nor used. Values that were filled themselves
    fill no others.

    A key's rows are split by hour. Rows close to an hour's end or start are copied into the hour
    beyond it, so each hour sees all that its own rows may be filled from.
    """
    us, width, reach = F.unix_micros(ts), BUCKET_SECONDS * 1_000_000, max_seconds * 1_000_000
    home = time_bucket(ts, BUCKET_SECONDS)
    seen_in = F.array_distinct(F.array(home, F.floor((us - reach) / width), F.floor((us + reach) / width)))
    rows = df.withColumn("_us", us).withColumn("_home", home).withColumn("_b", F.explode(seen_in))

    hour = Window.partitionBy(key, "_b")
    for m in measures:
        has = F.col(key).isNotNull() & ~_missing(m)
        value = F.when(has, F.struct(*ties, "_us", F.col(m).alias("value")))
        rows = rows.withColumn(f"_at_{m}", F.min(value).over(Window.partitionBy(key, "_b", "_us")))
    # Rows of one time hold the same value here, so it doesn't matter which of them comes last.
    for side, order in (("before", F.col("_us").asc()), ("after", F.col("_us").desc())):
        upto = hour.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.select("*", *[F.last(f"_at_{m}", ignorenulls=True).over(upto).alias(f"_{side}_{m}") for m in measures])
    rows = rows.where(F.col("_b") == F.col("_home"))

    new = {}
    for m in measures:
        before, after = F.col(f"_before_{m}"), F.col(f"_after_{m}")
        back, ahead = F.col("_us") - before["_us"], after["_us"] - F.col("_us")
        nearest = F.when((back <= reach) & (ahead.isNull() | (back <= ahead)), before["value"]).when(ahead <= reach, after["value"])
        new[m] = F.when(_missing(m), F.coalesce(nearest, F.col(m))).otherwise(F.col(m))
    names = [F.when(_missing(m) & ~(new[m].isNull() | F.isnan(new[m])), m) for m in measures]
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in df.columns], F.array_compact(F.array(*names)).alias("filled"))

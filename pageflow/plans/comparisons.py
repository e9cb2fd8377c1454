"""Jobs that set one source beside another: forecasts and readings, pages and landed lines, shops, stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.functions.parse import parse_measure
from pageflow.functions.text import UNICODE_SPACE, strip_text
from pageflow.functions.urls import url_host
from pageflow.operators import extract as X
from pageflow.operators.clean import MEASURES, UNITS, clean_observations, type_observations
from pageflow.operators.joins import broadcast_if_small
from pageflow.operators.nearby import nearby_pairs
from pageflow.plans.pages import scraped_readings
from pageflow.session import cut_lineage
from pageflow.sources.tables import PAGE_WORK, read_table, spread

_HOUR_US = 3600 * 1_000_000


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


# ---------------------------------------------------------------- forecasts and readings


def printed_forecasts(pages: DataFrame) -> DataFrame:
    """``(station_id, hour, hours_ahead, temperature, forecasts)``: the hourly forecasts printed on
    successful polls, and how often each was printed.

    ``hour`` counts full UTC hours since the epoch. A row labelled ``14:00`` is for the first such
    hour after the poll, 1 to 24 hours after the poll's own full hour.
    """
    ok = X.keep_ok_responses(pages).select("station_id", "fetched_at", "html")
    x = X.with_fields(ok, {name: X.WEATHER_FIELDS[name] for name in ("row_labels", "row_values")})
    rows = x.select(
        "station_id",
        F.floor(F.unix_micros("fetched_at") / _HOUR_US).alias("polled"),
        F.inline(F.arrays_zip(F.col("x.row_labels").alias("label"), F.col("x.row_values").alias("value"))),
    )
    at = F.regexp_extract(strip_text("label"), r"^([01][0-9]|2[0-3]):00\z", 1).try_cast("int")
    ahead = F.pmod(at - F.pmod("polled", F.lit(24)) - 1, F.lit(24)).cast("int") + 1
    rows = rows.select("station_id", "polled", ahead.alias("hours_ahead"), parse_measure("value", UNITS["temperature"]).alias("temperature"))
    rows = rows.where(F.col("hours_ahead").isNotNull() & _finite(F.col("temperature")))
    hour = (F.col("polled") + F.col("hours_ahead")).alias("hour")
    return rows.groupBy("station_id", hour, "hours_ahead", "temperature").agg(F.count(F.lit(1)).alias("forecasts"))


def hourly_means(raw: DataFrame) -> DataFrame:
    """``(station_id, hour, observed)``: the mean of the readings less than half an hour before each
    full hour or up to, not including, half an hour after it. Copies of a line count once.

    Copies have the same station and time, so they meet in the task that averages their hour, and
    readings are shuffled once.
    """
    rows = clean_observations(raw).where(_finite(F.col("temperature")))
    hour = F.floor((F.unix_micros("date") + _HOUR_US // 2) / _HOUR_US).alias("hour")
    readings = Window.partitionBy("station_id", "hour")
    lines = readings.orderBy("source_file", "line_no", "date", "temperature")
    number, rank = F.row_number().over(lines), F.rank().over(lines)  # copies of a line share its rank
    rows = rows.select("station_id", hour, "source_file", "line_no", "date", "temperature")
    rows = rows.select("station_id", "hour", number.alias("number"), F.when(number == rank, F.col("temperature")).alias("temperature"))
    means = rows.select("station_id", "hour", "number", F.avg("temperature").over(readings).alias("observed"))
    # Later joins then run in tasks of their own, which don't also hold the sorted readings.
    return means.where(F.col("number") == 1).drop("number").hint("rebalance", "station_id", "hour")


def forecast_accuracy(forecasts: DataFrame, means: DataFrame) -> DataFrame:
    """Per hours ahead: forecasts, those with an observed mean, and their mean and mean absolute error."""
    error = F.col("temperature").cast("double") - F.col("observed")
    n = F.when(F.col("observed").isNotNull(), F.col("forecasts")).otherwise(0)
    return forecasts.join(means, ["station_id", "hour"], "left").groupBy("hours_ahead").agg(
        F.sum("forecasts").alias("forecasts"),
        F.sum(n).alias("scored"),
        F.try_divide(F.sum(error * n), F.sum(n)).alias("mean_error"),
        F.try_divide(F.sum(F.abs(error) * n), F.sum(n)).alias("mean_abs_error"),
    )


def page_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the temperature forecasts printed on station pages came true, by hours ahead."""
    pages = spread(read_table(spark, data_dir, "weather_pages"), PAGE_WORK)
    return forecast_accuracy(printed_forecasts(pages), hourly_means(spread(read_table(spark, data_dir, "raw_observations"))))


# ---------------------------------------------------------------- pages and landed lines


def compare_readings(scraped: DataFrame, landed: DataFrame) -> DataFrame:
    """All pairs of a scraped and a landed reading of the same station and second, with
    ``differing``: the measures in which they differ (NULL equals NULL, NaN equals NaN)."""
    pages = scraped.select("page_id", "station_id", "date", *[F.col(m).alias(f"scraped_{m}") for m in MEASURES])
    lines = landed.select("line_id", "station_id", "date", *[F.col(m).alias(f"landed_{m}") for m in MEASURES])
    names = [F.when(~F.col(f"scraped_{m}").eqNullSafe(F.col(f"landed_{m}")), F.lit(m)) for m in MEASURES]
    values = [f"{side}_{m}" for m in MEASURES for side in ("scraped", "landed")]
    pairs = pages.join(lines, ["station_id", "date"])
    return pairs.select("page_id", "line_id", "station_id", "date", *values, F.array_compact(F.array(*names)).alias("differing"))


def scraped_vs_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather poll beside the observation line landed for it, so that transcription loss shows."""
    pages = spread(read_table(spark, data_dir, "weather_pages"), PAGE_WORK)
    return compare_readings(scraped_readings(pages), type_observations(read_table(spark, data_dir, "poll_landings")))


# ---------------------------------------------------------------- shops


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful page of each URL. Page bodies are shuffled only if the ids of the latest
    pages are too many to send to every task."""
    ok = X.keep_ok_responses(pages)
    latest = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("latest"))
    return ok.join(broadcast_if_small(latest.select("latest.page_id")), "page_id", "left_semi")


def shop_prices(pages: DataFrame) -> DataFrame:
    """Items that at least two shop hosts list now, with each host's lowest price and the lowest of all.

    Titles are compared in lower case with single spaces.
    """
    lists = X.catalog_lists(latest_pages(pages).select("page_id", "url", "html"))
    title = F.lower(strip_text(F.regexp_replace("title", f"[{UNICODE_SPACE}]+", " ")))
    items = X.catalog_items(lists, keys=["url"]).select(title.alias("title"), url_host("url").alias("host"), "price_pounds")
    items = items.where((F.col("title") != "") & F.col("price_pounds").isNotNull())
    prices = items.groupBy("title", "host").agg(F.min("price_pounds").alias("price_pounds"))
    item = Window.partitionBy("title")
    lowest = F.min("price_pounds").over(item).alias("lowest_price_pounds")
    compared = prices.select("*", F.count(F.lit(1)).over(item).alias("hosts"), lowest)
    return compared.where(F.col("hosts") >= 2)


def compare_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shop asks for items that others list too, beside the lowest price."""
    return shop_prices(spread(read_table(spark, data_dir, "catalog_pages"), PAGE_WORK))


# ---------------------------------------------------------------- stations


def neighbour_bias(stations: DataFrame, means: DataFrame, max_km: float) -> DataFrame:
    """Per station: neighbours within ``max_km``, hours with a mean temperature, hours compared, and
    the mean and mean absolute difference from the neighbours' average in the same hour.

    ``means`` holds ``(station_id, hour, mean)``. An hour is compared if the station and at least
    one neighbour have a mean for it.
    """
    pairs = cut_lineage(nearby_pairs(stations, "station_id", max_km))
    around = pairs.join(means.withColumnRenamed("station_id", "neighbour"), "neighbour")
    around = around.groupBy("station_id", "hour").agg(F.avg("mean").alias("around"))
    difference = F.col("mean") - F.col("around")
    compared = means.join(around, ["station_id", "hour"], "left").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("around").alias("compared_hours"),
        F.avg(difference).alias("mean_difference"),
        F.avg(F.abs(difference)).alias("mean_abs_difference"),
    )
    counts = pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("neighbours"))
    out = stations.select("station_id").join(counts, "station_id", "left").join(compared, "station_id", "left")
    number = [F.coalesce(c, F.lit(0)).alias(c) for c in ("neighbours", "hours", "compared_hours")]
    return out.select("station_id", *number, "mean_difference", "mean_abs_difference")


def station_bias_by_neighbours(spark: SparkSession, data_dir: str, max_km: float = 200.0) -> DataFrame:
    """How far each station's hourly temperatures lie from those measured nearby, so that
    thermometers reading too high or too low stand out."""
    stations = read_table(spark, data_dir, "stations")
    rows = clean_observations(spread(read_table(spark, data_dir, "raw_observations"))).where(_finite(F.col("temperature")))
    rows = rows.select("source_file", "line_no", "station_id", "date", "temperature").distinct()
    rows = rows.join(broadcast_if_small(stations.select("station_id")), "station_id", "left_semi")
    hour = F.floor(F.unix_micros("date") / _HOUR_US).alias("hour")
    means = cut_lineage(rows.groupBy("station_id", hour).agg(F.avg("temperature").alias("mean")))
    return neighbour_bias(stations, means, max_km)

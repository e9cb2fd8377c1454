"""Jobs over stored page snapshots: weather pages, shop listings and generic pages.

Each job is a function of ``(spark, data_dir)``. Jobs that store a result take an optional
``out_dir`` (or database) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.parse import parse_measure, utc_text
from pageflow.functions.text import strip_text
from pageflow.functions.urls import url_host
from pageflow.operators import extract as X
from pageflow.operators import polls as P
from pageflow.operators.clean import UNITS
from pageflow.operators.joins import broadcast_if_small
from pageflow.operators.reshape import fill_missing
from pageflow.operators.sequence import neighbour_rows, time_bucket
from pageflow.session import cut_lineage, new_run_dir
from pageflow.sources.csv import csv_scan, csv_sink, text_schema
from pageflow.sources.jdbc import Database, embedded_database, jdbc_scan_split, jdbc_sink
from pageflow.sources.tables import PAGE_WORK, read_table, spread


def _weather(spark, data_dir):
    return read_table(spark, data_dir, "weather_pages")


def _weather_markup(spark, data_dir):
    """Weather pages about to be parsed, spread over all cores."""
    return spread(_weather(spark, data_dir), PAGE_WORK)


def _catalog(spark, data_dir):
    """Listing pages (always parsed), spread over all cores."""
    return spread(read_table(spark, data_dir, "catalog_pages"), PAGE_WORK)


# ---------------------------------------------------------------- weather page contents


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, condition, wind speed and humidity text of every status-200 poll."""
    return X.current_conditions(_weather_markup(spark, data_dir))


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each condition text (first paragraph, stripped) is reported per station."""
    pages = X.keep_ok_responses(_weather_markup(spark, data_dir)).select("station_id", "html")
    x = X.with_fields(pages, {"condition": X.WEATHER_FIELDS["condition"]})
    return x.groupBy("station_id", strip_text(F.col("x.condition")).alias("condition")).agg(
        F.count(F.lit(1)).alias("polls")
    )


def conditions_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: successful polls, and those lacking the temperature element or a
    qualifying wind speed or humidity row."""
    pages = X.keep_ok_responses(_weather_markup(spark, data_dir)).select("station_id", "html")
    x = X.with_fields(pages, X.WEATHER_FIELDS)

    def row(name: str):  # NULL only where the page has no such row; a cell may itself say N/A
        return X.last_row_value(F.col("x.row_labels"), F.col("x.row_values"), X.ROW_LABELS[name])

    return x.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("ok_polls"),
        F.count_if(F.col("x.temperature").isNull()).alias("no_temperature"),
        F.count_if(row("wind_speed").isNull()).alias("no_wind"),
        F.count_if(row("humidity").isNull()).alias("no_humidity"),
    )


OBSERVATION_LOG_COLUMNS = ("url", "poll_no", "date", "temperature", "humidity", "wind_speed")


def observation_log_rows(pages: DataFrame, max_polls: int = 10) -> DataFrame:
    """Raw observation lines of each URL's bounded polling run (stops at the first failure).

    The ids of the kept polls (at most ``max_polls`` per URL) are stored first. If they are few
    enough they go to every task, and page bodies are parsed where they lie; else both sides are
    shuffled by page id.
    """
    kept = cut_lineage(P.polls_until_failure(pages, max_polls).select("page_id", "url", "fetched_at", "poll_no"))
    bodies = spread(pages.select("page_id", "html"), PAGE_WORK).join(broadcast_if_small(kept), "page_id")
    x = X.with_fields(bodies, X.WEATHER_FIELDS)
    t = X.weather_texts(F.col("x"))
    lines = x.select(
        "url",
        "poll_no",
        utc_text("fetched_at").alias("date"),
        t["temperature"].alias("temperature"),
        t["humidity"].alias("humidity"),
        t["wind_speed"].alias("wind_speed"),
    )
    return fill_missing(lines, ["temperature"], X.MISSING)


def observation_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the bounded polling runs as a CSV folder with a header (replacing earlier
    output) and return the lines read back from it."""
    out = out_dir or new_run_dir(spark, "observation_log") + "/csv"
    csv_sink(observation_log_rows(_weather(spark, data_dir)), out)
    back = csv_scan(spark, out, text_schema(OBSERVATION_LOG_COLUMNS), keep_empty=True)
    return back.withColumn("poll_no", F.col("poll_no").cast("int"))


def scraped_readings(pages: DataFrame) -> DataFrame:
    """The typed measures of status-200 weather pages; NULL where absent or unreadable."""
    x = X.with_fields(X.keep_ok_responses(pages).select("page_id", "station_id", "fetched_at", "html"), X.WEATHER_FIELDS)
    c = F.col("x")
    return x.select(
        "page_id",
        "station_id",
        F.date_trunc("second", "fetched_at").alias("date"),
        parse_measure(strip_text(c["temperature"]), UNITS["temperature"]).alias("temperature"),
        *[
            parse_measure(strip_text(X.last_row_value(c["row_labels"], c["row_values"], X.ROW_LABELS[name])), UNITS[name]).alias(name)
            for name in ("humidity", "wind_speed")
        ],
    )


def scraped_observations(pages: DataFrame) -> DataFrame:
    """Typed, complete observations straight from status-200 weather pages."""
    return scraped_readings(pages).na.drop(how="any", subset=["temperature", "humidity", "wind_speed"])


def scrape_and_load_weather(
    spark: SparkSession, data_dir: str, db: Database | None = None, table: str = "weather"
) -> DataFrame:
    """Load typed observations scraped from weather pages as database table ``table``
    (replacing it) and return the table as read back from the database."""
    db = db or embedded_database("pageflow")
    rows = scraped_observations(_weather_markup(spark, data_dir))
    jdbc_sink(rows, db, table)
    return jdbc_scan_split(spark, db, table, "page_id")


# ---------------------------------------------------------------- polling statistics


def first_failure_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each URL's first failed poll and how many polls preceded it."""
    return P.first_failures(_weather(spark, data_dir).select("url", "page_id", "fetched_at", "status", "error"))


def poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll count and spacing between consecutive polls per URL."""
    return P.intervals(_weather(spark, data_dir).select("url", "fetched_at"))


def poll_outcomes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls per host by outcome: success, HTTP error, no response."""
    return P.outcomes_by_host(_weather(spark, data_dir).select("url", "status"))


def poll_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of polls per URL separated by pauses of more than a minute."""
    return P.runs(_weather(spark, data_dir))


def approx_distinct_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct weather pages polled per UTC day."""
    return P.distinct_urls_per_day(_weather(spark, data_dir).select("url", "fetched_at"))


def stations_never_polled_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with no status-200 poll, with their total poll count."""
    per_station = (
        _weather(spark, data_dir)
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("polls"), F.count_if(F.col("status") == 200).alias("ok"))
    )
    stations = read_table(spark, data_dir, "stations").select("station_id", "page_url")
    joined = stations.join(per_station, "station_id", "left")
    return joined.where(F.coalesce(F.col("ok"), F.lit(0)) == 0).select(
        "station_id", "page_url", F.coalesce(F.col("polls"), F.lit(0)).cast("long").alias("polls")
    )


# ---------------------------------------------------------------- shop listings


def product_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.product_catalog(_catalog(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per listed item of every listing page, written as the catalogue table."""
    out = out_dir or new_run_dir(spark, "product_catalog") + "/catalog"
    product_catalog_rows(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def catalog_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the four extracted lists per listing page."""
    return X.catalog_match_counts(_catalog(spark, data_dir)).drop("url")


def misaligned_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages whose four list counts differ, so their aligned rows are unreliable."""
    c = X.catalog_match_counts(_catalog(spark, data_dir))
    n = [F.col(k) for k in ("n_titles", "n_ratings", "n_prices", "n_availability")]
    return c.where((n[0] != n[1]) | (n[0] != n[2]) | (n[0] != n[3])).select(
        "page_id", "url", "n_titles", "n_ratings", "n_prices", "n_availability"
    )


def catalog_price_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count and price range per star rating (NULL rating is its own group)."""
    items = product_catalog_rows(spark, data_dir)
    return items.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("price_pounds").alias("priced"),
        F.min("price_pounds").alias("min_price"),
        F.avg("price_pounds").alias("avg_price"),
        F.max("price_pounds").alias("max_price"),
    )


def _items_with_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed items with the lower-cased host of their page's URL."""
    pages = _catalog(spark, data_dir).select("page_id", url_host("url").alias("host"), "html")
    return X.catalog_items(X.catalog_lists(pages), keys=("page_id", "host"))


def catalog_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop host: items, and items whose title, rating, price or availability is NULL."""
    items = _items_with_host(spark, data_dir)
    return items.groupBy("host").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("title").isNull()).alias("no_title"),
        F.count_if(F.col("star_rating").isNull()).alias("no_rating"),
        F.count_if(F.col("price_pounds").isNull()).alias("no_price"),
        F.count_if(F.col("availability").isNull()).alias("no_availability"),
    )


def first_items_per_page(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` listed items of each page in document order."""
    lists = X.catalog_lists(_catalog(spark, data_dir).select("page_id", "html"))
    return X.catalog_items(lists, first_n=n)


# ---------------------------------------------------------------- generic pages


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, first heading, first paragraph and first link of every stored page."""
    return X.page_summary(spread(read_table(spark, data_dir, "site_pages"), PAGE_WORK))


def catalog_stock_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop host: listed items, items in stock, and the units in stock that availability
    texts such as ``In stock (17 available)`` state."""
    items = _items_with_host(spark, data_dir)
    text = F.col("availability")
    units = F.regexp_extract(text, r"\((\d+) available\)", 1)
    return items.groupBy("host").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(text.startswith("In stock")).alias("in_stock"),
        F.sum(F.when(units != "", units.try_cast("long"))).alias("units_available"),
    )


def catalog_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes of listed items between successive fetches of the same listing URL.

    An item is a title on a listing URL (its first listing on a page when it repeats). For
    each item, fetches with a known price are ordered by fetch time, then page id; every pair
    of consecutive ones whose prices differ gives one row. Consecutive fetches are paired per
    (URL, title) and day bucket, so a listing fetched very often is still split over tasks.
    """
    pages = _catalog(spark, data_dir).select("page_id", "url", "fetched_at", "html")
    items = X.catalog_items(X.catalog_lists(pages), keys=("page_id", "url", "fetched_at"))
    per_fetch = (
        items.where(F.col("title").isNotNull())
        .groupBy("url", "title", "page_id", "fetched_at")
        .agg(F.min(F.struct("pos", "price_pounds")).alias("first"))
        .select("url", "title", "page_id", "fetched_at", F.col("first.price_pounds").alias("price"))
        .where(F.col("price").isNotNull())
    )
    changed = neighbour_rows(
        per_fetch, ["url", "title"], ["fetched_at", "page_id"], time_bucket("fetched_at", 86_400),
        wanted=lambda prev, cur: prev["price"] != cur["price"],
    )
    prev, cur = F.col("prev"), F.col("cur")
    return changed.select(
        "url",
        "title",
        prev["fetched_at"].alias("previous_fetched_at"),
        cur["fetched_at"].alias("fetched_at"),
        prev["price"].alias("old_price"),
        cur["price"].alias("new_price"),
    )

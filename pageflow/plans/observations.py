"""Jobs over raw observation lines: cleaning, auditing and per-station analysis.

Each job is a function of ``(spark, data_dir)`` that reads the stored tables from
``data_dir`` and returns a DataFrame. Jobs that must also store a result take an optional
``out_dir`` (a fresh folder under the warehouse when omitted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.parse import parse_timestamp, seconds_between, utc_day
from pageflow.operators import clean as C
from pageflow.operators.joins import broadcast_if_small
from pageflow.operators.nearest import fill_from_nearest
from pageflow.operators.sequence import range_window, run_totals, time_bucket, wide_gaps
from pageflow.sources.tables import read_table, spread

# Width of the time buckets that split one station's history across tasks.
BUCKET_SECONDS = 3600


def _raw(spark: SparkSession, data_dir: str, parse: bool = True) -> DataFrame:
    """The raw lines; spread over all cores first when they are about to be parsed."""
    raw = read_table(spark, data_dir, "raw_observations")
    return spread(raw) if parse else raw


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_observations(_raw(spark, data_dir))


def _clean_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a station, one per (source_file, line_no).

    Copies of a line are identical rows, so a whole-row ``distinct`` (a hash aggregate with
    map-side de-duplication) removes the copies of files that landed twice.
    """
    return _clean(spark, data_dir).where(F.col("station_id").isNotNull()).distinct()


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the four text fields of every raw line and keep the lines that are usable."""
    return _clean(spark, data_dir)


def observation_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and rows kept by cleaning, in one pass, so silent loss is visible."""
    return C.row_audit(_raw(spark, data_dir))


def measure_null_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field: values missing in the source, unreadable values, NaN and parsed values."""
    return C.null_causes(_raw(spark, data_dir))


def fill_missing_measures(spark: SparkSession, data_dir: str, max_seconds: int = 60) -> DataFrame:
    """Observation lines with all three measures, missing ones taken from the station's reading
    nearest in time, so that one missing field doesn't cost the whole line."""
    typed = C.type_observations(_raw(spark, data_dir)).select("source_file", "line_no", "station_id", *C.FIELDS)
    some = F.lit(False)
    for name in C.MEASURES:
        some = some | (F.col(name).isNotNull() & ~F.isnan(name))
    rows = typed.where(F.col("date").isNotNull() & some).distinct()
    filled = fill_from_nearest(rows, "station_id", "date", C.MEASURES, ["source_file", "line_no"], max_seconds)
    return C.drop_incomplete(filled)


def dedupe_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact repeats of raw lines left by files that landed twice."""
    return C.dedupe_exact(_raw(spark, data_dir, parse=False))


def preview_weather(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows in a repeatable order (a top-k, not a full sort)."""
    return (
        _clean(spark, data_dir)
        .orderBy(
            F.col("date").asc(),
            F.col("station_id").asc_nulls_first(),
            F.col("source_file").asc(),
            F.col("line_no").asc(),
        )
        .limit(n)
    )


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's most recent cleaned row; ties go to the greatest source_file, line_no.

    A ``max`` over a struct ordered (date, source_file, line_no) is combined map-side, so a
    station with a large share of rows never reaches one task as a whole.
    """
    clean = _clean(spark, data_dir).where(F.col("station_id").isNotNull())
    best = clean.groupBy("station_id").agg(
        F.max(
            F.struct("date", "source_file", "line_no", "temperature", "humidity", "wind_speed")
        ).alias("r")
    )
    return best.select(
        "station_id", "r.date", "r.temperature", "r.humidity", "r.wind_speed", "r.source_file", "r.line_no"
    )


def station_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: reading count and temperature, humidity and wind summaries."""
    rows = _clean_per_line(spark, data_dir)
    return rows.groupBy("station_id", utc_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that landed more than a day after they were taken, with the delay in seconds.

    The filter runs before the de-duplication, so only late lines are shuffled.
    """
    raw = C.with_parsed(_raw(spark, data_dir), {"date": parse_timestamp("date")})
    late = raw.where(
        F.col("date").isNotNull()
        & ((F.unix_micros("ingested_at") - F.unix_micros("date")) > F.lit(86_400 * 1_000_000))
    )
    return late.select(
        "source_file",
        "line_no",
        "station_id",
        "date",
        "ingested_at",
        seconds_between("date", "ingested_at").alias("delay_s"),
    ).distinct()


def observation_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 3600) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` in which a station delivered no cleaned row."""
    clean = _clean(spark, data_dir).where(F.col("station_id").isNotNull())
    return wide_gaps(clean, ["station_id"], "date", min_gap_seconds).select(
        "station_id",
        F.col("prev_ts").alias("gap_start"),
        F.col("date").alias("gap_end"),
        seconds_between("prev_ts", "date").alias("gap_s"),
    )


def rolling_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned reading with its station's reading count and mean temperature over the
    preceding hour (this reading and equal times included)."""
    rows = _clean_per_line(spark, data_dir).select("source_file", "line_no", "station_id", "date", "temperature")
    return range_window(
        rows,
        ["station_id"],
        "date",
        3600,
        {
            "readings_1h": lambda: F.count(F.lit(1)),
            "avg_temperature_1h": lambda: F.avg("temperature"),
        },
    )


def repeated_reading_runs(spark: SparkSession, data_dir: str, min_readings: int = 10) -> DataFrame:
    """Stretches of at least ``min_readings`` consecutive rows of a station with the same
    temperature, humidity and wind speed (a stuck sensor or a cached page)."""
    rows = _clean_per_line(spark, data_dir)

    def differs(prev, cur):
        return ~(
            (prev["temperature"] == cur["temperature"])
            & (prev["humidity"] == cur["humidity"])
            & (prev["wind_speed"] == cur["wind_speed"])
        )

    runs = run_totals(
        rows,
        key=["station_id"],
        order=["date", "source_file", "line_no"],
        breaks=differs,
        bucket=time_bucket("date", BUCKET_SECONDS),
        sums={"readings": F.lit(1)},
    )
    return runs.where(F.col("readings") >= min_readings).select(
        "station_id",
        F.col("first.date").alias("run_start"),
        F.col("last.date").alias("run_end"),
        "readings",
        *[F.col(f"first.{m}").alias(m) for m in C.MEASURES],
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact row count and approximate median and 90th-percentile temperature.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the work is
    combined map-side; the rank error is at most ``n / accuracy``.
    """
    clean = _clean(spark, data_dir).where(F.col("station_id").isNotNull())
    q = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("station_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def observations_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows joined with their station's name, place and coordinates.

    The station list is broadcast once its size is checked, so the large side is never
    shuffled and a station with many rows causes no skew.
    """
    stations = _stations(spark, data_dir).select(
        "station_id", "name", "city", "country_code", "latitude", "longitude", "timezone"
    )
    return _clean(spark, data_dir).join(broadcast_if_small(stations), "station_id", "inner").select(
        *C.CLEAN_COLUMNS, "name", "city", "country_code", "latitude", "longitude", "timezone"
    )


def stations_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that no cleaned row refers to."""
    seen = _clean(spark, data_dir).select("station_id").where(F.col("station_id").isNotNull()).distinct()
    return _stations(spark, data_dir).join(seen, "station_id", "left_anti").select("station_id", "name")


def unknown_station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line counts per station_id that is NULL or missing from the station list."""
    counts = _raw(spark, data_dir, parse=False).groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
    known = _stations(spark, data_dir).select("station_id")
    return counts.join(known, "station_id", "left_anti")


def station_local_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries per station on the station's own calendar (its IANA time zone from
    the station list), one row per line; stations are broadcast after a size check."""
    rows = _clean_per_line(spark, data_dir)
    zones = broadcast_if_small(_stations(spark, data_dir).select("station_id", "timezone"))
    local = rows.join(zones, "station_id").withColumn(
        "local_day", utc_day(F.from_utc_timestamp("date", F.col("timezone")))
    )
    return local.groupBy("station_id", "local_day", "timezone").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def station_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed station with its poll count, successful polls, last successful poll and
    last cleaned reading, so stations whose page or landing files went quiet stand out.

    Both per-station summaries are aggregations combined map-side; the station list is the
    driving side of two left joins on one row per station.
    """
    polls = (
        read_table(spark, data_dir, "weather_pages")
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(F.col("status") == 200).alias("ok_polls"),
            F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("last_ok_poll_at"),
        )
    )
    readings = (
        _clean(spark, data_dir)
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("date").alias("last_reading_at"))
    )
    stations = _stations(spark, data_dir).select("station_id", "name")
    out = stations.join(polls, "station_id", "left").join(readings, "station_id", "left")
    return out.select(
        "station_id",
        "name",
        F.coalesce("polls", F.lit(0)).alias("polls"),
        F.coalesce("ok_polls", F.lit(0)).alias("ok_polls"),
        "last_ok_poll_at",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "last_reading_at",
    )

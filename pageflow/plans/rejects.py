"""Observation lines that cleaning rejects: kept with their reason, and won back where a person could read them.

All lines of a load are stored in one table, partitioned by ``state``, so the raw lines are parsed
and written once:

- ``clean``: typed, complete observations
- ``rejected``: lines that cleaning can't use, with their original texts and the first field at fault
- ``recovered`` and ``unreadable``: the rejected lines again, after a second, more patient reading

The table of observations is ``clean`` with ``recovered``; the quarantine is ``rejected``, or what
stays ``unreadable`` of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.parse import FLOAT_TEXT, parse_timestamp
from pageflow.functions.text import UNICODE_SPACE, strip_text
from pageflow.operators import clean as C
from pageflow.session import new_run_dir
from pageflow.sources.tables import path_exists, read_table, spread

KMH_PER_MPH = 1.609344
STORED = (
    "date timestamp, temperature float, humidity float, wind_speed float, station_id long, source_file string, line_no int, "
    "texts struct<date: string, temperature: string, humidity: string, wind_speed: string>, reject_field string, "
    "repaired array<string>, state string"
)
QUARANTINE_COLUMNS = ("source_file", "line_no", "station_id", *[f"texts.{c}" for c in C.FIELDS], "reject_field")


def store_lines(raw: DataFrame, path: str) -> None:
    """Type ``raw`` and store every line as ``clean`` or ``rejected``, replacing what ``path`` held."""
    typed = C.with_typed(raw).withColumn("reject_field", C.reject_reason())
    rejected = F.col("reject_field").isNotNull()
    typed.select(
        *[F.col(f"t_{c}").alias(c) for c in C.FIELDS],
        "station_id", "source_file", "line_no",
        F.when(rejected, F.struct(*C.FIELDS)).alias("texts"),
        "reject_field",
        F.lit(None).cast("array<string>").alias("repaired"),
        F.when(rejected, "rejected").otherwise("clean").alias("state"),
    ).write.mode("overwrite").partitionBy("state").parquet(path)


def read_lines(spark: SparkSession, path: str, *states: str) -> DataFrame:
    """The stored lines in any of ``states``; other partitions are not read."""
    return spark.read.schema(STORED).parquet(path).where(F.col("state").isin(*states))


def quarantine_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean and rejected lines in one pass; return the rejected ones, with their original
    texts and the first field that cleaning can't use."""
    out = out_dir or new_run_dir(spark, "quarantine_observations")
    store_lines(spread(read_table(spark, data_dir, "raw_observations")), out)
    return read_lines(spark, out, "rejected").select(*QUARANTINE_COLUMNS)


def _measure(text: Column, units: str, rest: str = "") -> tuple[Column, Column]:
    """The number at the start of ``text`` and the unit after it, empty if there is none. With a
    unit, whatever matches ``rest`` may follow."""
    number = FLOAT_TEXT.removeprefix("^").removesuffix(r"\z")
    pattern = rf"(?s)^({number})(?:[{UNICODE_SPACE}]*({units}){rest})?\z"
    unit_group = number.count("(") - number.count("(?") + 2
    return F.regexp_extract(text, pattern, 1).try_cast("double"), F.regexp_extract(text, pattern, unit_group)


def patient_fields() -> dict[str, Column]:
    """The observation fields of ``texts``, read as a person would: any Unicode white space around
    numbers, ``T`` before the hour, °F and mph converted, text after a wind speed's unit ignored."""
    text = {c: strip_text(f"texts.{c}") for c in C.FIELDS}
    temperature, degrees = _measure(text["temperature"], "°C|°F")
    humidity, _ = _measure(text["humidity"], "%")
    wind, speed = _measure(text["wind_speed"], "km/h|mph", ".*")
    wind = F.when(text["wind_speed"] == "No wind", 0.0).when(speed == "mph", wind * KMH_PER_MPH).otherwise(wind)
    return {
        "date": parse_timestamp(F.regexp_replace(text["date"], r"^(\d{4}-\d{1,2}-\d{1,2})T", "$1 ")),
        "temperature": F.when(degrees == "°F", (temperature - 32) * 5 / 9).otherwise(temperature).cast("float"),
        "humidity": humidity.cast("float"),
        "wind_speed": wind.cast("float"),
    }


def recover_lines(rejected: DataFrame) -> DataFrame:
    """Read the unusable fields of rejected lines again; ``state`` tells whether all four have a value now.

    Fields that cleaning could read keep their value. ``repaired`` names the fields read again.
    """
    unusable = {c: F.col(c).isNull() if c == "date" else F.col(c).isNull() | F.isnan(c) for c in C.FIELDS}
    fields = {c: F.when(unusable[c], again).otherwise(F.col(c)) for c, again in patient_fields().items()}
    repaired = F.array_compact(F.array(*[F.when(unusable[c], c) for c in C.FIELDS]))
    found = C.with_parsed(rejected, fields | {"repaired": repaired})
    return found.withColumn("state", F.when(C.is_complete(), "recovered").otherwise("unreadable"))


def recover_rejected_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the rejected lines that can be read after all to the stored observations, and return them.

    Works on the lines stored at ``out_dir`` by ``quarantine_observations``, or stores them first.
    A rerun replaces the lines recovered before, so none is added twice.
    """
    out = out_dir or new_run_dir(spark, "recover_rejected_observations")
    if not path_exists(spark, f"{out}/_SUCCESS"):
        store_lines(spread(read_table(spark, data_dir, "raw_observations")), out)
    found = recover_lines(read_lines(spark, out, "rejected"))
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("state").parquet(out)
    return read_lines(spark, out, "recovered").select(*C.CLEAN_COLUMNS, "repaired")


def stored_observations(spark: SparkSession, path: str) -> DataFrame:
    """The usable observations stored at ``path``: clean lines and recovered ones."""
    return read_lines(spark, path, "clean", "recovered").select(*C.CLEAN_COLUMNS)

"""Native column functions on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pageflow.functions import (
    parse_measure,
    parse_price,
    parse_timestamp,
    rating_to_int,
    strip_text,
    utc_day,
    utc_text,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_parse_timestamp(spark):
    # Timestamp texts made up for the test, malformed ones included.
    values = [
        "2024-03-05 06:07:08", " 2024-03-05 06:07:08", "2024-3-5 6:7:8", "2024-03-05 06:07:08.123",
        "2024-03-05 06:07:08 junk", "2026-09-03 07:05:09 +07", "2024-02-30 00:00:00", "2024-03-05 24:00:00",
        "2024-03-05 06:07:60", "2024-03-05T06:07:08", "2024-03-05", "N/A", "", None, "12024-03-05 06:07:08",
    ]
    ok = dt.datetime(2024, 3, 5, 6, 7, 8)
    expected = [ok] * 5 + [dt.datetime(2026, 9, 3, 7, 5, 9)] + [None] * 9
    assert one_column(spark, values, parse_timestamp) == expected


@pytest.mark.parametrize("zone", ["Asia/Ho_Chi_Minh", "America/New_York", "UTC"])
def test_timestamp_is_utc_whatever_the_session_zone(spark, zone):
    texts = ["2026-09-03 23:30:00", "2026-03-08 02:30:00", "2026-11-01 01:30:05", "1969-12-31 23:59:59"]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_timestamp("s").alias("t"))
        rows = df.select("s", utc_text("t").alias("text"), utc_day("t").alias("day"), F.unix_timestamp("t").alias("epoch")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        when = dt.datetime.strptime(r.s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        assert r.text == r.s
        assert r.day == when.date()
        assert r.epoch == int(when.timestamp())


@pytest.mark.parametrize(
    "text,expected",
    [
        ("21", 21.0), ("21 °C", 21.0), ("21°C", 21.0), ("  21  ", 21.0), ("\n21 °C\n", 21.0), ("-3.5°C", -3.5),
        ("1e2", 100.0), ("2°C1", 21.0), ("21.5 °C °C", 21.5), ("Infinity", float("inf")), ("inf", float("inf")),
        ("1e50", float("inf")), ("21f", None), ("21d", None), ("1_0", None), ("21 °C", None), ("70 °F", None),
        ("21 °c", None), ("N/A", None), ("1,5", None), ("−3", None), ("", None), (None, None), ("0x10", None),
    ],
)
def test_parse_measure(spark, text, expected):
    assert one_column(spark, [text], lambda c: parse_measure(c, "°C")) == [expected]


def test_parse_measure_nan(spark):
    out = one_column(spark, ["NaN", "nan"], lambda c: parse_measure(c, "°C"))
    assert all(v != v for v in out)


def test_other_units(spark):
    assert one_column(spark, ["77%", "77 %", "77", "77.0%", "N/A"], lambda c: parse_measure(c, "%")) == [77.0, 77.0, 77.0, 77.0, None]
    winds = ["5 km/h", "5km/h", "5", "No wind", "5 mph", "5 km/h ↑"]
    assert one_column(spark, winds, lambda c: parse_measure(c, "km/h")) == [5.0, 5.0, 5.0, None, None, None]


def test_prices_and_ratings(spark):
    prices = ["£51.77", "Â£51.77", "€12.00", "£ 3.50", "30.34", "£1,234.00", "", None]
    assert one_column(spark, prices, parse_price) == [51.77, None, 12.0, 3.5, 0.34, None, None, None]
    words = ["One", "Two", "Three", "Four", "Five", "Zero", "three", "extra", None]
    assert one_column(spark, words, rating_to_int) == [1, 2, 3, 4, 5, None, None, None, None]


def test_strip_text(spark):
    values = ["\n  In stock (5)\n ", "\xa0x　", "a b", "   ", None]
    assert one_column(spark, values, strip_text) == ["In stock (5)", "x", "a b", "", None]


def test_no_break_space_before_unit_is_opt_in(spark):
    from pageflow.operators.clean import clean_observations

    # Observation lines made up for the test.
    raw = spark.createDataFrame(
        [("2026-09-03 07:05:09", "21 °C", "77%", "5 km/h"), ("2026-09-03 07:05:10", "21 °C", "77 %", "5 km/h")],
        "date string, temperature string, humidity string, wind_speed string",
    )
    assert clean_observations(raw).count() == 0
    kept = clean_observations(raw, unicode_space=True).collect()
    assert [(r.temperature, r.humidity) for r in kept] == [(21.0, 77.0), (21.0, 77.0)]

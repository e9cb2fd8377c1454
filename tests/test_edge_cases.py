"""Inputs at the edge of a rule: line ends beyond ASCII, unknown markup, pages whose cells say N/A."""

import datetime as dt

from pageflow.functions import parse_measure, parse_price
from pageflow.operators import extract as X
from pageflow.plans import pages
from pageflow.sources.fetch import decode_body


def test_numbers_before_other_line_ends_are_no_numbers(spark):
    ends = ["", "\n", "\u0085", " ", " "]
    rows = spark.createDataFrame([(i, f"21{end}", f"£21{end}") for i, end in enumerate(ends)], "i int, m string, p string")
    found = rows.select("i", parse_measure("m", "°C").alias("m"), parse_price("p").alias("p")).orderBy("i").collect()
    assert [(r.m, r.p) for r in found] == [(21.0, 21.0), (21.0, 21.0), (None, None), (None, None), (None, None)]


def test_unknown_section_does_not_blank_the_page(spark):
    html = "<![foo]><div class='h2'>20 °C</div><p>Fog<template> and rain</template></p>"
    page = spark.createDataFrame([(1, "u", dt.datetime(2026, 9, 1), 200, html)], "page_id int, url string, fetched_at timestamp, status int, html string")
    found = X.current_conditions(page).first()
    assert (found.temperature, found.condition) == ("20 °C", "Fog and rain")


def test_cell_that_says_not_available_is_no_missing_row(spark, tmp_path):
    table = "<table><tr><th>Humidity</th><td>N/A</td><td></td></tr></table>"
    rows = [(1, 7, "u", dt.datetime(2026, 9, 1), 200, table, None)]
    schema = "page_id long, station_id long, url string, fetched_at timestamp, status int, html string, error string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "weather_pages.parquet"))
    found = pages.conditions_missing_fields(spark, str(tmp_path)).first()
    assert (found.ok_polls, found.no_temperature, found.no_wind, found.no_humidity) == (1, 1, 1, 0)


def test_late_charset_declaration_counts():
    body = b"<!--" + b"x" * 6000 + b"--><meta charset='latin-1'>caf\xe9"
    assert decode_body(body, {}).endswith("café")


def test_price_change_across_an_unknown_price(spark, tmp_path):
    def page(price):
        return (
            "<div class='alert alert-warning'>Demo</div>\n<section><p class='star-rating One'></p><h3><a title='T'>T</a></h3>"
            f"<p class='price_color'>{price}</p><p class='instock availability'>In stock</p></section>"
        )

    times = [dt.datetime(2026, 9, 1, hour) for hour in (1, 2, 3)]
    rows = [(i, "http://s/l", t, 200, page(p)) for i, (t, p) in enumerate(zip(times, ["£10", "?", "£12"]))]
    schema = "page_id long, url string, fetched_at timestamp, status int, html string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "catalog_pages.parquet"))
    found = pages.catalog_price_changes(spark, str(tmp_path)).collect()
    assert [(r.old_price, r.new_price) for r in found] == [(10.0, 12.0)]

"""Forecasts, landed lines and shop prices against plain nested loops."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

import naive_html as N
from conftest import data_folder
from pageflow.operators.clean import clean_observations, type_observations
from pageflow.plans import comparisons as C
from pageflow.sources.tables import read_table

UTC = dt.timezone.utc


def page(rows):
    return "<table>" + "".join(f"<tr><th>{label}</th><td>{value}</td><td>x</td></tr>" for label, value in rows) + "</table>"


def test_forecasts_meet_readings_around_their_hour(spark):
    def at(*x):
        return dt.datetime(2026, 9, 1, *x, tzinfo=UTC)

    # Made-up polls: hours ahead 1 (11:00), 24 (10:00 the next day), and rows that are no forecast.
    html = page([("11:00", "20 °C"), (" 10:00\n", "30"), ("11:30", "1"), ("24:00", "1"), ("12:00", "NaN"), ("13:00", "68 °F"), ("9:00", "1")])
    polls = [(1, at(10, 0), 200, html), (1, at(10, 59, 59), 200, html), (1, at(10, 5), 503, html), (2, at(10, 5), 200, html)]
    pages = spark.createDataFrame(polls, "station_id long, fetched_at timestamp, status int, html string")
    lines = [("2026-09-01 10:30:00", "10", 1), ("2026-09-01 11:29:59", "20", 2), ("2026-09-01 11:30:00", "99", 3), ("2026-09-01 10:29:59", "99", 4)]
    lines += [("2026-09-01 11:00:00", "Infinity", 5), ("2026-09-01 11:29:59", "20", 2)]
    raw = [(1, date, t, "5", "5", "f", n) for date, t, n in lines]
    raw = spark.createDataFrame(raw, "station_id long, date string, temperature string, humidity string, wind_speed string, source_file string, line_no int")
    found = sorted(tuple(r) for r in C.forecast_accuracy(C.printed_forecasts(pages), C.hourly_means(raw)).collect())
    assert found == [(1, 3, 2, 5.0, 5.0), (24, 3, 0, None, None)]


def test_readings_are_shuffled_once_and_copies_count_once(spark):
    # Made-up lines: copies, also without a file, number or station, and lines that differ in one field only.
    lines = [(1, "f", 1, "10:00:00", "10")] * 3 + [(1, "f", 2, "10:00:00", "10"), (1, "g", 1, "10:00:00", "10"), (1, "f", 1, "10:00:01", "30")]
    lines += [(2, None, None, "10:00:00", "10")] * 2 + [(2, None, None, "10:00:01", "40"), (2, None, None, "10:00:01", "-0"), (2, None, None, "10:00:01", "0")]
    lines += [(None, "f", 1, "10:00:00", "5")] * 2 + [(None, "f", 2, "10:29:59", "6"), (None, "f", 2, "10:30:00", "7"), (3, "f", 9, "10:00:00", "NaN")]
    raw = [(s, f"2026-09-01 {at}", t, "5", "5", f, n) for s, f, n, at, t in lines]
    raw = spark.createDataFrame(raw, "station_id long, date string, temperature string, humidity string, wind_speed string, source_file string, line_no int")
    means = C.hourly_means(raw)
    hour = int(dt.datetime(2026, 9, 1, 10, tzinfo=UTC).timestamp()) // 3600
    assert {tuple(r) for r in means.collect()} == {(1, hour, 15.0), (2, hour, 50 / 3), (None, hour, 5.5), (None, hour + 1, 7.0)} and means.count() == 4
    shuffles = re.findall(r"Exchange (.*)", means._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1])
    assert shuffles and all(re.match(r"hashpartitioning\(station_id#\w+, hour#\w+,", x) for x in shuffles)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_accuracy_equals_a_nested_loop(spark, data_root, name):
    d = data_folder(data_root, name)
    readings = defaultdict(dict)
    for r in clean_observations(read_table(spark, d, "raw_observations")).collect():
        if math.isfinite(r.temperature):
            readings[r.station_id][r.source_file, r.line_no] = (r.date.timestamp(), r.temperature)
    errors, counts = defaultdict(list), defaultdict(int)
    for p in read_table(spark, d, "weather_pages").where("status = 200").collect():
        polled = p.fetched_at.timestamp()
        for tr in N.find_all(N.parse(p.html or ""), "tr"):
            cells, head = N.find_all(tr, "td"), N.first(tr, "th")
            label = re.fullmatch("([01][0-9]|2[0-3]):00", N.text(head).strip()) if head else None
            number = re.fullmatch(r"\s*([+-]?[0-9.]+)\s*(°C)?\s*", N.text(cells[0]), re.A) if len(cells) > 1 else None
            if not label or not number:
                continue
            hour = next(h for h in range(int(polled // 3600) + 1, int(polled // 3600) + 25) if h % 24 == int(label[1]))
            near = [t for s, t in readings[p.station_id].values() if -1800 <= s - hour * 3600 < 1800]
            ahead = hour - int(polled // 3600)
            counts[ahead] += 1
            if near:
                errors[ahead].append(float(number[1]) - sum(near) / len(near))
    found = {r.hours_ahead: r for r in C.page_forecast_accuracy(spark, d).collect()}
    assert {k: r.forecasts for k, r in found.items()} == dict(counts) and counts
    for k, r in found.items():
        assert r.scored == len(errors[k])
        assert (r.mean_error is None) == (not errors[k])
        if errors[k]:
            assert math.isclose(r.mean_error, sum(errors[k]) / len(errors[k]), rel_tol=1e-5, abs_tol=1e-5)
            assert math.isclose(r.mean_abs_error, sum(map(abs, errors[k])) / len(errors[k]), rel_tol=1e-5)


def test_pairs_of_readings_show_what_differs(spark):
    at = dt.datetime(2026, 9, 1, 10, 0, 5, tzinfo=UTC)
    nan = math.nan
    scraped = [(1, 7, at, 21.0, nan, None), (2, 7, at, None, 5.0, 5.0), (3, 8, at, 1.0, 1.0, 1.0)]
    landed = [(10, 7, "2026-09-01 10:00:05.9", "21", "nan", "N/A"), (11, 7, "2026-09-01 10:00:05", "68", "5%", None), (12, None, None, "1", "1", "1")]
    scraped = spark.createDataFrame(scraped, "page_id long, station_id long, date timestamp, temperature float, humidity float, wind_speed float")
    landed = spark.createDataFrame(landed, "line_id long, station_id long, date string, temperature string, humidity string, wind_speed string")
    found = {(r.page_id, r.line_id): r.differing for r in C.compare_readings(scraped, type_observations(landed)).collect()}
    assert found == {
        (1, 10): [],
        (1, 11): ["temperature", "humidity"],
        (2, 10): ["temperature", "humidity", "wind_speed"],
        (2, 11): ["temperature", "wind_speed"],
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_poll_meets_the_lines_of_its_second(spark, data_root, name):
    d = data_folder(data_root, name)
    lines = defaultdict(list)
    for r in type_observations(read_table(spark, d, "poll_landings")).collect():
        lines[r.station_id, r.date].append(r.line_id)
    polls = read_table(spark, d, "weather_pages").where("status = 200").collect()
    expected = sorted((p.page_id, i) for p in polls for i in lines[p.station_id, p.fetched_at.replace(microsecond=0)])
    assert sorted((r.page_id, r.line_id) for r in C.scraped_vs_landed_readings(spark, d).collect()) == expected and expected


def price(text):
    found = re.fullmatch(r"\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*", text[1:], re.A) if text else None
    return float(found[1]) if found else None


def shops(pages):
    latest = {}
    for p in pages:
        if p.status == 200 and (p.url not in latest or (p.fetched_at, p.page_id) > latest[p.url][:2]):
            latest[p.url] = (p.fetched_at, p.page_id, p.html)
    prices = defaultdict(dict)
    for url, (_, _, html) in latest.items():
        titles, _, texts, _ = N.catalog(html)
        host = url.partition("://")[2].partition("/")[0].lower()
        for title, text in zip(titles, texts):
            key, asked = " ".join((title or "").lower().split()), price(text)
            if key and asked is not None:
                prices[key][host] = min(asked, prices[key].get(host, asked))
    return {(t, h, p, len(own), min(own.values())) for t, own in prices.items() if len(own) > 1 for h, p in own.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shop_prices_equal_a_plain_comparison(spark, data_root, name):
    d = data_folder(data_root, name)
    found = [tuple(r) for r in C.compare_shop_prices(spark, d).collect()]
    expected = shops(read_table(spark, d, "catalog_pages").collect())
    assert len(found) == len(expected) and set(found) == expected and expected


def test_case_and_spacing_of_titles_change_nothing(spark, sf01):
    pages = read_table(spark, sf01, "catalog_pages")
    changed = pages.selectExpr("page_id", "url", "fetched_at", "status", "regexp_replace(html, 'title=\"([^\"]*) ', 'title=\" $1 \\u00a0\\n') as html")
    assert {tuple(r) for r in C.shop_prices(changed).collect()} == {tuple(r) for r in C.shop_prices(pages).collect()}

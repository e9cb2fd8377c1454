"""Page-derived jobs and approximate aggregates against values computed here from an
independent tree reading of the stored pages, or exactly."""

import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest

import naive_html as N
from pageflow.plans import observations as OBS
from pageflow.plans import observations_sql as SQL
from pageflow.plans import pages as P
from conftest import data_folder

RATINGS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
ASCII_WS = "\t\n\x0b\x0c\r "


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def stored(d, table):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{d}/{table}.parquet')").fetchdf()


def ok_pages(d):
    pages = stored(d, "weather_pages")
    return pages[pages["status"] == 200]


def price(text):
    if text is None:
        return None
    rest = text[1:].strip(ASCII_WS)
    return float(rest) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", rest) else None


def catalog_rows(d):
    out = []
    for r in stored(d, "catalog_pages").itertuples():
        lists = N.catalog(r.html)
        for pos in range(max(len(x) for x in lists)):
            t, rt, pr, av = (x[pos] if pos < len(x) else None for x in lists)
            host = re.search(r"://([^/]*)", r.url).group(1).lower()
            out.append((host, int(r.page_id), pos, t, RATINGS.get(rt) if rt else None, price(pr), N.pystrip(av)))
    return out


def test_condition_frequency(spark, d):
    expected = Counter((int(r.station_id), N.weather(r.html)["condition"]) for r in ok_pages(d).itertuples())
    got = {(r.station_id, r.condition): r.polls for r in P.condition_frequency(spark, d).collect()}
    assert got == dict(expected)


def test_conditions_missing_fields(spark, d):
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in ok_pages(d).itertuples():
        w = N.weather(r.html)
        e = expected[int(r.station_id)]
        e[0] += 1
        e[1] += w["temperature"] is None
        e[2] += w["wind_speed"] == "N/A"
        e[3] += w["humidity"] == "N/A"
    got = {r.station_id: [r.ok_polls, r.no_temperature, r.no_wind, r.no_humidity] for r in P.conditions_missing_fields(spark, d).collect()}
    assert got == dict(expected)


def measure(text, unit):
    if text is None:
        return None
    s = re.sub(f"[{ASCII_WS}]*" + re.escape(unit), "", text).strip(ASCII_WS)
    if not re.fullmatch(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))", s):
        return None
    return float(s)


def test_scraped_observations(spark, d):
    expected = {}
    for r in ok_pages(d).itertuples():
        w = N.weather(r.html)
        t = measure(w["temperature"], "°C")
        h = measure(None if w["humidity"] == "N/A" else w["humidity"], "%")
        ws = measure(None if w["wind_speed"] == "N/A" else w["wind_speed"], "km/h")
        if None in (t, h, ws) or any(math.isnan(v) for v in (t, h, ws)):
            continue
        expected[int(r.page_id)] = (t, h, ws)
    got = {r.page_id: (r.temperature, r.humidity, r.wind_speed) for r in P.scraped_observations(P._weather(spark, d)).collect()}
    assert set(got) == set(expected)
    assert all(math.isclose(a, b, rel_tol=1e-6) for k in got for a, b in zip(got[k], expected[k]))


def test_catalog_aggregates(spark, d):
    rows = catalog_rows(d)
    first = sorted((r[1:] for r in rows if r[2] < 5), key=repr)
    assert sorted((tuple(r) for r in P.first_items_per_page(spark, d).collect()), key=repr) == first

    by_rating = defaultdict(list)
    for r in rows:
        by_rating[r[4]].append(r[5])
    got = {r.star_rating: r for r in P.catalog_price_by_rating(spark, d).collect()}
    assert set(got) == set(by_rating)
    for k, prices in by_rating.items():
        known = [p for p in prices if p is not None]
        g = got[k]
        assert (g.items, g.priced) == (len(prices), len(known))
        assert g.min_price == (min(known) if known else None)
        assert g.max_price == (max(known) if known else None)

    fails = defaultdict(lambda: [0, 0, 0, 0, 0])
    for host, _, _, t, rt, pr, av in rows:
        f = fails[host]
        f[0] += 1
        for i, v in enumerate((t, rt, pr, av)):
            f[i + 1] += v is None
    got = {r.host: [r.items, r.no_title, r.no_rating, r.no_price, r.no_availability] for r in P.catalog_parse_failures(spark, d).collect()}
    assert got == dict(fails)


def test_approximate_quantiles_within_rank_tolerance(spark, d):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_observations AS SELECT * FROM read_parquet('{d}/raw_observations.parquet')")
    temps = defaultdict(list)
    for sid, t in con.execute(f"SELECT station_id, temperature FROM ({SQL.CLEAN_OBSERVATIONS_SQL}) WHERE station_id IS NOT NULL").fetchall():
        temps[sid].append(t)
    got = {r.station_id: r for r in OBS.approx_temperature_quantiles(spark, d).collect()}
    assert set(got) == set(temps)
    for sid, values in temps.items():
        values.sort()
        n = len(values)
        assert got[sid].n == n
        for q, v in ((0.5, got[sid].p50), (0.9, got[sid].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_urls_within_five_percent(spark, d):
    exact = dict(
        duckdb.connect().execute(
            f"SELECT CAST(timezone('UTC', fetched_at) AS DATE), count(DISTINCT url) FROM read_parquet('{d}/weather_pages.parquet') GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.urls for r in P.approx_distinct_urls_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_catalog_price_changes(spark, data_root, folder):
    d = data_folder(data_root, folder)
    fetches = defaultdict(list)
    for r in stored(d, "catalog_pages").itertuples():
        titles, _, prices, _ = N.catalog(r.html)
        seen = {}
        for pos, t in enumerate(titles):
            if t is not None and t not in seen:
                seen[t] = price(prices[pos]) if pos < len(prices) else None
        for t, p in seen.items():
            fetches[(r.url, t)].append((r.fetched_at.to_pydatetime().replace(tzinfo=None), int(r.page_id), p))
    expected = []
    for (url, t), seq in fetches.items():
        seq.sort()
        for a, b in zip(seq, seq[1:]):
            if a[2] is not None and b[2] is not None and a[2] != b[2]:
                expected.append((url, t, a[0], b[0], a[2], b[2]))
    got = [tuple(r) for r in P.catalog_price_changes(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_observation_log_feeds_cleaning_unchanged(spark, d):
    from pageflow.operators.clean import clean_observations

    lines = P.observation_log_rows(P._weather(spark, d))
    cleaned = clean_observations(lines)
    assert cleaned.columns == ["date", "temperature", "humidity", "wind_speed"]
    kept = cleaned.count()
    assert 0 < kept <= lines.count()
    typed = {(r.date, r.temperature) for r in cleaned.collect()}
    for r in lines.collect():
        t = measure(r.temperature, "°C")
        h = measure(r.humidity, "%")
        w = measure(r.wind_speed, "km/h")
        if None not in (t, h, w) and not any(math.isnan(v) for v in (t, h, w)):
            assert any(abs(tt - t) < 1e-4 for dd, tt in typed if dd.strftime("%Y-%m-%d %H:%M:%S") == r.date)


def test_observation_log_matches_tree_reading(spark, d):
    pages = stored(d, "weather_pages")
    expected = []
    for url, grp in pages.groupby("url"):
        seq = sorted(grp.itertuples(), key=lambda r: (r.fetched_at, r.page_id))
        for n, r in enumerate(seq[:10], start=1):
            if pd.isna(r.status) or r.status != 200:
                break
            w = N.weather(r.html)
            when = r.fetched_at.tz_convert("UTC").strftime("%Y-%m-%d %H:%M:%S")
            temp = "N/A" if w["temperature"] is None else w["temperature"]
            expected.append((url, n, when, temp, w["humidity"], w["wind_speed"]))
    got = [tuple(r) for r in P.observation_log_rows(P._weather(spark, d)).collect()]
    assert sorted(got) == sorted(expected)

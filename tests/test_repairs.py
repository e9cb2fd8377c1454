"""Repairing observation lines: missing measures filled from near readings, rejected lines read again."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pageflow.operators.clean import MEASURES, clean_observations
from pageflow.operators.nearest import fill_from_nearest
from pageflow.plans import observations, rejects
from pageflow.sources.tables import read_table
from conftest import data_folder

BASE = dt.datetime(2026, 9, 1, 0, 59, 0)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fill_equals_a_nested_loop(spark):
    """Readings made up for the test: many share a second, many lie just beside a full hour."""
    rng = random.Random(3)
    value = lambda: rng.choice([None, float("nan"), 1.0, 2.0, 3.0, 4.0])
    rows = [
        (rng.choice("ab"), i, rng.choice([1, 1, 1, 2, None]), BASE + dt.timedelta(seconds=rng.randrange(0, 400, 5)), value(), value())
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no int, station_id long, date timestamp, t double, h double")
    got = {(r[0], r[1]): tuple(r)[4:] for r in fill_from_nearest(df, "station_id", "date", ["t", "h"], ["source_file", "line_no"], 20).collect()}

    missing = lambda v: v is None or v != v
    assert len(got) == len(rows)
    for r in rows:
        want, filled = [], []
        for at, name in ((4, "t"), (5, "h")):
            v = r[at]
            if missing(v) and r[2] is not None:
                near = [
                    (abs((x[3] - r[3]).total_seconds()), x[3], x[0], x[1], x[at])
                    for x in rows
                    if x[2] == r[2] and not missing(x[at]) and abs((x[3] - r[3]).total_seconds()) <= 20
                ]
                if near:
                    v = min(near)[-1]
                    filled.append(name)
            want.append(v)
        assert repr(got[r[0], r[1]]) == repr((*want, filled))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filling_keeps_all_clean_lines(spark, data_root, folder):
    d = data_folder(data_root, folder)
    filled = observations.fill_missing_measures(spark, d)
    clean = clean_observations(read_table(spark, d, "raw_observations")).distinct()
    untouched = filled.where(F.size("filled") == 0).select(clean.columns)
    assert rows_of(untouched) == rows_of(clean)
    assert filled.select("source_file", "line_no").distinct().count() == filled.count() > clean.count()


def test_patient_reading(spark, scratch):
    """Texts made up for the test, each with what a second reading makes of it."""
    good = ("2026-09-03 07:05:09", "21 °C", "77%", "5 km/h")
    cases = [
        (0, " 2026-9-3T7:5:9Z", dt.datetime(2026, 9, 3, 7, 5, 9)),
        (0, "2026-09-31T07:05:09", None),
        (1, "68 °F", 20.0),
        (1, "21 °C", 21.0),
        (1, " 5e0 ", 5.0),
        (1, "21 °C now", None),
        (1, "NaN", None),
        (1, "N/A", None),
        (2, "77 %", 77.0),
        (2, None, None),
        (3, "5 km/h ↑", 5.0),
        (3, "10 mph", 16.09344),
        (3, "5 ↑", None),
        (3, "5 KM/H", None),
        (3, " No wind\n", 0.0),
    ]
    lines = [("f", i, 1, *good[:at], text, *good[at + 1 :]) for i, (at, text, _) in enumerate(cases)] + [("f", 99, 1, *good)]
    raw = spark.createDataFrame(lines, "source_file string, line_no int, station_id long, date string, temperature string, humidity string, wind_speed string")
    path = f"{scratch}/patient"
    rejects.store_lines(raw, path)
    found = {r.line_no: r for r in rejects.recover_lines(rejects.read_lines(spark, path, "rejected")).collect()}
    assert len(found) == len(cases)
    names = ("date", *MEASURES)
    for i, (at, text, want) in enumerate(cases):
        assert found[i].state == ("unreadable" if want is None else "recovered"), text
        assert found[i].repaired == [names[at]]
        if want is not None:
            assert found[i][names[at]] == (want if at == 0 else pytest.approx(want, rel=1e-6)), text


def test_recovery_adds_nothing_twice(spark, data_root, scratch):
    d, out = data_folder(data_root, "odd"), f"{scratch}/recovered"
    raw = read_table(spark, d, "raw_observations")
    first = rows_of(rejects.recover_rejected_observations(spark, d, out))
    assert first and rows_of(rejects.recover_rejected_observations(spark, d, out)) == first
    clean = clean_observations(raw)
    assert rejects.stored_observations(spark, out).count() == clean.count() + len(first)
    assert rejects.read_lines(spark, out, "unreadable").count() == raw.count() - clean.count() - len(first)
    assert rows_of(rejects.read_lines(spark, out, "clean").select(clean.columns)) == rows_of(clean)

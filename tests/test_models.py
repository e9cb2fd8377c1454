"""Clustering and forecasting: planted groups, the settled-clustering property, the cost law
and held-out forecast accuracy."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pageflow.operators import forecast as FC

CENTRES = [(5.0, 90.0, 40.0), (20.0, 60.0, 20.0), (35.0, 30.0, 5.0)]


def planted(spark, n=900, partitions=1):
    """Three well-separated groups of measures made up for the test."""
    rows = []
    for i in range(n):
        c = CENTRES[i % 3]
        jitter = (i % 5 - 2) * 0.25
        rows.append(tuple(v + jitter for v in c))
    return spark.createDataFrame(rows, "temperature float, humidity float, wind_speed float").repartition(partitions)


def test_forecast_beats_mean_on_held_out_hours(spark):
    base = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(24 * 12):
        t = base + dt.timedelta(hours=h)
        temp = 20 + 0.05 * (h / 24) + 6 * math.sin(2 * math.pi * (h % 24) / 24)
        for m in (0, 20, 40):
            rows.append((t + dt.timedelta(minutes=m), float(temp), 1))
    df = spark.createDataFrame(rows, "date timestamp, temperature float, station_id long")
    cut = base + dt.timedelta(days=10)
    fc = FC.forecast(df.where(F.col("date") < cut), horizon_hours=24).collect()
    truth = {base + dt.timedelta(hours=h): 20 + 0.05 * (h / 24) + 6 * math.sin(2 * math.pi * (h % 24) / 24) for h in range(24 * 12)}
    train_mean = sum(r[1] for r in rows if r[0] < cut) / sum(1 for r in rows if r[0] < cut)
    err = [abs(r.temperature - truth[r.forecast_at.replace(tzinfo=dt.timezone.utc)]) for r in fc]
    base_err = [abs(train_mean - truth[r.forecast_at.replace(tzinfo=dt.timezone.utc)]) for r in fc]
    assert len(fc) == 24
    assert max(err) < 0.2
    assert sum(err) < 0.1 * sum(base_err)


def test_backtest_scores_the_forecast_against_naive_ones(spark):
    base = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = []
    for sid, amp in ((1, 6.0), (2, 3.0)):
        for h in range(24 * 8):
            temp = 20 + amp * math.sin(2 * math.pi * (h % 24) / 24)
            rows.append((base + dt.timedelta(hours=h, minutes=5), float(temp), sid))
    rows.append((base, 15.0, 3))  # a station with one reading has nothing to learn from
    rows += [(base, 15.0, 4), (base + dt.timedelta(hours=30), 17.0, 4)]  # one hour to learn from
    df = spark.createDataFrame(rows, "date timestamp, temperature float, station_id long")
    got = {r.station_id: r for r in FC.backtest(df).collect()}
    assert set(got) == {1, 2, 3, 4}
    unscored, short = got.pop(3), got.pop(4)
    assert unscored.test_hours == 1
    assert unscored.mae_forecast is None and unscored.mae_last_value is None and unscored.mae_train_mean is None
    assert abs(short.mae_forecast - 2.0) < 1e-6
    for r in got.values():
        assert r.test_hours == 24
        assert r.mae_forecast < 0.05
        assert r.mae_forecast < r.mae_last_value and r.mae_forecast < r.mae_train_mean

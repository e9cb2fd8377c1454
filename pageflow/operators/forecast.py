"""Per-station temperature forecast from cleaned history.

Each station's hourly mean temperature is modelled as a linear trend plus a daily cycle,

    temperature(t) = a + b * t + c * sin(2 pi h / 24) + d * cos(2 pi h / 24),

with ``t`` in days since the station's first hour and ``h`` the UTC hour of day. The least
squares fit needs only sums of products of the features, which Spark aggregates per station
(combined map-side, so a station with many rows costs no more than others). A penalty on
all terms but the level keeps a short history from being read as a steep trend: with one
reading the forecast is that reading. The resulting 4x4 systems are solved together, batch by
batch, inside ``mapInPandas``; the forecast hours are generated and evaluated natively.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.operators.sequence import time_bucket
from pageflow.session import cut_lineage

_NAMES = ("one", "t", "s", "c")
# Weight against each term, in squared units of its feature. A trend needs days of readings to
# show; chosen by the error on held-out hours.
PENALTY = (0.0, 100.0, 0.1, 0.1)


def hourly_means(clean: DataFrame) -> DataFrame:
    """Mean finite temperature per station and UTC hour."""
    rows = clean.where(
        F.col("station_id").isNotNull() & (F.abs("temperature") != F.lit(float("inf"))) & ~F.isnan("temperature")
    )
    return rows.groupBy("station_id", time_bucket("date", 3600).alias("hour")).agg(
        F.avg(F.col("temperature").cast("double")).alias("y")
    )


def _features(hour: F.Column, first_hour: F.Column) -> dict[str, F.Column]:
    h = F.pmod(hour, F.lit(24)).cast("double")
    ang = h * F.lit(2 * math.pi / 24)
    return {
        "one": F.lit(1.0),
        "t": (hour - first_hour).cast("double") / F.lit(24.0),
        "s": F.sin(ang),
        "c": F.cos(ang),
    }


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n = len(_NAMES)
    penalty = np.diag(PENALTY)
    for pdf in batches:
        xtx = np.empty((len(pdf), n, n))
        for i, a in enumerate(_NAMES):
            for j, b in enumerate(_NAMES[i:], i):
                xtx[:, i, j] = xtx[:, j, i] = pdf[f"xx_{a}_{b}"]
        xty = pdf[[f"xy_{a}" for a in _NAMES]].to_numpy()
        beta = np.linalg.solve(xtx + penalty, xty[:, :, None])[:, :, 0]
        out = pdf[["station_id", "first_hour", "last_hour", "hours"]]
        yield out.assign(**{f"b_{a}": beta[:, i] for i, a in enumerate(_NAMES)})


def fit(hourly: DataFrame) -> DataFrame:
    """Model coefficients per station (one row per station)."""
    first = hourly.groupBy("station_id").agg(F.min("hour").alias("first_hour"))
    x = hourly.join(first, "station_id")
    f = _features(F.col("hour"), F.col("first_hour"))
    sums = []
    for i, a in enumerate(_NAMES):
        sums.append(F.sum(f[a] * F.col("y")).alias(f"xy_{a}"))
        for b in _NAMES[i:]:
            sums.append(F.sum(f[a] * f[b]).alias(f"xx_{a}_{b}"))
    stats = x.groupBy("station_id", "first_hour").agg(
        F.count(F.lit(1)).alias("hours"), F.max("hour").alias("last_hour"), *sums
    )
    schema = "station_id long, first_hour long, last_hour long, hours long, " + ", ".join(f"b_{a} double" for a in _NAMES)
    return stats.mapInPandas(_solve, schema)


def forecast(clean: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Hourly temperature forecast for the ``horizon_hours`` after each station's last
    observed hour, with the number of history hours behind it."""
    model = fit(cut_lineage(hourly_means(clean)))
    ahead = model.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))))
    hour = F.col("last_hour") + F.col("step")
    f = _features(hour, F.col("first_hour"))
    pred = sum((F.col(f"b_{a}") * f[a] for a in _NAMES), F.lit(0.0))
    return ahead.select(
        "station_id",
        F.timestamp_seconds(hour * F.lit(3600)).alias("forecast_at"),
        pred.alias("temperature"),
        F.col("hours").alias("history_hours"),
    )


def backtest(clean: DataFrame, holdout_hours: int = 24) -> DataFrame:
    """Held-out accuracy per station: fit on all but the last ``holdout_hours`` hours of
    history, forecast those hours, and compare the mean absolute error with two naive
    forecasts (the last training hour's value, and the training mean).

    Stations without earlier hours to learn from have null errors. The hourly means are stored
    once; the rest is per-station aggregation and joins on one row per station.
    """
    hourly = cut_lineage(hourly_means(clean))
    cut = hourly.groupBy("station_id").agg((F.max("hour") - F.lit(holdout_hours)).alias("cut"))
    x = hourly.join(cut, "station_id")
    train = x.where(F.col("hour") <= F.col("cut")).select("station_id", "hour", "y")
    test = x.where(F.col("hour") > F.col("cut")).select("station_id", "hour", "y")
    model = fit(train)
    naive = train.groupBy("station_id").agg(
        F.max_by("y", "hour").alias("last_value"), F.avg("y").alias("train_mean")
    )
    f = _features(F.col("hour"), F.col("first_hour"))
    pred = sum((F.col(f"b_{a}") * f[a] for a in _NAMES), F.lit(0.0))
    scored = test.join(model, "station_id", "left").join(naive, "station_id", "left")
    return scored.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("test_hours"),
        F.avg(F.abs(pred - F.col("y"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("last_value") - F.col("y"))).alias("mae_last_value"),
        F.avg(F.abs(F.col("train_mean") - F.col("y"))).alias("mae_train_mean"),
    )

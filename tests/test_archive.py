"""Archive merge: idempotence, untouched rows, and an atomic replace."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pageflow.operators.merge import upsert
from pageflow.plans import archive
from conftest import data_folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_twice_changes_nothing(spark, data_root, scratch):
    d = data_folder(data_root, "odd")
    root = f"{scratch}/archive-twice"
    first = rows(archive.upsert_weather_archive(spark, d, root))
    again = rows(archive.merge_into(spark, root, archive.merge_source(spark, d)))
    assert first == again


def test_rows_outside_the_source_stay_exactly(spark, scratch):
    # Archive rows made up for the test: repeats, a conflicting version, NULL stations.
    t0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    loaded = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    schema = "date timestamp, temperature float, humidity float, wind_speed float, station_id long, loaded_at timestamp"
    target = spark.createDataFrame(
        [
            (t0, 1.0, 2.0, 3.0, 1, loaded),
            (t0, 1.0, 2.0, 3.0, 1, loaded),
            (t0, 9.0, 2.0, 3.0, 1, loaded),
            (t0, 5.0, 5.0, 5.0, None, loaded),
            (t0, 5.0, 5.0, 5.0, None, loaded),
            (t0, 7.0, 7.0, 7.0, 2, loaded),
        ],
        schema,
    )
    source = spark.createDataFrame([(1, t0, 4.0, 4.0, 4.0)], "station_id long, date timestamp, temperature float, humidity float, wind_speed float")
    merged = rows(upsert(target, source, dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)))
    naive = lambda x: x.replace(tzinfo=None)
    assert merged == sorted(
        [
            (naive(t0), 5.0, 5.0, 5.0, None, naive(loaded)),
            (naive(t0), 5.0, 5.0, 5.0, None, naive(loaded)),
            (naive(t0), 7.0, 7.0, 7.0, 2, naive(loaded)),
            (naive(t0), 4.0, 4.0, 4.0, 1, dt.datetime(2026, 12, 15)),
        ],
        key=repr,
    )


def stored_files(root):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files if "day=" in at}


def made_up(spark, *cells):
    """Source rows of station 1: (day of September, temperature)."""
    rows = [(1, dt.datetime(2026, 9, day, tzinfo=dt.timezone.utc), t, 2.0, 3.0) for day, t in cells]
    return spark.createDataFrame(rows, "station_id long, date timestamp, temperature float, humidity float, wind_speed float")


def test_merge_rewrites_only_the_days_it_touches(spark, scratch):
    root = f"{scratch}/archive-days"
    archive.store_by_day(made_up(spark, (1, 1.0), (2, 2.0), (3, 3.0)).withColumn("loaded_at", F.col("date")), root)
    before = stored_files(root)
    merged = archive.merge_into(spark, root, made_up(spark, (2, 20.0), (4, 40.0)))
    assert sorted((r.date.day, r.temperature) for r in merged.collect()) == [(1, 1.0), (2, 20.0), (3, 3.0), (4, 40.0)]
    after = stored_files(root)
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "day=2026-09-02" not in f}


def test_failed_merge_leaves_the_archive_as_it_was(spark, scratch):
    root = f"{scratch}/archive-failed"
    archive.store_by_day(made_up(spark, (1, 1.0), (2, 2.0)).withColumn("loaded_at", F.col("date")), root)
    before = rows(archive.read_archive(spark, root)), stored_files(root)

    def explode(x):
        raise RuntimeError("boom")

    bad = made_up(spark, (1, 10.0), (2, 20.0)).withColumn("temperature", F.udf(explode, "float")("temperature"))
    with pytest.raises(Exception):
        archive.merge_into(spark, root, bad)
    assert (rows(archive.read_archive(spark, root)), stored_files(root)) == before

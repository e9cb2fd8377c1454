"""Stations beside their neighbours, and the plan of a fetch run."""

import math
import random

import pytest

from pageflow.operators.nearby import nearby_pairs
from pageflow.plans import comparisons, targets
from pageflow.sources.tables import read_table


def distance_km(a, b):
    """By the angle between the points' unit vectors."""
    def vector(p):
        lat, lon = map(math.radians, p)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    return 6371 * math.acos(max(-1.0, min(1.0, sum(x * y for x, y in zip(vector(a), vector(b))))))


def test_nearby_pairs_equal_a_nested_loop(spark):
    """Places made up for the test, some around a pole and on both sides of the date line."""
    rng = random.Random(5)
    places = [(rng.uniform(-3, 3), rng.choice([-1, 1]) * rng.uniform(177, 180)) for _ in range(60)]
    places += [(rng.uniform(86, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(float("nan"), 0.0), (0.0, 181.0), (None, 179.0), (91.0, 179.0)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id long, latitude double, longitude double")
    got = sorted(tuple(r) for r in nearby_pairs(df, "id", 200.0).collect())
    expected = [(i, j) for i in range(100) for j in range(100) if i != j and distance_km(places[i], places[j]) <= 200]
    assert expected and got == expected


def test_neighbour_bias(spark):
    """Stations 1 to 3 lie close together; 4 is far off and 5 has no readings."""
    stations = spark.createDataFrame(
        [(1, 10.0, 20.0), (2, 10.5, 20.0), (3, 10.0, 20.5), (4, -60.0, 0.0), (5, 10.1, 20.1)], "station_id long, latitude double, longitude double"
    )
    means = spark.createDataFrame([(1, 0, 20.0), (2, 0, 22.0), (3, 0, 24.0), (1, 1, 20.0), (2, 1, 18.0), (1, 2, 5.0), (4, 0, 1.0)], "station_id long, hour long, mean double")
    got = {r[0]: tuple(r)[1:] for r in comparisons.neighbour_bias(stations, means, 200.0).collect()}
    assert got[1] == (3, 3, 2, pytest.approx(-0.5), pytest.approx(2.5))
    assert got[2] == (3, 2, 2, pytest.approx(-1.0), pytest.approx(1.0))
    assert got[4] == (0, 1, 0, None, None)
    assert got[5] == (3, 0, 0, None, None)


def test_bias_covers_every_station(spark, sf01):
    got = comparisons.station_bias_by_neighbours(spark, sf01).collect()
    assert sorted(r.station_id for r in got) == sorted(r[0] for r in read_table(spark, sf01, "stations").select("station_id").collect())
    assert any(r.compared_hours for r in got)


def test_fetch_plan(spark, sf001, scratch):
    out = f"{scratch}/plan"
    plan = targets.plan_fetch_run(spark, sf001, out).collect()
    kept = {tuple(r) for r in targets.validate_fetch_targets(spark, sf001).collect()}
    assert {tuple(r)[:5] for r in plan} == kept and len(plan) == len(kept)
    by_host = {}
    for r in plan:
        by_host.setdefault(r.host, []).append(r)
    for rows in by_host.values():
        rows.sort(key=lambda r: r.start_s)
        assert [r.start_s for r in rows] == list(range(len(rows)))
        order = [(r.last_fetched_at is not None, r.last_fetched_at or 0, r.target_id) for r in rows]
        assert order == sorted(order)
    assert any(r.last_fetched_at for r in plan)
    assert {tuple(r) for r in targets.validate_fetch_targets(spark, out).collect()} == kept

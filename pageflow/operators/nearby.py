"""Places near each other on the globe, found without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def _distance_km(a: str, b: str) -> Column:
    """The great-circle distance of two points with columns ``<a>_lat``, ``<a>_lon`` and so on."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{p}_{c}") for p in (a, b) for c in ("lat", "lon"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearby_pairs(places: DataFrame, key: str, max_km: float) -> DataFrame:
    """``(<key>, neighbour)``: both directions of every pair of places at most ``max_km`` apart.

    Places are put into cubes of that size in space, where poles and the date line are nothing
    special. A place's neighbours lie in its own cube or one next to it. Places whose ``latitude``
    or ``longitude`` is missing, NaN or out of range have no neighbours.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)  # NaN is above all numbers
    at = places.where(valid).select(key, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = at.select("*", *[F.floor(v * EARTH_KM / max_km).alias(name) for name, v in axes.items()])
    own = cubes.select(F.col(key), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), "x", "y", "z")
    for axis in axes:
        own = own.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    others = cubes.select(F.col(key).alias("neighbour"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "x", "y", "z")
    pairs = own.join(others, ["x", "y", "z"]).where(F.col(key) != F.col("neighbour"))
    return pairs.where(_distance_km("a", "b") <= max_km).select(key, "neighbour")

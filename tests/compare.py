"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "stations", "fetch_targets", "weather_pages", "catalog_pages", "site_pages",
    "raw_observations", "weather_archive",
)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df, digits=6):
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql, digits=6):
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same(df, con, sql, digits=6):
    a, b = spark_rows(df, digits), duck_rows(con, sql, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"

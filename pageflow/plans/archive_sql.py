"""Reference SQL (DuckDB dialect) for the archive jobs, used by the tests."""

from pageflow.plans.observations_sql import TYPED_OBSERVATIONS_SQL

_COMPLETE = (
    "t_date IS NOT NULL AND t_temperature IS NOT NULL AND NOT isnan(t_temperature) "
    "AND t_humidity IS NOT NULL AND NOT isnan(t_humidity) "
    "AND t_wind_speed IS NOT NULL AND NOT isnan(t_wind_speed)"
)

# The merge source: latest cleaned row per (station_id, date).
MERGE_SOURCE_SQL = f"""
SELECT date, temperature, humidity, wind_speed, station_id FROM (
  SELECT t_date AS date, t_temperature AS temperature, t_humidity AS humidity,
         t_wind_speed AS wind_speed, station_id,
         row_number() OVER (PARTITION BY station_id, t_date
                            ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
  FROM ({TYPED_OBSERVATIONS_SQL}) WHERE {_COMPLETE} AND station_id IS NOT NULL) WHERE rn = 1
"""

# The archive after merging the source into it.
UPSERT_WEATHER_ARCHIVE_SQL = f"""
WITH src AS ({MERGE_SOURCE_SQL})
SELECT date, temperature, humidity, wind_speed, station_id, loaded_at FROM weather_archive a
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.station_id = a.station_id AND s.date = a.date)
UNION ALL
SELECT date, temperature, humidity, wind_speed, station_id, TIMESTAMPTZ '2026-12-15 00:00:00+00' FROM src
"""

# Archive rows that the merge would change.
ARCHIVE_CHANGES_SQL = f"""
WITH src AS ({MERGE_SOURCE_SQL})
SELECT a.station_id, a.date, a.temperature AS old_temperature, s.temperature AS new_temperature,
  a.humidity AS old_humidity, s.humidity AS new_humidity, a.wind_speed AS old_wind_speed,
  s.wind_speed AS new_wind_speed
FROM weather_archive a JOIN src s ON a.station_id = s.station_id AND a.date = s.date
WHERE a.temperature IS DISTINCT FROM s.temperature OR a.humidity IS DISTINCT FROM s.humidity
   OR a.wind_speed IS DISTINCT FROM s.wind_speed
"""

# Keys loaded more than once into the archive.
ARCHIVE_KEY_CONFLICTS_SQL = """
SELECT station_id, date, count(*) AS rows,
  count(DISTINCT {'t': temperature, 'h': humidity, 'w': wind_speed}) AS versions
FROM weather_archive WHERE station_id IS NOT NULL GROUP BY station_id, date HAVING count(*) >= 2
"""

"""Reference SQL (DuckDB dialect) for the observation jobs, used by the tests as an
independent statement of each result. Tables are views named after the stored tables.

The typing is restated here with DuckDB's own functions rather than shared with the Spark
code, so a test compares two separate implementations.
"""

_WS = r"[\t\n\x0B\f\r ]"
_FLOAT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
_DATE = r"^[\t\n\x0B\f\r ]*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"


def _measure(col: str, unit: str) -> str:
    stripped = f"regexp_replace(regexp_replace({col}, '{_WS}*{unit}', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({stripped}, '{_FLOAT}') THEN TRY_CAST({stripped} AS FLOAT) END"


# Raw observation lines with typed copies of the four fields (t_date, t_temperature, ...).
TYPED_OBSERVATIONS_SQL = f"""
SELECT *,
  timezone('UTC', try_strptime(regexp_extract("date", '{_DATE}', 1), '%Y-%m-%d %H:%M:%S')) AS t_date,
  {_measure('temperature', '°C')} AS t_temperature,
  {_measure('humidity', '%')} AS t_humidity,
  {_measure('wind_speed', 'km/h')} AS t_wind_speed
FROM raw_observations
"""

_COMPLETE = (
    "t_date IS NOT NULL AND t_temperature IS NOT NULL AND NOT isnan(t_temperature) "
    "AND t_humidity IS NOT NULL AND NOT isnan(t_humidity) "
    "AND t_wind_speed IS NOT NULL AND NOT isnan(t_wind_speed)"
)

# Cleaned observations: typed rows with every field usable.
CLEAN_OBSERVATIONS_SQL = f"""
SELECT t_date AS date, t_temperature AS temperature, t_humidity AS humidity,
       t_wind_speed AS wind_speed, station_id, source_file, line_no
FROM ({TYPED_OBSERVATIONS_SQL}) WHERE {_COMPLETE}
"""

# Rows read and rows kept by cleaning.
OBSERVATION_ROW_AUDIT_SQL = f"""
SELECT count(*) AS rows_read, count(*) FILTER (WHERE {_COMPLETE}) AS rows_kept
FROM ({TYPED_OBSERVATIONS_SQL})
"""

_CAUSES = " UNION ALL ".join(
    f"""SELECT '{f}' AS field,
      count(*) FILTER (WHERE "{f}" IS NULL) AS raw_null,
      count(*) FILTER (WHERE "{f}" IS NOT NULL AND t_{f} IS NULL) AS unparsed,
      count(*) FILTER (WHERE t_{f} IS NOT NULL AND {'false' if f == 'date' else f'isnan(t_{f})'}) AS nan,
      count(*) FILTER (WHERE t_{f} IS NOT NULL AND NOT {'false' if f == 'date' else f'isnan(t_{f})'}) AS parsed
    FROM typed"""
    for f in ("date", "temperature", "humidity", "wind_speed")
)

# Per field: missing, unreadable, NaN and parsed value counts.
MEASURE_NULL_CAUSES_SQL = f"WITH typed AS ({TYPED_OBSERVATIONS_SQL}) {_CAUSES}"

# Rejected lines with the first field that failed.
QUARANTINE_OBSERVATIONS_SQL = f"""
SELECT source_file, line_no, station_id, "date", temperature, humidity, wind_speed,
  CASE WHEN t_date IS NULL THEN 'date'
       WHEN t_temperature IS NULL OR isnan(t_temperature) THEN 'temperature'
       WHEN t_humidity IS NULL OR isnan(t_humidity) THEN 'humidity'
       ELSE 'wind_speed' END AS reject_field
FROM ({TYPED_OBSERVATIONS_SQL}) WHERE NOT ({_COMPLETE})
"""

# Distinct raw lines.
DEDUPE_RAW_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM raw_observations"

# First five cleaned rows in the load check's order.
PREVIEW_WEATHER_SQL = f"""
SELECT * FROM ({CLEAN_OBSERVATIONS_SQL})
ORDER BY date, station_id NULLS FIRST, source_file, line_no LIMIT 5
"""

# Each station's latest cleaned row.
LATEST_READING_PER_STATION_SQL = f"""
SELECT station_id, date, temperature, humidity, wind_speed, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date DESC, source_file DESC, line_no DESC) AS rn
  FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE station_id IS NOT NULL) WHERE rn = 1
"""

_PER_LINE = f"SELECT DISTINCT * FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE station_id IS NOT NULL"

# Daily per-station summaries over one row per line.
STATION_DAILY_STATS_SQL = f"""
SELECT station_id, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS readings,
  min(temperature) AS min_temperature, avg(temperature) AS avg_temperature,
  max(temperature) AS max_temperature, avg(humidity) AS avg_humidity, max(wind_speed) AS max_wind_speed
FROM ({_PER_LINE}) GROUP BY ALL
"""

# Lines that landed more than a day after their date.
LATE_OBSERVATIONS_SQL = f"""
SELECT DISTINCT source_file, line_no, station_id, t_date AS date, ingested_at,
  CAST(floor((epoch_us(ingested_at) - epoch_us(t_date)) / 1000000) AS BIGINT) AS delay_s
FROM ({TYPED_OBSERVATIONS_SQL})
WHERE t_date IS NOT NULL AND epoch_us(ingested_at) - epoch_us(t_date) > 86400000000
"""

# Gaps over an hour between consecutive distinct dates of a station.
OBSERVATION_GAPS_SQL = f"""
SELECT station_id, prev AS gap_start, date AS gap_end,
  CAST((epoch_us(date) - epoch_us(prev)) // 1000000 AS BIGINT) AS gap_s
FROM (SELECT station_id, date, lag(date) OVER (PARTITION BY station_id ORDER BY date) AS prev
      FROM (SELECT DISTINCT station_id, date FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE station_id IS NOT NULL))
WHERE prev IS NOT NULL AND epoch_us(date) - epoch_us(prev) > 3600000000
"""

# Trailing one-hour count and mean temperature per reading.
ROLLING_HOURLY_TEMPERATURE_SQL = f"""
SELECT source_file, line_no, station_id, date, temperature,
  count(*) OVER w AS readings_1h, avg(temperature) OVER w AS avg_temperature_1h
FROM ({_PER_LINE})
WINDOW w AS (PARTITION BY station_id ORDER BY epoch_us(date) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
"""

# Runs of ten or more identical consecutive readings per station.
REPEATED_READING_RUNS_SQL = f"""
WITH o AS (
  SELECT *, CASE WHEN lag(temperature) OVER w = temperature AND lag(humidity) OVER w = humidity
                  AND lag(wind_speed) OVER w = wind_speed THEN 0 ELSE 1 END AS brk
  FROM ({_PER_LINE}) WINDOW w AS (PARTITION BY station_id ORDER BY date, source_file, line_no)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY station_id ORDER BY date, source_file, line_no
                               ROWS UNBOUNDED PRECEDING) AS grp FROM o)
SELECT station_id, min(date) AS run_start, max(date) AS run_end, count(*) AS readings,
  min(temperature) AS temperature, min(humidity) AS humidity, min(wind_speed) AS wind_speed
FROM g GROUP BY station_id, grp HAVING count(*) >= 10
"""

# Cleaned rows with station details.
OBSERVATIONS_WITH_STATION_SQL = f"""
SELECT c.date, c.temperature, c.humidity, c.wind_speed, c.station_id, c.source_file, c.line_no,
  s.name, s.city, s.country_code, s.latitude, s.longitude, s.timezone
FROM ({CLEAN_OBSERVATIONS_SQL}) c JOIN stations s ON c.station_id = s.station_id
"""

# Stations with no cleaned row.
STATIONS_WITHOUT_READINGS_SQL = f"""
SELECT station_id, name FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_OBSERVATIONS_SQL}) c WHERE c.station_id = s.station_id)
"""

# Raw line counts for missing or unknown station ids.
UNKNOWN_STATION_OBSERVATIONS_SQL = """
SELECT station_id, count(*) AS rows FROM raw_observations r
WHERE station_id IS NULL OR NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.station_id)
GROUP BY station_id
"""

# Daily summaries on each station's local calendar.
STATION_LOCAL_DAILY_STATS_SQL = f"""
SELECT c.station_id, CAST(timezone(s.timezone, c.date) AS DATE) AS local_day, s.timezone,
  count(*) AS readings, min(temperature) AS min_temperature, avg(temperature) AS avg_temperature,
  max(temperature) AS max_temperature, avg(humidity) AS avg_humidity, max(wind_speed) AS max_wind_speed
FROM ({_PER_LINE}) c JOIN stations s ON c.station_id = s.station_id
GROUP BY c.station_id, CAST(timezone(s.timezone, c.date) AS DATE), s.timezone
"""

# Per station: polls, successes, last successful poll, readings and last reading.
STATION_FETCH_HEALTH_SQL = f"""
SELECT s.station_id, s.name, coalesce(p.polls, 0) AS polls, coalesce(p.ok_polls, 0) AS ok_polls,
  p.last_ok_poll_at, coalesce(r.readings, 0) AS readings, r.last_reading_at
FROM stations s
LEFT JOIN (SELECT station_id, count(*) AS polls, count(*) FILTER (WHERE status = 200) AS ok_polls,
                  max(fetched_at) FILTER (WHERE status = 200) AS last_ok_poll_at
           FROM weather_pages GROUP BY station_id) p ON p.station_id = s.station_id
LEFT JOIN (SELECT station_id, count(*) AS readings, max(date) AS last_reading_at
           FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE station_id IS NOT NULL GROUP BY station_id) r
  ON r.station_id = s.station_id
"""

# Hourly per-station statistics over all cleaned rows (repeats counted).
STREAM_HOURLY_STATION_STATS_SQL = f"""
SELECT station_id, to_timestamp(floor(epoch(date) / 3600) * 3600) AS window_start,
  to_timestamp(floor(epoch(date) / 3600) * 3600 + 3600) AS window_end,
  count(*) AS readings, avg(temperature) AS avg_temperature, max(wind_speed) AS max_wind_speed
FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE station_id IS NOT NULL
GROUP BY station_id, floor(epoch(date) / 3600)
"""

# Cleaned rows with their UTC day, as the day-partitioned table holds them.
BACKFILL_WEATHER_BY_DAY_SQL = f"""
SELECT *, CAST(timezone('UTC', date) AS DATE) AS day FROM ({CLEAN_OBSERVATIONS_SQL})
"""

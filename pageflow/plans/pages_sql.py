"""Reference SQL (DuckDB dialect) for the page-poll jobs that need no markup parsing, used
by the tests."""

# Each URL's first failed poll and the number of polls before it.
FIRST_FAILURE_PER_URL_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) - 1 AS before,
                  status IS NULL OR status <> 200 AS failed FROM weather_pages),
f AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS k FROM o WHERE failed)
SELECT url, page_id, fetched_at, status, error, before AS polls_before FROM f WHERE k = 1
"""

# Poll count and spacing per URL.
POLL_INTERVALS_SQL = """
WITH g AS (SELECT url, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at))) // 1000000 AS gap
           FROM weather_pages)
SELECT url, count(*) AS polls, min(gap) AS min_gap_s, avg(gap) AS avg_gap_s, max(gap) AS max_gap_s FROM g GROUP BY url
"""

# Polls per host by outcome.
POLL_OUTCOMES_BY_HOST_SQL = """
SELECT lower(regexp_extract(url, '://([^/]*)', 1)) AS host, count(*) AS polls,
  count(*) FILTER (WHERE status = 200) AS ok,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
  count(*) FILTER (WHERE status IS NULL) AS no_response
FROM weather_pages GROUP BY 1
"""

# Runs of polls separated by pauses of more than a minute.
POLL_RUNS_SQL = """
WITH o AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL
                           OR epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) > 60000000 THEN 1 ELSE 0 END AS brk
           FROM weather_pages WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY url ORDER BY fetched_at, page_id ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT url, min(fetched_at) AS run_start, max(fetched_at) AS run_end, count(*) AS polls,
  count(*) FILTER (WHERE status = 200) AS ok_polls
FROM g GROUP BY url, run
"""

# Stations without a successful poll.
STATIONS_NEVER_POLLED_OK_SQL = """
SELECT s.station_id, s.page_url, (SELECT count(*) FROM weather_pages w WHERE w.station_id = s.station_id) AS polls
FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM weather_pages w WHERE w.station_id = s.station_id AND w.status = 200)
"""

# Polls, failed polls and the latest failure per URL.
STREAM_POLL_FAILURES_SQL = """
SELECT url, count(*) AS polls, count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
  max(fetched_at) FILTER (WHERE status IS NULL OR status <> 200) AS last_failure_at
FROM weather_pages GROUP BY url
"""

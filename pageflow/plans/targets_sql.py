"""Reference SQL (DuckDB dialect) for the fetch-target jobs, used by the tests."""

_SPACE = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?]*)(.*)$"
_DEFRAG = rf"regexp_replace(regexp_replace(url, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '(?s)#.*$', '')"
_NORMAL = (
    f"CASE WHEN regexp_matches({_DEFRAG}, '{_PARTS}') THEN "
    f"lower(regexp_extract({_DEFRAG}, '{_PARTS}', 1)) || '://' || lower(regexp_extract({_DEFRAG}, '{_PARTS}', 2)) "
    f"|| regexp_extract({_DEFRAG}, '{_PARTS}', 3) ELSE {_DEFRAG} END"
)

# Fetch targets with their URL in normal form.
NORMALIZED_TARGETS_SQL = f"SELECT *, {_NORMAL} AS normal_url FROM fetch_targets"

# One usable active target per normal URL, the smallest id winning.
VALIDATE_FETCH_TARGETS_SQL = f"""
SELECT normal_url AS url, target_id, kind, station_id, user_agent FROM (
  SELECT *, row_number() OVER (PARTITION BY normal_url ORDER BY target_id) AS rn
  FROM ({NORMALIZED_TARGETS_SQL})
  WHERE active AND url IS NOT NULL AND regexp_matches(normal_url, '^https?://[^/?]')) WHERE rn = 1
"""

# Normal URLs held by two or more targets.
DUPLICATE_TARGET_URLS_SQL = f"""
SELECT normal_url AS url, count(*) AS n_targets, list_sort(list(target_id)) AS target_ids
FROM ({NORMALIZED_TARGETS_SQL}) WHERE url IS NOT NULL GROUP BY normal_url HAVING count(*) >= 2
"""

"""Reference SQL (DuckDB dialect) for the economic-release jobs in ``releases``.

Each constant states what the matching job returns over the landed tables,
registered as views under their table names.  The tests run both and compare.
"""

from __future__ import annotations

CLEAN_RELEASES_SQL = r"""
WITH first_ids AS (
  SELECT batch_id, arg_min_null(id, seq) AS first_id FROM releases GROUP BY batch_id),
kept AS (
  SELECT r.* FROM releases r JOIN first_ids b USING (batch_id)
  WHERE NOT (b.first_id IS NULL)
    AND r.actual IS NOT NULL AND r.actual <> ''),
typed AS (
  SELECT *, CASE WHEN regexp_matches(time, '^\d{2}:\d{2}$')
                 THEN coalesce(try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M'),
                               try_strptime(date, '%d/%m/%Y'))
                 ELSE try_strptime(date, '%d/%m/%Y') END AS ts
  FROM kept)
SELECT seq, batch_id, id, country, event, ts, actual, forecast, previous
FROM typed WHERE ts IS NOT NULL
"""

MATCH_WATCHLIST_SQL = f"""
SELECT c.seq, w.ordinal, c.batch_id, w.country, w.prefix AS indicator, c.ts,
       c.actual, c.forecast, c.previous
FROM ({CLEAN_RELEASES_SQL}) c
JOIN (SELECT DISTINCT country, prefix, ordinal FROM watchlist) w
  ON starts_with(c.event, w.prefix)
"""

LATEST_RELEASE_SQL = f"""
SELECT country, indicator, ts, seq, actual, forecast, previous FROM (
  SELECT *, row_number() OVER (PARTITION BY country, indicator, ts ORDER BY seq DESC) AS rn
  FROM ({MATCH_WATCHLIST_SQL}))
WHERE rn = 1
"""

RELEASE_HISTORY_SQL = f"""
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country, indicator, ts, batch_id
                                 ORDER BY seq DESC) AS rn
    FROM ({MATCH_WATCHLIST_SQL}))
  WHERE rn = 1)
SELECT country, indicator, ts,
       arg_min(actual, batch_id) FILTER (WHERE actual IS NOT NULL) AS actual,
       arg_min(forecast, batch_id) FILTER (WHERE forecast IS NOT NULL) AS forecast,
       arg_min(previous, batch_id) FILTER (WHERE previous IS NOT NULL) AS previous
FROM counted GROUP BY country, indicator, ts
"""

"""Reference SQL (DuckDB dialect) for the bar refresh jobs in ``refresh``.

Each constant states what the matching job returns over the landed tables,
registered as views under their table names.  The tests run both and compare.
"""

from __future__ import annotations

from sectorflow.plans.market_sql import TICKER_MAP_SQL

_ALL_NULL = ("open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL "
             "AND adj_close IS NULL AND volume IS NULL")

BAR_INGEST_REPORT_SQL = f"""
WITH per_ticker AS (
  SELECT batch_id, ticker, bool_and({_ALL_NULL}) AS failed, min(fetched_at) AS ts
  FROM bar_feed GROUP BY batch_id, ticker)
SELECT batch_id, min(ts) AS fetched_at, count(*) AS n_tickers,
       count(*) FILTER (WHERE failed) AS n_failed,
       coalesce(list_sort(list(ticker) FILTER (WHERE failed)), []::VARCHAR[]) AS failed,
       count(*) FILTER (WHERE failed) >= 10 AS over_budget
FROM per_ticker GROUP BY batch_id
"""

BAR_VALIDATION_SQL = f"""
WITH known AS (SELECT DISTINCT ticker FROM ({TICKER_MAP_SQL}) WHERE ticker IS NOT NULL),
checked AS (
  SELECT f.batch_id, f.seq, f.ticker, f.date,
         list_filter([
           CASE WHEN k.ticker IS NULL THEN 'unknown_ticker' END,
           CASE WHEN {_ALL_NULL.replace('open', 'f.open')} THEN 'all_null' END,
           CASE WHEN coalesce(f.open <= 0, false) OR coalesce(f.high <= 0, false)
                  OR coalesce(f.low <= 0, false) OR coalesce(f.close <= 0, false)
                THEN 'nonpositive_price' END,
           CASE WHEN coalesce(f.volume < 0, false) THEN 'negative_volume' END,
           CASE WHEN coalesce(f.high < f.low, false) THEN 'high_below_low' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM bar_feed f LEFT JOIN known k ON f.ticker = k.ticker)
SELECT batch_id, seq, ticker, date, len(reasons) = 0 AS ok, reasons FROM checked
"""

MERGE_IF_NEWER_FUTURES_SQL = f"""
WITH night AS (SELECT * FROM bar_feed WHERE ticker = 'NIGHTF.F'),
orders AS (SELECT batch_id, min(fetched_at) AS b_ts FROM night GROUP BY batch_id),
rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, date ORDER BY seq DESC) AS rn
    FROM night WHERE NOT ({_ALL_NULL}))
  WHERE rn = 1),
ends AS (
  SELECT r.batch_id, o.b_ts, max(r.date) AS end_date
  FROM rows r JOIN orders o USING (batch_id) GROUP BY r.batch_id, o.b_ts),
applied AS (
  SELECT batch_id, b_ts FROM (
    SELECT *, max(end_date) OVER (ORDER BY b_ts, batch_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM ends)
  WHERE prior IS NULL OR end_date > prior),
versions AS (SELECT r.*, a.b_ts FROM rows r JOIN applied a USING (batch_id))
SELECT date,
       arg_min(open, (b_ts, batch_id)) FILTER (WHERE open IS NOT NULL) AS open,
       arg_min(high, (b_ts, batch_id)) FILTER (WHERE high IS NOT NULL) AS high,
       arg_min(low, (b_ts, batch_id)) FILTER (WHERE low IS NOT NULL) AS low,
       arg_min(close, (b_ts, batch_id)) FILTER (WHERE close IS NOT NULL) AS close,
       arg_min(adj_close, (b_ts, batch_id)) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
       arg_min(volume, (b_ts, batch_id)) FILTER (WHERE volume IS NOT NULL) AS volume
FROM versions GROUP BY date
"""

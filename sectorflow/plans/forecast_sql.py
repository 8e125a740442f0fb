"""Reference SQL (DuckDB dialect) for the feature, model and selection jobs.

Each constant states what the matching job returns, over the landed tables
registered as views under their names.  Tests run both and compare.
"""

from __future__ import annotations

from sectorflow.plans.market_sql import (
    BENCHMARK_SERIES_SQL, CLEAN_BARS_SQL, ETF_CLEAN_BARS_SQL, FFILL, LATEST_FETCH_BARS_SQL,
    LIQUIDITY_SCORE_SQL, PRICE_CAP_TURNOVER_SQL, W, _change, _r4, _ratio, clean_bars_sql)

ETF_SERIES_SQL = f"""
SELECT symbol, date, {_change('f', 'lag(f) OVER (' + W + ')')} AS ror_1,
       {_r4(_ratio('close - sma', 'sma'))} AS diffma_20,
       lead({_ratio('close - open', 'open')}) OVER ({W}) AS target1
FROM (SELECT *, last_value(close IGNORE NULLS) {FFILL} AS f,
             CASE WHEN count(close) OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                  THEN avg(close) OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma
      FROM ({ETF_CLEAN_BARS_SQL}))
"""

BENCHMARK_FEATURES_SQL = f"""
SELECT e.symbol, e.date, b.tpx_day_r, b.tpx_diffma_20, b.tpx_ror_1_std_20
FROM ({ETF_CLEAN_BARS_SQL}) e LEFT JOIN ({BENCHMARK_SERIES_SQL}) b USING (date)
"""

EXCESS_RETURN_SQL = f"""
SELECT e.symbol, e.date, e.ror_1 - b.bench_ror AS excess
FROM ({ETF_SERIES_SQL}) e LEFT JOIN ({BENCHMARK_SERIES_SQL}) b USING (date)
"""

_SECTOR_SERIES_SQL = f"""
SELECT e.symbol, e.date, e.diffma_20, e.ror_1 - b.bench_ror AS excess
FROM ({ETF_SERIES_SQL}) e LEFT JOIN ({BENCHMARK_SERIES_SQL}) b USING (date)
WHERE e.symbol IN (SELECT etf FROM sector_etfs)
"""

PEER_FEATURES_SQL = f"""
SELECT t.symbol AS target, t.date, p.etf AS peer, v.excess AS peer_excess,
       v.diffma_20 AS peer_diffma_20
FROM ({_SECTOR_SERIES_SQL}) t JOIN sector_etfs p ON p.etf <> t.symbol
LEFT JOIN ({_SECTOR_SERIES_SQL}) v ON v.symbol = p.etf AND v.date = t.date
"""

_OUTSIDE_CLEAN_SQL = clean_bars_sql(
    f"SELECT * FROM ({LATEST_FETCH_BARS_SQL}) WHERE symbol IN (SELECT symbol FROM instruments "
    f"WHERE kind IN ('fx', 'index', 'commodity', 'yield', 'future'))")

OVERNIGHT_FEATURES_SQL = f"""
SELECT symbol AS series, date,
       CASE WHEN symbol = 'NIGHTF' THEN {_ratio('close - open', 'open')}
            ELSE {_change('f', 'lag(f) OVER (' + W + ')')} END AS value
FROM (SELECT *, last_value({_r4('close')} IGNORE NULLS) {FFILL} AS f FROM ({_OUTSIDE_CLEAN_SQL}))
"""

ROR1_TRAINING_SPLIT_SQL = f"""
SELECT target, date, role, ror_1, target1 FROM (
  SELECT symbol AS target, date, ror_1, target1,
         CASE WHEN pos = 2 THEN 'score'
              WHEN pos > 2 AND isfinite(ror_1) AND isfinite(target1) THEN 'train' END AS role
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS pos
        FROM ({ETF_SERIES_SQL})))
WHERE role IS NOT NULL
"""

_ROR1_STD_SQL = f"""
SELECT s.*, st.mean, st.scale,
       CASE WHEN isfinite(s.ror_1) THEN (s.ror_1 - st.mean) / st.scale END AS z
FROM ({ROR1_TRAINING_SPLIT_SQL}) s LEFT JOIN (
  SELECT target, avg(ror_1) AS mean,
         CASE WHEN stddev_pop(ror_1) = 0 THEN 1.0 ELSE stddev_pop(ror_1) END AS scale
  FROM ({ROR1_TRAINING_SPLIT_SQL}) WHERE role = 'train' GROUP BY target) st USING (target)
"""

ROR1_STANDARDIZE_SQL = f"SELECT target, date, role, z, mean, scale FROM ({_ROR1_STD_SQL})"

ROR1_LASSO_MODELS_SQL = f"""
SELECT target, count(*) AS n_train, any_value(mean) AS mean, any_value(scale) AS scale,
       sign(covar_pop(z, target1)) * greatest(abs(covar_pop(z, target1)) - 0.00003, 0) AS coef,
       avg(target1) AS intercept
FROM ({_ROR1_STD_SQL}) WHERE role = 'train' GROUP BY target
"""

ROR1_PREDICTIONS_SQL = f"""
SELECT s.date, s.target, m.intercept + m.coef * s.z AS pred
FROM ({_ROR1_STD_SQL}) s JOIN ({ROR1_LASSO_MODELS_SQL}) m USING (target)
WHERE s.role = 'score'
"""

RANK_SECTORS_SQL = f"""
SELECT date, target, pred,
       rank() OVER (PARTITION BY date ORDER BY pred DESC) AS rank_buy,
       rank() OVER (PARTITION BY date ORDER BY pred ASC) AS rank_sell
FROM ({ROR1_PREDICTIONS_SQL}) WHERE pred IS NOT NULL
"""

SELECT_EXTREME_SECTORS_SQL = f"""
SELECT date, target, pred, CAST(CASE WHEN rank_buy <= 3 THEN 3 ELSE 1 END AS INTEGER) AS side,
       CASE WHEN rank_buy <= 3 THEN rank_buy ELSE rank_sell END AS rank
FROM ({RANK_SECTORS_SQL}) WHERE rank_buy <= 3 OR rank_sell <= 3
"""

PAGE_RESTRICTIONS_SQL = r"""
SELECT DISTINCT page_id, cells[1] AS symbol, CAST(strptime(cells[3], '%Y/%m/%d') AS DATE) AS effective_date
FROM (
  SELECT page_id, regexp_extract_all(r, '(?s)<td[^>]*>(.*?)</td>', 1) AS cells
  FROM (
    SELECT page_id, unnest(regexp_extract_all(
             regexp_extract(html, '(?s)<table border="1" cellspacing="0" cellpadding="3" width="100%">(.*?)</table>', 1),
             '(?s)<tr[^>]*>(.*?)</tr>', 1)) AS r
    FROM restriction_pages))
WHERE regexp_full_match(cells[1], '[0-9]+') AND try_strptime(cells[3], '%Y/%m/%d') IS NOT NULL
"""

RESTRICTION_LIST_SQL = f"SELECT DISTINCT symbol, effective_date FROM ({PAGE_RESTRICTIONS_SQL})"

NEXT_SESSION_SQL = """
SELECT f.fetched_at, min(c.session_date) AS next_session
FROM (SELECT DISTINCT fetched_at FROM bar_feed) f
LEFT JOIN trading_calendar c ON CAST(c.session_date AS TIMESTAMP) >= f.fetched_at
GROUP BY f.fetched_at
"""

_PICK_SESSION_SQL = """
SELECT d.date, min(c.session_date) AS session
FROM (SELECT DISTINCT date FROM {dates}) d
LEFT JOIN trading_calendar c ON CAST(c.session_date AS TIMESTAMP) >= CAST(d.date AS TIMESTAMP) + INTERVAL 18 HOUR
GROUP BY d.date
"""

RESTRICTED_SYMBOLS_SQL = f"""
SELECT DISTINCT s.date, s.session, r.symbol
FROM ({_PICK_SESSION_SQL.format(dates='pick_sheet')}) s
JOIN ({RESTRICTION_LIST_SQL}) r ON r.effective_date <= s.session
WHERE r.symbol IN (SELECT symbol FROM instruments WHERE kind = 'stock')
"""

SECTOR_CANDIDATES_SQL = f"""
WITH sel AS ({SELECT_EXTREME_SECTORS_SQL}),
ses AS ({_PICK_SESSION_SQL.format(dates='sel')}),
pages AS (SELECT * FROM restriction_pages WHERE contains(html, '<table border="1" cellspacing="0" cellpadding="3" width="100%">')),
newest AS (SELECT s.date, s.session, max_by(p.page_id, (p.fetched_at, p.page_id)) AS page_id
           FROM ses s JOIN pages p ON p.fetched_at <= CAST(s.date AS TIMESTAMP) + INTERVAL 18 HOUR GROUP BY ALL),
blocked AS (SELECT DISTINCT n.date, r.symbol FROM newest n
            JOIN ({PAGE_RESTRICTIONS_SQL}) r ON r.page_id = n.page_id AND r.effective_date <= n.session)
SELECT sel.date, sel.target AS etf, sel.side, i.symbol, i.ordinal
FROM sel JOIN sector_etfs e ON e.etf = sel.target
JOIN instruments i ON i.kind = 'stock' AND i.sector_id = e.sector_id
WHERE i.symbol IN (SELECT symbol FROM ({PRICE_CAP_TURNOVER_SQL}))
  AND NOT EXISTS (SELECT 1 FROM blocked b WHERE b.date = sel.date AND b.symbol = i.symbol)
"""

TOP_CONSTITUENTS_SQL = f"""
WITH liq AS ({LIQUIDITY_SCORE_SQL}),
cand AS ({SECTOR_CANDIDATES_SQL}),
scored AS (
  SELECT c.*, l.vol_value AS score FROM cand c
  JOIN liq l ON l.symbol = c.symbol
   AND l.date = (SELECT max(date) FROM liq WHERE date <= c.date)
  WHERE l.vol_value IS NOT NULL),
slotted AS (SELECT *, rank() OVER (PARTITION BY date, etf ORDER BY score DESC) AS slot FROM scored)
SELECT date, etf, side, slot, symbol, score FROM (
  SELECT *, row_number() OVER (PARTITION BY date, etf, slot ORDER BY ordinal) AS k
  FROM slotted WHERE slot <= 3)
WHERE k = 1
"""

REALIZED_RETURNS_SQL = f"""
WITH b AS ({LATEST_FETCH_BARS_SQL}),
nb AS (
  SELECT p.*, (SELECT min(date) FROM b WHERE b.symbol = p.symbol AND b.date > p.date) AS next_date
  FROM pick_sheet p)
SELECT nb.date, nb.etf, nb.slot, nb.symbol, nb.side, nb.next_date,
  CASE WHEN nb.side = 3 THEN
         CASE WHEN {_ratio('b.low - b.open', 'b.open')} < -0.01 THEN -0.01
              WHEN {_ratio('b.low - b.open', 'b.open')} IS NOT NULL
              THEN {_ratio('b.close - b.open', 'b.open')} END
       WHEN nb.side = 1 THEN
         CASE WHEN {_ratio('b.high - b.open', 'b.open')} > 0.01 THEN 0.01
              WHEN {_ratio('b.high - b.open', 'b.open')} IS NOT NULL
              THEN {_ratio('b.close - b.open', 'b.open')} END END AS realized
FROM nb LEFT JOIN b ON b.symbol = nb.symbol AND b.date = nb.next_date
"""

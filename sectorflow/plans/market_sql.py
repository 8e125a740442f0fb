"""Reference SQL (DuckDB dialect) for the market-data jobs in ``market``.

Each constant states what the matching job returns over the landed tables,
registered as views under their table names.  The tests run both and compare.
The statements are written for clarity, not speed: they are the specification.
"""

from __future__ import annotations

PRICE_COLS = ["open", "high", "low", "close", "adj_close"]


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} IS NULL OR {num} IS NULL OR {den} = 0 THEN NULL ELSE ({num}) / ({den}) END"


def _change(cur: str, prev: str) -> str:
    return (f"CASE WHEN {cur} IS NULL OR {prev} IS NULL THEN NULL "
            f"WHEN {prev} = 0 THEN CASE WHEN {cur} > 0 THEN 'inf'::DOUBLE "
            f"WHEN {cur} < 0 THEN '-inf'::DOUBLE END ELSE {cur} / {prev} - 1 END")


def _r4(x: str) -> str:
    return f"round_even(({x}) * 10000, 0) / 10000"


W = "PARTITION BY symbol ORDER BY date"
FFILL = f"OVER ({W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

TICKER_MAP_SQL = """
SELECT symbol, kind,
       coalesce(CASE symbol WHEN 'US10Y' THEN '10USY.B' WHEN 'JP10Y' THEN '10JPY.B'
                            WHEN 'NIGHTF' THEN 'NIGHTF.F' END,
                CASE WHEN kind IN ('stock', 'etf') THEN CAST(code AS VARCHAR) || '.T'
                     WHEN kind = 'fx' THEN symbol || '=X'
                     WHEN kind IN ('index', 'benchmark') THEN '^' || symbol
                     WHEN kind = 'commodity' THEN symbol || '=F' END) AS ticker,
       ordinal
FROM instruments
"""

LATEST_FETCH_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, adj_close, volume FROM (
  SELECT m.symbol, f.*, row_number() OVER (PARTITION BY m.symbol, f.date
           ORDER BY f.fetched_at DESC, f.batch_id DESC, f.seq DESC) AS rn
  FROM bar_feed f JOIN ({TICKER_MAP_SQL}) m ON f.ticker = m.ticker)
WHERE rn = 1
"""


def clean_bars_sql(bars_sql: str) -> str:
    """Cleaning steps 1 to 6 over the rows of ``bars_sql``."""
    present = ", ".join(f"count({c}) OVER (PARTITION BY symbol) > 0 AS p_{c}" for c in PRICE_COLS)
    ffill = ", ".join(f"last_value({c} IGNORE NULLS) {FFILL} AS f_{c}" for c in PRICE_COLS)
    prev = ", ".join(f"lag(f_{c}) OVER ({W}) AS pf_{c}" for c in PRICE_COLS)
    masked = ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND pf_{c} IS NOT NULL AND ((pf_{c} = 0 AND f_{c} <> 0) OR "
        f"(pf_{c} <> 0 AND abs(f_{c} / pf_{c} - 1) > 0.2)) THEN NULL ELSE {c} END AS m_{c}"
        for c in PRICE_COLS)
    repaired = ", ".join(
        f"CASE WHEN m_{c} <= 0 THEN lag(m_{c}) OVER ({W}) ELSE m_{c} END AS r_{c}" for c in PRICE_COLS)
    filled = ", ".join(f"last_value(r_{c} IGNORE NULLS) {FFILL} AS {c}" for c in PRICE_COLS)
    keep = " AND ".join(f"(NOT p_{c} OR {c} IS NOT NULL)" for c in PRICE_COLS)
    pflags = ", ".join(f"p_{c}" for c in PRICE_COLS)
    return f"""
WITH s1 AS (SELECT *, {present} FROM ({bars_sql})
            WHERE coalesce(open, high, low, close, adj_close) IS NOT NULL OR volume IS NOT NULL),
s2 AS (SELECT *, {ffill} FROM s1),
s3 AS (SELECT *, {prev} FROM s2),
s4 AS (SELECT symbol, date, volume, {pflags}, {masked} FROM s3),
s5 AS (SELECT symbol, date, volume, {pflags}, {repaired} FROM s4),
s6 AS (SELECT symbol, date, {pflags}, {filled},
              CASE WHEN volume IS NULL OR volume < 0 THEN 0 ELSE volume END AS volume FROM s5)
SELECT symbol, date, open, high, low, close, adj_close, volume FROM s6 WHERE {keep}
"""


def bars_of_kind_sql(*kinds: str) -> str:
    ks = ", ".join(f"'{k}'" for k in kinds)
    return (f"SELECT * FROM ({LATEST_FETCH_BARS_SQL}) WHERE symbol IN "
            f"(SELECT symbol FROM instruments WHERE kind IN ({ks}))")


CLEAN_BARS_SQL = clean_bars_sql(LATEST_FETCH_BARS_SQL)
ETF_CLEAN_BARS_SQL = clean_bars_sql(bars_of_kind_sql("etf"))

PCT_CHANGE_RETURNS_SQL = f"""
SELECT symbol, date, {_change('f', 'lag(f) OVER (' + W + ')')} AS ror_1
FROM (SELECT symbol, date, last_value(close IGNORE NULLS) {FFILL} AS f FROM ({CLEAN_BARS_SQL}))
"""

SMA_DEVIATION_SQL = f"""
SELECT symbol, date, {_r4(_ratio('close - sma', 'sma'))} AS diffma_20 FROM (
  SELECT symbol, date, close,
         CASE WHEN count(close) OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
              THEN avg(close) OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma
  FROM ({CLEAN_BARS_SQL}))
"""

BENCHMARK_SERIES_SQL = f"""
WITH b AS (SELECT * FROM ({LATEST_FETCH_BARS_SQL}) WHERE symbol = 'BMKIDX'),
r AS (SELECT *, {_change('f', 'lag(f) OVER (' + W + ')')} AS ret FROM (
        SELECT *, last_value(close IGNORE NULLS) {FFILL} AS f FROM b)),
s AS (SELECT *,
        CASE WHEN count(close) OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
             THEN avg(close) OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma,
        CASE WHEN count(CASE WHEN isfinite(ret) THEN ret END)
                    OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
             THEN stddev_samp(CASE WHEN isfinite(ret) THEN ret END)
                    OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd
      FROM r)
SELECT date, {_ratio('close - open', 'open')} AS tpx_day_r, ret AS bench_ror,
       {_r4(_ratio('close - sma', 'sma'))} AS tpx_diffma_20, {_r4('sd')} AS tpx_ror_1_std_20
FROM s
"""

ROLLING_VOLATILITY_SQL = f"SELECT date, tpx_ror_1_std_20 AS vol_20 FROM ({BENCHMARK_SERIES_SQL})"

INTRADAY_RETURNS_SQL = f"""
SELECT symbol, date, {_ratio('close - open', 'open')} AS day_r,
       {_ratio('low - open', 'open')} AS low_r, {_ratio('high - open', 'open')} AS high_r
FROM ({LATEST_FETCH_BARS_SQL})
"""

NEXT_BAR_LABEL_SQL = f"""
SELECT symbol, date, lead({_ratio('close - open', 'open')}) OVER ({W}) AS target1
FROM ({ETF_CLEAN_BARS_SQL})
"""

CALENDAR_FEATURES_SQL = f"""
SELECT symbol, date, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM ({ETF_CLEAN_BARS_SQL})
"""

NIGHT_SESSION_REALIGN_SQL = f"""
SELECT * FROM (
  SELECT symbol, date, lead(open) OVER ({W}) AS open, lead(high) OVER ({W}) AS high,
         lead(low) OVER ({W}) AS low, lead(close) OVER ({W}) AS close,
         lead(volume) OVER ({W}) AS volume, lead(date) OVER ({W}) AS next_date
  FROM ({LATEST_FETCH_BARS_SQL}) WHERE symbol = 'NIGHTF')
WHERE next_date IS NOT NULL
"""

DAILY_TURNOVER_SQL = f"""
SELECT symbol, date, CAST(volume AS DOUBLE) * close AS turnover
FROM ({bars_of_kind_sql('stock')})
"""

PRICE_CAP_UNIVERSE_SQL = f"""
SELECT * FROM (
  SELECT symbol, max(date) AS last_date, arg_max_null(close, date) AS last_close
  FROM ({bars_of_kind_sql('stock')}) GROUP BY symbol)
WHERE last_close < 15000
"""

PRICE_CAP_TURNOVER_SQL = f"""
WITH elig AS (SELECT u.symbol, i.ordinal FROM ({PRICE_CAP_UNIVERSE_SQL}) u
              JOIN instruments i USING (symbol)),
bars AS (SELECT * FROM ({LATEST_FETCH_BARS_SQL}) WHERE date >= DATE '2023-01-01'),
spine AS (SELECT DISTINCT date FROM bars
          WHERE symbol = (SELECT arg_min(symbol, ordinal) FROM elig))
SELECT s.date, e.symbol, CAST(b.volume AS DOUBLE) * b.close AS turnover
FROM spine s CROSS JOIN elig e LEFT JOIN bars b ON b.symbol = e.symbol AND b.date = s.date
"""

LIQUIDITY_SCORE_SQL = f"""
SELECT date, symbol, turnover AS vol_value,
       {_change('f', 'lag(f) OVER (' + W + ')')} AS vol_value_ror,
       {_r4(_ratio('turnover - m', 'm'))} AS vol_value_diffma20
FROM (SELECT *, last_value(turnover IGNORE NULLS) {FFILL} AS f,
             CASE WHEN count(turnover) OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                  THEN avg(turnover) OVER ({W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m
      FROM ({PRICE_CAP_TURNOVER_SQL}))
"""

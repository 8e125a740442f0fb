"""Reference SQL (DuckDB dialect) for the trade-day jobs in ``trading``."""

from __future__ import annotations

from sectorflow.plans.market_sql import LATEST_FETCH_BARS_SQL

BROKER_POSITIONS_SQL = """
SELECT date, snapshot_ts, lot_seq, trim(code) AS symbol, CAST(trim(code) AS BIGINT) AS code,
       direction, quantity, entry_price, venue, market_price, change_pct
FROM position_snapshots WHERE regexp_full_match(trim(code), '[0-9]+')
"""

BROKER_ACKS_SQL = """
SELECT date, seq, CAST(order_id AS BIGINT) AS order_id,
       CASE WHEN regexp_full_match(order_number, '[0-9]+') THEN CAST(order_number AS BIGINT) END
         AS order_number, status
FROM order_acks WHERE regexp_full_match(order_id, '[0-9]+') AND status IS NOT NULL
"""


def _tick(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} <= 10000 THEN round_even({x}, 0) "
            f"WHEN {x} <= 30000 THEN {x} - ({x} - 5 * floor({x} / 5)) + 5 "
            f"ELSE {x} - ({x} - 10 * floor({x} / 10)) + 10 END")


SNAP_TO_TICK_SQL = f"""
SELECT price, {_tick('price')} AS tick_price
FROM (SELECT DISTINCT market_price AS price FROM ({BROKER_POSITIONS_SQL}) WHERE market_price IS NOT NULL)
"""

_ELIG_SQL = """
SELECT date, symbol, min(lot_size) AS lot_size, min(shortable) AS shortable,
  CASE WHEN bool_or(NOT std_buy) THEN false WHEN count(*) > count(std_buy) THEN NULL ELSE true END AS std_buy,
  CASE WHEN bool_or(NOT std_sell) THEN false WHEN count(*) > count(std_sell) THEN NULL ELSE true END AS std_sell,
  CASE WHEN bool_or(NOT day_buy) THEN false WHEN count(*) > count(day_buy) THEN NULL ELSE true END AS day_buy,
  CASE WHEN bool_or(NOT day_sell) THEN false WHEN count(*) > count(day_sell) THEN NULL ELSE true END AS day_sell
FROM eligibility GROUP BY date, symbol
"""

_MARGIN_SQL = f"""
SELECT p.*, e.lot_size, e.shortable, e.std_sell,
  CAST(CASE WHEN p.side = 3 THEN
         CASE WHEN e.day_buy THEN 4 WHEN e.day_buy IS NULL THEN NULL WHEN e.std_buy THEN 1 END
       WHEN p.side = 1 THEN
         CASE WHEN e.day_sell AND e.shortable > 0 THEN 4 WHEN e.std_sell THEN 1 END END AS INTEGER)
    AS margin_type
FROM pick_sheet p LEFT JOIN ({_ELIG_SQL}) e USING (date, symbol)
"""

ASSIGN_MARGIN_TYPE_SQL = f"""
SELECT date, etf, slot, symbol, side, margin_type, lot_size, shortable FROM ({_MARGIN_SQL})
"""

_SIZED_SQL = f"""
WITH b AS ({LATEST_FETCH_BARS_SQL}),
priced AS (
  SELECT m.*, (SELECT arg_max(b.close, b.date) FROM b
               WHERE b.symbol = m.symbol AND b.date <= m.date AND b.close IS NOT NULL) AS close
  FROM ({_MARGIN_SQL}) m),
q AS (
  SELECT *, CAST(CASE WHEN close * lot_size >= 450000 THEN lot_size
                 ELSE lot_size * round_even(500000 / (close * lot_size), 0) END AS BIGINT) AS q0
  FROM priced WHERE close IS NOT NULL)
SELECT date, etf, slot, symbol, side,
  CAST(CASE WHEN side = 1 AND margin_type = 4 AND q0 > shortable AND std_sell THEN 1
            ELSE margin_type END AS INTEGER) AS margin_type,
  CASE WHEN side = 1 AND margin_type = 4 AND q0 > shortable AND NOT coalesce(std_sell, false)
       THEN shortable ELSE q0 END AS quantity,
  q0 * close AS amount
FROM q
"""

ENTRY_ORDERS_SQL = f"""
SELECT date, etf, slot, symbol, side, margin_type, quantity, amount,
       CAST(symbol AS BIGINT) * 10 AS order_id, 1 AS kind, 0 AS order_type, 0 AS price_type,
       3 AS condition, 0 AS stop_flag
FROM ({_SIZED_SQL})
"""

RECONCILE_ACKS_SQL = f"""
SELECT o.date, o.etf, o.slot, o.symbol, o.side, o.order_id, o.amount, o.margin_type,
  CASE WHEN EXISTS (SELECT 1 FROM ({BROKER_ACKS_SQL}) a WHERE a.date = o.date
                    AND a.order_id = o.order_id AND a.status = '発注済み') THEN 0 ELSE 2 END AS stop_flag,
  1 AS ordered_flag
FROM ({ENTRY_ORDERS_SQL}) o
"""

ORDER_SUMMARY_SQL = f"""
WITH r AS ({RECONCILE_ACKS_SQL}),
s AS (
  SELECT date, side, count(*) FILTER (WHERE stop_flag = 0) AS n_accepted,
         CAST(round_even(coalesce(sum(amount) FILTER (WHERE stop_flag = 0), 0) / 10000, 0) AS BIGINT)
           AS amount_10k,
         count(*) FILTER (WHERE stop_flag = 2) AS n_failed,
         coalesce(list_sort(list(CAST(symbol AS BIGINT)) FILTER (WHERE stop_flag = 2)), []) AS failed_codes
  FROM r GROUP BY date, side)
SELECT s.*, sum(n_failed) OVER (PARTITION BY date) = 0 AS all_accepted FROM s
"""

UNPROTECTED_POSITIONS_SQL = f"""
SELECT r.date, r.etf, r.slot, r.symbol, r.stop_flag,
  EXISTS (SELECT 1 FROM ({BROKER_POSITIONS_SQL}) p WHERE p.date = r.date AND p.symbol = r.symbol)
    AS has_position,
  CASE WHEN r.stop_flag = 0 AND EXISTS (SELECT 1 FROM ({BROKER_POSITIONS_SQL}) p
                                        WHERE p.date = r.date AND p.symbol = r.symbol)
       THEN 1 ELSE r.stop_flag END AS new_stop_flag
FROM ({RECONCILE_ACKS_SQL}) r
"""

_VENUE = ("CASE venue WHEN '東証' THEN '1' WHEN 'JNX' THEN '4' WHEN 'Chi-X' THEN '6' "
          "ELSE venue END")

STOP_ORDERS_SQL = f"""
WITH pos AS ({BROKER_POSITIONS_SQL}),
ent AS (SELECT date, symbol, min(margin_type) AS margin_type FROM ({RECONCILE_ACKS_SQL})
        WHERE stop_flag = 0 GROUP BY date, symbol),
first_lots AS (
  SELECT p.* FROM pos p
  WHERE p.snapshot_ts = (SELECT min(q.snapshot_ts) FROM pos q
                         WHERE q.date = p.date AND q.symbol = p.symbol)),
lots AS (
  SELECT f.*, e.margin_type,
         count(*) OVER (PARTITION BY f.date, f.symbol) AS n,
         row_number() OVER (PARTITION BY f.date, f.symbol ORDER BY f.lot_seq, f.entry_price, f.quantity, f.market_price, f.venue, f.direction) - 1 AS i,
         first_value(direction) OVER (PARTITION BY f.date, f.symbol ORDER BY f.lot_seq, f.entry_price, f.quantity, f.market_price, f.venue, f.direction) AS d0,
         first_value(entry_price) OVER (PARTITION BY f.date, f.symbol ORDER BY f.lot_seq, f.entry_price, f.quantity, f.market_price, f.venue, f.direction) AS e0
  FROM first_lots f JOIN ent e USING (date, symbol)),
stops AS (
  SELECT date, CASE WHEN n = 1 THEN code * 10 + 1 ELSE code * 100 + 11 + i END AS order_id,
         symbol, lot_seq, quantity,
         CASE WHEN d0 = '買建' THEN 1 ELSE 3 END AS side,
         CASE WHEN d0 = '買建' THEN 2 ELSE 1 END AS trigger,
         {_tick("CASE WHEN d0 = '買建' THEN e0 * (1 - 0.005) ELSE e0 * (1 + 0.005) END")} AS stop_price,
         margin_type, {_VENUE} AS venue, 2 AS kind
  FROM lots),
nums AS (SELECT date, order_id, arg_min(order_number, seq) AS order_number
         FROM ({BROKER_ACKS_SQL}) WHERE order_number IS NOT NULL GROUP BY date, order_id)
SELECT s.*, n.order_number, n.order_number IS NULL AS unmatched
FROM stops s LEFT JOIN nums n USING (date, order_id)
"""

CANCEL_ORDERS_SQL = f"""
WITH pos AS ({BROKER_POSITIONS_SQL}),
held AS (SELECT DISTINCT date, symbol FROM pos p
         WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM pos q WHERE q.date = p.date))
SELECT s.date, s.order_id, s.order_id + 1 AS cancel_order_id, s.symbol, 3 AS kind, s.order_number
FROM ({STOP_ORDERS_SQL}) s WHERE EXISTS (SELECT 1 FROM held h WHERE h.date = s.date AND h.symbol = s.symbol)
"""

CLOSE_ORDERS_SQL = f"""
WITH pos AS ({BROKER_POSITIONS_SQL}),
last_lots AS (SELECT * FROM pos p
              WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM pos q WHERE q.date = p.date)),
ent AS (SELECT date, symbol, min(margin_type) AS margin_type FROM ({ENTRY_ORDERS_SQL})
        GROUP BY date, symbol),
lots AS (
  SELECT l.*, e.margin_type,
         count(*) OVER (PARTITION BY l.date, l.symbol) AS n,
         row_number() OVER (PARTITION BY l.date, l.symbol ORDER BY l.lot_seq, l.entry_price, l.quantity, l.market_price, l.venue, l.direction) - 1 AS i
  FROM last_lots l LEFT JOIN ent e USING (date, symbol))
SELECT date, CASE WHEN n = 1 THEN code * 10 + 3 ELSE code * 100 + 31 + i END AS order_id,
       symbol, lot_seq, quantity, CASE WHEN direction = '買建' THEN 1 ELSE 3 END AS side,
       {_tick("CASE WHEN direction = '買建' THEN market_price * 1.02 WHEN direction = '売建' THEN market_price * 0.98 END")}
         AS close_price,
       margin_type, 2 AS kind, 4 AS condition
FROM lots
"""

LARGE_MOVER_COUNTS_SQL = f"""
WITH pos AS ({BROKER_POSITIONS_SQL})
SELECT date, count(*) AS n_lots,
       count(*) FILTER (WHERE direction = '買建' AND change_pct > 10) AS n_long_up,
       count(*) FILTER (WHERE direction = '売建' AND change_pct < -10) AS n_short_down
FROM pos p WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM pos q WHERE q.date = p.date)
GROUP BY date
"""

READINESS_GATE_SQL = f"""
WITH b AS (SELECT symbol, date FROM ({LATEST_FETCH_BARS_SQL}) WHERE symbol IN ('BMKIDX', 'WIDX', 'EUIDX')),
days AS (SELECT CAST(unnest(generate_series(min(date) + 1, max(date) + 1, INTERVAL 1 DAY)) AS DATE) AS day
         FROM pick_sheet),
l AS (
  SELECT day,
    (SELECT max(date) FROM b WHERE symbol = 'BMKIDX' AND date < day) AS l1,
    (SELECT max(date) FROM b WHERE symbol = 'WIDX' AND date < day) AS l2,
    (SELECT max(date) FROM b WHERE symbol = 'EUIDX' AND date < day) AS l3,
    (SELECT max(date) FROM pick_sheet WHERE date < day) AS l4
  FROM days)
SELECT day, CASE WHEN day NOT IN (SELECT session_date FROM trading_calendar) THEN 'closed'
                 WHEN l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l4 IS NOT NULL
                      AND l1 = l2 AND l2 = l3 AND l3 = l4 THEN 'ready'
                 ELSE 'stale' END AS status
FROM l
"""

UNFILLED_ORDERS_SQL = f"""
WITH r AS (SELECT DISTINCT date, order_id, symbol FROM ({RECONCILE_ACKS_SQL}) WHERE stop_flag = 0),
f AS (SELECT date, symbol, min(snapshot_ts) AS filled_at FROM ({BROKER_POSITIONS_SQL})
      WHERE snapshot_ts <= CAST(date AS TIMESTAMP) + INTERVAL '08:59:30' + INTERVAL 430 SECOND GROUP BY date, symbol),
o AS (SELECT r.*, f.filled_at, CAST(r.date AS TIMESTAMP) + INTERVAL '08:59:30' AS placed
      FROM r LEFT JOIN f USING (date, symbol))
SELECT date, order_id, symbol, filled_at,
       filled_at IS NULL OR filled_at > placed + INTERVAL 330 SECOND AS warned,
       filled_at IS NULL AS expired
FROM o WHERE filled_at IS NULL OR filled_at > placed + INTERVAL 330 SECOND
"""

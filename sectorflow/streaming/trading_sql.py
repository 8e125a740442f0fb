"""Reference SQL (DuckDB dialect) for the streaming trade-day jobs.

A stream's final result equals its batch form, so the statements reuse the
batch jobs' SQL.
"""

from __future__ import annotations

from sectorflow.plans.trading_sql import STOP_ORDERS_SQL, UNFILLED_ORDERS_SQL

STREAM_STOP_ORDERS_SQL = f"""
SELECT date, order_id, symbol, lot_seq, side, trigger, stop_price FROM ({STOP_ORDERS_SQL})
"""

STREAM_UNFILLED_ORDERS_SQL = UNFILLED_ORDERS_SQL
